"""Small made-up documents that the tests share."""

import random

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "ne"], "bb": ["schn", "orf", "ulk", "ept", "ing"]}


def prose(seed: int, size: int, lang: str = "aa") -> str:
    """Invented words; equal seeds give equal texts."""
    pick = random.Random(f"{seed}{lang}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(size))


#: Rows of the kinds that real tables have here and there: null, empty, without a word, one very long word, and far more text than usual.
ODD = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "!?"), (-5, "x" * 300_000), (-6, prose(5, 60_000)), (-7, "é▁ 漢字 🙂\x01")]
SCHEMA = "doc_id long, text string"

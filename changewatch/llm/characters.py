"""Characters of a slice of texts as code points, folded to small letters."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from changewatch.llm.texts import Slice

CODE_POINTS = 0x110000


@lru_cache(1)
def small_letters() -> np.ndarray:
    """For each code point its small letter, or 0 where it is no letter."""
    table = np.zeros(CODE_POINTS, np.uint32)
    for code in range(CODE_POINTS):
        one = chr(code)
        if one.isalpha():
            low = one.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letters(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The small letter (or 0) of each character of a slice, and where each text starts among them."""
    codes = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    leads = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    return small_letters()[codes], np.minimum(leads[part.bounds], len(codes))

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rows import ODD, SCHEMA, prose

from changewatch.llm import decontaminate, language, licenses, quality, secrets, toxicity
from changewatch.llm.texts import slices

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def small(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def brute_hits(text, items, size=10):
    words, hit, found = WORD.findall(small(text)), set(), set()
    for name, item in items:
        own = WORD.findall(small(item))
        length = min(size, len(own))
        for k in range(len(own) - length + 1 if length else 0):
            for at in range(len(words) - length + 1):
                if words[at : at + length] == own[k : k + length]:
                    hit |= {*range(at, at + length)}
                    found |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("most", [None, 300])
def test_passages_match_a_direct_search(spark, monkeypatch, most):
    if most:  # the items need several passes
        monkeypatch.setattr(decontaminate, "ITEM_BYTES", most)
    items = [(1, prose(1, 25)), (2, "Toka-MIRU!"), (3, None), (4, ""), (None, prose(9, 12)), (1, prose(1, 25)), (10, prose(1, 25))]
    body = prose(2, 40)
    documents = [(1, f"{body} {prose(1, 25).upper()} {body}"), (2, prose(1, 9)), (3, f"{body}, toka miru {prose(9, 12)}"), (4, body), (4, body), (5, prose(1, 25)[5:]), (6, f"{prose(9, 12)} {prose(1, 25)} x {prose(9, 12)} toka miru"), *ODD]
    frame = spark.createDataFrame([(*d, 7) for d in documents], SCHEMA + ", n_hit int")
    found = decontaminate.find_passages(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == sorted((k, a, b, tuple(c)) for k, text in documents for a, b, c in [brute_hits(text, items)])


def test_spans_are_the_same_in_any_number_of_passes(spark, monkeypatch):
    items = spark.createDataFrame([(k, prose(k, 15)) for k in range(20)], "item_id long, text string")
    documents = spark.createDataFrame([(k, " é ".join(prose(j, 15) for j in range(k)) + " " + prose(k, 15) + " " + prose(k + 1, 15)) for k in range(8)], SCHEMA)
    once = decontaminate.find_passages(documents, items, keep=["text", "doc_id"]).collect()
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", 500)
    assert sorted(map(str, decontaminate.find_passages(documents, items, keep=["text", "doc_id"]).collect())) == sorted(map(str, once))


def test_a_common_opening_is_compared_once():
    opening = prose(3, 14)
    windows = decontaminate.Windows([(str(k), f"{opening} {prose(k + 100, 12)}") for k in range(5000)], 10)
    part = next(slices(pa.array([f"{opening} . " * 800])))
    start = time.process_time()
    _, hit, found = windows.scan(part)
    assert hit.all() and len(found[0]) == 5000 and time.process_time() - start < 5


def test_many_secrets_in_one_long_text_take_seconds(spark):
    # The credentials are made up for the test.
    text = "é token=abcdef123 " * 200_000
    start = time.monotonic()
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], SCHEMA)).select(F.size("secrets"), F.element_at("secrets", -1)).first()
    assert found[0] == 200_000 and (found[1].start, found[1].end) == (len(text) - 16, len(text) - 1) and time.monotonic() - start < 60


def test_passages_can_be_cut_out(spark):
    item = prose(1, 12)
    frame = spark.createDataFrame([(1, f"é start {item} end"), (2, "é clean")], SCHEMA)
    found = decontaminate.find_passages(frame, spark.createDataFrame([(1, item)], "item_id long, text string"), keep=["doc_id", "text"])
    cut = {r[0]: r[1] for r in found.select("doc_id", decontaminate.remove_spans(F.col("text"), F.col("spans"))).collect()}
    assert cut == {1: "é start  end", 2: "é clean"}


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([(1, "a b c")], SCHEMA)
    assert [r.n_hit for r in decontaminate.find_passages(documents, none).collect()] == [0]
    assert decontaminate.find_passages(documents.limit(0), none).count() == 0


# The credentials below are made up for the test.
SECRETS = [
    "é Password = 'abc123' AKIA" + "Z9" * 8 + " " + "0a" * 13, "token=short", "token: a.b", "api_key:\nabcdefgh", "passwordtoken=token=abcdefgh",
    "APIKEY=" + "x" * 500, "AKIA" + "A" * 15, "f" * 23, "f" * 24, "secret = \"secret=abcdef", "ghp_" + "a1" * 18, "-----BEGIN RSA PRIVATE KEY-----", "Key token=ſecret1",
]


def test_secrets_match_the_rules_applied_one_by_one(spark):
    texts = [*enumerate(SECRETS), (99, "\n".join(SECRETS)), (100, " ".join(SECRETS)), *ODD]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame(texts, SCHEMA)).collect()}
    for key, text in texts:
        wanted = []
        for place, rule in enumerate(secrets.RULES):
            for m in re.finditer(rule.find, text or "", re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
                if len(m[rule.group]) >= rule.least:
                    wanted.append((m.start(), place, (rule.kind, m.start(), m.end())))
        assert found[key] == [x for _, _, x in sorted(wanted)], key


def test_secrets_are_blacked_out(spark):
    frame = spark.createDataFrame([(1, "é token=abcdef0123456789abcdef0123 end"), (2, "plain"), (3, None)], SCHEMA)
    found = secrets.find_secrets(frame, keep=["doc_id", "text"])
    assert [r[0] for r in found.orderBy("doc_id").select(secrets.redacted(F.col("text"), F.col("secrets"))).collect()] == ["é [secret] end", "plain", None]


def test_languages_of_unseen_texts(spark):
    rows = [(k, prose(k, 30, lang), lang) for k in range(60) for lang in ("aa", "bb")]
    model = language.fit(spark.createDataFrame([*rows, (900, None, "aa"), (901, "text", None)], SCHEMA + ", lang string"))
    unseen = [(k, prose(k, 12, "aa" if k % 2 else "bb")) for k in range(100, 140)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(spark.createDataFrame([*unseen, *ODD], SCHEMA), model).collect()}
    assert all(found[k][0] == ("aa" if k % 2 else "bb") and 0.5 < found[k][1] <= 1 for k, _ in unseen)
    assert all(found[k] == ("und", 0.0) for k in (-1, -2, -3, -4))
    assert found[-6][0] == "aa"


def test_no_language_to_learn(spark):
    frame = spark.createDataFrame([(1, "text", None)], SCHEMA + ", lang string")
    assert [tuple(r) for r in language.identify(frame, language.fit(frame)).collect()] == [(1, "und", 0.0)]


def test_quality_of_unseen_documents(spark):
    poor = [lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w + "$$$" for w in t.split()), lambda t: " ".join([t.split()[0]] * 60)]
    make = lambda k: prose(k, 80) if k % 4 else poor[k // 4 % 3](prose(k, 80))
    documents = spark.createDataFrame([*((k, make(k)) for k in range(400)), *ODD], SCHEMA)
    labels = spark.createDataFrame([*((k, int(k % 4 > 0)) for k in range(300)), (5, None), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality.score(documents, quality.fit(documents, labels)).collect()}
    right = sum((found[k] >= 0.5) == (k % 4 > 0) for k in range(300, 400))
    assert right >= 97 and all(0 <= x <= 1 for x in found.values()) and len(found) == 400 + len(ODD)


def test_quality_without_labels_is_constant(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    model = quality.fit(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(documents, model).collect()} == {0.5}


@pytest.fixture(scope="module")
def insults(spark):
    """A model learned from documents with the made-up insults grobbel and stems that begin with zwack."""
    def make(k):
        words = prose(k, 60).split()
        if k % 3 == 0:
            words[10], words[30], words[50] = "grobbel", "zwack" + words[3], "Grobbel,"
        return " ".join(words)

    documents = spark.createDataFrame([(k, make(k)) for k in range(600)], SCHEMA)
    return toxicity.fit(documents, spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)], "doc_id long, toxic int"))


def test_toxic_documents_are_found_with_misspellings(spark, insults):
    assert "grobbel" in insults.lexicon.terms and any(t.endswith("*") and t.startswith("zwac") for t in insults.lexicon.terms)
    body = prose(7000, 20)
    texts = [(1, f"{body} grobbel {body} grobbel"), (2, body), (3, f"{body} grobel {body} zwackka grobbell"), (4, f'{body} "grobbel" {body}'), (5, f"{body} grobbel {body}"), *ODD]
    found = {r.doc_id: (r.score, r.terms) for r in toxicity.score(spark.createDataFrame(texts, SCHEMA), insults).collect()}
    assert found[1][0] > 0.7 and found[3][0] > 0.7 and found[2][0] < 0.3
    assert found[4][0] < found[5][0]
    assert found[-1] == found[-2] and found[-6][0] < 0.3


def test_apostrophes_and_text_between_quotations_are_no_quotation(spark, insults):
    body = prose(7000, 8)
    texts = {
        "plain": f"{body} you are grobbel and that is final {body}", "apostrophes": f"{body} you're grobbel and that's final {body}",
        "between": f'{body} "you are" grobbel "and that" is final {body}', "quoted": f'{body} you "are grobbel and" that is final {body}',
    }
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame([*texts.items()], "doc_id string, text string"), insults).collect()}
    assert found["apostrophes"] == pytest.approx(found["plain"], abs=0.02) and found["between"] == pytest.approx(found["plain"], abs=0.02)
    assert found["quoted"] < found["plain"] - 0.002


@pytest.mark.parametrize("text, inside", [
    ("she said 'you're an oaf, aren't you' and left", True), ("‘you’re an oaf’", True), ("„Du oaf“, sagte er", True), ("»ein oaf« ja", True), ("« un oaf » oui", True), ("彼は「oaf」と", True),
    ("“one” oaf “two”", False), ("«one» oaf «two»", False), ("the dogs' oaf owners' club", False), ('a 5" oaf 6" pipe', False), ("'one\noaf'", False), ('"' + "x " * 200 + 'oaf"', False),
])
def test_quotations(text, inside):
    assert toxicity.quoted(text, np.array([text.index("oaf")])).tolist() == [inside]


def test_lexicon_finds_all_words_within_one_edit():
    lexicon = toxicity.Lexicon(["grobbel", "abc", "zwa*"])
    words = ["grobbel", "grobel", "grobbbel", "grabbel", "robbel", "grobbe", "grabbe", "abc", "abd", "zwa", "zwack", "zwick", "xgrobbel"]
    import pyarrow as pa

    from changewatch.llm.texts import slices

    text, kind, place, count = lexicon.find(next(slices(pa.array([" ".join(words)]))))
    assert {words[p]: (lexicon.terms[k // 4], k // 2 % 2) for p, k in zip(place, kind)} == {
        "grobbel": ("grobbel", 0), "grobel": ("grobbel", 1), "grobbbel": ("grobbel", 1), "grabbel": ("grobbel", 1), "robbel": ("grobbel", 1),
        "grobbe": ("grobbel", 1), "abc": ("abc", 0), "zwa": ("zwa*", 0), "zwack": ("zwa*", 0), "xgrobbel": ("grobbel", 1),
    }
    assert count.tolist() == [len(words)]


def test_licenses_by_sentences_in_order(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including all rights."
    notice = "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    texts = [(1, f"{grant}\n\n{notice}"), (2, f"{notice}\n\n{grant}"), (3, "words\nReleased under the MIT License.\nMore"), (4, "Licensed under CC BY-NC 4.0."), (5, "I like the MIT License."), *ODD]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert {k: v for k, v in found.items() if v} == {1: ["MIT"], 3: ["MIT"], 4: ["CC-BY-NC"]}


def shortest(pattern):
    """The shortest normalised sentence of a pattern: no optional part, and the first of each choice."""
    while "(" in pattern:
        pattern = re.sub(r"\(([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], pattern)
    return pattern.replace(".*", "x")


def test_every_known_license_sentence_is_looked_at(spark):
    frame = spark.createDataFrame([(name, shortest(pattern)) for name, pattern in licenses.SENTENCES.items()], "name string, text string")
    found = {r.name: r.names for r in frame.select("name", licenses.sentence_names(licenses.sentences(F.col("text"), True)).alias("names")).collect()}
    assert found == {name: [name] for name in licenses.SENTENCES}


def test_reserved_rights_are_proprietary_unless_a_license_follows(spark):
    texts = [(1, "Words.\nAll rights reserved."), (2, "Copyright 2020 Acme Inc. All rights reserved."), (3, "Copyright 2020 Acme Inc. All rights reserved.\n\nLicensed under the BSD License.")]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert found == {1: ["Proprietary"], 2: ["Proprietary"], 3: ["BSD"]}


GPL = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation{} {}"
BSD = """Copyright (c) 2020, Acme
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
HEADERS = [
    ("GPL-2.0-or-later", GPL.format(";", ";", "either version 2 of the License, or\n(at your option) any later version.")),
    ("GPL-2.0-or-later", GPL.format(";", ";", "either version 2, or (at your option) any later\nversion.")),
    ("GPL-3.0-or-later", GPL.format(":", ",", "either version 3 of the License, or\n(at your option) any later version.")),
    ("GPL-3.0-or-later", "# " + GPL.format(":", ",", "either version 3 of the License, or\n(at your option) any later version.").replace("\n", "\n# ")),
    ("GPL-2.0", GPL.format(";", ";", "version 2 of the License.")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License."),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "// SPDX-License-Identifier: MIT\nint main() {}"),
    ("GPL-2.0-only", "/* SPDX-License-Identifier: GPL-2.0-only */"),
    ("LGPL-2.1-or-later", GPL.replace("GNU General", "GNU Lesser General").format(";", ";", "either\nversion 2.1 of the License, or (at your option) any later version.")),
    ("AGPL-3.0-or-later", GPL.replace("GNU General", "GNU Affero General").format(":", ",", "either version 3 of the License, or\n(at your option) any later version.")),
    ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n   1. Definitions."),
    ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
]


def test_original_license_headers(spark):
    frame = spark.createDataFrame([(k, f"{text}\n\nOther words.") for k, (_, text) in enumerate(HEADERS)], SCHEMA)
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(frame).collect()}
    assert found == {k: [name] for k, (name, _) in enumerate(HEADERS)}


def test_private_keys_are_blacked_out_to_their_last_line(spark):
    # The keys are made up for the test.
    head, tail, lines = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["MIIE" + "aB3/" * 15, "Qx+9" * 16, "Zz09aQ=="]
    key = "\n".join([head, *lines])
    texts = {
        1: (f"é {key}\n{tail}\nend", "é [secret]\nend"), 2: (f"{key}\n\nSome words", "[secret]\n\nSome words"), 3: (key, "[secret]"),
        4: ("'" + f"{key}\n{tail}\n'".replace("\n", "\\n"), "'[secret]\\n'"), 5: (f"{key}\nand then\n{key}\n{tail}.", "[secret]\nand then\n[secret]."),
        6: (f"{head}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A\n\n" + "\r\n".join(lines) + "\r\nwords after it", "[secret]\r\nwords after it"),
        7: (f"{head}\n> é {lines[0]}\n> {tail} é", "[secret] é"), 8: (f"{head} is a first line", "[secret] is a first line"),
    }
    found = secrets.find_secrets(spark.createDataFrame([(k, text) for k, (text, _) in texts.items()], SCHEMA), keep=["doc_id", "text"])
    assert {r[0]: r[1] for r in found.select("doc_id", secrets.redacted(F.col("text"), F.col("secrets"))).collect()} == {k: clean for k, (_, clean) in texts.items()}


def test_misspelled_words_are_found_whose_longer_forms_are_learned_too(spark):
    # The insult grobbel and its plural are made up for the test.
    def make(k):
        words = prose(k, 60).split()
        if k % 3 == 0:
            words[10], words[30] = "grobbel", "grobbels"
        return " ".join(words)

    documents = spark.createDataFrame([(k, make(k)) for k in range(600)], SCHEMA)
    model = toxicity.fit(documents, spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)], "doc_id long, toxic int"))
    body = prose(7000, 20)
    texts = [(1, f"{body} grobebl {body}"), (2, f"{body} gobbel {body} grabbel"), (3, body)]
    found = {r.doc_id: (r.score, r.terms) for r in toxicity.score(spark.createDataFrame(texts, SCHEMA), model).collect()}
    assert found[2][1] == ["grobbel"] and found[2][0] > found[3][0] and not found[3][1]
    assert found[1][1] == ["grobbel"]


def test_every_proven_term_is_learned(spark):
    # The 300 insults are made up for the test: each starts with letters of its own.
    insults = [f"{a}{b}{c}grob" for a in "bcdfghjlqx" for b in "vwyzp" for c in "bcdfgh"]
    rows = [(f"{prose(k, 1)} {word}", 1) for word in insults for k in range(60)] + [(prose(k, 60), 0) for k in range(600)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    assert all(any(word == t or t.endswith("*") and word.startswith(t[:-1]) for t in terms) for word in insults) and len(terms) > 200

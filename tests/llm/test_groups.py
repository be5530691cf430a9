import json
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from rows import ODD, SCHEMA, prose
from sentencepiece import sentencepiece_model_pb2 as formats

from changewatch.llm import nearcopies, pieces, search, toolcalls
from changewatch.llm.groups import components, linked_parts
from changewatch.llm.texts import slices

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def edited(text, seed, changes):
    words, pick = text.split(), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return " ".join(words)


def brute_groups(rows, size=5, least=0.8):
    sets = {}
    for key, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    keys = sorted(sets)
    group, links = {k: k for k in keys}, dict.fromkeys(keys, 0)
    pairs = [(a, b) for a in keys for b in keys if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]) - 1e-9]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in keys:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (group[k], links[k]) for k in keys}


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "COMPARED", 7)  # so that one group needs several cells
    monkeypatch.setattr(nearcopies, "CANDIDATES", 7)
    rows = [(k, edited(prose(1, 120), k, k % 4)) for k in range(30)] + [(k, prose(k // 2, 50)) for k in range(100, 110)] + [(k, edited(prose(3, 200), k, 6)) for k in range(200, 212)]
    rows += [(300, "two words"), (301, "Two, words"), (302, "other words"), *ODD]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", links int")
    assert {r.doc_id: (r.group, r.links) for r in nearcopies.near_copies(frame).collect()} == brute_groups(rows)


def test_repeated_rows_and_null_keys_stay(spark):
    frame = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "a b c")], SCHEMA)
    assert sorted(map(str, nearcopies.near_copies(frame).collect())) == sorted(["Row(doc_id=1, group=1, links=1)"] * 2 + ["Row(doc_id=None, group=None, links=0)"] * 2)
    assert nearcopies.near_copies(frame.limit(0)).count() == 0


def test_climbing_a_tree_links_the_same_sets_as_all_pairs():
    pick = np.random.default_rng(8)
    for count, kinds in ((3, 2), (40, 5), (200, 12)):
        base = pick.integers(0, 256, (kinds, 64), np.uint8)
        sketch = base[pick.integers(0, kinds, count)]
        sketch = np.where(pick.random(sketch.shape) < 0.25, pick.integers(0, 256, sketch.shape, np.uint8), sketch)
        way = np.sort(pick.integers(0, 2, (count, 3)) @ np.array([1 << 16, 1 << 8, 1]))
        near = (sketch[:, None] == sketch).sum(axis=2) >= 36
        assert nearcopies.climb(sketch, way, 36, 3).tolist() == linked_parts(near).tolist()


def test_measured_recall_of_pairs_at_the_threshold(spark):
    rows = []
    for k in range(400):  # one word in the middle of 60 differs: 51 of 61 runs are shared
        words = prose(k, 60).split()
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:30], "other", *words[31:]]))]
    wanted = sum(r[1] for r in brute_groups(rows[:200]).values())
    found = nearcopies.near_copies(spark.createDataFrame(rows, SCHEMA)).where("doc_id < 200").agg(F.sum("links")).first()[0]
    assert wanted > 150 and found >= 0.99 * wanted


def test_texts_that_share_a_key_keep_their_links(spark):
    rows = [(1, prose(1, 60)), (1, prose(2, 60)), (2, edited(prose(1, 60), 1, 1)), (3, edited(prose(2, 60), 2, 1)), (1, prose(4, 60)), (4, edited(prose(4, 60), 3, 1))]
    found = nearcopies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1)] * 3 + [(2, 1, 1), (3, 1, 1), (4, 1, 1)]


def test_components_of_chains_and_stars(spark):
    chain, star = [(k, k + 1) for k in range(40)], [(100, k) for k in range(60, 90)]
    found = dict(components(spark.createDataFrame([*chain, *star, (500, 500), *chain[:3]], "u long, v long")).collect())
    assert found == {**{k: 0 for k in range(41)}, **{k: 60 for k in [*range(60, 90), 100]}}


def test_best_vectors_match_all_scores(spark):
    pick = np.random.default_rng(3)
    vectors = [(k, pick.integers(-3, 4, 6).tolist()) for k in range(700)] + [(k, [1, 1, 1, 1, 1, 1]) for k in range(700, 730)] + [(800, None), (801, [9]), (None, [1])]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = sorted(map(tuple, search.top_scores(frame, frame.where("vec_id % 100 = 0"), k=5).collect()))
    full = {k: np.array((v + [0] * 6)[:6]) for k, v in vectors if k is not None and v is not None}
    wanted = []
    for q in (k for k in full if k % 100 == 0):
        best = sorted((-int(full[q] @ v), k) for k, v in full.items() if k != q)[:5]
        wanted += [(q, n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert found == sorted(wanted)


def test_few_vectors_and_unusable_ones(spark):
    frame = spark.createDataFrame([(0, [0.5, -0.1]), (1, [float("nan"), 1.0]), (2, [1.0, None]), (3, None), (4, [float("inf"), 0.0]), (5, [1.0, 1.0])], "vec_id long, v array<double>")
    whole = frame.select("vec_id", search.whole_numbers(F.col("v")).alias("vector"))
    assert [tuple(r) for r in search.top_scores(whole, whole.where("vec_id = 0")).collect()] == [(0, 1, 5, 512 * 1024 - 103 * 1024)]
    assert search.top_scores(whole.limit(0), whole).count() == 0


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


TEXTS = ["", " ", "  a  b ", "\x01x\x01", "naïve ﬁne ①② 🙂 漢字\n\n\tx", "▁a ▁", "ａｂｃ　ｄ ", "…", "hello" * 50, prose(4, 300), "<s> </s> <unk>", "x" * 5000]


def encoded(own, texts):
    import pyarrow as pa

    ids, ends = [], []
    for part in slices(pa.array(texts)):
        found, end, starts = own.encode(part.data, part.bounds)
        ids += [x.tolist() for x in np.split(found, starts[1:-1])]
        ends += [(x - base).tolist() for x, base in zip(np.split(end, starts[1:-1]), part.bounds)]
    return ids, ends


@pytest.mark.parametrize("rules", ["model", "nmt_nfkc", "nmt_nfkc tidied"])
def test_encoding_equals_the_library(model, rules):
    if rules != "model":
        changed = formats.ModelProto.FromString(model)
        changed.normalizer_spec.CopyFrom(formats.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec)
        changed.normalizer_spec.add_dummy_prefix = changed.normalizer_spec.escape_whitespaces = True
        changed.normalizer_spec.remove_extra_whitespaces = "tidied" in rules
        model = changed.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, ends = encoded(pieces.Encoder(model), TEXTS)
    assert ids == library.encode(TEXTS)
    if "tidied" not in rules:
        assert ends == [[p.end for p in library.encode(t, return_type="proto").pieces] for t in TEXTS]


def test_long_chunks_are_forgotten_in_time(model, monkeypatch):
    monkeypatch.setattr(pieces, "_KNOWN", 20_000)
    own, library = pieces.Encoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for k in range(8):
        texts = [f"{k}{'abcdefg' * 1000} and {k}"]
        assert encoded(own, texts)[0] == library.encode(texts)
        assert sum(map(len, own.known)) < 30_000


def test_encoded_texts_decode_to_themselves(spark, model):
    rows = [*enumerate(TEXTS), *ODD]
    found = pieces.encode_texts(spark.createDataFrame(rows, SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = dict(rows)
    for row in found:
        assert row.decoded == library.decode(library.encode(texts[row.doc_id] or "")) and (row.ends or [0])[-1] == len((texts[row.doc_id] or "").encode())


# The chat turns below are made up for the test.
def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "a", 1, "find", '{"q": "x", "n": 2.0}', None), (1, "b", 5, "find", '{"n": "3", "z": null}', "a"), (1, "c", 3, "find", "[1]", "b"), (1, "c", 3, "find", "[1]", "b"),
        (1, "d", 4, "other", "{}", "e"), (1, "e", 4, "find", '{"q":""}', "d"), (2, "a", 1, "find", None, "gone"), (None, "a", 1, "find", '{"q":""}', None), (2, None, 1, "find", '{"q":""}', None),
    ]
    results = [(1, "a", 2, "found \"x\""), (1, "c", 9, None), (2, "b", 2, "whose?")]
    frame = toolcalls.linked_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("find", "q", "string", True), ("find", "n", "number", False)], "name string, parameter string, type string, required boolean"),
    )
    rows = frame.where("conv_id is not null and call_id is not null").orderBy("conv_id", F.col("level").asc_nulls_last(), "turn", "call_id").collect()
    assert [(r.conv_id, r.level, r.call_id, r.kind, r.linked, r.problems) for r in rows] == [
        (1, 0, "a", "call", True, []), (1, 1, "a", "result", True, []), (1, 2, "b", "call", False, ["missing q", "unknown z", "wrong type of n"]),
        (1, 4, "c", "call", True, ["arguments are no object"]), (1, 5, "c", "result", True, []), (1, None, "d", "call", False, ["unknown tool"]), (1, None, "e", "call", False, []),
        (2, 0, "a", "call", False, ["arguments are no object"]), (2, None, "b", "result", False, []),
    ]
    assert rows[0].json == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","type":"call"}'
    assert frame.count() == 11


CALLS, RESULTS = "conv_id long, call_id string, turn long, name string, arguments string, after string", "conv_id long, call_id string, turn long, content string"
PARAMETERS = "name string, parameter string, type string, required boolean"


# The chat turns below are made up for the test.
def test_arguments_keep_their_text_and_have_one_form_of_each_number(spark):
    tricky = 'see [1.0, "2.0"] \\ and : 3.0,'
    arguments = {
        "a": json.dumps({"q": tricky, "n": 5}), "b": '{"n": 1e2, "q": "x"}', "c": '{"q":"x","n":100}', "d": '{"q":"x","n":100.0}', "e": '{"q":"x","more":[-1.50,{"1.0":2.0E0}, 1E-3 ,12345678901234567890]}',
        "f": 'plain "text", no JSON: 1.0', "g": '{"q":"x","n":2.5}', "h": json.dumps({"q": 'a 1.0 "\n' * 30_000}),
    }
    frame = toolcalls.linked_calls(
        spark.createDataFrame([(1, k, 1, "find", text, None) for k, text in arguments.items()], CALLS), spark.createDataFrame([], RESULTS),
        spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False), ("find", "more", "array", False)], PARAMETERS),
    )
    rows = {r.call_id: r for r in frame.collect()}
    written = {k: r.json.removeprefix('{"arguments":').removesuffix(f',"id":"{k}","name":"find","type":"call"}}') for k, r in rows.items()}
    assert json.loads(written["a"]) == {"n": 5, "q": tricky} and json.loads(written["h"]) == json.loads(arguments["h"])
    assert written["b"] == written["c"] == written["d"] == '{"n":100,"q":"x"}'
    assert written["e"] == '{"more":[-1.5,{"1.0":2},0.001,12345678901234567890],"q":"x"}'
    assert json.loads(written["f"]) == arguments["f"] and rows["f"].problems == ["arguments are no object"]
    assert {k: r.problems for k, r in rows.items() if r.problems} == {"f": ["arguments are no object"], "g": ["wrong type of n"]}


# The chat turns below are made up for the test.
def test_plain_messages_stand_beside_calls(spark):
    messages = [(1, 0, "system", "Be brief.", None), (1, 1, "user", "What?", None), (1, 4, "assistant", "That.", "a"), (1, 5, "user", None, "gone")]
    frame = toolcalls.linked_calls(
        spark.createDataFrame([(1, "a", 2, "find", "{}", None)], CALLS), spark.createDataFrame([(1, "a", 3, "found")], RESULTS), spark.createDataFrame([("find", "q", "string", False)], PARAMETERS),
        spark.createDataFrame(messages, "conv_id long, turn long, role string, content string, after string"),
    )
    rows = frame.orderBy("conv_id", "level", "turn", "call_id").collect()
    assert [(r.level, r.turn, r.kind, r.role) for r in rows] == [(0, 0, "message", "system"), (0, 1, "message", "user"), (0, 2, "call", None), (0, 5, "message", "user"), (1, 3, "result", None), (2, 4, "message", "assistant")]
    assert rows[0].json == '{"content":"Be brief.","role":"system","type":"message"}'


# The chat turns below are made up for the test.
def test_reused_call_ids_mean_the_latest_call(spark):
    calls = [(1, "c", 1, "find", '{"q":"x"}', None), (1, "c", 3, "find", '{"q":"y"}', "c"), (1, "c", 5, "find", '{"q":"z"}', None), (1, "c", 7, "find", '{"q":"w"}', "c")]
    frame = toolcalls.linked_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame([(1, "c", 2, "of x"), (1, "c", 4, "of y"), (1, "c", 8, "of w")], RESULTS), spark.createDataFrame([("find", "q", "string", True)], PARAMETERS),
    )
    assert [(r.turn, r.kind, r.level, r.linked) for r in frame.orderBy("turn").collect()] == [
        (1, "call", 0, True), (2, "result", 1, True), (3, "call", 2, True), (4, "result", 3, True), (5, "call", 0, False), (7, "call", 2, True), (8, "result", 3, True),
    ]

"""Shards along a curve, centroid clusters and overlapping filters, each against a plain version."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from changewatch.llm import centroids, interactions, queries, shards
from changewatch.llm.curve import hilbert_index


def test_the_curve_visits_each_cell_once_and_moves_one_step_at_a_time():
    for axes, bits in ((1, 4), (2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_equal_gapless_and_narrow_in_every_column(spark, tmp_path):
    pick = random.Random(4)
    rows = [(k, pick.choice(["site-a", "site-b", "site-c", "site-d", None]), pick.choice([None, float("nan"), *range(50)]), pick.randrange(1000), "x") for k in range(3000)]
    rows += [(5000 + k, "site-a", 7.0, 7, "same") for k in range(1500)] + [(None, None, None, None, None)] * 2
    rows = [(k, s, None if a is None else float(a), b, t) for k, s, a, b, t in rows]
    frame = spark.createDataFrame(rows, "id long, site string, a double, b int, slot string")
    found = shards.curve_shards(frame, ["site", "a", "b"], 16, ties=["id"])
    out = found.collect()
    assert found.columns == ["id", "site", "a", "b", "shard", "slot"] and Counter(r.id for r in out) == Counter(r[0] for r in rows)
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(16)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sites = [{r.site for r in out if r.shard == s} for s in range(16)]
    ranges = [[r.b for r in out if r.shard == s and r.b is not None] for s in range(16)]
    assert sum(map(len, sites)) < 50 and sum(min(own) <= 900 <= max(own) for own in ranges) < 12
    shards.write_shards(found, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == len(rows) and back.where("shard = 3").agg(F.max("slot")).first()[0] == len(slots[3]) - 1


def test_few_rows_make_few_shards(spark):
    frame = spark.createDataFrame([(1, "a"), (2, None)], "id long, site string")
    assert sorted((r.shard, r.slot) for r in shards.curve_shards(frame, ["site"], 5, ties=["id"]).collect()) == [(0, 0), (2, 0)]
    assert shards.curve_shards(frame.limit(0), ["site"], 5, ties=["id"]).count() == 0


def plain_clusters(vectors, count, rounds, start):
    centres = [list(v) for _, v in sorted(vectors, key=lambda r: (start(r[0]), r[1]))[:count]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((squared(v, c), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in vectors]
        for n in set(own):
            members = [v for (_, v), o in zip(vectors, own) if o == n]
            centres[n] = [sum(column) // len(members) for column in zip(*members)]
    return [(k, nearest(v)[1], nearest(v)[0]) for k, v in vectors], centres


def test_clusters_equal_plain_rounds(spark):
    pick = np.random.default_rng(2)
    middle = pick.integers(-40, 40, (6, 5))
    vectors = [(k, (middle[k % 6] + pick.integers(-9, 9, 5)).tolist()) for k in range(700)] + [(k, [3, 3, 3, 3, 3]) for k in range(700, 1000)] + [(5, [1, 2, 3, 4, 5])] * 2
    odd = [(2000, None), (2001, [1, 2]), (2002, [1, None, 3, 4, 5])]
    frame = spark.createDataFrame([(k, v, 1) for k, v in vectors + odd], "vec_id long, vector array<long>, cluster int")
    found = centroids.cluster_vectors(frame, 5, 8, 3, F.col("vec_id") * 7919 % 1009)
    wanted, centres = plain_clusters(vectors, 8, 3, lambda k: k * 7919 % 1009)
    assert sorted(map(tuple, found.members.collect())) == sorted(wanted)
    rows = {r.cluster: r for r in found.centroids.collect()}
    assert [rows[n].centroid for n in range(8)] == centres
    assert {n: (r.members, r.inertia) for n, r in rows.items()} == {n: (sum(c == n for _, c, _ in wanted), sum(d for _, c, d in wanted if c == n)) for n in range(8)}
    assert {r.total_inertia for r in rows.values()} == {sum(d for *_, d in wanted)}


def test_boxes_rule_out_far_centroids_and_keep_ties():
    block = np.array([[0, 0], [2, 2]])
    assert centroids.candidates(block, np.array([[1, 1], [100, 100], [1, 1], [-1, 0]])).tolist() == [0, 2, 3]
    far = np.array([[2**30, 0], [-(2**30), 1]])
    assert [x.tolist() for x in centroids.nearest(far, far)] == [[0, 1], [0, 0]]


def test_no_vectors_give_no_clusters(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, vector array<long>"), 5, 8, 3, F.col("vec_id"))
    assert found.members.count() == found.centroids.count() == 0
    assert found.members.columns == ["vec_id", "cluster", "distance"]


def plain_interactions(documents, labels):
    """Each order is applied to the documents themselves, step by step."""
    least = {}
    for key, _, text in documents:
        if key is not None:
            least[text or ""] = min(key, least.get(text or "", key))
    fails = []
    for key, part, text in documents:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        own = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": key is not None and least[text] < key}
        fails.append((part or "", {f for f, bad in own.items() if bad}, *labels.get(key, (0, 0))))
    rows = {}
    for part in {p for p, *_ in fails}:
        here = [f for f in fails if f[0] == part]
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = here
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                total[f] += len(gone)
                all_failing = [x for x in here if f in x[1]]
                rows[part, "".join(order), step] = [len(left), len(gone), len(all_failing) - len(gone), sum(x[1] == {f} for x in here), sum(x[2] == 1 for x in gone), sum(x[3] == 1 for x in gone)]
        for (own, order, step), row in rows.items():
            if own == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_filter_overlaps_equal_every_order_applied_in_turn(spark, tmp_path):
    pick = random.Random(9)
    text = lambda: " ".join(pick.choice(["alpha", "Beta", "GAMMA", "delta%", *[f"w{k}" for k in range(pick.choice([3, 900]))]]) for _ in range(pick.choice([5, 49, 50, 80])))
    texts = [text() for _ in range(60)] + [None, "", " \t\n", "x" * 200_000, "word " * 40_000, "É" * 60]
    documents = [(k, pick.choice(["s1", "s2", None, ""]), pick.choice(texts)) for k in range(300)] + [(7, "s1", texts[0])] * 2 + [(None, "s2", texts[1])] * 2
    labels = {k: (k % 2, k % 3 % 2) for k in range(0, 300, 2)}
    spark.createDataFrame(documents, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(4, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.filter_overlaps(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_interactions(documents, labels)


def test_shares_add_up_and_one_filter_takes_all():
    assert interactions.shares(1) == [[0, 1]]
    assert [sum(column) for column in zip(*interactions.shares(3))] == [0] * 7 + [6]


def test_the_jobs_have_their_columns(spark, tmp_path):
    texts = [None, "", "aé", "b" * 5000, *[f"text {k}" for k in range(50)]]
    spark.createDataFrame([(k, t, "aa", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_shards(spark, str(tmp_path))
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in found.collect()}
    import zlib

    assert sizes == {k: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)}
    vectors = [(k, [float(np.sin(k * 64 + i)) for i in range(64)]) for k in range(60)] + [(60, [1.0] * 63), (61, [float("nan")] * 64), (62, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(k, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for k, v in vectors[:60]]
    wanted, centres = plain_clusters(whole, 40, 5, lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())
    found = [tuple(r) for r in queries.vector_clusters(spark, str(tmp_path)).collect()]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert sorted(found) == sorted((k, c, d, sum(x for _, o, x in wanted if o == c), sum(x for *_, x in wanted), sha[c]) for k, c, d in wanted)

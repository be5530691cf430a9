"""Reduction helpers on hand-made rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changewatch.operators.reduce import drop_copies, first_by, with_position


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.text(alphabet="ab01", max_size=3)), max_size=60),
       st.integers(1, 7))
def test_positions_are_contiguous_in_key_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, s string").repartition(parts)
    out = with_position(df, ["k", "s"]).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, len(rows) + 1))
    assert [(r.k, r.s) for r in out] == sorted(rows)


def test_drop_copies_keeps_one_of_each(spark):
    rows = [(i % 7, f"v{i % 7}") for i in range(40)] + [(100, "x")]
    df = spark.createDataFrame(rows, "id int, v string").repartition(3)
    assert sorted(drop_copies(df, "id").collect()) == sorted(set(rows))


def test_first_by_picks_the_first_in_order(spark):
    # Rows made up for the test: a hot key with many rows and a null date.
    rows = [("hot", i, None if i == 5 else f"2024-01-{i % 28 + 1:02d}") for i in range(200)]
    rows += [("cold", 1, "2024-02-01"), ("cold", 2, "2024-03-01")]
    df = spark.createDataFrame(rows, "k string, id int, d string").withColumn("d", F.col("d").cast("date"))
    out = {r.k: r.id for r in first_by(df, ["k"], [F.col("d").isNotNull(), -F.unix_date("d"), F.col("id")],
                                       ["k", "id"]).collect()}
    assert out == {"hot": 5, "cold": 2}

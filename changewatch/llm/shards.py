"""Shards of a collection whose files can be skipped by any of several columns.

Rows are put in the order of a Hilbert curve through the given columns and cut
into runs of equally many rows. Each run covers a narrow range of every one of
the columns, so a filter on any of them reads few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.curve import curve_place
from changewatch.operators.reduce import with_position


def curve_shards(frame: DataFrame, columns: list[str], shards: int, ties: list[str]) -> DataFrame:
    """``frame`` with ``shard`` from 0 and ``slot``, the row's place in its shard from 0.

    The sizes of any two shards differ by one row at most; with fewer rows than
    shards some stay empty. Rows in the same cell of the curve are in the order
    of the columns ``ties``, which should tell all rows apart: one cell may hold
    any share of the table. Nulls come first. Columns of ``frame`` that are
    called ``shard`` or ``slot`` are replaced. The table is written to the shared
    folder once, so pass only the columns that are needed.
    """
    frame = frame.drop("shard", "slot")
    names = [f"c{k}" for k in range(len(frame.columns))]
    plain, named = frame.toDF(*names), dict(zip(frame.columns, names))
    placed = plain.withColumn("curve", curve_place(plain, [named[c] for c in columns]))
    ordered = with_position(placed, ["curve", *[named[c] for c in ties]], "position")
    rows = ordered.count()
    found = ordered.withColumn("shard", F.expr(f"cast((position - 1) * {shards} div {max(rows, 1)} as int)"))
    found = found.withColumn("slot", F.expr(f"position - 1 - (shard * {rows}L + {shards - 1}) div {shards}"))
    return found.select(*[F.col(n).alias(c) for c, n in named.items()], "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write each shard as one folder of files in slot order, replacing what is at ``path``.

    Rows are sorted, so the least and greatest values that Parquet keeps for each
    part of a file are close together too. ``rows_per_file`` cuts large shards into several files.
    """
    parts = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    parts.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)

"""Picking one row per key without gathering a key's rows in one place.

Every "keep one row per key by this order" step of the monitor is written as
``groupBy(keys).agg(min(struct(order..., payload...)))``.  The minimum of a
struct is computed partially on each input partition before the shuffle, so
a hot key (the canary code holds a tenth of all checks) sends one partial row
per partition instead of all of its rows, and no window over a huge partition
is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts first by ``order``.

    ``order`` columns compare ascending with nulls first; callers encode
    descending orders and null placement explicitly.  Payload columns that
    are also keys are taken from the key.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload if p not in keys]
    best = F.min(F.struct(*fields)).alias("_best")
    out_cols = [F.col(k) for k in keys] + [
        F.col(f"_best.{p}").alias(p) for p in payload if p not in keys]
    return df.groupBy(*keys).agg(best).select(*out_cols)


def date_desc_nulls_first(date: Column | str) -> list[Column]:
    """Order columns that put a null date first, then later dates first."""
    d = F.col(date) if isinstance(date, str) else date
    return [d.isNotNull(), -F.unix_date(d)]


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Add a 1-based position in ``order`` without a single-partition window.

    The rows are range-partitioned and sorted once and checkpointed, so the
    partitions are fixed; each row's rank inside its partition comes from
    ``monotonically_increasing_id`` and each partition's offset from a table
    of per-partition counts (one row per partition, a proven small size).
    """
    from changewatch.session import shared_dir

    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(),
                                  "_mid": F.monotonically_increasing_id()})
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` when rows sharing a key are identical copies."""
    return df.dropDuplicates([key])

"""Hilbert curves: one order for several values at once, in which neighbours are alike in all of them."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.llm.texts import ship_code

#: Each value is cut into 256 ranges of equally many rows at most; of a text, this many bytes count.
MOST_BITS, TEXT_BYTES = 8, 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` on the Hilbert curve through all cells of ``bits`` bits a side.

    ``cells`` has a column for each dimension; dimensions times ``bits`` may be 63 at most.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):  # turn and mirror each half, from the whole cube down to the smallest
        side, below = 1 << level, (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis & side) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[k] = axis ^ swap
            axes[0] = axes[0] ^ np.where(upper, below, swap) if k else axes[0] ^ np.where(upper, below, 0)
    for k in range(1, len(axes)):  # neighbouring cells differ in one bit
        axes[k] = axes[k] ^ axes[k - 1]
    turned = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ turned) >> level & 1)
    return place


def _number(frame: DataFrame, name: str) -> Column:
    """The column as a number in the same order; of texts, the bytes behind the beginning that all share."""
    column, kind = F.col(f"`{name}`"), frame.schema[name].dataType.typeName()
    if kind != "string":
        return F.unix_date(column).cast("double") if kind == "date" else column.cast("double")
    least, most = frame.select(F.encode(column, "utf-8").alias("text")).agg(F.min("text"), F.max("text")).first()
    shared = len(os.path.commonprefix([bytes(least or b""), bytes(most or b"")]))
    digits = F.hex(F.substring(F.encode(column, "utf-8"), shared + 1, TEXT_BYTES))
    return F.conv(F.rpad(digits, 2 * TEXT_BYTES, "0"), 16, 10).cast("double")


def curve_place(frame: DataFrame, names: list[str]) -> Column:
    """Each row's place on a Hilbert curve through the columns ``names`` (numbers, dates, times or texts).

    Every column is cut at its own quantiles, so that a range has as many cells as
    it has rows; a frequent value takes the middle one of its own. Nulls and NaN come before all other values.
    """
    ship_code(frame.sparkSession)
    bits = min(MOST_BITS, 63 // len(names))
    numbers = [_number(frame, name) for name in names]
    values = frame.select(*[F.nanvl(number, F.lit(None)).alias(f"v{k}") for k, number in enumerate(numbers)])
    shares = [k / 2**bits for k in range(1, 2**bits)]
    cuts = [np.array(found) for found in values.approxQuantile(values.columns, shares, 1 / 2 ** (bits + 2))]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = []
        for column, cut in zip(columns, cuts):
            value = column.to_numpy(float)
            middle = (np.searchsorted(cut, value) + np.searchsorted(cut, value, "right")) // 2
            cells.append(np.where(np.isnan(value), 0, middle))
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return place(*numbers)

"""Text columns as flat byte arrays: the ground that the text operators share.

Operators read whole texts from Arrow batches and work on the UTF-8 bytes of
many short texts at once. A slice holds at most ``SLICE_BYTES`` of text (or one
longer text), so the arrays that an operator derives stay small whatever the
batch size is.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

#: Bytes of a word: digits, small letters and everything outside ASCII; capital letters count as small ones.
WORD_BYTE = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTE[_first : _last + 1] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BLOCK = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)[LOWER]


class Slice(NamedTuple):
    """Texts ``first`` to ``last`` of a column; text i has ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: the first byte, the byte behind the last, a hash of the lower-cased word, and its text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once for each application."""
    package = Path(__file__).parents[1]
    if spark.sparkContext.applicationId not in _shipped and package.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='changewatch-')}/changewatch-code", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(spark.sparkContext.applicationId)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``size`` bytes. A null reads as an empty text."""
    column = column.cast(pa.string()).fill_null("") if column.null_count else column.cast(pa.string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Slice(first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def characters_before(part: Slice) -> np.ndarray:
    """For each byte of a slice and its end, how many characters of the slice begin before it."""
    before = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum((part.data & 0xC0) != 0x80, out=before[1:])
    return before


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits may be used alone."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words of a slice; no word reaches from one text into the next.

    Equal words have equal hashes. Hashes come from running sums over blocks of
    the bytes, each ending at a word's end, so memory stays in proportion to
    the number of words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        base = start[done]
        upto = max(done + 1, int(np.searchsorted(end, base + _BLOCK, "right")))
        size = int(end[upto - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUE[data[base : base + size]] * _powers(_STEP, size)[:size], out=sums[1:])
        at = start[done:upto] - base
        hashes[done:upto] = (sums[end[done:upto] - base] - sums[at]) * _powers(_BACK, size)[at]
        done = upto
    return Words(start, end, mix(hashes), np.searchsorted(bounds, start, "right") - 1)


_kept: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """Powers 0 to ``size`` of an odd number modulo 2**64; those for usual blocks are kept."""
    if size > _BLOCK:
        return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base))])
    if int(base) not in _kept:
        _kept[int(base)] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(_BLOCK, base))])
    return _kept[int(base)]


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring words, by the run's first word."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * _STEP + hashes[k : k + count]
    return mix(out)


def map_texts(frame: DataFrame, text: str, keep: list[str], function: Callable[[pa.Array], list[pa.Array]], results: str) -> DataFrame:
    """Columns ``keep`` of ``frame`` and what ``function`` makes of the column ``text``.

    ``function`` gets the texts of an Arrow batch and returns one array for each
    field of ``results`` (a DDL string). The input's other columns are dropped,
    so their names can't clash with the results.
    """
    ship_code(frame.sparkSession)
    added = StructType.fromDDL(results)
    columns = [*keep] if text in keep else [*keep, text]
    at = columns.index(text)
    source = frame.select(*[F.col(f"`{c}`").cast("string" if i == at else frame.schema[c].dataType).alias(f"c{i}") for i, c in enumerate(columns)])
    schema = StructType([*source.schema.fields[: len(keep)], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *function(batch.columns[at])], names=schema.names)

    return source.mapInArrow(run, schema).toDF(*keep, *added.names)


def packed(documents: DataFrame, text: str) -> DataFrame:
    """The text under the name ``text`` and all other columns as one struct ``rest``, to carry them past an operator."""
    others = [F.col(f"`{c}`") for c in documents.columns if c != text]
    return documents.select(F.col(f"`{text}`").alias("text"), (F.struct(*others) if others else F.struct(F.lit(0).alias("none"))).alias("rest"))


def unpacked(frame: DataFrame, columns: list[str], text: str) -> DataFrame:
    """Undo :func:`packed`, in the given order of columns."""
    return frame.select(*[F.col("text").alias(c) if c == text else F.col(f"rest.`{c}`") for c in columns])

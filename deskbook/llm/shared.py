"""Helpers the operators share: stored intermediates and columnar text handling.

Text runs through numpy a batch at a time. An Arrow string column is one buffer
of UTF-8 bytes plus offsets, so words, hashes and shingles of thousands of
texts come from a few array operations instead of a Python loop over words.
Every separator is an ASCII byte, which makes splitting bytes and splitting
characters the same thing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskbook.session import new_run_dir

#: Bytes of text handled at once; working arrays take about 50 times that.
SLICE_BYTES = 2 << 20

#: The characters between words: space, tab, line feed, vertical tab, form feed, return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

#: The same rule as a regular expression for a word, for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[list(SPACE_BYTES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps scan the files instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str, **more: Column) -> DataFrame:
    """``docs`` stored as (row_id, row, ...): a number of its own for every row, the row itself, and further columns.

    Keys may be null or repeated and columns may have any names; inside ``row``
    they are in nobody's way, and ``row.*`` gives them back.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("row"),
                              *(column.alias(alias) for alias, column in more.items())), name)


def schema_with(df: DataFrame, drop: list[str], **added: T.DataType) -> T.StructType:
    """The schema of ``df`` without ``drop`` and with the columns ``added`` at its end."""
    kept = [f for f in df.schema.fields if f.name not in drop and f.name not in added]
    return T.StructType(kept + [T.StructField(k, v) for k, v in added.items()])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text (or list items); a longer one stands alone."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64)) // most
    cuts = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as one array, and where each begins (with the end last). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a batch in order: byte range, 64-bit hash, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE, fold: bool = True) -> Words:
    """Split every text at white space, or at the bytes marked in ``separators``, and hash its words.

    With ``fold`` A-Z count as a-z.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    gap = separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[True], gap[:-1]]) | edge[:-1]
    after = np.concatenate([gap[1:], [True]]) | edge[1:]
    start, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(start, end, np.zeros(0, np.uint64), first)
    # each byte's value times a power that depends on its place in the word, summed over the word
    length = end - start
    powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(int(length.max()), _BASE))])
    begins = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(begins[-1]) - np.repeat(begins[:-1], length)
    letters = data[~gap]
    terms = _BYTE_VALUES[_LOWER[letters] if fold else letters] * powers[place]
    return Words(start, end, mixed(np.add.reduceat(terms, begins[:-1])), first)


def shingles(w: Words, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; without words it has none.
    """
    runs = w.hash
    for k in range(1, width):
        runs = mixed(runs[:-1] * _BASE + w.hash[k:]) if len(runs) > 1 else runs[:0]
    for start, end in zip(w.first[:-1], w.first[1:]):
        n = end - start
        if n >= width:
            found = np.sort(runs[start:end - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif n:
            whole = w.hash[start:start + 1]
            for h in w.hash[start + 1:end]:
                whole = mixed(whole * _BASE + h)
            yield mixed(whole + np.uint64(n))
        else:
            yield runs[:0]


def over_slices(column: str, make: Callable[[pa.RecordBatch], pa.RecordBatch]
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: apply ``make`` to every slice of every batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield make(part)
    return run


def with_columns(batch: pa.RecordBatch, **added: pa.Array) -> pa.RecordBatch:
    """The batch with ``added`` at its end, in place of columns of the same names."""
    kept = [i for i, n in enumerate(batch.schema.names) if n not in added]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *added.values()],
                                      names=[*(batch.schema.names[i] for i in kept), *added])

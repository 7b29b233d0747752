"""Texts of an Arrow batch as NumPy arrays, and hashes of any range of them.

Executors call these inside Arrow-batched maps. All hashes are the same on
every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# An odd base of the largest multiplicative order modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class RangeHashes:
    """Rabin-Karp hashes of ranges of a sequence of 64-bit codes.

    Prefix sums of ``code[i] * BASE**i`` give the hash of any range in constant
    time, independent of where the range lies.
    """

    def __init__(self, codes: np.ndarray):
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text starts (and the
    last one ends). A null text counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


# Bytes that are no part of a lower-case letter or digit; letters beyond ASCII use bytes from 0x80 on.
NO_LETTER = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it.

    A word is a longest run of bytes that ``separators`` doesn't mark: by default
    space, tab, line feed, vertical tab, form feed and carriage return.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    space = separators[data]
    start = edge[:-1].copy()
    start[1:] |= space[:-1]
    end = edge[1:].copy()
    end[:-1] |= space[1:]
    starts = np.flatnonzero(start & ~space)
    return starts, np.flatnonzero(end & ~space) + 1, np.searchsorted(starts, offsets)


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, size: int, by: str) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of ``by`` and the same in every run.

    A limit on the hash leaves about as many rows before they are gathered, so
    what is gathered doesn't grow with the table.
    """
    draw = F.pmod(F.xxhash64(by), F.lit(1 << 30))
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(draw < int(share * (1 << 30)) + 1).orderBy(draw, *rows.columns).limit(size)


def with_other_columns(documents: DataFrame, *inputs: str) -> tuple[DataFrame, Callable[[DataFrame], list[Column]]]:
    """``inputs`` beside a struct ``rest`` of all columns, whatever their names, and
    a function that gives those columns back from a result that kept ``rest``."""
    fields = documents.schema.fields
    rest = F.struct(F.lit(0).alias("row"), *(documents[f"`{f.name}`"].alias(f"c{i}") for i, f in enumerate(fields)))
    return (documents.select(*inputs, rest.alias("rest")),
            lambda result: [F.col(f"rest.c{i}").alias(f.name) for i, f in enumerate(fields)])


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column, cut to about ``slice_bytes`` of text at most; a
    single longer text comes alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def map_texts(df: DataFrame, apply: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Map rows with a ``text`` column in slices of bounded size.

    ``apply`` gets record batches whose texts hold about ``slice_bytes`` at
    most (a single longer text comes alone) and returns rows of ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, slice_bytes):
            if (out := apply(part)) is not None:
                yield out
    return df.mapInArrow(run, schema)

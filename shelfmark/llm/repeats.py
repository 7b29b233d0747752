"""Stretches of text that occur elsewhere, found exactly without comparing all windows.

Windows of a fixed length (in bytes or words) are compared by hash. Sending one
row per window would move many times the text, so runs of neighbouring windows
(:mod:`shelfmark.llm.windows`) are compared first: a run whose core occurs once
holds no repeated window, and runs that are equal as a whole are settled
together. Only runs that agree in part, around the edges of a repeat, are cut
into shorter runs and compared again, down to single windows. Each pass writes
what it settled to the shared folder, so the next one starts from a short plan.

Counts and first occurrences are aggregated before they are shuffled, and where they
are joined back, a passage that many documents share is spread over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from shelfmark.llm.arrays import BYTE_CODES, SLICE_BYTES, RangeHashes, map_texts, text_bytes, words
from shelfmark.llm.windows import window_runs
from shelfmark.session import fresh_dir

RUNS = "ord long, mark int, start int, count int, core long, span long"
LAST = (1 << 63) - 1
HOT, PARTS = 1000, 64  # a core with more than one in HOT of all repeated runs is split into PARTS


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` consecutive ``unit`` ("byte" or "word").

    ``reaches`` are the longest runs of each pass, ending in 1; the gram that
    picks the anchor has ``gram`` units.
    """

    unit: str
    length: int
    reaches: tuple[int, ...]
    gram: int

    def sequence(self, data: np.ndarray, offsets: np.ndarray):
        """Codes of all units, where texts start among them, and the units' first and last bytes."""
        if self.unit == "byte":
            return BYTE_CODES[data], offsets, None, None
        starts, ends, first = words(data, offsets)
        return RangeHashes(BYTE_CODES[data]).of(starts, ends), first, starts, ends


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, kept in a new folder of the shared root."""
    spark = rows.sparkSession
    path = fresh_dir(spark, f"repeats-{name}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    texts = [unpack(x) for x in batch.column("packed").to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _slices(batches):
    """Rows of packed texts, as many together as hold about SLICE_BYTES unpacked."""
    for batch in batches:
        part = np.cumsum(batch.column("size").to_numpy().astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _pack(documents: DataFrame) -> DataFrame:
    """Texts compressed for the shuffle, with all other columns in ``rest``."""
    others = [f for f in documents.schema.fields if f.name != "text"]
    rest = StructType([StructField("row", LongType()), *(StructField(f"c{i}", f.dataType) for i, f in enumerate(others))])
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("ord"),
        F.hash("text").alias("mark"), F.col("text"),
        F.struct(F.lit(0).cast("long").alias("row"), *(documents[f"`{f.name}`"].alias(f"c{i}") for i, f in enumerate(others))).alias("rest"))
    schema = StructType([StructField("ord", LongType()), StructField("mark", IntegerType()), StructField("rest", rest),
                         StructField("packed", BinaryType()), StructField("size", IntegerType())])

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        press = zstandard.ZstdCompressor(3).compress
        packed = [press(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
        return pa.RecordBatch.from_arrays(
            [batch.column("ord"), batch.column("mark"), batch.column("rest"), pa.array(packed, pa.binary()),
             pa.array(np.diff(offsets), pa.int32())], ["ord", "mark", "rest", "packed", "size"])
    return map_texts(rows, pack, schema)


def _rows(batch: pa.RecordBatch, runs) -> pa.RecordBatch:
    pick = pa.array(runs.text)
    return pa.RecordBatch.from_arrays(
        [batch.column("ord").take(pick), batch.column("mark").take(pick), pa.array(runs.start, pa.int32()),
         pa.array(runs.count, pa.int32()), pa.array(runs.core.view(np.int64)), pa.array(runs.span.view(np.int64))],
        ["ord", "mark", "start", "count", "core", "span"])


def _first_runs(documents: DataFrame, windows: Windows) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, first, _, _ = windows.sequence(*text_bytes(batch.column("text")))
        return _rows(batch, window_runs(codes, first, windows.length, windows.reaches[0], windows.gram))
    return map_texts(documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("ord"),
        F.hash("text").alias("mark"), "text"), run, RUNS)


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("ord", "mark").agg(F.collect_set(F.struct("start", "count")).alias("ranges"))


def _covered(ranges: pa.ListArray, first: np.ndarray, shift: np.ndarray, behind: int) -> np.ndarray:
    """Marks, for each unit of all texts on end, whether a range of its text covers it.

    ``first`` is where texts start, ``shift`` how many units of its document lie
    before a text, ``behind`` how many units a range covers after its last start.
    Ranges that reach outside a text are left out.
    """
    sizes = np.nan_to_num(ranges.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    each = ranges.flatten()
    begin = each.field("start").to_numpy().astype(np.int64) - np.repeat(shift, sizes)
    end = begin + each.field("count").to_numpy() + behind
    inside = (begin >= 0) & (end <= np.repeat(np.diff(first), sizes))
    base = np.repeat(first[:-1], sizes)[inside]
    step = np.zeros(first[-1] + 1, np.int32)
    np.add.at(step, base + begin[inside], 1)
    np.add.at(step, base + end[inside], -1)
    return np.cumsum(step)[:-1] > 0


def _extracts(documents: DataFrame, unsettled: DataFrame, windows: Windows) -> DataFrame:
    """The stretches of text that unsettled runs cover, each with its first unit."""
    def run(batches):
        for batch in _slices(batches):
            data, offsets = _unpacked(batch)
            _, first, starts, ends = windows.sequence(data, offsets)
            covered = _covered(batch.column("ranges"), first, np.zeros(len(batch), np.int64), windows.length - 1)
            edge = np.diff(np.concatenate(([False], covered, [False])).astype(np.int8))
            edge[first[1:-1]] = np.where(covered[first[1:-1] - 1] & covered[np.minimum(first[1:-1], len(covered) - 1)], 2, edge[first[1:-1]])
            begin, end = np.flatnonzero(edge > 0), np.flatnonzero((edge < 0) | (edge == 2))
            text = np.searchsorted(first, begin, "right") - 1
            low, high = (begin, end) if starts is None else (starts[begin], ends[end - 1])
            press, pick = zstandard.ZstdCompressor(3).compress, pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("ord").take(pick), batch.column("mark").take(pick), pa.array(begin - first[text], pa.int64()),
                 pa.array([press(data[a:b].tobytes()) for a, b in zip(low, high)], pa.binary()), pa.array(high - low, pa.int32())],
                ["ord", "mark", "shift", "packed", "size"])
    texts = _pack(documents.select("doc_id", "text")).select("ord", "mark", "packed", "size")
    return texts.join(_by_document(unsettled), ["ord", "mark"]).mapInArrow(run, "ord long, mark int, shift long, packed binary, size int")


def _shorter_runs(extracts: DataFrame, unsettled: DataFrame, windows: Windows, reach: int) -> DataFrame:
    """The windows of unsettled runs in runs of at most ``reach``."""
    def run(batches):
        for batch in _slices(batches):
            codes, first, _, _ = windows.sequence(*_unpacked(batch))
            shift = batch.column("shift").to_numpy()
            # A window is wanted if a run starts it; its last units then lie in the extract as well.
            wanted = _covered(batch.column("ranges"), first, shift, 0)
            runs = window_runs(codes, first, windows.length, reach, min(windows.gram, windows.length - reach + 1), wanted)
            yield _rows(batch, runs._replace(start=runs.start + shift[runs.text]))
    return extracts.join(_by_document(unsettled), ["ord", "mark"]).mapInArrow(run, RUNS)


def _settle(runs: DataFrame, spare_first: bool) -> DataFrame:
    """Runs to remove (``gone``), and runs that agree with others only in part (``partly``).

    What is known of a core is joined back to its runs. A core that holds more than one
    in ``HOT`` of all runs is spread over ``PARTS`` tasks: there are ``HOT`` of them at most.
    """
    cores = runs.groupBy("core").agg(F.count("*").alias("n"), F.min("ord").alias("core_first"),
                                     F.min("span").alias("low"), F.max("span").alias("high")).where("n > 1")
    cores = _written(cores, "cores")
    repeated = cores.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(cores.where(F.col("n") > max(PARTS, repeated // HOT)).select("core", F.lit(True).alias("hot")))
    every_part = F.explode(F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0))))
    own_part = F.when(F.col("hot"), F.pmod(F.hash("ord", "mark", "start"), F.lit(PARTS))).otherwise(0)
    spread = lambda rows, part: rows.join(hot, "core", "left").withColumn("part", part).drop("hot")
    # Most runs occur once and end here; what is left is small enough to write, and read twice.
    shared = _written(spread(runs, own_part).join(spread(cores, every_part), ["core", "part"]).drop("n"), "shared")
    whole, mixed = shared.where("low = high"), shared.where("low < high")
    place = F.struct("ord", "mark", "start", "count")
    spans = mixed.groupBy("core", "span").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    compared = mixed.join(spread(spans, every_part), ["core", "part", "span"])
    if spare_first:
        whole_gone, gone, partly = F.col("ord") > F.col("core_first"), F.col("ord") > F.col("first.ord"), F.col("ord") <= F.col("first.ord")
    else:
        whole_gone, gone, partly = F.lit(True), F.col("copies") > 1, place <= F.col("first")
    return (whole.select("ord", "mark", "start", "count", whole_gone.alias("gone"), F.lit(False).alias("partly"))
            .unionAll(compared.select("ord", "mark", "start", "count", gone.alias("gone"), partly.alias("partly"))).where("gone OR partly"))


def remove_repeats(documents: DataFrame, windows: Windows, spare_first: bool, as_written: bool = False) -> DataFrame:
    """Cut every unit that a repeated window covers out of ``text``.

    ``spare_first``: a window stays in the document with the smallest
    ``doc_id`` that holds it (and may repeat there); otherwise every window that
    occurs twice anywhere goes, in all places.

    Returns the other columns of ``documents`` followed by ``kept`` (binary: the
    bytes left; words are joined by one space, or with ``as_written`` stay apart as
    they were), ``n_units``, ``n_removed`` and ``removed`` (maximal ranges of units,
    as start and end).

    A null text counts as empty. A null ``doc_id`` counts as the largest. Rows
    that share a ``doc_id`` are separate occurrences, none before the other.
    """
    settled = [_written(_settle(_first_runs(documents, windows), spare_first), "runs-0")]
    if len(windows.reaches) > 1:
        extracts = _written(_extracts(documents, settled[0].where("partly"), windows), "extracts")
    for k, reach in enumerate(windows.reaches[1:], 1):
        runs = _shorter_runs(extracts, settled[-1].where("partly"), windows, reach)
        settled.append(_written(_settle(runs, spare_first), f"runs-{k}"))
    gone = reduce(DataFrame.unionAll, (s.where("gone") for s in settled))
    texts = _pack(documents)
    cut = texts.join(_by_document(gone), ["ord", "mark"], "left")
    others = [f for f in documents.schema.fields if f.name != "text"]
    schema = StructType([texts.schema["rest"], *StructType.fromDDL(
        "kept binary, n_units long, n_removed long, removed array<struct<start: long, end: long>>").fields])

    def run(batches):
        for batch in _slices(batches):
            data, offsets = _unpacked(batch)
            _, first, starts, ends = windows.sequence(data, offsets)
            out = _covered(batch.column("ranges"), first, np.zeros(len(batch), np.int64), windows.length - 1)
            kept, removed = [], []
            for a, b, lo, hi in zip(first, first[1:], offsets, offsets[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate(([False], out[a:b], [False])).astype(np.int8))).reshape(-1, 2)
                removed.append([{"start": s, "end": e} for s, e in edges.tolist()])
                if starts is None:
                    kept.append(data[lo:hi][~out[a:b]].tobytes())
                elif as_written:
                    # A cut takes the white space behind each of its words.
                    borders = [lo, *(int(x) for s, e in edges for x in (starts[a + s], starts[a + e] if a + e < b else hi)), hi]
                    kept.append(b"".join(data[s:e].tobytes() for s, e in zip(borders[::2], borders[1::2])))
                else:
                    left = np.flatnonzero(~out[a:b]) + a
                    kept.append(b" ".join(data[s:e].tobytes() for s, e in zip(starts[left], ends[left])))
            gone = np.concatenate(([0], np.cumsum(out)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(kept, pa.binary()), pa.array(np.diff(first), pa.int64()),
                 pa.array(gone[first[1:]] - gone[first[:-1]], pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["rest", "kept", "n_units", "n_removed", "removed"])
    return cut.mapInArrow(run, schema).select(
        *(F.col(f"rest.c{i}").alias(f.name) for i, f in enumerate(others)), "kept", "n_units", "n_removed", "removed")

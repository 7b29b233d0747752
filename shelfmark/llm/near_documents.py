"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Each of many hash functions keeps
the least hash over the set; bands of these minima that agree bring documents
together, and of all minima only the low bits are kept, packed into a short
signature. Within a group the share of equal low bits, corrected for chance
agreement, estimates the similarity of two documents; those near the threshold
or above it are compared exactly, on their full sets.

Documents with equal sets are compared as one. A group is cut into blocks, and
each task compares two blocks and reports no more links than it takes to
connect them, so no task or row count grows with the square of a group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.arrays import BYTE_CODES, RangeHashes, map_texts, mix, text_bytes, words
from shelfmark.llm.links import block_pairs, connected
from shelfmark.session import shared_root

ROWS = 6  # minima in a band
MISSED = 1e-4  # largest chance that no band brings two documents at the threshold together
BITS = 4  # low bits kept of each minimum
TOGETHER = 200_000  # shingles of one block
ROW_SCHEMA = "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def _bands(threshold: float) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - threshold ** ROWS))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of every text, and where each set starts.

    Words are runs of other characters than ASCII white space, with A-Z in lower
    case. A text of fewer words than ``size`` is one shingle; without words it
    has none.
    """
    data, offsets = text_bytes(texts)
    lower = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint8)
    starts, ends, first = words(lower, offsets)
    hashes = RangeHashes(RangeHashes(BYTE_CODES[lower]).of(starts, ends))
    n_words = np.diff(first)
    n = np.where(n_words >= size, n_words - size + 1, n_words > 0)
    text = np.repeat(np.arange(len(n)), n)
    begin = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[:-1][text]
    end = np.minimum(begin + size, first[1:][text])
    found = hashes.of(begin, end)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def signatures(sets: np.ndarray, first: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the bands and packed low bits of the minima of every set that isn't empty."""
    seeds = mix(np.arange(1, 2 * bands * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    short, start = (sets >> np.uint64(32)).astype(np.uint32), first[:-1][np.diff(first) > 0]
    least = np.empty((bands * ROWS, len(start)), np.uint32)
    for k, (turn, factor) in enumerate(zip(seeds[::2], seeds[1::2] | np.uint32(1))):
        hashed = (short ^ turn) * factor
        hashed ^= hashed >> np.uint32(15)
        least[k] = np.minimum.reduceat(hashed * np.uint32(0x2C1B3C6D), start)
    band = np.zeros((bands, len(start)), np.uint64)
    for k in range(ROWS):
        band = mix(band ^ least[k::ROWS].astype(np.uint64)) if k else mix(least[::ROWS].astype(np.uint64) + np.uint64(1))
    band = mix(band + np.arange(bands, dtype=np.uint64)[:, None])
    low = (least.T & np.uint32((1 << BITS) - 1)).astype(np.uint8)
    return band.T, low[:, ::2] | low[:, 1::2] << np.uint8(BITS)


def _described(documents: DataFrame, shingle: int, bands: int) -> DataFrame:
    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, first = shingle_sets(batch.column("text"), shingle)
        band, packed = signatures(sets, first, bands)
        n = np.diff(first)
        which = pa.array(np.where(n > 0, np.cumsum(n > 0) - 1, 0), mask=n == 0)
        total = [np.diff(np.concatenate(([np.uint64(0)], np.cumsum(x)))[first]).view(np.int64) for x in (mix(sets), mix(sets ^ np.uint64(99)))]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(band) + 1) * bands, pa.int32()), pa.array(band.view(np.int64).ravel()))
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n, pa.int64()), pa.array(total[0]), pa.array(total[1]), lists.take(which),
             pa.array([p.tobytes() for p in packed], pa.binary()).take(which)],
            ["id", "n_shingles", "set_a", "set_b", "bands", "signature"])
    return map_texts(documents.select(F.col("doc_id").cast("long").alias("id"), "text"), describe, ROW_SCHEMA)


def _linked(sets: list[np.ndarray], packed: np.ndarray, sides: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that connect what the sets of similarity ``threshold`` or more connect,
    between sides 0 and 1 (or among all, if there is one side)."""
    n, bytes_each = packed.shape
    size = np.array([len(s) for s in sets])
    root = np.arange(n)
    chance = 1 / (1 << BITS)
    # Six standard deviations below the threshold, no linked pair is left out.
    floor = threshold - 6 * math.sqrt(threshold * (1 - threshold) / (bytes_each * 2)) - 0.02
    high, low = packed >> BITS, packed & ((1 << BITS) - 1)
    found = []
    percent = round(threshold * 100)
    for i in range(n - 1):
        later = np.arange(i + 1, n)
        later = later[(root[later] != root[i]) & ((sides[later] != sides[i]) | (sides.min() == sides.max()))]
        small, large = np.minimum(size[later], size[i]), np.maximum(size[later], size[i])
        later = later[100 * small >= percent * large]
        if not len(later):
            continue
        equal = ((high[later] == high[i]).sum(1) + (low[later] == low[i]).sum(1)) / (2 * bytes_each)
        for j in later[(equal - chance) / (1 - chance) >= floor].tolist():
            if root[i] == root[j]:
                continue
            both = np.isin(sets[i], sets[j], assume_unique=True).sum() if len(sets[i]) > 16 else len(np.intersect1d(sets[i], sets[j], True))
            if 100 * both >= percent * (size[i] + size[j] - both):
                root[root == root[j]] = root[i]
                found.append((i, j))
    return found


def near_duplicates(documents: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``threshold`` (in whole
    percent) or more.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id of the group) and kept (whether that is the document itself). A text
    that is null or has no words has no shingles and is linked with nothing.
    Rows that share a doc_id are taken as one document; a null doc_id is in no group.
    """
    shared_root(documents.sparkSession)
    described = _described(documents, shingle, _bands(threshold)).checkpoint()
    identity = ["n_shingles", "set_a", "set_b"]
    full = described.where("n_shingles > 0 AND id IS NOT NULL")
    # One document stands for all with an equal set.
    unique = full.groupBy(*identity).agg(F.min("id").alias("first"))
    copies = full.select("id", *identity).join(unique, identity).select("id", "first").where("id > first").distinct()
    alone = full.join(unique.select("first"), full["id"] == F.col("first"), "left_semi").dropDuplicates(["id", *identity])
    banded = alone.select("id", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = banded.join(pivots, "band").where("id <> pivot").select("id", "pivot").distinct()
    groups = connected(met)
    groups = groups.unionAll(groups.select(F.col("component").alias("id"), "component").distinct())
    members = alone.select("id", "n_shingles", "signature").join(groups, "id")
    pairs = block_pairs(members, ["component"], "n_shingles", TOGETHER)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id", ignore_index=True)
        sets, first = shingle_sets(pa.array(block["text"], pa.large_string()), shingle)
        links = _linked([sets[a:b] for a, b in zip(first, first[1:])],
                        np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(len(block), -1),
                        block["block"].to_numpy(), threshold)
        ids = block["id"].to_numpy()
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")

    near = pairs.join(texts, "id").groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")
    components = connected(near.unionAll(copies.toDF("a", "b")))
    return (described.select("id", "n_shingles").join(components, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles: doc_id,
    n_shingles, component_id, kept."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, threshold=0.85)

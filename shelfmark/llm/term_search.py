"""Ranked lexical search of a whole corpus for a stated set of items.

The search runs in reverse: the items, not the documents, are indexed. A small
inverted index over the items' terms is broadcast, and each task streams its
documents' term counts through it, keeping the best documents of every item in a
heap of bounded size. The heaps of all tasks are then merged. The corpus is read
twice, once for its term statistics and once for the scores, and never shuffled.

Item sets of any size are served in blocks, so that the index stays small.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelfmark.llm.arrays import BYTE_CODES, NO_LETTER, SLICE_BYTES, RangeHashes, text_bytes, text_slices, words

BLOCK_BYTES = 4 << 20  # text of the items that are indexed together
SCORED_AT_ONCE = 1 << 22  # postings, and pairs of document and item, that a task holds at a time
NO_ID = (1 << 63) - 1  # a null doc_id comes last among equal scores

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass(frozen=True)
class ItemIndex:
    """Hashes of all terms (sorted); for term ``t`` the postings from ``begins[t]`` to
    ``begins[t + 1]``: an item, and how often it holds the term."""

    ids: pa.Array
    terms: np.ndarray
    begins: np.ndarray
    items: np.ndarray
    times: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts on end, and the number of terms before each text."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, NO_LETTER)
    return RangeHashes(BYTE_CODES[data]).of(starts, ends), first


def _index(items: pa.Table) -> ItemIndex:
    hashes, first = _terms(items["text"].combine_chunks())
    item = np.repeat(np.arange(len(items)), np.diff(first))
    terms, which = np.unique(hashes, return_inverse=True)
    pairs, times = np.unique(which * max(1, len(items)) + item, return_counts=True)
    term, item = np.divmod(pairs, max(1, len(items)))
    return ItemIndex(items["item_id"].combine_chunks(), terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, times)


def _held(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which of the wanted terms how often, and the number of terms of each text."""
    hashes, first = _terms(texts)
    at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    hits = np.flatnonzero(wanted[at] == hashes)
    text = np.searchsorted(first, hits, "right") - 1
    pairs, times = np.unique(text * len(wanted) + at[hits], return_counts=True)
    return pairs // len(wanted), pairs % len(wanted), times, np.diff(first)


def _statistics(documents: DataFrame, wanted: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each wanted term."""
    def count(batches):
        total = np.zeros(len(wanted) + 2, np.int64)
        for batch in text_slices(batches, SLICE_BYTES):
            _, term, _, n = _held(batch.column("text"), wanted)
            total[:-2] += np.bincount(term, minlength=len(wanted))
            total[-2:] += np.count_nonzero(n), n.sum()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["term", "n"])
    counts = documents.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(wanted) + 2, np.int64)
    total[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


class _Best:
    """The ``most`` best documents of each item so far, equal scores by the smaller id."""

    def __init__(self, n_items: int, most: int):
        self.most = most
        self.item = self.score = self.doc = np.zeros(0, np.int64)
        self.least = np.ones(n_items, np.int64)  # a lower score can't enter any more

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        item, score, doc = (np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < self.most]
        self.item, self.score, self.doc = item[rank < self.most], score[order], doc[order]
        full = np.flatnonzero(rank[rank < self.most] == self.most - 1)
        self.least[self.item[full]] = self.score[full]


def _block_hits(documents: DataFrame, items: DataFrame, most: int) -> DataFrame | None:
    """The best documents of each item of one block, a heap for every task."""
    index = _index(items.toArrow())
    if not len(index.terms):
        return None
    n_docs, n_terms, df = _statistics(documents, index.terms)
    if not n_docs:
        return None
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((index, weight))

    def search(batches):
        index, weight = shared.value
        n_items, sizes = len(index.ids), np.diff(index.begins)
        best = _Best(n_items, most)
        for batch in text_slices(batches, SLICE_BYTES):
            text, term, times, n = _held(batch.column("text"), index.terms)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            length = 75 + (25 * n[text] * n_docs) // n_terms
            gain = weight[term] * ((1_000_000_000 * times) // (1000 * times + 12 * length))
            # Whole documents together, as many as stay within the bounds on postings and on scores.
            postings = np.bincount(text, sizes[term], len(n)).astype(np.int64)
            part = np.cumsum(np.maximum(postings, n_items)) // SCORED_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(n)]
            for a, b in zip(cuts, cuts[1:]):
                lo, hi = np.searchsorted(text, (a, b))
                size = sizes[term[lo:hi]]
                at = np.repeat(index.begins[term[lo:hi]] - np.cumsum(size) + size, size) + np.arange(size.sum())
                score = np.zeros((b - a) * n_items, np.int64)
                np.add.at(score, np.repeat(text[lo:hi] - a, size) * n_items + index.items[at],
                          np.repeat(gain[lo:hi], size) * index.times[at])
                doc, item = np.nonzero(score.reshape(b - a, n_items) >= best.least)
                best.add(item, score[doc * n_items + item], ids[a + doc])
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.item, pa.int32()), index.ids.take(pa.array(best.item)),
             pa.array(best.doc, mask=best.doc == NO_ID), pa.array(best.score)], ["item", "item_id", "doc_id", "score"])
    schema = StructType([StructField("item", IntegerType()), StructField("item_id", items.schema["item_id"].dataType),
                         StructField("doc_id", LongType()), StructField("score", LongType())])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def search_documents(documents: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, a whole number above 0.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
    lower-cased. A term that few documents hold counts more, as do its first
    occurrences in a document, and long documents count less (BM25 in whole numbers).

    A null text has no terms. An item without terms, or whose terms no document
    holds, has no result. Repeated rows of ``items`` count once; rows that share an
    id but not their text are ranked each by itself. Every row of ``documents`` is a
    document, repeated rows too; equal scores are ranked by ``doc_id``, null last.
    Terms are compared by 64-bit hashes.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = [(b, hits) for b in range(blocks)
             if (hits := _block_hits(documents, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b), most)) is not None]
    if not found:
        return items.join(documents.select("doc_id"), F.lit(False)).select(
            "item_id", F.lit(0).alias("rank"), F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("score"))
    hits = reduce(DataFrame.unionAll, (h.withColumn("block", F.lit(b)) for b, h in found))
    by_score = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # The heaps of many tasks are merged in two steps, so that no task gets all of an item.
    part = Window.partitionBy("block", "item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*by_score)
    whole = Window.partitionBy("block", "item").orderBy(*by_score)
    return (hits.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents of each benchmark item: item_id, rank, doc_id and score."""
    documents, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search_documents(documents.select("doc_id", "text"), items)

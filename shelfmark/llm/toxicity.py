"""Toxic passages as maximum-scoring segments of word log-odds.

Words get the log-odds of toxic against other documents under a Dirichlet prior
that splits as all words do. Only words that toxic documents hold more often than
chance explains, given how many words are tested, score above zero, less each time that they recur in a text, as a word
repeated at length is no further sign; all others share one small negative score. A
linear-time scan then finds every segment that can't be extended or shortened
without losing score. As scores are log-odds, a clean text of n words holds
about rate * n * exp(-s) segments that score s or more (an extreme-value law);
the rate is fitted to labelled clean documents. That gives each segment a
p-value that means the same in short and long texts, and a logistic curve over
the evidence of labelled documents turns it into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.llm.arrays import (BYTE_CODES, NO_LETTER, RangeHashes, bounded_sample, held_out, map_texts, text_bytes,
                                  with_other_columns, words)
from shelfmark.session import shared_root

PRIOR = 1.0  # documents that the prior counts for, split into toxic and clean ones as all words are
COUNTED_FROM = 3.0  # score from which segments of clean text are counted
SIGNIFICANT = 3.0  # evidence from which a passage counts: about 1 in 20 texts by chance


@dataclass(frozen=True)
class ToxicWords:
    """Hashes of the words that score above zero (sorted), their scores, the score of
    any other word, the rate of segments in clean text, and the logistic curve from
    evidence to probability."""

    hashes: np.ndarray
    scores: np.ndarray
    other: float
    rate: float = 1.0
    intercept: float = -3.0
    slope: float = 1.0


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every lower-cased word, and the number of words before each text."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, ends, first = words(data, offsets, NO_LETTER)
    return RangeHashes(BYTE_CODES[data]).of(starts, ends), starts, ends, first


def segments(places: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence (first, last, score), in linear time.

    ``places`` and ``scores`` give the elements that score above zero; each of the
    others scores ``gap``, below zero.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before it, sum with it
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        before = total + gap * (place - last - 1)
        total, last = before + score, place
        first, low = place, before
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, low, total))
    return [(a, b, high - low) for a, b, low, high in found]


def _word_scores(labelled: DataFrame) -> ToxicWords:
    """Log-odds of words in toxic documents, from the number of documents that hold them."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, _, _, first = _hashed_words(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        each = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
        kind = np.repeat(toxic, [len(e) for e in each])
        held, which = np.unique(np.concatenate(each), return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(held.view(np.int64)), pa.array(np.bincount(which, kind, len(held)).astype(np.int64)),
             pa.array(np.bincount(which, ~kind, len(held)).astype(np.int64))], ["word", "toxic", "clean"])
    counts = map_texts(labelled, count, "word long, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sums = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    n_toxic, n_clean = float(sums[0]), float(sums[1])
    if not n_toxic or not n_clean:
        return ToxicWords(np.zeros(0, np.uint64), np.zeros(0), -0.01)
    # Minus the log of the chance (at most) that a word which is common to all texts falls to toxic ones this often.
    share, held = n_toxic / (n_toxic + n_clean), F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / (held * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (held * (1 - share)))).otherwise(0.0))
    # About one of all words tested passes by chance. Words too rare to pass at all are no tests.
    tested = counts.where(-held * math.log(share) > math.log(counts.count())).count()
    chosen = (F.col("toxic") > held * share) & (surprise > math.log(max(2, tested)))
    odds = F.log((F.col("toxic") + PRIOR * share) / (F.col("clean") + PRIOR * (1 - share))) - math.log(share / (1 - share))
    raised = (counts.where("toxic > 0").where(chosen).withColumn("score", odds)
              .toArrow())
    hashes = raised["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    in_toxic, in_clean = (raised[c].to_numpy().sum() for c in ("toxic", "clean"))
    other = np.log((1 - in_toxic / n_toxic) / (1 - in_clean / n_clean)) if in_toxic < n_toxic and in_clean < n_clean else -1.0
    return ToxicWords(hashes[order], raised["score"].to_numpy()[order], float(min(other, -0.01)))


def _occurrence(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """How often each word has occurred in its text by then, itself included."""
    order = np.lexsort((word, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (np.diff(word[order]) != 0)
    start = np.flatnonzero(new)
    nth = np.empty(len(order), np.int64)
    nth[order] = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order)))) + 1
    return nth


def _segments(texts: pa.Array, model: ToxicWords) -> tuple[list[list[tuple[int, int, float]]], np.ndarray]:
    """Segments of each text (start and end in bytes, score), and its number of words."""
    hashes, starts, ends, first = _hashed_words(texts)
    found = [[] for _ in range(len(texts))]
    if len(model.hashes) and len(hashes):
        at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
        hits = np.flatnonzero(model.hashes[at] == hashes)
        text = np.searchsorted(first, hits, "right") - 1
        scores = model.scores[at[hits]] / _occurrence(text, at[hits])
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        base = text_bytes(pc.utf8_lower(texts))[1]
        for k in np.unique(text).tolist():
            a, b, words_before = cuts[k], cuts[k + 1], first[k]
            found[k] = [(int(starts[words_before + i] - base[k]), int(ends[words_before + j] - base[k]), score)
                        for i, j, score in segments((hits[a:b] - words_before).tolist(), scores[a:b].tolist(), model.other)]
    return found, np.diff(first)


def _evidence(score: float, n_words: int, rate: float) -> float:
    """Minus the log of the chance that clean text of this length has such a segment."""
    expected = rate * n_words * np.exp(-score)
    return float(-np.log(-np.expm1(-expected))) if expected > 1e-12 else float(-np.log(max(expected, 1e-300)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicWords:
    """Learn from at most ``sample`` documents with a ``toxic`` label (0 or 1) that are
    not held out, chosen by a hash of ``doc_id``. Without documents of both kinds,
    nothing is toxic."""
    chosen = bounded_sample(labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct(), sample, "doc_id")
    # The sample is bounded, so documents needn't be shuffled to find it, and are read only once.
    shared_root(documents.sparkSession)
    labelled = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    model = _word_scores(labelled)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, n_words = _segments(batch.column("text"), model)
        return pa.RecordBatch.from_arrays(
            [pa.array([[score for _, _, score in f] for f in found], pa.list_(pa.float64())), pa.array(n_words, pa.int64()),
             batch.column("toxic").cast(pa.int32())], ["scores", "n_words", "toxic"])
    seen = map_texts(labelled, weigh, "scores array<double>, n_words long, toxic int").toArrow().to_pylist()
    y = np.array([r["toxic"] for r in seen], float)
    if len(set(y)) < 2:
        return model
    clean = [r for r in seen if not r["toxic"]]
    # From the number of segments in clean text that score COUNTED_FROM, and one more: words that it lacks may still come up.
    rate = (1 + sum(s >= COUNTED_FROM for r in clean for s in r["scores"])) * np.exp(COUNTED_FROM) / max(1, sum(r["n_words"] for r in clean))
    x = np.array([sum(e for s in r["scores"] if (e := _evidence(s, r["n_words"], rate)) >= SIGNIFICANT) for r in seen])
    n = np.ones(len(seen))
    # Newton's method for the logistic curve, with a weak pull towards slope 0.
    x = np.stack([np.ones_like(x), np.minimum(x, 50) / 10], 1)
    weight = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weight))
        slope = x.T @ (n * (p - y)) + 0.1 * weight
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        weight -= np.clip(step, -2, 2)
    return ToxicWords(model.hashes, model.scores, model.other, rate, float(weight[0]), float(weight[1] / 10))


def score_toxicity(documents: DataFrame, model: ToxicWords) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` (start and end in UTF-8 bytes of
    the lower-cased text, score) to all columns.

    A null or empty text, like any text without a significant passage, has none
    and gets the lowest score. Rows are independent of each other.
    """
    rows, columns = with_other_columns(documents, "text")
    schema = StructType([rows.schema["rest"], *StructType.fromDDL(
        "toxicity double, toxic_passages array<struct<start: long, end: long, score: double>>").fields])

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, n_words = _segments(batch.column("text"), model)
        weighed = [[(a, b, s, e) for a, b, s in f if (e := _evidence(s, n, model.rate)) >= SIGNIFICANT] for f, n in zip(found, n_words)]
        evidence = np.array([sum(e for *_, e in w) for w in weighed], float)
        passages = [[{"start": a, "end": b, "score": s} for a, b, s, _ in w] for w in weighed]
        chance = 1 / (1 + np.exp(-(model.intercept + model.slope * np.minimum(evidence, 50))))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        return pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(chance), pa.array(passages, kind)],
                                          ["rest", "toxicity", "toxic_passages"])
    scored = map_texts(rows, score, schema)
    return scored.select(*columns(scored), "toxicity", "toxic_passages")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that learned from labels of four fifths
    of them: doc_id, held_out, score, predicted, and the number of toxic passages."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("toxic_passages").alias("n_passages"))

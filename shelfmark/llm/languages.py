"""Language identification with averaged embeddings of hashed subwords.

A text is the average of the embeddings of its letter trigrams, each hashed to
one of a fixed number of rows, under a linear softmax. Both layers are linear,
so the executors only look up one row of class scores for each trigram. The
model is fitted by stochastic gradient descent in NumPy on a bounded sample of
labelled documents; a fifth of the sample sets the temperature of the softmax
and the score below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.llm.arrays import NO_LETTER, bounded_sample, held_out, map_texts, text_bytes, with_other_columns

BUCKETS = 1 << 13
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # class scores of each bucket
    bias: np.ndarray
    reject_below: float


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the trigrams around every letter byte of the lower-cased texts, the
    number of trigrams before each text (and after the last), and which texts have a letter."""
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    data, offsets = text_bytes(pc.utf8_lower(texts))
    plain = np.where(NO_LETTER[data] | ((data >= 0x30) & (data <= 0x39)), 0x20, data).astype(np.uint32)
    before, after = np.empty_like(plain), np.empty_like(plain)
    before[1:], after[:-1] = plain[:-1], plain[1:]
    if len(plain):
        before[offsets[:-1][offsets[:-1] < len(plain)]] = 0x20
        after[offsets[1:][offsets[1:] > 0] - 1] = 0x20
    at = np.flatnonzero(plain != 0x20)
    code = (before[at] | plain[at] << np.uint32(8) | after[at] << np.uint32(16)) * np.uint32(0x9E3779B1)
    return (code >> np.uint32(19)).astype(np.int64), np.searchsorted(at, offsets), letters


def _sample(documents: DataFrame, size: int) -> tuple[np.ndarray, list[str]]:
    """Averaged trigram counts of at most ``size`` labelled documents, and their languages."""
    known = documents.where(~held_out() & F.col("lang").isNotNull())
    ids = bounded_sample(known.select("doc_id"), size, "doc_id").distinct()
    # The ids are bounded, so no text is shuffled to find the sample.
    chosen = known.select("doc_id", "text", "lang").where("text IS NOT NULL").join(F.broadcast(ids), "doc_id").select("text", "lang")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        bucket, offsets, _ = trigrams(batch.column("text"))
        rows = [np.bincount(bucket[a:b], minlength=BUCKETS).astype(np.float32) / max(b - a, 1) for a, b in zip(offsets, offsets[1:])]
        return pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([r.astype(np.float16).tobytes() for r in rows], pa.binary())],
                                          ["lang", "shares"])
    rows = map_texts(chosen, count, "lang string, shares binary").toArrow()
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float16).reshape(-1, BUCKETS)
    return shares, rows["lang"].to_pylist()


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit_languages(documents: DataFrame, sample: int = 4000, size: int = 16, epochs: int = 30, seed: int = 1) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample`` documents that are not
    held out, chosen by a hash of ``doc_id``. Without any, the model knows no language."""
    shares, names = _sample(documents, sample)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 0.0)
    draw = np.random.default_rng(seed)
    target = np.eye(len(languages), dtype=np.float32)[np.searchsorted(languages, names)]
    order = draw.permutation(len(names))
    checked, learned = order[:len(order) // 5], order[len(order) // 5:]
    embed = draw.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    out, bias = draw.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = np.float32(1 - epoch / epochs)
        for batch in np.array_split(draw.permutation(learned), max(1, len(learned) // 32)):
            x = shares[batch].astype(np.float32)
            hidden = x @ embed
            error = (_softmax(hidden @ out + bias) - target[batch]) / len(batch)
            step = x.T @ (error @ out.T)
            out -= rate * 2 * (hidden.T @ error)
            bias -= rate * error.sum(0)
            embed -= rate * 50 * step
    scores = embed @ out
    if len(checked) < 20:
        return LanguageModel(languages, scores, bias, 0.0)
    raw = np.concatenate([shares[part].astype(np.float32) @ scores for part in np.array_split(checked, 8)]) + bias
    truth = target[checked].astype(bool)
    heats = np.geomspace(0.1, 10, 41)
    sharpness = heats[np.argmin([-np.log(_softmax(raw * h)[truth] + 1e-9).mean() for h in heats])].astype(np.float32)
    chance = _softmax(raw * sharpness)
    right = chance.max(1)[truth[np.arange(len(truth)), chance.argmax(1)]]
    # Half of the lowest score of a right prediction, but never more than an even chance.
    return LanguageModel(languages, scores * sharpness, bias * sharpness, float(min(0.5, right.min(initial=1.0) / 2)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its calibrated chance) and ``accepted`` to all columns.

    A text that is null or has no letter is ``und`` with score 0, and is not
    accepted; nor is a prediction that scores below the model's limit. Of equal
    scores, the first language by name wins.
    """
    rows, columns = with_other_columns(documents, "text")
    schema = StructType([rows.schema["rest"], *StructType.fromDDL("guess string, chance double, sure boolean").fields])

    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        bucket, offsets, letters = trigrams(batch.column("text"))
        counts = np.maximum(np.diff(offsets), 1)
        if model.languages:
            raw = np.stack([_sums(column[bucket], offsets) for column in model.scores.T], 1)
            chance = _softmax(raw / counts[:, None] + model.bias)
            best = chance.argmax(1)
            guess = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
            score = np.where(letters, chance.max(1), 0.0)
        else:
            guess, score = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
        return pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(guess, pa.string()), pa.array(score, pa.float64()),
             pa.array((guess != UNKNOWN) & (score >= model.reject_below))], ["rest", "guess", "chance", "sure"])
    found = map_texts(rows, identify, schema)
    return found.select(*columns(found), F.col("guess").alias("lang_pred"), F.col("chance").alias("score"), F.col("sure").alias("accepted"))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[offsets]
    return np.diff(total)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that learned from four fifths
    of them: doc_id, held_out, lang_pred, score, accepted."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(documents.select("doc_id", "text"), fit_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")

"""Removal of passages that an earlier document already holds.

Rabin-Karp hashes of windows of consecutive words are counted over the corpus;
repeated windows merge into the longest ranges to cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.repeats import Windows, remove_repeats


def remove_repeated_passages(documents: DataFrame, length: int = 50, as_written: bool = False) -> DataFrame:
    """Cut every word covered by a window of ``length`` words that also starts in
    a document with a smaller ``doc_id``.

    See :func:`shelfmark.llm.repeats.remove_repeats` for the result and for how
    nulls and repeated rows count; a unit is a word.
    """
    reaches = tuple(dict.fromkeys((max(1, 4 * length // 5), max(1, length // 6), 1)))
    return remove_repeats(documents, Windows("word", length, reaches, max(1, min(2, length // 4))), spare_first=True, as_written=as_written)


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passages of 50 words or more from earlier documents take from each
    document: doc_id, n_words, n_removed and kept_sha256, the digest of the
    words left."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

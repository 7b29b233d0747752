"""Removal of byte strings that occur more than once in a corpus.

Follows the idea of prefix-free parsing: a rolling hash sets triggers that cut
texts into phrases at the same places wherever a string recurs, phrases are
compared through a dictionary of distinct ones, and only suffixes around
phrase borders are looked at in more detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.repeats import Windows, remove_repeats


def remove_repeated_bytes(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    See :func:`shelfmark.llm.repeats.remove_repeats` for the result and for how
    nulls and repeated rows count; a unit is a byte. ``kept`` may end inside a
    character, so it stays binary.
    """
    reaches = tuple(dict.fromkeys((max(1, 3 * length // 4), max(1, length // 10), max(1, length // 80), 1)))
    return remove_repeats(documents, Windows("byte", length, reaches, max(1, min(16, length // 4))), spare_first=False)


def byte_repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 400-byte strings that occur twice take from each document: doc_id,
    n_bytes, n_removed, n_spans and kept_sha256, the digest of the bytes left."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(documents).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

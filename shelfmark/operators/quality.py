"""Data-quality checks that run before a write.

* :func:`duplicated_values` -- values occurring more than once (NULLs ignored).
* :func:`null_rows` / :func:`null_counts` -- NULLs in required columns.
* :func:`key_violations` -- batch keys that would break a target's primary
  key if appended as they are.
* :func:`require_no_rows` -- turn a check into a guard that stops the write.

Every check is one aggregation or join; nothing is collected but a few
offending values for the error message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(ValueError):
    """A data-quality check found offending rows."""


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, count)`` of non-NULL values occurring more than once."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty text is not NULL)."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``row_count``, ``null_count``, in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                      for c in columns])
    return agg.select(F.explode(pairs).alias("_p"), "_rows").select(
        "_p.column_name", F.col("_rows").alias("row_count"), "_p.null_count")


def key_violations(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Batch keys repeated within the batch or already present in the target:
    ``(key, batch_rows, in_target)``."""
    per_key = batch.groupBy(key).agg(F.count(F.lit(1)).alias("batch_rows"))
    hits = target.select(key).distinct().withColumn("in_target", F.lit(True))
    joined = per_key.join(hits, key, "left").select(
        key, "batch_rows", F.coalesce("in_target", F.lit(False)).alias("in_target"))
    return joined.where((F.col("batch_rows") > 1) | F.col("in_target"))


def require_no_rows(found: DataFrame, what: str) -> None:
    """Raise :class:`CheckFailed` when ``found`` has any row."""
    sample = found.limit(5).collect()
    if sample:
        raise CheckFailed(f"{what}: e.g. {sample}")

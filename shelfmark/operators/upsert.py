"""Keyed upserts (type 1) as DataFrame operations, plus batch key checks.

A matched key takes every column of the batch row, NULLs included; a new key
is inserted; nothing is deleted. Batches with a NULL key, or with a key
repeated with different values and no ordering to resolve it, are rejected
before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.state import newest_per_key


class BatchRejected(ValueError):
    """A batch breaks the key rules and must not be written."""


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def key_problems(batch: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """Keys that block a write: ``(key..., problem)`` with problem ``'null key'``
    or ``'conflicting rows'`` (a key carried by more than one distinct row)."""
    keys = _keys(key)
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    nulls = (batch.where(any_null).select(*keys).distinct()
             .withColumn("problem", F.lit("null key")))
    conflicts = (batch.where(~any_null).distinct().groupBy(*keys).count()
                 .where(F.col("count") > 1).select(*keys)
                 .withColumn("problem", F.lit("conflicting rows")))
    return nulls.unionByName(conflicts)


def resolve_batch(batch: DataFrame, key: str | Sequence[str] = "id",
                  order: Sequence[str] | None = None) -> DataFrame:
    """Validate a batch and reduce it to one row per key.

    With ``order`` the newest row per key wins and only NULL keys are
    rejected; without it, conflicting repeats are rejected too. Raises
    :class:`BatchRejected` before any write.
    """
    keys = _keys(key)
    if order:
        any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
        if not batch.where(any_null).isEmpty():
            raise BatchRejected("batch holds a NULL key")
        return newest_per_key(batch, keys, order)
    problems = key_problems(batch, keys)
    if not problems.isEmpty():
        raise BatchRejected(f"batch breaks the key: {problems.limit(5).collect()}")
    return batch.dropDuplicates()


def merge_frames(target: DataFrame, batch: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """The target after the upsert: untouched target rows plus every batch row.

    ``batch`` must hold one row per key (see :func:`resolve_batch`); columns
    follow the target's.
    """
    keys = _keys(key)
    untouched = target.join(batch.select(*keys), keys, "left_anti")
    return untouched.unionByName(batch.select(*target.columns))


def merge_actions(target: DataFrame, batch: DataFrame, key: str = "id",
                  compare: Sequence[str] | None = None) -> DataFrame:
    """Per batch key: ``action`` (``'insert'`` or ``'update'``) and ``changed``.

    ``changed`` is NULL for inserts; for updates it is true when any compared
    column differs, NULL equal to NULL, text compared exactly.
    """
    cols = list(compare) if compare is not None else [c for c in batch.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_hit"))
    joined = batch.select(key, *cols).join(t, key, "left")
    same: Column = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    hit = F.col("_hit").isNotNull()
    return joined.select(
        key,
        F.when(hit, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(hit, ~same).alias("changed"),
    )

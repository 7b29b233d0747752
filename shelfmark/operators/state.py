"""Newest version per key.

A change feed holds many rows per key: one per version, repeats delivered by
retried runs, and late rows. The current state keeps, per key, the row with
the greatest ``updated_at`` (NULL lowest), ties going to the later
``extracted_at``.

This is an aggregation, not a window: ``max`` over a struct whose leading
fields are the ordering columns combines partially on the map side, so a key
holding a large share of the rows is reduced before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ORDER = ("updated_at", "extracted_at")


def newest_per_key(df: DataFrame, key: str | Sequence[str] = "id",
                   order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One row per key: the greatest ``order`` tuple, NULLs lowest.

    Columns keep their original order. Rows tied on every ordering column are
    resolved by the remaining columns, so the result is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    newest = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c)
                           for c in df.columns])


def current_state(feed: DataFrame, key: str = "id", run_col: str = "extracted_at",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The source table as the feed leaves it: newest row per key, without the run column.

    ``columns`` limits the result to the key and those columns, so the scan
    reads only them and the ordering columns.
    """
    if columns is not None:
        wanted = [c for c in columns if c not in (key, run_col)]
        order_only = [c for c in ("updated_at",) if c not in wanted]
        feed = feed.select(key, *wanted, *order_only, run_col)
        return newest_per_key(feed, key, ("updated_at", run_col)).select(key, *wanted)
    return newest_per_key(feed, key, ("updated_at", run_col)).drop(run_col)

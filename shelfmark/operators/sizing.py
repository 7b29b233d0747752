"""Size-checked broadcast.

Only tables with one row per run are broadcast by hint, within a row bound. All
other joins are left to adaptive execution, which knows the sides' real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a small side that is broadcast (hourly runs over
# decades, or a few hundred thousand keys, stay well under it).
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def broadcast_within(df: DataFrame, bound_rows: int,
                     max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when a known upper bound on its rows is within
    ``max_rows`` (e.g. one row per run, with the runs already counted);
    otherwise leave the join a shuffle join."""
    return F.broadcast(df) if bound_rows <= max_rows else df


def counted_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """``df`` cached and counted, with a broadcast hint if it has at most ``max_rows``
    rows, and that count. For tables of one row per run only."""
    cached = df.cache()
    n = cached.count()
    return (F.broadcast(cached) if n <= max_rows else cached), n

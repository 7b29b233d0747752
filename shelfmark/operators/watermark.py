"""High watermarks and the watermark append, for one run or a whole history.

An extract run (rows sharing ``extracted_at``) appends to staging the rows
whose cursor exceeds the largest cursor staged so far; NULL cursors never
stage. The watermark a run sees is therefore the running maximum of earlier
runs' largest cursor, starting from an initial watermark. That identity lets
a backfill apply any number of runs in one set-based pass: per-run maxima are
one small aggregate (one row per run), their running maximum one window over
it, and each row is then compared with its run's watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.calendar import epoch
from shelfmark.operators.sizing import counted_broadcast


def high_watermark(cursor: str, fallback: Column | None = None) -> Column:
    """Aggregate: the greatest non-NULL ``cursor``, or the epoch when there is none."""
    return F.coalesce(F.max(cursor), fallback if fallback is not None else epoch())


def run_watermarks(feed: DataFrame, cursor: str = "updated_at",
                   run_col: str = "extracted_at", start: Column | None = None) -> DataFrame:
    """One row per run: the watermark in force when that run is applied.

    ``start`` is the watermark before the first run (the target's current
    high watermark; the epoch for an empty target). The window runs over the
    per-run aggregate, whose size is the number of runs, not the number of rows.
    """
    start = start if start is not None else epoch()
    per_run = feed.groupBy(run_col).agg(F.max(cursor).alias("_run_max"))
    before = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("_run_max").over(before)
    return per_run.select(
        run_col,
        F.coalesce(F.greatest(prior, start), start).alias("watermark"),
        F.col("_run_max").alias("run_max"),
    )


def with_run_watermark(feed: DataFrame, cursor: str = "updated_at",
                       run_col: str = "extracted_at", start: Column | None = None,
                       marks: DataFrame | None = None) -> DataFrame:
    """``feed`` with a ``watermark`` column: the watermark its run saw."""
    if marks is None:
        marks = run_watermarks(feed, cursor, run_col, start)
    return feed.join(marks.select(run_col, "watermark"), run_col, "inner")


def counted_run_watermarks(feed: DataFrame, cursor: str = "updated_at",
                           run_col: str = "extracted_at", start: Column | None = None) -> tuple[DataFrame, int]:
    """:func:`run_watermarks`, cached and counted, broadcast when small; and the number of runs."""
    return counted_broadcast(run_watermarks(feed, cursor, run_col, start))


def stage_runs(feed: DataFrame, cursor: str = "updated_at", run_col: str = "extracted_at",
               start: Column | None = None, marks: DataFrame | None = None) -> DataFrame:
    """The rows each run appends to staging, repeats included, with their run column."""
    marked = with_run_watermark(feed, cursor, run_col, start, marks)
    return marked.where(F.col(cursor) > F.col("watermark")).drop("watermark")


def anything_to_stage(marks: DataFrame) -> bool:
    """Whether some run holds a cursor above its watermark, decided on the
    per-run marks alone (one row per run) rather than on the rows."""
    return not marks.where(F.col("run_max") > F.col("watermark")).isEmpty()


def dropped_by_watermark(feed: DataFrame, cursor: str = "updated_at",
                         run_col: str = "extracted_at", start: Column | None = None) -> DataFrame:
    """Rows the watermark append drops, with the watermark and the reason.

    Reasons: ``'null cursor'``, ``'tie'`` (equal to the watermark) and
    ``'behind'`` (below it).
    """
    marked = with_run_watermark(feed, cursor, run_col, start)
    c, w = F.col(cursor), F.col("watermark")
    reason = (F.when(c.isNull(), F.lit("null cursor"))
              .when(c == w, F.lit("tie"))
              .when(c < w, F.lit("behind")))
    return marked.withColumn("reason", reason).where(F.col("reason").isNotNull())


def extract_window(df: DataFrame, cursor: str, watermark: Column, cutoff: Column) -> DataFrame:
    """Rows to extract: ``watermark < cursor <= cutoff``, both bounds on the same
    column so an edit cannot move the watermark past rows not yet extracted.
    The predicates reach the source (Parquet or JDBC) as pushed filters."""
    c = F.col(cursor)
    return df.where((c > watermark) & (c <= cutoff))


def previous_day_window(df: DataFrame, day: str) -> DataFrame:
    """Rows touched on ``day`` (``'yyyy-MM-dd'``) and created by its end:
    ``updated_at >= day 00:00:00`` and ``created_at <= day 23:59:59``."""
    start = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{day} 23:59:59").cast("timestamp_ntz")
    return df.where((F.col("updated_at") >= start) & (F.col("created_at") <= end))

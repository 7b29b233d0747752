"""Replication of the operational tables: watermark append to day-partitioned
staging, then upsert into production.

The hourly job hands :func:`replicate_feed` one run; a backfill hands it the
whole feed. Both take the same path, because the per-run watermarks of any
number of runs come from one aggregate (see
:mod:`shelfmark.operators.watermark`), and upserting the newest staged row per
key equals upserting run after run (see :mod:`shelfmark.operators.replay`).

Production is brought up to date from staging rows above production's own
high watermark, not from the rows staged by the current call. A run that
failed between its staging append and its upsert is therefore completed by
the retry, which itself stages nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.calendar import epoch, ntz
from shelfmark.operators.replay import production_state
from shelfmark.operators.state import current_state, newest_per_key
from shelfmark.operators.sizing import broadcast_within
from shelfmark.operators.watermark import (anything_to_stage, dropped_by_watermark,
                                           run_watermarks, stage_runs)
from shelfmark.session import fresh_dir
from shelfmark.sources.tables import (BOOK_COLUMNS, MEMBER_COLUMNS, RENT_COLUMNS,
                                      high_watermark_of, read_if_present, read_table,
                                      cluster_by_day, finish_upsert, table_exists, upsert_partitioned,
                                      write_day_partitioned)


def watermark_literal(value):
    """A stored watermark as a literal; the epoch when there is none."""
    return epoch() if value is None else ntz(value.isoformat(sep=" "))


def stage_feed(spark: SparkSession, feed: DataFrame, staging_path: str,
               cursor: str = "updated_at", run_col: str = "extracted_at", period: str = "day",
               clustered: bool = False) -> bool:
    """Append each run's rows above the staging watermark to staging.

    Repeats are kept. A call with nothing to stage writes nothing and creates
    no table. Replaying a run appends nothing, since its rows no longer exceed
    the watermark. Returns whether rows were appended. ``clustered``: see
    :func:`shelfmark.sources.tables.write_day_partitioned`.
    """
    start = watermark_literal(high_watermark_of(spark, staging_path, cursor))
    marks = run_watermarks(feed, cursor, run_col, start).cache()
    runs = marks.count()
    if not anything_to_stage(marks):
        return False
    staged = stage_runs(feed, cursor, run_col, marks=broadcast_within(marks, runs))
    write_day_partitioned(staged, staging_path, "append", period=period, clustered=clustered)
    return True


def upsert_from_staging(spark: SparkSession, staging_path: str, production_path: str,
                        columns: list[str], key: str = "id", cursor: str = "updated_at",
                        run_col: str = "extracted_at", period: str = "day") -> bool:
    """Upsert into production the newest staging row per key above production's watermark."""
    if not table_exists(spark, staging_path):
        return False
    repaired = finish_upsert(spark, production_path)
    done = high_watermark_of(spark, production_path, cursor)
    staged_mark = high_watermark_of(spark, staging_path, cursor)
    if staged_mark is None or (done is not None and staged_mark <= done):
        return repaired
    fresh = spark.read.parquet(staging_path).where(F.col(cursor) > watermark_literal(done))
    batch = newest_per_key(fresh.select(*columns, run_col), key, (cursor, run_col)).select(*columns)
    upsert_partitioned(spark, batch, production_path, key, period=period)
    return True


def replicate_feed(spark: SparkSession, feed: DataFrame, staging_path: str,
                   production_path: str, columns: list[str], key: str = "id",
                   cursor: str = "updated_at", run_col: str = "extracted_at", period: str = "day") -> bool:
    """Stage one or many runs of ``feed``, then bring production up to date.
    Returns whether production changed (models downstream need a refresh)."""
    stage_feed(spark, feed, staging_path, cursor, run_col, period)
    return upsert_from_staging(spark, staging_path, production_path, columns, key, cursor, run_col, period)


def read_or_empty(spark: SparkSession, path: str, schema_of: DataFrame, columns: list[str]) -> DataFrame:
    """The table at ``path`` (without its partition column), or an empty frame when absent."""
    table = read_if_present(spark, path)
    if table is not None:
        return table.select(*columns)
    return spark.createDataFrame([], schema_of.select(*columns).schema)


def _replicate_job(spark: SparkSession, data_dir: str, feed_name: str, columns: list[str],
                   label: str) -> DataFrame:
    feed = read_table(spark, data_dir, feed_name)
    root = fresh_dir(spark, label)
    replicate_feed(spark, feed, f"{root}/staging", f"{root}/production", columns)
    return read_or_empty(spark, f"{root}/production", feed, columns)


def replicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the books feed through staging into production books."""
    return _replicate_job(spark, data_dir, "book_feed", BOOK_COLUMNS, "replicate-books")


def replicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the members feed through staging into production members."""
    return _replicate_job(spark, data_dir, "member_feed", MEMBER_COLUMNS, "replicate-members")


def replicate_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the rentals feed through staging into production rents."""
    return _replicate_job(spark, data_dir, "rent_feed", RENT_COLUMNS, "replicate-rents")


def retry_failed_replication_run(spark: SparkSession, data_dir: str,
                                 failed_run: str = "2024-02-15 00:15:00") -> DataFrame:
    """Replicate books where one run stops after staging, before its upsert, and is retried.

    Runs before the failed one replicate normally; the failed run only
    stages; its retry then replays it (staging nothing twice) and upserts;
    later runs follow.
    """
    feed = read_table(spark, data_dir, "book_feed")
    root = fresh_dir(spark, "retry-books")
    staging, production = f"{root}/staging", f"{root}/production"
    failed = ntz(failed_run)
    replicate_feed(spark, feed.where(F.col("extracted_at") < failed), staging, production, BOOK_COLUMNS)
    stage_feed(spark, feed.where(F.col("extracted_at") == failed), staging)
    replicate_feed(spark, feed.where(F.col("extracted_at") == failed), staging, production, BOOK_COLUMNS)
    replicate_feed(spark, feed.where(F.col("extracted_at") > failed), staging, production, BOOK_COLUMNS)
    return read_or_empty(spark, production, feed, BOOK_COLUMNS)


def stage_rent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every rental run to staging with a ``created_at`` watermark.

    Later versions of already staged rents never stage under this cursor;
    the result is the staged bag as delivered.
    """
    feed = read_table(spark, data_dir, "rent_feed")
    staging = fresh_dir(spark, "stage-rents") + "/staging"
    stage_feed(spark, feed, staging, cursor="created_at")
    return read_or_empty(spark, staging, feed, RENT_COLUMNS)


def backfill_days(spark: SparkSession, source_state: DataFrame, staging_path: str,
                  first_day: str, last_day: str, columns: list[str]) -> None:
    """Replace the staging days ``first_day``..``last_day`` (created_at days,
    inclusive) with the source's rows of those days, leaving other days' files
    untouched. Running it twice equals running it once."""
    day = F.to_date(F.col("created_at"))
    rows = source_state.where(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    scratch = fresh_dir(spark, "backfill-stage")
    rows.select(*columns).withColumn("extracted_at", F.lit(None).cast("timestamp_ntz")) \
        .write.mode("overwrite").parquet(scratch)
    staged = spark.read.parquet(scratch).withColumn("created_date", F.to_date("created_at"))
    (cluster_by_day(staged)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("created_date").parquet(staging_path))
    present = {r["created_date"] for r in staged.select("created_date").distinct().collect()}
    empty = spark.createDataFrame([], staged.drop("created_date").schema)
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    wanted = spark.range(1).select(F.explode(F.sequence(first, last)).alias("d")).collect()
    for row in wanted:
        if row["d"] not in present and table_exists(spark, f"{staging_path}/created_date={row['d'].isoformat()}"):
            empty.write.mode("overwrite").parquet(f"{staging_path}/created_date={row['d'].isoformat()}")


def backfill_staging_days(spark: SparkSession, data_dir: str, first_day: str = "2024-02-10",
                          last_day: str = "2024-02-12") -> DataFrame:
    """Stage rentals with the ``created_at`` watermark, then re-extract three
    days from the source's final state into staging."""
    feed = read_table(spark, data_dir, "rent_feed")
    staging = fresh_dir(spark, "backfill-rents") + "/staging"
    stage_feed(spark, feed, staging, cursor="created_at")
    backfill_days(spark, current_state(feed), staging, first_day, last_day, RENT_COLUMNS)
    return read_or_empty(spark, staging, feed, RENT_COLUMNS)


def rent_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental rows the ``updated_at`` watermark append drops, with the reason,
    counted once per distinct row with the number of identical copies."""
    feed = read_table(spark, data_dir, "rent_feed")
    dropped = dropped_by_watermark(feed)
    return (dropped.groupBy("id", "updated_at", "extracted_at", "watermark", "reason")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select("id", "updated_at", "extracted_at", "watermark", "reason", "copies"))


def replication_drift_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rents whose replicated production row is missing or differs."""
    feed = read_table(spark, data_dir, "rent_feed")
    production = production_state(stage_runs(feed))
    source = current_state(feed)
    prod = production.select(*[F.col(c).alias("_p_" + c) for c in RENT_COLUMNS])
    joined = source.join(prod, source["id"] == prod["_p_id"], "left")
    same = F.lit(True)
    for c in RENT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("_p_" + c))
    status = F.when(F.col("_p_id").isNull(), F.lit("missing")).when(~same, F.lit("stale"))
    return joined.select("id", status.alias("status")).where(F.col("status").isNotNull())

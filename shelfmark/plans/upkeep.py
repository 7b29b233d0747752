"""Keeping stored tables current and tidy from run to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.calendar import ntz
from shelfmark.operators.history import HISTORY_COLUMNS, history_from_versions
from shelfmark.operators.mart import MART_COLUMNS, MART_CURSOR, mart_rows
from shelfmark.operators.quality import duplicated_values, null_rows
from shelfmark.operators.state import current_state
from shelfmark.operators.watermark import stage_runs
from shelfmark.plans.models import (FEEDS, Warehouse, incremental_mart_frame, model_frames, read_feeds, rebuild,
                                    refresh_from_runs, refresh_history_by_run, stored_versions)
from shelfmark.plans.replication import read_or_empty, watermark_literal
from shelfmark.session import fresh_dir
from shelfmark.sources.tables import (BOOK_COLUMNS, PARTITION_COLUMN, RENT_COLUMNS, compact_days, finish_upsert,
                                      high_watermark_of, read_day_partitioned, read_if_present, read_table,
                                      with_day_partition, write_day_partitioned)

# Per table: the models that take its rows by id, and its history.
MODELS_BY_ID = {
    "books": (["src_books", "dim_books"], "snapshot_books"),
    "members": (["src_members", "dim_members"], "snapshot_members"),
    "rents": (["src_rents", "fct_rent_transactions"], "snapshot_rents"),
}


def update_history(spark: SparkSession, feed: DataFrame, path: str, columns: list[str]) -> bool:
    """Apply the runs in ``feed``, one or many, to the history stored at ``path``;
    returns whether anything was written.

    Rows at or below the largest ``updated_at`` in the history are not new, so a
    repeated run writes nothing.
    """
    finish_upsert(spark, path)
    start = watermark_literal(high_watermark_of(spark, path))
    if feed.where(F.col("updated_at") > start).isEmpty():
        return False
    refresh_history_by_run(spark, stored_versions(spark, stage_runs(feed, start=start)), path, columns)
    return True


def refresh_history_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored book history after all runs of the feed, each version with the run
    that opened it. The runs come in calendar months, each applied to the history
    that the month before it left, as a job catching up would."""
    feed = read_table(spark, data_dir, "book_feed")
    columns, path = [*BOOK_COLUMNS, "extracted_at"], fresh_dir(spark, "book-history") + "/snapshot_books"
    month, run = F.date_trunc("month", F.to_date("extracted_at")).cast("date"), F.col("extracted_at")
    for row in feed.select(month.alias("start"), F.add_months(month, 1).alias("end")).distinct().orderBy("start").collect():
        # A range of time, so that the scan skips all other months.
        update_history(spark, feed.where((run >= ntz(f"{row['start']}")) & (run < ntz(f"{row['end']}"))), path, columns)
    if read_if_present(spark, path) is None:
        return history_from_versions(feed.limit(0), columns)
    return spark.read.parquet(path).select(*columns, *HISTORY_COLUMNS)


def changes_per_run(changes: DataFrame) -> DataFrame:
    """What each extract run changed in each model: ids inserted and updated, or
    versions opened and closed. ``changes`` is all that :func:`refresh_from_runs` has
    returned for a warehouse since it was empty."""
    first = F.min("extracted_at").over(Window.partitionBy("table_name", "id"))
    runs = (changes.withColumn("new", F.col("extracted_at") == first).groupBy("extracted_at", "table_name")
            .agg(F.count_if("new").alias("new"), F.count_if(~F.col("new")).alias("old")))
    counts = lambda name, inserted: F.struct(F.lit(name).alias("table_name"), inserted.alias("inserted"), F.col("old").alias("updated"))
    # The ids that open a version in a run are those written by id to the source layer and dimensions.
    reports = F.when(F.col("table_name") == "mart_rent_transactions", F.array(counts("mart_rent_transactions", F.col("new"))))
    for by_id, history in MODELS_BY_ID.values():
        reports = reports.when(F.col("table_name") == history, F.array(
            *(counts(m, F.col("new")) for m in by_id), counts(history, F.col("new") + F.col("old"))))
    return runs.select("extracted_at", F.inline(reports))


def refresh_standing_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring up a warehouse from the runs so far, refresh it with the latest run, and
    report what every run changed in each table.

    The runs before the latest are applied together, which leaves the same tables as
    one refresh after each (see :func:`shelfmark.plans.models.refresh_from_runs`,
    the job to call every hour).
    """
    feeds = read_feeds(spark, data_dir)
    latest = max((r["run"] for r in (f.agg(F.max("extracted_at").alias("run")).first() for f in feeds.values())
                  if r["run"] is not None), default=None)
    earlier, last = _refresh_in_two(spark, feeds, F.col("extracted_at") < watermark_literal(latest))
    return changes_per_run(earlier.unionByName(last))


def catch_up_missed_runs(spark: SparkSession, data_dir: str, last_run: str = "2024-02-15 00:15:00") -> DataFrame:
    """Bring a warehouse that was last refreshed with ``last_run`` up to date with all later
    runs in one call, and list every version and mart row that each of them wrote."""
    return _refresh_in_two(spark, read_feeds(spark, data_dir), F.col("extracted_at") <= ntz(last_run))[1]


def _refresh_in_two(spark: SparkSession, feeds: dict[str, DataFrame], first: Column) -> tuple[DataFrame, DataFrame]:
    """Refresh a new warehouse with the runs that ``first`` marks, then with all others."""
    root = fresh_dir(spark, "warehouse")
    return tuple(refresh_from_runs(spark, {t: f.where(part) for t, f in feeds.items()}, root) for part in (first, ~first))


def recover_from_reload(spark: SparkSession, reload: dict[str, DataFrame], root: str) -> DataFrame:
    """Overwrite production with ``reload`` (all current rows of each source table),
    rebuild the mart from it, and return what that corrects: the mart's rows with an
    ``action``, 'added', 'changed' or 'removed' (with the values before).

    Brings back rows that the watermarks dropped. A second recovery corrects nothing.
    """
    wh = Warehouse(root)
    for t, rows in reload.items():
        write_day_partitioned(rows.select(*FEEDS[t][1]), wh.path(t), "overwrite")
    rents, books, members = (read_day_partitioned(spark, wh.path(t), FEEDS[t][1]) for t in ("rents", "books", "members"))
    fresh = f"{fresh_dir(spark, 'recovery')}/mart"
    rebuild(mart_rows(rents, books, members), fresh)
    after = read_day_partitioned(spark, fresh, [*MART_COLUMNS, MART_CURSOR])
    before = read_day_partitioned(spark, wh.path("mart_rent_transactions"), MART_COLUMNS)
    old, new = (F.struct(*(side[c] for c in MART_COLUMNS)) for side in (before, after))
    action = F.when(before["id"].isNull(), "added").when(after["id"].isNull(), "removed").when(~old.eqNullSafe(new), "changed")
    row = F.when(after["id"].isNull(), old).otherwise(new)
    corrected = f"{fresh_dir(spark, 'recovery')}/corrected"
    (before.join(after, before["id"] == after["id"], "full").select(action.alias("action"), row.alias("row"))
     .where("action IS NOT NULL").select("action", "row.*").write.parquet(corrected))
    rebuild(after, wh.path("mart_rent_transactions"), clustered=True)
    return spark.read.parquet(corrected)


def recover_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a full reload of all three tables corrects in the mart that the hourly job left."""
    root = fresh_dir(spark, "warehouse")
    rebuild(incremental_mart_frame(spark, data_dir), f"{root}/mart_rent_transactions")
    return recover_from_reload(spark, {t: current_state(feed) for t, feed in read_feeds(spark, data_dir).items()}, root)


# Columns that identify a row of each model, and references as (column, parent model).
MODEL_KEYS = {
    **{f"src_{t}": "id" for t in MODELS_BY_ID}, "dim_books": "id", "dim_members": "id", "dim_genre": "genre",
    "fct_rent_transactions": "id", "mart_rent_transactions": "id", **{f"snapshot_{t}": "scd_id" for t in MODELS_BY_ID}}
MODEL_PARENTS = {"fct_rent_transactions": [("book_id", "dim_books"), ("library_member_id", "dim_members")]}


def check_models(spark: SparkSession, root: str, failures: str) -> DataFrame:
    """Test the models stored at ``root`` for repeated and missing keys and for references
    without a parent: table_name, column_name, test, failures and passed.

    The failing rows (for repeated keys: each value and its count) are kept in the folder
    ``failures``, one table for each test, for whoever repairs them.
    """
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in MODEL_KEYS}
    suspects = fresh_dir(spark, "suspects")

    def only(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
        """Rows whose key is in ``keys``. Those are few, and stored first: Spark then knows it and need not shuffle the rows."""
        keys.write.parquet(f"{suspects}/{name}")
        return rows.join(spark.read.schema(keys.schema).parquet(f"{suspects}/{name}"), keys.columns, "left_semi")

    def repeated(name: str, key: str) -> DataFrame:
        if tables[name].schema[key].dataType.typeName() != "string":
            return duplicated_values(tables[name], key)
        # Long texts are compared only where their hashes are equal.
        hashed = tables[name].select(key, F.xxhash64(key).alias("hash")).where(F.col(key).isNotNull())
        return duplicated_values(only(hashed, duplicated_values(hashed, "hash").select("hash"), name), key)

    tests = [test for name, key in MODEL_KEYS.items() for test in (
        (name, key, "unique", repeated(name, key)), (name, key, "not_null", null_rows(tables[name], key)))]
    for name, references in MODEL_PARENTS.items():
        for column, parent in references:
            known = tables[parent].select(F.col("id").alias(column))
            orphans = tables[name].select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
            tests.append((name, column, "relationships", only(tables[name], orphans, f"{name}-{column}")))
    counts = []
    for name, column, test, rows in tests:
        path = f"{failures}/{name}-{column}-{test}"
        rows.write.parquet(path)
        counts.append((name, column, test, spark.read.schema(rows.schema).parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, column_name string, test string, failures long").withColumn(
        "passed", F.col("failures") == 0)


def test_library_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`check_models` on all models, as stored after the last run."""
    root = fresh_dir(spark, "library-models")
    for name, rows in model_frames(spark, data_dir).items():
        rebuild(rows, f"{root}/{name}", partitioned=False)
    return check_models(spark, root, f"{root}/failures")


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental staging after its many small files were rewritten into fewer.

    Hourly runs each leave a file in every day they touch; the staging table is
    written the same way here, with the rows of different runs in different files.
    """
    feed, path = read_table(spark, data_dir, "rent_feed"), fresh_dir(spark, "compaction") + "/staging_rents"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (with_day_partition(stage_runs(feed)).repartition(tasks, "extracted_at")
     .write.partitionBy(PARTITION_COLUMN).parquet(path))
    compact_days(spark, path)
    return read_or_empty(spark, path, feed, RENT_COLUMNS)

"""Member batches against the member table: upsert, merge preview, primary
key checks and bulk insert.

The target is the member table as of a cut-off run; the batch is every row
delivered from that run on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.calendar import ntz
from shelfmark.operators.state import newest_per_key
from shelfmark.operators.quality import CheckFailed, key_violations, require_no_rows
from shelfmark.operators.upsert import merge_actions, merge_frames, resolve_batch
from shelfmark.plans.replication import read_or_empty
from shelfmark.session import fresh_dir
from shelfmark.sources.tables import (MEMBER_COLUMNS, read_day_partitioned, read_table,
                                      upsert_partitioned, write_day_partitioned)

BATCH_FROM = "2024-03-01 00:00:00"
ORDER = ("updated_at", "extracted_at")


def split_target_batch(feed: DataFrame, batch_from: str = BATCH_FROM) -> tuple[DataFrame, DataFrame]:
    """``(target, batch)``: the member table before ``batch_from`` (newest row
    per id) and every feed row delivered from ``batch_from`` on (repeats kept)."""
    cut = ntz(batch_from)
    target = newest_per_key(feed.where(F.col("extracted_at") < cut), "id", ORDER).select(*MEMBER_COLUMNS)
    batch = feed.where(F.col("extracted_at") >= cut)
    return target, batch


def upsert_member_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the member batch into the member table by id.

    A matched id takes the batch row whole (even an older row, even NULLs); a
    new id is inserted; nothing is deleted. The batch is checked for NULL ids
    before anything is written; repeated ids are resolved by the feed order.
    Applying the batch twice equals applying it once.
    """
    target, batch = split_target_batch(read_table(spark, data_dir, "member_feed"))
    resolved = resolve_batch(batch, "id", ORDER).select(*MEMBER_COLUMNS)
    path = fresh_dir(spark, "member-upsert") + "/members"
    write_day_partitioned(target, path, "overwrite")
    upsert_partitioned(spark, resolved, path, "id")
    return read_day_partitioned(spark, path, MEMBER_COLUMNS)


def upsert_member_frames(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The same upsert as a pure DataFrame function."""
    return merge_frames(target, newest_per_key(batch, "id", ORDER).select(*MEMBER_COLUMNS), "id")


def classify_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch id: whether the merge inserts or updates it, and whether any value changes."""
    target, batch = split_target_batch(read_table(spark, data_dir, "member_feed"))
    resolved = newest_per_key(batch, "id", ORDER).select(*MEMBER_COLUMNS)
    return merge_actions(target, resolved, "id", MEMBER_COLUMNS[1:])


def append_guarded(spark: SparkSession, target: DataFrame, batch: DataFrame, path: str) -> None:
    """Append ``batch`` to the member table at ``path`` (holding ``target``)
    only if no batch key would break the primary key; otherwise raise
    :class:`~shelfmark.operators.quality.CheckFailed` before writing anything."""
    require_no_rows(key_violations(target, batch), "append would break the member key")
    write_day_partitioned(batch.select(*MEMBER_COLUMNS), path, "append")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member batch ids that block an append: repeated or already present.

    The append itself is attempted behind the guard, so any returned row
    means nothing was appended.
    """
    target, batch = split_target_batch(read_table(spark, data_dir, "member_feed"))
    path = fresh_dir(spark, "member-append") + "/members"
    try:
        append_guarded(spark, target, batch, path)
    except CheckFailed:
        pass
    return key_violations(target, batch)


def insert_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-insert the member batch into the member source table, keeping its key.

    Exact repeats count once; a batch id already in the table, or carried by
    more than one distinct row, is rejected whole and listed with its reason
    in a rejects table. Rows that different runs delivered are distinct, even
    with equal values. Accepted rows are appended in one bulk write.
    """
    target, batch = split_target_batch(read_table(spark, data_dir, "member_feed"))
    rows = batch.select(*MEMBER_COLUMNS, "extracted_at").distinct()
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
    present = target.select("id").withColumn("_present", F.lit(True))
    judged = (rows.join(per_id, "id").join(present, "id", "left")
              .withColumn("reason", F.when(F.col("_present"), F.lit("id exists"))
                          .when(F.col("_versions") > 1, F.lit("conflicting rows"))))
    root = fresh_dir(spark, "member-insert")
    write_day_partitioned(target, f"{root}/members", "overwrite")
    (judged.where(F.col("reason").isNotNull()).select(*MEMBER_COLUMNS, "extracted_at", "reason")
     .write.mode("append").parquet(f"{root}/rejects"))
    write_day_partitioned(judged.where(F.col("reason").isNull()).select(*MEMBER_COLUMNS),
                          f"{root}/members", "append")
    return read_or_empty(spark, f"{root}/members", target, MEMBER_COLUMNS)

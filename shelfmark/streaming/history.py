"""Type-2 book history straight from the change stream.

Each micro-batch may carry several runs. Within a batch the runs are applied
in order without a loop: per id and run the newest row is taken; a run's row
opens a version only when its ``updated_at`` beats every earlier one of that
id (a running maximum per id, bounded by the number of runs), and then also
beats the id's stored open version. Rows with a NULL ``updated_at`` are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.calendar import LIBRARY_ZONE, wall_clock_to_instant
from shelfmark.operators.history import HISTORY_COLUMNS, version_id
from shelfmark.operators.state import newest_per_key
from shelfmark.session import fresh_dir
from shelfmark.sources.landing import landing_stream
from shelfmark.sources.tables import read_if_present, upsert_partitioned


def batch_versions(batch: DataFrame, data_cols: list[str], key: str = "id",
                   cursor: str = "updated_at", run_col: str = "extracted_at",
                   zone: str = LIBRARY_ZONE) -> DataFrame:
    """Versions a batch of runs opens, before comparing with stored history:
    per id, each run's newest row whose cursor beats all earlier runs' rows."""
    rows = batch.where(F.col(cursor).isNotNull())
    per_run = newest_per_key(rows, [key, run_col], (cursor,))
    earlier = Window.partitionBy(key).orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    marked = per_run.withColumn("_best_before", F.max(cursor).over(earlier))
    opening = marked.where(F.col("_best_before").isNull() | (F.col(cursor) > F.col("_best_before")))
    return opening.select(*data_cols).withColumn("_t", wall_clock_to_instant(F.col(cursor), zone))


def history_changes(history: DataFrame | None, opened: DataFrame, data_cols: list[str],
                    key: str = "id") -> DataFrame:
    """New versions (chained within the batch) and the stored open versions
    they close, ready to upsert by ``(key, valid_from)``."""
    if history is not None:
        open_from = history.where(F.col("valid_to").isNull()).select(
            key, F.col("valid_from").alias("_open_from"))
        opened = opened.join(open_from, key, "left").where(
            F.col("_open_from").isNull() | (F.col("_t") > F.col("_open_from"))).drop("_open_from")
    chain = Window.partitionBy(key).orderBy("_t")
    new_versions = opened.select(
        *data_cols,
        F.col("_t").alias("model_updated_at"),
        version_id(F.col(key), F.col("_t")).alias("scd_id"),
        F.col("_t").alias("scd_updated_at"),
        F.col("_t").alias("valid_from"),
        F.lead("_t").over(chain).alias("valid_to"))
    if history is None:
        return new_versions
    first_new = opened.groupBy(key).agg(F.min("_t").alias("_close_at"))
    closed = (history.where(F.col("valid_to").isNull()).join(first_new, key, "inner")
              .withColumn("valid_to", F.col("_close_at")).drop("_close_at"))
    return new_versions.unionByName(closed.select(*new_versions.columns))


def start_book_history(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                       history_path: str, data_cols: list[str], schema,
                       max_files: int | None = None) -> StreamingQuery:
    """Maintain the book history table from the landing folder."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                apply_rows(batch)
        finally:
            batch.unpersist()

    def apply_rows(batch: DataFrame) -> None:
        s = batch.sparkSession
        cols = data_cols + HISTORY_COLUMNS
        table = read_if_present(s, history_path)
        history = table.select(*cols) if table is not None else None
        changes = history_changes(history, batch_versions(batch, data_cols), data_cols)
        scratch = fresh_dir(s, "history-batch")
        changes.write.mode("overwrite").parquet(scratch)
        staged = s.read.parquet(scratch)
        if not staged.isEmpty():
            upsert_partitioned(s, staged, history_path, ["id", "valid_from"])

    stream = landing_stream(spark, landing_dir, schema, max_files)
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())

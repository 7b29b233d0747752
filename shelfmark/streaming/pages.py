"""Streaming page metrics: each accepted page's metrics appended once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.cards import page_cards_frame
from shelfmark.plans.pages import page_metrics_frame, rejects_frame
from shelfmark.session import fresh_dir
from shelfmark.sources.landing import landing_stream
from shelfmark.sources.tables import table_exists


def _append_new(s: SparkSession, rows: DataFrame, path: str, key: str = "page_id") -> None:
    if table_exists(s, path):
        rows = rows.join(s.read.parquet(path).select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def start_page_metrics(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                       metrics_path: str, rejects_path: str, schema,
                       max_files: int | None = None) -> StreamingQuery:
    """Append accepted pages to the metrics table and rejected pages to the
    rejects table, each page once however often it is delivered."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                apply_rows(batch)
        finally:
            batch.unpersist()

    def apply_rows(batch: DataFrame) -> None:
        s = batch.sparkSession
        scratch = fresh_dir(s, "pages-batch")
        page_cards_frame(batch).write.mode("overwrite").parquet(scratch)
        cards = s.read.parquet(scratch)
        _append_new(s, page_metrics_frame(cards), metrics_path)
        _append_new(s, rejects_frame(cards), rejects_path)

    stream = landing_stream(spark, landing_dir, schema, max_files)
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())

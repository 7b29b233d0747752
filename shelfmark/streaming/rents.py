"""Streaming upkeep of production rents and the rental mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.mart import DEFAULT_AS_OF, join_mart, mart_dimensions
from shelfmark.operators.state import newest_per_key
from shelfmark.session import fresh_dir
from shelfmark.sources.landing import landing_stream
from shelfmark.sources.tables import (PARTITION_COLUMN, RENT_COLUMNS, read_if_present,
                                      table_exists, upsert_partitioned)

ORDER = ("updated_at", "extracted_at")


def newest_with_stored(spark: SparkSession, batch: DataFrame, path: str,
                       key: str = "id", order=ORDER) -> DataFrame:
    """Per key of ``batch``, the newest of its batch rows and its stored row."""
    fresh = newest_per_key(batch, key, order)
    table = read_if_present(spark, path)
    if table is None:
        return fresh
    # Both sides are shuffled by key once; the greater of two versions needs no second aggregation.
    columns = [c for c in table.columns if c != PARTITION_COLUMN]
    version = F.struct(*order, *(c for c in columns if c != key and c not in order))
    both = fresh.select(key, version.alias("_new")).join(table.select(key, version.alias("_stored")), key, "left")
    return (both.select(key, F.greatest("_new", "_stored").alias("_newest"))
            .select(*(key if c == key else F.col(f"_newest.{c}").alias(c) for c in columns)))


def upsert_newest(spark: SparkSession, batch: DataFrame, path: str, key: str = "id",
                  keep: bool = False) -> DataFrame | None:
    """Upsert into ``path`` the newest version per key of batch and stored rows.

    With ``keep`` the winning rows are staged in the shared folder first and
    returned (they read the stored table, which the upsert rewrites).
    """
    winners = newest_with_stored(spark, batch, path, key)
    if keep:
        scratch = fresh_dir(spark, "stream-batch")
        winners.write.mode("overwrite").parquet(scratch)
        winners = spark.read.parquet(scratch)
    upsert_partitioned(spark, winners, path, key)
    return winners if keep else None


def start_rent_upserts(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                       production_path: str, schema, max_files: int | None = None) -> StreamingQuery:
    """Keep production rents current from the landing folder.

    Each micro-batch keeps, per id, the newest of its rows and the stored row
    (greatest updated_at, NULL lowest, ties to the later run), so repeats,
    late files and replays cannot move a key backwards.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                upsert_newest(batch.sparkSession, batch, production_path)
        finally:
            batch.unpersist()

    stream = landing_stream(spark, landing_dir, schema, max_files)
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def start_rent_mart(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                    state_path: str, mart_path: str, books: DataFrame, members: DataFrame,
                    schema, max_files: int | None = None,
                    as_of: str = DEFAULT_AS_OF) -> StreamingQuery:
    """Keep the rental mart current by rent id from the rental change stream.

    Each micro-batch updates the current rent rows (as in
    :func:`start_rent_upserts`), joins the changed ones to the book and member
    tables, upserts those that join and removes those whose current row no
    longer joins.
    """
    dims = mart_dimensions(books, members)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                apply_rows(batch)
        finally:
            batch.unpersist()

    def apply_rows(batch: DataFrame) -> None:
        s = batch.sparkSession
        winners = upsert_newest(s, batch, state_path, keep=True)
        rows = join_mart(winners.select(*RENT_COLUMNS), dims, as_of)
        dropped = winners.select("id").join(rows.select("id"), "id", "left_anti")
        if table_exists(s, mart_path):
            upsert_partitioned(s, rows, mart_path, "id", deletes=dropped)
        elif not rows.isEmpty():
            upsert_partitioned(s, rows, mart_path, "id")

    stream = landing_stream(spark, landing_dir, schema, max_files)
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())

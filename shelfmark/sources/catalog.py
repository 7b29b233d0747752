"""Catalog operations: layers as databases, tables, views and queries by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the database (a warehouse layer) if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def layer_name(custom: str | None, default: str) -> str:
    """The database a model writes to: the trimmed custom layer name, else the default."""
    return custom.strip() if custom and custom.strip() else default


def register_table(spark: SparkSession, full_name: str, path: str) -> None:
    """Register the Parquet table at ``path`` under ``full_name``, with its partitions.

    An existing external registration under that name is replaced (only its
    catalog entry goes; its files stay). A managed table of that name is
    never dropped: that would delete data this job did not write.
    """
    drop_table(spark, full_name)
    spark.catalog.createTable(full_name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(full_name)):
        spark.sql(f"ALTER TABLE {full_name} RECOVER PARTITIONS")


def drop_table(spark: SparkSession, full_name: str) -> None:
    """Remove a table registration if present. Only external registrations
    are dropped (their files stay); a managed table is refused, since dropping
    it would delete its data."""
    if not spark.catalog.tableExists(full_name):
        return
    if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
        raise ValueError(f"{full_name} is a managed table; not dropping it")
    spark.sql(f"DROP TABLE {full_name}")


def table_columns(spark: SparkSession, full_name: str) -> list[str]:
    """A table's column names in order."""
    return spark.table(full_name).columns


def publish_view(df: DataFrame, name: str) -> None:
    """Expose ``df`` as a view of the session (a model materialized as a view)."""
    df.createOrReplaceTempView(name)

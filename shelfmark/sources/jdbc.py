"""Relational sources and sinks over JDBC.

Reads are split into key ranges read in parallel, and filters on the result
are pushed into the database query; writes are batched inserts, one
transaction per partition and batch rather than per row. Wall-clock columns
are read as TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_to_database(df: DataFrame, url: str, table: str, properties: dict | None = None,
                      batch_size: int = 10_000) -> None:
    """Append ``df`` to a relational table over JDBC in batched inserts (one
    transaction per partition and batch, not one per row)."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_from_database(spark: SparkSession, url: str, table: str, key: str,
                       lower: int, upper: int, partitions: int,
                       properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into ``partitions`` key ranges;
    filters on the result are pushed into the database query."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)

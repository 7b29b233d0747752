"""The landing folder that extract runs deliver files into.

An extract run drops its rows as Parquet files into a landing folder; the
streaming jobs pick up whatever files they have not processed yet. Delivery
may repeat files or bring them late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.tables import COMPRESSION


def deliver(rows: DataFrame, landing_dir: str, files: int = 1,
            order_col: str = "extracted_at") -> None:
    """Drop ``rows`` into the landing folder as ``files`` new files, each a
    contiguous range of ``order_col`` (so each file holds whole runs)."""
    (rows.repartitionByRange(files, F.col(order_col))
     .sortWithinPartitions(order_col)
     .write.mode("append").option("compression", COMPRESSION).parquet(landing_dir))


def landing_stream(spark: SparkSession, landing_dir: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the landing folder's Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)

"""CSV book extracts: type inference per file, load schemas, typed loading,
and the member CSV round trip.

Every file of ``book_csv`` is one batch read with a header and no type
inference, so every value is text. Types are decided per file from the whole
column (all values or nothing), then values are read the way the source
types them; values that fail to read go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.state import current_state
from shelfmark.operators.typing import failed_columns, infer_types, with_raw
from shelfmark.session import fresh_dir
from shelfmark.sources.csv import read_extract, write_extract
from shelfmark.sources.tables import (BOOK_COLUMNS, MEMBER_COLUMNS, read_day_partitioned,
                                      read_table, write_day_partitioned)

INFERRED_COLUMNS = ["id", "title", "author_name", "genre", "release_year", "stock"]
CURSOR_COLUMNS = ["created_at", "updated_at"]
INTEGER_COLUMNS = ["id", "release_year", "stock"]


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type and non-NULL count of each book column of each extract file."""
    raw = read_table(spark, data_dir, "book_csv")
    return (infer_types(raw, "file_name", INFERRED_COLUMNS)
            .select("file_name", "column_name", "inferred_type", "non_null"))


def load_schema_frame(raw: DataFrame) -> DataFrame:
    """Per file: each book column's storage type, position and whether it is required.

    The cursor columns are always TIMESTAMP_NTZ; a column is required when its
    type is not STRING and it has no NULL in the file.
    """
    inferred = infer_types(raw, "file_name", BOOK_COLUMNS)
    data_type = (F.when(F.col("column_name").isin(*CURSOR_COLUMNS), F.lit("TIMESTAMP_NTZ"))
                 .otherwise(F.col("inferred_type")))
    return inferred.select("file_name", "column_name", "position", data_type.alias("data_type"),
                           ((data_type != "STRING") & (F.col("nulls") == 0)).alias("required"))


def derive_load_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load schema of each CSV extract file."""
    return load_schema_frame(read_table(spark, data_dir, "book_csv"))


def ingest_book_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type CSV book extracts and append them to staging.

    Records each file's load schema first, quarantines rows holding a value
    that failed to read (with file_name, row_no and the failing columns), and
    appends every typed row to staging partitioned by day of created_at.
    """
    root = fresh_dir(spark, "book-csv")
    raw = read_table(spark, data_dir, "book_csv")
    load_schema_frame(raw).write.mode("append").parquet(f"{root}/load_schemas")
    typed = with_raw(raw, INTEGER_COLUMNS, CURSOR_COLUMNS)
    typed_cols = INTEGER_COLUMNS + CURSOR_COLUMNS
    (typed.select("file_name", "row_no", failed_columns(typed_cols).alias("failed_columns"))
     .where(F.size("failed_columns") > 0)
     .write.mode("append").parquet(f"{root}/quarantine"))
    out_cols = ["file_name", "row_no"] + BOOK_COLUMNS
    write_day_partitioned(typed.select(*out_cols), f"{root}/staging", "append")
    return read_day_partitioned(spark, f"{root}/staging", out_cols)


def csv_roundtrip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current members to a CSV extract folder and read it back."""
    members = current_state(read_table(spark, data_dir, "member_feed")).select(*MEMBER_COLUMNS)
    path = fresh_dir(spark, "members-csv") + "/members"
    write_extract(members, path)
    return read_extract(spark, path, members.schema)

"""Reading input tables and writing day-partitioned Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Source columns of the three operational tables, in their declared order.
BOOK_COLUMNS = ["id", "title", "author_name", "genre", "release_year", "stock",
                "created_at", "updated_at"]
MEMBER_COLUMNS = ["id", "name", "date_of_birth", "created_at", "updated_at"]
RENT_COLUMNS = ["id", "book_id", "library_member_id", "rent_date", "return_date",
                "created_at", "updated_at"]
FEED_COLUMNS = {
    "book_feed": BOOK_COLUMNS,
    "member_feed": MEMBER_COLUMNS,
    "rent_feed": RENT_COLUMNS,
}

PARTITION_COLUMN = "created_date"
# Ids and times of day take about a quarter less room than with the default codec.
COMPRESSION = "zstd"
# The second version of the format stores sorted ids and times as differences, in a tenth less room again.
COMPACT = {"compression": COMPRESSION, "parquet.writer.version": "PARQUET_2_0"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _probe(spark: SparkSession, path: str) -> tuple[bool, DataFrame | None]:
    """``(exists, table)``: whether a Parquet table was written at ``path``, and
    the table when it holds at least one data file (a table written without
    rows has no schema to read)."""
    try:
        return True, spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False, None
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return True, None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``, even an empty one."""
    return _probe(spark, path)[0]


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it is absent or holds no data file."""
    return _probe(spark, path)[1]


def with_day_partition(df: DataFrame, time_col: str = "created_at", period: str = "day") -> DataFrame:
    """Add the ``created_date`` partition column: the calendar day of ``time_col``, or the
    first day of its ``period`` ('week', 'month', 'year') for tables whose days are too
    small to be worth a folder each."""
    day = F.to_date(F.col(time_col))
    return df.withColumn(PARTITION_COLUMN, day if period == "day" else F.trunc(day, period))


def cluster_by_day(df: DataFrame) -> DataFrame:
    """Cluster rows by ``created_date`` before a partitioned write, so each day
    is written by few tasks. The rebalance hint lets adaptive execution split
    an oversized day into several tasks; the explicit partition count keeps
    small days spread over the cluster instead of coalescing into one task."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", n, PARTITION_COLUMN)


def write_day_partitioned(df: DataFrame, path: str, mode: str = "append",
                          time_col: str = "created_at", period: str = "day", clustered: bool = False) -> None:
    """Write ``df`` to a Parquet table partitioned by the day (or ``period``) of ``time_col``.

    ``clustered`` says that each task holds rows of few partitions already, as when they are read
    from a table partitioned in the same way, or in the order they came: the rows are then not
    shuffled once more.

    Rows carrying an ``id`` are sorted by it within each file, so Parquet
    row-group statistics on ``id`` are narrow and key lookups can skip groups.
    """
    rows = with_day_partition(df, time_col, period)
    if not clustered:
        rows = cluster_by_day(rows)
    if "id" in df.columns:
        rows = rows.sortWithinPartitions(PARTITION_COLUMN, "id")
    (rows
     .write.mode(mode).options(**COMPACT)
     .partitionBy(PARTITION_COLUMN)
     .parquet(path))
    if read_if_present(df.sparkSession, path) is None:
        # Without rows there is no file yet, and so no schema to read.
        _write_empty_day(df.sparkSession, df.schema, path, None)


def _write_empty_day(spark: SparkSession, schema: StructType, path: str, day: dt.date | None) -> None:
    name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{PARTITION_COLUMN}={name}")


def read_day_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a table written by :func:`write_day_partitioned`, without the partition column."""
    return spark.read.parquet(path).select(*columns)


def high_watermark_of(spark: SparkSession, path: str, cursor: str = "updated_at") -> dt.datetime | None:
    """The table's greatest ``cursor`` as a one-row DataFrame column value, or
    None when the table is absent or has no non-NULL cursor (the caller then
    starts from the epoch)."""
    table = read_if_present(spark, path)
    if table is None:
        return None
    return table.agg(F.max(cursor).alias("w")).first()["w"]


def _pending(path: str, name: str) -> str:
    """Where an upsert keeps its working tables; readers of the table skip this folder."""
    return f"{path}/_pending/{name}"


def finish_upsert(spark: SparkSession, path: str) -> bool:
    """Complete the upsert that a broken run left half done at ``path``, if any.

    The staged rows are the whole new content of the touched days, so replacing
    those days again changes nothing that was already right. Call it before
    reading a table whose last upsert may have failed; every upsert does.
    """
    open_days = read_if_present(spark, _pending(path, "days"))
    days = [] if open_days is None else [r["day"] for r in open_days.collect()]
    if not days:
        return False
    _overwrite_days(spark, path, cluster_by_day(spark.read.parquet(_pending(path, "rows"))), days)
    return True


def _overwrite_days(spark: SparkSession, path: str, staged: DataFrame, days: list[dt.date | None]) -> None:
    (staged.sortWithinPartitions(PARTITION_COLUMN, "id")
     .write.mode("overwrite").options(**COMPACT)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN)
     .parquet(path))
    present = {r[PARTITION_COLUMN] for r in staged.select(PARTITION_COLUMN).distinct().collect()}
    for day in days:
        if day not in present:
            _write_empty_day(spark, staged.drop(PARTITION_COLUMN).schema, path, day)
    _write_pending_days(spark, path, [])


def _write_pending_days(spark: SparkSession, path: str, days: list[dt.date | None]) -> None:
    spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("overwrite").parquet(_pending(path, "days"))


def upsert_partitioned(spark: SparkSession, batch: DataFrame, path: str,
                       key: list[str] | str = "id", time_col: str = "created_at",
                       deletes: DataFrame | None = None, period: str = "day", clustered: bool = False) -> None:
    """Upsert one-row-per-key ``batch`` into the day-partitioned Parquet table at ``path``.

    Only the touched day partitions are read and rewritten: those of the batch
    rows and those holding the rows they replace (a key whose day changed
    moves). Their new content is staged beside the table first, and the list of
    touched days is written last; from then on :func:`finish_upsert` can complete
    the upsert, however far it came. A day left with no row is overwritten with
    an empty file. Single writer; not atomic across days for readers. Keys
    listed in ``deletes`` are removed (their days count as touched). ``period``
    partitions coarser, see :func:`with_day_partition`; for ``clustered`` see :func:`write_day_partitioned`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    finish_upsert(spark, path)
    target = read_if_present(spark, path)
    if target is None:
        write_day_partitioned(batch, path, "overwrite", time_col, period, clustered)
        return
    rows = with_day_partition(batch.select(*[c for c in target.columns if c != PARTITION_COLUMN]), time_col, period)
    # Written once: the batch may be costly, and is needed several times.
    rows.write.mode("overwrite").options(**COMPACT).parquet(_pending(path, "batch"))
    src = spark.read.schema(rows.schema).parquet(_pending(path, "batch"))
    gone = src.select(*keys)
    if deletes is not None:
        gone = gone.unionByName(deletes.select(*keys))
    # Where do the replaced rows live? Bound the lookup by the batch's key
    # range first: a pushed-down filter that skips row groups of files
    # sorted by key, before the semi join.
    lo, hi = gone.agg(F.min(keys[0]), F.max(keys[0])).first()
    replaced_days = (target.where(F.lit(False) if lo is None else F.col(keys[0]).between(F.lit(lo), F.lit(hi)))
                     .join(gone, keys, "left_semi").select(F.col(PARTITION_COLUMN).cast("date")))
    # The touched days are few (bounded by the calendar).
    touched = [r[PARTITION_COLUMN] for r in
               src.select(PARTITION_COLUMN).union(replaced_days).distinct().collect()]
    kept = target.where(in_days(touched)).join(gone, keys, "left_anti")
    content = kept.withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("date")).unionByName(src.select(*kept.columns))
    # Clustered before they are staged: sorted rows take half the room, and need no second shuffle.
    content = content if clustered else cluster_by_day(content)
    replace_days(spark, path, content.sortWithinPartitions(PARTITION_COLUMN, "id"), touched, lambda staged: staged)


def replace_days(spark: SparkSession, path: str, rows: DataFrame, days: list[dt.date | None],
                 cluster: Callable[[DataFrame], DataFrame] = cluster_by_day) -> None:
    """Make ``rows`` the whole content of the given day partitions. They may be read
    from the table itself: they are staged beside it before any day is overwritten.
    ``cluster`` deals the staged rows out to the tasks that write the days."""
    rows.write.mode("overwrite").options(**COMPACT).parquet(_pending(path, "rows"))
    if days:
        _write_pending_days(spark, path, days)
        _overwrite_days(spark, path, cluster(spark.read.schema(rows.schema).parquet(_pending(path, "rows"))), days)


def compact_days(spark: SparkSession, path: str, small_bytes: int = 8 << 20) -> list[dt.date | None]:
    """Rewrite each day partition that holds several files under ``small_bytes``
    into fewer files; other days stay untouched. Returns the days rewritten.

    Rows, repeats included, stay in their day. The rewrite makes files of the
    session's advisory partition size, at most one of them small, so that a second
    call finds nothing to do.
    """
    finish_upsert(spark, path)
    table = read_if_present(spark, path)
    if table is None:
        return []
    day = F.col(PARTITION_COLUMN).cast("date")
    files = table.groupBy(day.alias("day"), F.col("_metadata.file_path").alias("file")).agg(
        F.max("_metadata.file_size").alias("size"))
    scattered = (files.where(F.col("size") < small_bytes).groupBy("day").count().where("count > 1"))
    days = [r["day"] for r in scattered.collect()]  # bounded by the calendar
    if days:
        replace_days(spark, path, table.where(in_days(days)).withColumn(PARTITION_COLUMN, day), days)
    return days


def in_days(days: list[dt.date | None]) -> Column:
    """Rows of the given day partitions; a plain list, so that only those are read."""
    known = [d for d in days if d is not None]
    day = F.col(PARTITION_COLUMN)
    return day.isin(known) | day.isNull() if None in days else day.isin(known)

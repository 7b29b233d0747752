"""Streaming jobs over the feeds: the feed is delivered to a landing folder
as extract files, and the stream processes it from a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.cards import page_cards_frame
from shelfmark.operators.history import HISTORY_COLUMNS, history_from_versions
from shelfmark.operators.mart import MART_COLUMNS, mart_rows
from shelfmark.operators.replay import production_versions
from shelfmark.operators.state import current_state
from shelfmark.plans.pages import METRIC_COLUMNS, page_metrics_frame
from shelfmark.plans.replication import read_or_empty
from shelfmark.session import fresh_dir
from shelfmark.sources.landing import deliver
from shelfmark.sources.tables import BOOK_COLUMNS, RENT_COLUMNS, read_table
from shelfmark.streaming.history import start_book_history
from shelfmark.streaming.pages import start_page_metrics
from shelfmark.streaming.rents import start_rent_mart, start_rent_upserts

# Rows of a delivered file, the least number of files, and files per micro-batch.
ROWS_PER_FILE = 250_000
LEAST_FILES = 6
FILES_PER_BATCH = 2
# Micro-batches that a backlog of changes by key is taken in, however long it is.
UPSERT_BATCHES = 3


def _files(feed: DataFrame) -> int:
    """Files to deliver a feed in, so that a micro-batch stays bounded."""
    return max(LEAST_FILES, -(-feed.count() // ROWS_PER_FILE))


def _files_per_upsert(files: int) -> int:
    """Files per micro-batch of a stream of upserts. Each batch rewrites the days it touches, so
    the work would grow with the square of a backlog taken in batches of a fixed size."""
    return -(-files // UPSERT_BATCHES)


def stream_rent_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rents kept current by the rental change stream."""
    feed = read_table(spark, data_dir, "rent_feed")
    root, files = fresh_dir(spark, "rent-stream"), _files(feed)
    deliver(feed, f"{root}/landing", files)
    q = start_rent_upserts(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/rents",
                           feed.schema, _files_per_upsert(files))
    q.awaitTermination()
    return read_or_empty(spark, f"{root}/rents", feed, RENT_COLUMNS)


def stream_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 book history kept by the book change stream."""
    feed = read_table(spark, data_dir, "book_feed")
    root = fresh_dir(spark, "book-history-stream")
    deliver(feed, f"{root}/landing", _files(feed))
    q = start_book_history(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/history",
                           BOOK_COLUMNS, feed.schema)
    q.awaitTermination()
    none = history_from_versions(production_versions(feed.limit(0)), BOOK_COLUMNS)
    return read_or_empty(spark, f"{root}/history", none, BOOK_COLUMNS + HISTORY_COLUMNS)


def stream_rent_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rental mart kept current by rent id from the rental change stream,
    against the current book and member tables."""
    feed = read_table(spark, data_dir, "rent_feed")
    root = fresh_dir(spark, "rent-mart-stream")
    # The dimension tables the stream joins against, written once.
    for name, cols in (("book_feed", ["title"]), ("member_feed", ["name", "date_of_birth"])):
        current_state(read_table(spark, data_dir, name), columns=cols).write.parquet(f"{root}/{name}_current")
    books = spark.read.parquet(f"{root}/book_feed_current")
    members = spark.read.parquet(f"{root}/member_feed_current")
    files = _files(feed)
    deliver(feed, f"{root}/landing", files)
    q = start_rent_mart(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/rents",
                        f"{root}/mart", books, members, feed.schema, _files_per_upsert(files))
    q.awaitTermination()
    return read_or_empty(spark, f"{root}/mart", mart_rows(feed.limit(0), books, members), MART_COLUMNS)


def stream_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page metrics appended once per accepted page by the page stream."""
    pages = read_table(spark, data_dir, "metric_pages")
    root = fresh_dir(spark, "page-stream")
    deliver(pages, f"{root}/landing", _files(pages), order_col="fetched_at")
    q = start_page_metrics(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/metrics",
                           f"{root}/rejects", pages.schema, FILES_PER_BATCH)
    q.awaitTermination()
    columns = ["page_id", "url", *METRIC_COLUMNS, "created_at"]
    return read_or_empty(spark, f"{root}/metrics", page_metrics_frame(page_cards_frame(pages.limit(0))), columns)

"""Streaming laws on hand-built feeds: delivery order, repeats and restarts
do not change the result."""

from __future__ import annotations


from shelfmark.operators.state import current_state
from shelfmark.plans.streams import stream_rent_upserts
from shelfmark.sources.landing import deliver
from shelfmark.sources.tables import BOOK_COLUMNS, RENT_COLUMNS, read_day_partitioned
from shelfmark.streaming.history import batch_versions, history_changes, start_book_history
from shelfmark.streaming.rents import start_rent_upserts
from tests.helpers import BOOK_SCHEMA, RENT_SCHEMA, new_dir, ts


def _rent_feed(spark):
    rows = []
    for run in range(6):
        ext = ts(f"2024-01-0{1 + run // 3} 0{run % 3}:15:00")
        for i in range(1, 5):
            upd = None if (i == 4 and run == 0) else ts(f"2024-01-01 0{run % 3}:0{i}:00")
            rows.append((i, i * 10 + run, 1, ts("2024-01-01 00:00:00"), None, ts("2024-01-01 00:00:00"), upd, ext))
    return spark.createDataFrame(rows, RENT_SCHEMA)


def test_rent_stream_ignores_delivery_order_and_repeats(spark):
    feed = _rent_feed(spark)
    root = new_dir("rent-stream")
    late_first = feed.where("extracted_at >= TIMESTAMP_NTZ'2024-01-02 00:00:00'")
    early = feed.where("extracted_at < TIMESTAMP_NTZ'2024-01-02 00:00:00'")
    deliver(late_first, root + "/landing", 2)
    start_rent_upserts(spark, root + "/landing", root + "/cp", root + "/rents", feed.schema, 1).awaitTermination()
    deliver(early, root + "/landing", 2)
    deliver(feed, root + "/landing", 1)
    start_rent_upserts(spark, root + "/landing", root + "/cp", root + "/rents", feed.schema, 1).awaitTermination()
    got = sorted(tuple(r) for r in read_day_partitioned(spark, root + "/rents", RENT_COLUMNS).collect())
    assert got == sorted(tuple(r) for r in current_state(feed).collect())


def test_book_history_stream_in_two_deliveries_equals_one_pass(spark):
    rows = []
    for run, (stock, upd) in enumerate([(1, "00:00"), (2, "01:00"), (2, "01:00"), (3, "00:30"), (4, "03:00")]):
        rows.append((1, "t", "a", "g", 2000, stock, ts("2024-01-01 00:00:00"), ts(f"2024-01-01 {upd}:00"),
                     ts(f"2024-01-01 0{run}:15:00")))
    feed = spark.createDataFrame(rows, BOOK_SCHEMA)
    root = new_dir("book-history")
    deliver(feed.where("extracted_at <= TIMESTAMP_NTZ'2024-01-01 02:15:00'"), root + "/landing", 1)
    start_book_history(spark, root + "/landing", root + "/cp", root + "/h", BOOK_COLUMNS, feed.schema).awaitTermination()
    deliver(feed.where("extracted_at > TIMESTAMP_NTZ'2024-01-01 02:15:00'"), root + "/landing", 1)
    start_book_history(spark, root + "/landing", root + "/cp", root + "/h", BOOK_COLUMNS, feed.schema).awaitTermination()
    cols = BOOK_COLUMNS + ["valid_from", "valid_to"]
    got = sorted(tuple(r) for r in read_day_partitioned(spark, root + "/h", cols).collect())
    one = history_changes(None, batch_versions(feed, BOOK_COLUMNS), BOOK_COLUMNS).select(*cols)
    assert got == sorted(tuple(r) for r in one.collect())
    # Stock 3 came with an older updated_at than the open version: no version.
    assert [r[5] for r in sorted(got, key=lambda r: r[-2])] == [1, 2, 4]


def test_page_stream_appends_each_page_once(spark):
    import datetime as dt

    from shelfmark.streaming.pages import start_page_metrics
    from tests.test_cards_and_payloads import card, page

    nine = [card(f"m{k}", f"{k}") for k in range(1, 10)]
    rows = [(i, "u", dt.datetime(2024, 1, i), page(nine)) for i in range(1, 4)]
    rows.append((4, "u", dt.datetime(2024, 1, 4), "<p>no cards</p>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, html string")
    root = new_dir("page-stream")
    deliver(pages, root + "/landing", 1, order_col="fetched_at")
    deliver(pages.where("page_id = 2"), root + "/landing", 1, order_col="fetched_at")
    args = (root + "/landing", root + "/cp", root + "/metrics", root + "/rejects", pages.schema, 1)
    start_page_metrics(spark, *args).awaitTermination()
    deliver(pages, root + "/landing", 1, order_col="fetched_at")
    start_page_metrics(spark, *args).awaitTermination()
    metrics = spark.read.parquet(root + "/metrics").collect()
    assert sorted(r["page_id"] for r in metrics) == [1, 2, 3]
    assert [r["page_id"] for r in spark.read.parquet(root + "/rejects").collect()] == [4]


def test_a_long_backlog_of_rents_is_taken_in_few_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfmark.plans.streams.ROWS_PER_FILE", 2)
    feed, started = _rent_feed(spark), []
    feed.write.parquet(f"{tmp_path}/rent_feed.parquet")
    start = start_rent_upserts
    monkeypatch.setattr("shelfmark.plans.streams.start_rent_upserts", lambda *args: started.append(start(*args)) or started[0])
    got = sorted(tuple(r) for r in stream_rent_upserts(spark, str(tmp_path)).collect())
    assert got == sorted(tuple(r) for r in current_state(feed).collect())
    assert 1 < len([p for p in started[0].recentProgress if p.numInputRows]) <= 3

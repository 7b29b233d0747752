"""Repair and checks of stored models, totals of all sites, and registrations of tables."""

from __future__ import annotations

import datetime as dt
import os
from itertools import groupby

import pytest

from shelfmark.plans import models, pages, upkeep
from shelfmark.operators.state import current_state
from shelfmark.sources.catalog import drop_table, register_table
from tests.helpers import files_under, new_dir


def test_a_second_recovery_corrects_nothing(spark, data_root):
    folder, root = os.path.join(data_root, "sf0.001"), new_dir("recovery")
    reload = {t: current_state(feed) for t, feed in models.read_feeds(spark, folder).items()}
    models.rebuild(models.incremental_mart_frame(spark, folder), f"{root}/mart_rent_transactions")
    assert not upkeep.recover_from_reload(spark, reload, root).isEmpty()
    assert upkeep.recover_from_reload(spark, reload, root).isEmpty()
    assert spark.read.parquet(f"{root}/rents").count() == reload["rents"].count()


def test_checks_count_and_keep_failing_rows(spark):
    root = new_dir("models")
    rows = {
        "dim_books": ([(1,), (1,), (1,), (2,), (2,), (None,)], "id long"), "dim_members": ([(7,)], "id long"),
        "dim_genre": ([("Poetry",), ("poetry",), (None,)], "genre string"),
        "fct_rent_transactions": ([(1, 1, 7), (2, 9, 7), (3, 9, None), (4, None, 8)], "id long, book_id long, library_member_id long")}
    for name, key in upkeep.MODEL_KEYS.items():
        data, schema = rows.get(name, ([(1,)], f"{key} long"))
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}")
    got = {(r["table_name"], r["column_name"], r["test"]): r["failures"] for r in upkeep.check_models(spark, root, f"{root}/failures").collect()}
    assert len(got) == 24
    assert {k: n for k, n in got.items() if n} == {
        ("dim_books", "id", "unique"): 2, ("dim_books", "id", "not_null"): 1, ("dim_genre", "genre", "not_null"): 1,
        ("fct_rent_transactions", "book_id", "relationships"): 2, ("fct_rent_transactions", "library_member_id", "relationships"): 1}
    kept = spark.read.parquet(f"{root}/failures/fct_rent_transactions-book_id-relationships")
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]


def test_totals_carry_each_site_over_missed_days(spark, data_root):
    series = pages.metric_daily_series(spark, os.path.join(data_root, "sf0.001")).collect()
    by_site = {u: sorted(rows, key=lambda r: r["day"]) for u, rows in groupby(sorted(series, key=lambda r: r["url"]), lambda r: r["url"])}
    day, last = min(r["day"] for r in series), max(r["day"] for r in series)
    expected = []
    while day <= last:
        latest = [seen[-1] for rows in by_site.values() if (seen := [r for r in rows if r["day"] <= day])]
        expected.append((day, len(latest), sum(r["day"] == day for r in latest), *(sum(r[m] for r in latest) for m in pages.METRIC_COLUMNS)))
        day += dt.timedelta(days=1)
    assert sorted(map(tuple, pages.platform_totals_daily(spark, os.path.join(data_root, "sf0.001")).collect())) == expected
    gaps = spark.createDataFrame([("a", dt.date(2024, 1, 1), *[1] * 9), ("b", dt.date(2024, 1, 4), *[5] * 9), ("a", dt.date(2024, 1, 5), *[2] * 9)],
                                 "url string, day date, " + ", ".join(f"{m} long" for m in pages.METRIC_COLUMNS))
    assert [(r["platforms"], r["captured"], r[pages.METRIC_COLUMNS[0]]) for r in pages.platform_totals_frame(gaps).orderBy("day").collect()] == [
        (1, 1, 1), (1, 0, 1), (1, 0, 1), (2, 1, 6), (2, 1, 7)]
    assert pages.platform_totals_frame(gaps.limit(0)).count() == 0


def test_dropping_a_table_keeps_its_files_and_may_be_repeated(spark):
    path = new_dir("registered") + "/t"
    spark.range(3).write.parquet(path)
    register_table(spark, "default.registered_here", path)
    assert spark.table("default.registered_here").count() == 3
    for _ in range(2):
        drop_table(spark, "default.registered_here")
        assert not spark.catalog.tableExists("default.registered_here")
    assert files_under(path) and spark.read.parquet(path).count() == 3
    spark.range(1).write.mode("overwrite").saveAsTable("default.managed_here")
    with pytest.raises(ValueError):
        drop_table(spark, "default.managed_here")
    spark.sql("DROP TABLE default.managed_here")

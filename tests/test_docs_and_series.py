"""Catalog descriptions, and the daily metric changes against a brute-force
difference of the daily series."""

from __future__ import annotations

import os

from shelfmark.plans import docs, pages


def test_descriptions_are_stored_in_the_catalog(spark, data_root):
    described = docs.publish_model_docs(spark, os.path.join(data_root, "sf0.001"), database="docs_test")
    rows = described.collect()
    data_cols = [r for r in rows if r["column_name"] != "created_date"]
    assert {r["table_name"] for r in rows} == {f"docs_test.{n}" for n in docs.MODEL_DOCS}
    assert all(r["description"] for r in data_cols)
    comment = spark.sql("DESCRIBE TABLE EXTENDED docs_test.dim_books").where("col_name = 'Comment'").first()
    assert comment is not None and "Books of the library" in comment["data_type"]


def test_daily_changes_equal_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    series = pages.metric_daily_series(spark, d).collect()
    by_url: dict = {}
    for r in series:
        by_url.setdefault(r["url"], []).append(r)
    expected = {}
    for url, rows in by_url.items():
        rows.sort(key=lambda r: r["day"])
        for prev, cur in zip(rows, rows[1:]):
            expected[(url, cur["day"])] = (prev["day"], *[
                None if cur[m] is None or prev[m] is None else cur[m] - prev[m] for m in pages.METRIC_COLUMNS])
    got = {(r["url"], r["day"]): tuple(r)[2:] for r in pages.metric_daily_changes(spark, d).collect()}
    assert got == expected
    assert all(r["page_id"] is not None for r in series)

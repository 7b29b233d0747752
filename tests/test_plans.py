"""Plan checks: scans read only what they use, filters reach the scan, and
Python runs on executors only for page parsing."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from shelfmark.plans import pages, reports
from shelfmark.sources.tables import write_day_partitioned
from tests.helpers import new_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_are_pruned(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(reports.member_rental_summary(spark, d))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("book_id" not in s and "name" not in s for s in schemas)
    for job in (reports.orphan_rents, reports.rentals_by_genre_weekday, reports.top_rented_books):
        text = _plan(job(spark, d))
        assert "PythonUDF" not in text and "MapInPandas" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_only_page_parsing_runs_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert "MapInPandas" in _plan(pages.page_cards(spark, d))


def test_key_range_filter_reaches_the_scan(spark):
    path = new_dir("plan") + "/t"
    df = spark.range(0, 100).select("id", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("created_at"))
    write_day_partitioned(df, path, "overwrite")
    probe = spark.read.parquet(path).where(F.col("id").between(10, 20)).select("created_date")
    plan = _plan(probe)
    assert "GreaterThanOrEqual(id,10)" in plan and "LessThanOrEqual(id,20)" in plan

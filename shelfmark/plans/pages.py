"""Metric series from stored statistics pages.

Each accepted page -- html present, container found, exactly nine cards, each
with an amount holding an ASCII digit -- yields one row of nine metrics,
assigned to fixed columns by card position; labels are not used for the
assignment, which is why :func:`page_label_audit` exists. Other pages go to a
rejects output with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators.cards import metrics_by_position, page_cards_frame, page_status
from shelfmark.operators.state import newest_per_key
from shelfmark.session import fresh_dir
from shelfmark.sources.tables import read_table

# Metric columns of the series, in card order.
METRIC_COLUMNS = [
    "total_fund_recipients", "total_cur_year_fund_recipients", "current_active_fund_recipients",
    "total_fund_providers", "total_cur_year_fund_providers", "current_active_fund_providers",
    "total_fund_accumulated", "total_cur_year_fund_accumulated", "current_active_fund_accumulated",
]


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_cards_frame(read_table(spark, data_dir, "metric_pages"))


def page_metrics_frame(cards: DataFrame) -> DataFrame:
    """Accepted pages as metric rows: page_id, url, the nine metrics, created_at."""
    wide = metrics_by_position(cards, METRIC_COLUMNS)
    return wide.select("page_id", "url", *METRIC_COLUMNS, F.col("fetched_at").alias("created_at"))


def rejects_frame(cards: DataFrame) -> DataFrame:
    """Pages that cannot yield the nine metrics: page_id, url, fetched_at, reason, n_cards."""
    return (page_status(cards).where(F.col("reason").isNotNull())
            .select("page_id", "url", "fetched_at", "reason", "n_cards"))


def extract_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted pages' metrics to the metrics table and rejected pages
    to the rejects table; return the metrics table."""
    root = fresh_dir(spark, "page-metrics")
    cards = _cards(spark, data_dir).cache()
    page_metrics_frame(cards).write.mode("append").parquet(f"{root}/metrics")
    rejects_frame(cards).write.mode("append").parquet(f"{root}/rejects")
    cards.unpersist()
    return spark.read.parquet(f"{root}/metrics")


def page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card of every page that has html and a container."""
    return (_cards(spark, data_dir).where(F.col("pos").isNotNull())
            .select("page_id", "url", "fetched_at", "pos", "label", "amount_text", "amount"))


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that cannot yield the nine metrics, with the first reason found."""
    return rejects_frame(_cards(spark, data_dir))


def daily_series_frame(cards: DataFrame) -> DataFrame:
    """Per url and day, the accepted page fetched last (ties to the larger page_id)."""
    wide = metrics_by_position(cards, METRIC_COLUMNS).withColumn("day", F.to_date("fetched_at"))
    latest = newest_per_key(wide, ["url", "day"], ("fetched_at", "page_id"))
    return latest.select("url", "day", "page_id", "fetched_at", *METRIC_COLUMNS)


def metric_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metrics row per site and day: the last accepted capture of the day."""
    return daily_series_frame(_cards(spark, data_dir))


def metric_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each metric per site, against the nearest earlier day.

    The window runs per site over one row per day, so its size is bounded by
    the calendar, not by how often a site is fetched.
    """
    series = daily_series_frame(_cards(spark, data_dir))
    by_site = Window.partitionBy("url").orderBy("day")
    diffs = [(F.col(m) - F.lag(m).over(by_site)).alias(f"d{i}")
             for i, m in enumerate(METRIC_COLUMNS, start=1)]
    out = series.select("url", "day", F.lag("day").over(by_site).alias("prev_day"), *diffs)
    return out.where(F.col("prev_day").isNotNull())


def platform_totals_frame(series: DataFrame) -> DataFrame:
    """Sum of each metric over all sites for every day from the first to the last of
    ``series`` (a row per url and day), each site with its latest values so far.

    A site changes the totals only on days with a capture, by the difference to its
    capture before, so captures are summed by day and the totals run over the days.
    """
    by_site = Window.partitionBy("url").orderBy("day")
    steps = series.select("day", F.lag("day").over(by_site).isNull().cast("long").alias("platforms"), F.lit(1).cast("long").alias("captured"),
                          *((F.col(m) - F.coalesce(F.lag(m).over(by_site), F.lit(0))).alias(m) for m in METRIC_COLUMNS))
    sums = ["platforms", "captured", *METRIC_COLUMNS]
    by_day = steps.groupBy("day").agg(*(F.sum(c).alias(c) for c in sums))
    days = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row a day
    filled = days.join(by_day, "day", "left").select("day", *(F.coalesce(c, F.lit(0)).alias(c) for c in sums))
    return filled.select("day", F.sum("platforms").over(so_far).alias("platforms"), "captured",
                         *(F.sum(m).over(so_far).alias(m) for m in METRIC_COLUMNS))


def platform_totals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined metrics of all sites for every day, without gaps."""
    return platform_totals_frame(daily_series_frame(_cards(spark, data_dir)))


def page_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, card position and label: how many distinct pages show it."""
    cards = _cards(spark, data_dir).where(F.col("pos").isNotNull())
    return (cards.groupBy("url", "pos", "label")
            .agg(F.count_distinct("page_id").alias("pages")))

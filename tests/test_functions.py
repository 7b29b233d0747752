"""Column functions and small operators on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfmark.functions.calendar import age_in_years, days_crossed, ntz, wall_clock_to_instant, weekday_name
from shelfmark.functions.numbers import digits_to_long, text_to_long
from shelfmark.operators.keys import continue_ids, sample_parents
from shelfmark.operators.state import newest_per_key
from shelfmark.operators.typing import infer_types, text_to_wall_clock
from shelfmark.plans.models import dim_genre_frame


def test_calendar_functions(spark):
    row = spark.range(1).select(
        age_in_years(ntz("2000-12-31 00:00:00"), ntz("2025-02-02 00:00:00")).alias("age"),
        days_crossed(ntz("2025-02-02 23:30:00"), ntz("2025-02-03 00:30:00")).alias("days"),
        days_crossed(ntz("2025-02-03 00:30:00"), ntz("2025-02-02 23:30:00")).alias("back"),
        weekday_name(ntz("2025-02-02 10:00:00")).alias("day"),
    ).first()
    assert (row["age"], row["days"], row["back"], row["day"]) == (25, 1, -1, "Sunday")


def test_wall_clock_to_instant_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            v = spark.range(1).select(F.unix_seconds(
                wall_clock_to_instant(ntz("2025-02-02 03:00:00.5"))).alias("s")).first()["s"]
            seen.add(v)
        assert seen == {1738440000}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_digit_and_number_reading(spark):
    df = spark.createDataFrame([("Rp 1.234.567",), ("-12,5",), ("n/a",), (None,)], "t string")
    assert [r[0] for r in df.select(digits_to_long(F.col("t"))).collect()] == [1234567, 125, None, None]
    df = spark.createDataFrame([(" 1987.0 ",), ("-3",), ("12.5",), ("1d",), ("NA",), ("-",)], "t string")
    assert [r[0] for r in df.select(text_to_long(F.col("t"))).collect()] == [1987, -3, None, None, None, None]


def test_text_times(spark):
    df = spark.createDataFrame([("2024-01-05 10:22:31",), ("2024-01-05T10:22:31+07:00",),
                                ("05/01/2024 10:22",), ("1984",), ("31/02/2024 10:00",)], "t string")
    got = [r[0] for r in df.select(text_to_wall_clock(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 5, 10, 22, 31), dt.datetime(2024, 1, 5, 10, 22, 31),
                   dt.datetime(2024, 1, 5, 10, 22), None, None]


def test_whole_column_inference(spark):
    columns = {"a": ["1", "2"], "b": ["1", "2.5"], "c": ["1", None], "d": ["2025-02-02"],
               "e": ["1", "x"], "f": ["1d"], "g": ["1984", "2025-02-02"], "h": [None]}
    # One row per position; each column keeps its own values, padded with NULL.
    width = max(len(v) for v in columns.values())
    padded = [("f1", *[(columns[c] + [None] * width)[i] for c in columns]) for i in range(width)]
    table = spark.createDataFrame(padded, "file string, " + ", ".join(f"{c} string" for c in columns))
    got = {r["column_name"]: r["inferred_type"] for r in infer_types(table, "file", list(columns)).collect()}
    assert got == {"a": "BIGINT", "b": "DOUBLE", "c": "BIGINT", "d": "TIMESTAMP_NTZ",
                   "e": "STRING", "f": "STRING", "g": "STRING", "h": "STRING"}


def test_genre_counts_give_the_null_group_zero(spark):
    books = spark.createDataFrame([("a",), ("a",), (None,)], "genre string")
    assert {r[0]: r[1] for r in dim_genre_frame(books).collect()} == {"a": 2, None: 0}


def test_newest_per_key_orders_nulls_lowest_and_ties_by_run(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "null", None, t), (1, "old", t, t),
                                (1, "late run", t, t + dt.timedelta(hours=1)), (2, "only", None, t)],
                               "id long, v string, updated_at timestamp_ntz, extracted_at timestamp_ntz")
    got = {r["id"]: r["v"] for r in newest_per_key(df).collect()}
    assert got == {1: "late run", 2: "only"}


def test_dense_ids_continue_after_the_largest(spark):
    df = spark.createDataFrame([(10,), (30,), (20,)], "k long")
    got = sorted((r["k"], r["new_id"]) for r in continue_ids(df, "k", 5).collect())
    assert got == [(10, 6), (20, 7), (30, 8)]


def test_sampled_parents_exist_and_ignore_partitioning(spark):
    parents = spark.createDataFrame([(1,), (2,), (5,), (None,)], "id long")
    children = spark.range(0, 500).withColumnRenamed("id", "rid")
    a = sample_parents(children.repartition(1), "rid", parents, "id", "pid", 7)
    b = sample_parents(children.repartition(7), "rid", parents, "id", "pid", 7)
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect())
    assert {r[1] for r in ra} <= {1, 2, 5} and len({r[1] for r in ra}) == 3


def test_wall_clock_of_a_zone(spark):
    from shelfmark.functions.calendar import format_seconds, today_in_zone

    row = spark.range(1).select(today_in_zone("Asia/Jakarta").alias("there"), today_in_zone("UTC").alias("here"),
                                format_seconds(today_in_zone("UTC")).alias("text")).first()
    assert (row["there"] - row["here"]).total_seconds() == 7 * 3600 and row["text"] == str(row["here"])[:19]

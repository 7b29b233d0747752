"""Approximate reports against exact answers, within their stated bounds."""

from __future__ import annotations

import math
import os

import duckdb

from shelfmark.plans import reports

CURRENT = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                                       extracted_at DESC) rn FROM '{d}/rent_feed.parquet') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                                  extracted_at DESC) rn FROM '{d}/book_feed.parquet') WHERE rn = 1),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                                  extracted_at DESC) rn FROM '{d}/member_feed.parquet') WHERE rn = 1)
"""


def test_distinct_renters_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = dict(duckdb.sql(CURRENT.format(d=d) + """
        SELECT CAST(rent_date AS DATE), count(DISTINCT library_member_id) FROM r
        WHERE rent_date IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["day"]: r["renters"] for r in reports.approx_distinct_renters_daily(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 1:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_rental_length_quantiles_within_one_percent_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(CURRENT.format(d=d) + """
        SELECT b.genre, date_diff('day', CAST(r.rent_date AS DATE), CAST(r.return_date AS DATE)) AS days
        FROM r JOIN b ON r.book_id = b.id JOIN m ON r.library_member_id = m.id
        WHERE r.rent_date IS NOT NULL AND r.return_date IS NOT NULL""").fetchall()
    groups: dict = {}
    for genre, days in rows:
        groups.setdefault(genre, []).append(days)
    got = {r["genre"]: r for r in reports.approx_rental_length_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for genre, values in groups.items():
        values.sort()
        n = len(values)
        assert got[genre]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[genre][col]
            # Ranks (1-based) this value occupies in the sorted group.
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

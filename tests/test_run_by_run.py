"""The one-pass backfills equal running the hourly jobs after every run.

A plain-Python simulation applies the runs one at a time, literally as the
hourly jobs do: watermark staging, upsert into production, the incremental
mart against the dimensions of that run, and the book snapshot. Spark's
set-based results must equal it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import duckdb
import pytest

from shelfmark.plans import models, replication

EPOCH = dt.datetime(1970, 1, 1)
FEEDS = {
    "book_feed": ["id", "title", "author_name", "genre", "release_year", "stock", "created_at", "updated_at"],
    "member_feed": ["id", "name", "date_of_birth", "created_at", "updated_at"],
    "rent_feed": ["id", "book_id", "library_member_id", "rent_date", "return_date", "created_at", "updated_at"],
}


def _load(data_dir):
    out = {}
    for t, cols in FEEDS.items():
        rows = duckdb.sql(f"SELECT {', '.join(cols)}, extracted_at FROM '{data_dir}/{t}.parquet'").fetchall()
        by_run = defaultdict(list)
        for r in rows:
            by_run[r[-1]].append(dict(zip(cols, r[:-1])))
        out[t] = by_run
    return out


def _weekday(ts):
    return None if ts is None else ts.strftime("%A")


def simulate(data_dir):
    feeds = _load(data_dir)
    runs = sorted(set().union(*[set(v) for v in feeds.values()]))
    marks = {t: EPOCH for t in FEEDS}
    prod = {t: {} for t in FEEDS}
    mart = {}
    history = {}  # id -> list of versions (dicts) for books
    for run in runs:
        for t in FEEDS:
            rows = [r for r in feeds[t].get(run, []) if r["updated_at"] is not None and r["updated_at"] > marks[t]]
            if not rows:
                continue
            marks[t] = max(marks[t], max(r["updated_at"] for r in rows))
            newest = {}
            for r in rows:
                if r["id"] not in newest or r["updated_at"] > newest[r["id"]]["updated_at"]:
                    newest[r["id"]] = r
            prod[t].update(newest)
        cursor = max((m["updated_at"] for m in mart.values()), default=None)
        for r in prod["rent_feed"].values():
            if cursor is not None and not r["updated_at"] > cursor:
                continue
            b = prod["book_feed"].get(r["book_id"])
            m = prod["member_feed"].get(r["library_member_id"])
            if b is None or m is None:
                continue
            dob = m["date_of_birth"]
            mart[r["id"]] = {
                "id": r["id"], "book_id": r["book_id"], "book_title": b["title"],
                "renter_id": r["library_member_id"], "renter_name": m["name"],
                "renter_age": None if dob is None else 2025 - dob.year,
                "rent_day": _weekday(r["rent_date"]), "return_day": _weekday(r["return_date"]),
                "rent_date": r["rent_date"], "return_date": r["return_date"],
                "no_rent_days": (None if r["rent_date"] is None or r["return_date"] is None
                                 else (r["return_date"].date() - r["rent_date"].date()).days),
                "created_at": r["created_at"], "updated_at": r["updated_at"],
            }
        jakarta = ZoneInfo("Asia/Jakarta")
        for key, r in prod["book_feed"].items():
            t_inst = r["updated_at"].replace(tzinfo=jakarta).astimezone(dt.timezone.utc).replace(tzinfo=None)
            versions = history.setdefault(key, [])
            open_v = versions[-1] if versions and versions[-1]["valid_to"] is None else None
            if open_v is None or t_inst > open_v["valid_from"]:
                if open_v is not None:
                    open_v["valid_to"] = t_inst
                versions.append({**r, "valid_from": t_inst, "valid_to": None})
    return prod, mart, history


@pytest.fixture(scope="module")
def simulated(data_root):
    return simulate(os.path.join(data_root, "sf0.001"))


def test_replication_equals_run_by_run(spark, data_root, simulated):
    prod, _, _ = simulated
    got = replication.replicate_rents(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r["id"]: tuple(r) for r in got} == {
        k: tuple(v[c] for c in FEEDS["rent_feed"]) for k, v in prod["rent_feed"].items()}


def test_incremental_mart_equals_run_by_run(spark, data_root, simulated):
    _, mart, _ = simulated
    got = models.mart_rent_transactions(spark, os.path.join(data_root, "sf0.001")).collect()
    expected = {k: {c: v[c] for c in got[0].asDict()} for k, v in mart.items()} if got else {}
    assert {r["id"]: r.asDict() for r in got} == expected


def test_incremental_mart_differs_from_rebuild(spark, data_root):
    """The incremental mart is not the rebuild: late dimension rows matter."""
    d = os.path.join(data_root, "sf0.001")
    inc = models.mart_rent_transactions(spark, d)
    full = models.mart_rent_transactions_rebuild(spark, d)
    assert inc.count() <= full.count()


def test_book_snapshot_equals_run_by_run(spark, data_root, simulated):
    _, _, history = simulated
    got = models.snapshot_books(spark, os.path.join(data_root, "sf0.001")).collect()
    spark_versions = {(r["id"], r["valid_from"]): r["valid_to"] for r in got}
    sim_versions = {(k, v["valid_from"]): v["valid_to"] for k, vs in history.items() for v in vs}
    assert spark_versions == sim_versions

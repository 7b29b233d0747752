"""Write strategies on real Parquet tables: upsert, watermark append,
incremental models, history, backfill."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.operators.upsert import BatchRejected, resolve_batch
from shelfmark.plans.models import refresh_history, refresh_incremental
from shelfmark.plans.replication import (backfill_days, replicate_feed, stage_feed,
                                         upsert_from_staging)
from shelfmark.sources.tables import (BOOK_COLUMNS, read_day_partitioned, table_exists,
                                      upsert_partitioned, write_day_partitioned)
from tests.helpers import BOOK_SCHEMA, files_under, new_dir, ts

T0 = ts("2024-01-01 00:15:00")


def book(i, stock, created, updated, run, title="t"):
    return (i, title, "a", "g", 2000, stock, ts(created) if created else None,
            ts(updated) if updated else None, ts(run))


def test_upsert_moves_a_key_between_days(spark):
    path = new_dir("upsert") + "/t"
    rows = [book(1, 5, "2024-01-01 10:00:00", "2024-01-01 10:00:00", "2024-01-01 11:15:00"),
            book(2, 6, "2024-01-02 10:00:00", "2024-01-02 10:00:00", "2024-01-02 11:15:00"),
            book(3, 7, "2024-01-03 10:00:00", "2024-01-03 10:00:00", "2024-01-03 11:15:00")]
    df = spark.createDataFrame(rows, BOOK_SCHEMA).drop("extracted_at")
    write_day_partitioned(df, path, "overwrite")
    day3_files = {p: m for p, m in files_under(path).items() if "2024-01-03" in p}
    # Key 1 moves to Jan 2 and its value becomes NULL; key 4 is new.
    batch = spark.createDataFrame([
        (1, "t", "a", "g", 2000, None, ts("2024-01-02 09:00:00"), ts("2024-01-05 00:00:00")),
        (4, "t", "a", "g", 2000, 9, ts("2024-01-04 09:00:00"), ts("2024-01-05 00:00:00"))],
        BOOK_SCHEMA.rsplit(",", 1)[0])
    upsert_partitioned(spark, batch, path, "id")
    got = {r["id"]: r for r in read_day_partitioned(spark, path, BOOK_COLUMNS).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["stock"] is None and got[1]["created_at"] == ts("2024-01-02 09:00:00")
    assert spark.read.parquet(path).where("created_date = DATE'2024-01-01'").count() == 0
    assert {p: m for p, m in files_under(path).items() if "2024-01-03" in p} == day3_files


def test_broken_upsert_is_completed_by_the_next_run(spark, monkeypatch):
    import shelfmark.sources.tables as tables

    root = new_dir("broken-upsert")
    first = spark.createDataFrame([book(1, 5, "2024-01-01 10:00:00", "2024-01-01 10:00:00", "2024-01-01 11:15:00"),
                                   book(2, 6, "2024-01-02 10:00:00", "2024-01-02 10:00:00", "2024-01-02 11:15:00")], BOOK_SCHEMA)
    replicate_feed(spark, first, f"{root}/staging", f"{root}/books", BOOK_COLUMNS)
    moved = spark.createDataFrame([book(1, 9, "2024-01-03 10:00:00", "2024-01-03 10:00:00", "2024-01-03 11:15:00")], BOOK_SCHEMA)

    def broken(*args):
        raise RuntimeError("made up for the test: lost between the overwrite and the emptied day")
    with monkeypatch.context() as m:
        m.setattr(tables, "_write_empty_day", broken)
        with pytest.raises(RuntimeError):
            replicate_feed(spark, moved, f"{root}/staging", f"{root}/books", BOOK_COLUMNS)
    assert read_day_partitioned(spark, f"{root}/books", BOOK_COLUMNS).count() == 3
    assert replicate_feed(spark, moved, f"{root}/staging", f"{root}/books", BOOK_COLUMNS)
    got = read_day_partitioned(spark, f"{root}/books", BOOK_COLUMNS).select("id", "stock").collect()
    assert sorted(map(tuple, got)) == [(1, 9), (2, 6)]
    assert not replicate_feed(spark, moved, f"{root}/staging", f"{root}/books", BOOK_COLUMNS)


def test_only_touched_days_are_read(spark):
    import datetime as dt

    from shelfmark.sources.tables import in_days

    path = new_dir("days") + "/t"
    write_day_partitioned(spark.createDataFrame([book(i, i, f"2024-01-0{i} 10:00:00", None, "2024-01-09 11:15:00") for i in (1, 2, 3)],
                                                BOOK_SCHEMA), path)
    df = spark.read.parquet(path).where(in_days([dt.date(2024, 1, 2), None]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert [r["id"] for r in df.collect()] == [2]


def test_batch_with_null_or_conflicting_keys_is_rejected(spark):
    schema = "id long, v string, updated_at timestamp_ntz, extracted_at timestamp_ntz"
    with pytest.raises(BatchRejected):
        resolve_batch(spark.createDataFrame([(None, "x", T0, T0)], schema), "id",
                      ("updated_at", "extracted_at"))
    with pytest.raises(BatchRejected):
        resolve_batch(spark.createDataFrame([(1, "x", T0, T0), (1, "y", T0, T0)], schema), "id")
    ordered = resolve_batch(spark.createDataFrame(
        [(1, "old", T0, T0), (1, "new", ts("2024-01-02 00:00:00"), T0), (1, "new", ts("2024-01-02 00:00:00"), T0)],
        schema), "id", ("updated_at", "extracted_at"))
    assert [r["v"] for r in ordered.collect()] == ["new"]


def _feed(spark):
    # Run 1: two books. Run 2: book 1 updated, a late row of book 2 (behind),
    # a NULL cursor, an exact repeat. Run 3: book 2 edited with a tie.
    rows = [
        book(1, 1, "2024-01-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 00:15:00"),
        book(2, 1, "2024-01-01 00:05:00", "2024-01-01 00:05:00", "2024-01-01 00:15:00"),
        book(1, 2, "2024-01-01 00:00:00", "2024-01-01 01:00:00", "2024-01-01 01:15:00"),
        book(1, 2, "2024-01-01 00:00:00", "2024-01-01 01:00:00", "2024-01-01 01:15:00"),
        book(2, 9, "2024-01-01 00:05:00", "2024-01-01 00:01:00", "2024-01-01 01:15:00"),
        book(3, 1, "2024-01-01 00:30:00", None, "2024-01-01 01:15:00"),
        book(2, 3, "2024-01-01 00:05:00", "2024-01-01 01:00:00", "2024-01-01 02:15:00"),
        book(4, 1, "2024-01-03 00:00:00", "2024-01-03 00:00:00", "2024-01-03 00:15:00"),
    ]
    return spark.createDataFrame(rows, BOOK_SCHEMA)


def test_replication_run_by_run_equals_one_pass(spark):
    feed = _feed(spark)
    one = new_dir("one")
    replicate_feed(spark, feed, one + "/stg", one + "/prod", BOOK_COLUMNS)
    each = new_dir("each")
    for (run,) in feed.select("extracted_at").distinct().orderBy("extracted_at").collect():
        replicate_feed(spark, feed.where(F.col("extracted_at") == run), each + "/stg", each + "/prod",
                       BOOK_COLUMNS)
    a = sorted(tuple(r) for r in read_day_partitioned(spark, one + "/prod", BOOK_COLUMNS).collect())
    b = sorted(tuple(r) for r in read_day_partitioned(spark, each + "/prod", BOOK_COLUMNS).collect())
    assert a == b
    assert {r[0]: r[5] for r in a} == {1: 2, 2: 1, 4: 1}
    # Staging kept the exact repeat and dropped the late, tied and NULL rows.
    assert spark.read.parquet(one + "/stg").count() == 5


def test_replaying_a_run_changes_nothing_and_empty_runs_create_no_table(spark):
    feed = _feed(spark)
    root = new_dir("replay")
    replicate_feed(spark, feed, root + "/stg", root + "/prod", BOOK_COLUMNS)
    before = files_under(root)
    assert stage_feed(spark, feed.where("extracted_at = TIMESTAMP_NTZ'2024-01-01 01:15:00'"), root + "/stg") is False
    assert upsert_from_staging(spark, root + "/stg", root + "/prod", BOOK_COLUMNS) is False
    assert files_under(root) == before
    empty_root = new_dir("empty")
    assert stage_feed(spark, feed.where("false"), empty_root + "/stg") is False
    assert not table_exists(spark, empty_root + "/stg")


def test_retry_after_failure_between_staging_and_upsert(spark):
    feed = _feed(spark)
    root = new_dir("retry")
    runs = [r[0] for r in feed.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    replicate_feed(spark, feed.where(F.col("extracted_at") == runs[0]), root + "/stg", root + "/prod", BOOK_COLUMNS)
    stage_feed(spark, feed.where(F.col("extracted_at") == runs[1]), root + "/stg")
    replicate_feed(spark, feed.where(F.col("extracted_at") == runs[1]), root + "/stg", root + "/prod", BOOK_COLUMNS)
    got = {r["id"]: r["stock"] for r in read_day_partitioned(spark, root + "/prod", BOOK_COLUMNS).collect()}
    assert got == {1: 2, 2: 1}
    assert spark.read.parquet(root + "/stg").count() == 4


def test_incremental_model_treats_an_empty_table_as_first_build(spark):
    feed = _feed(spark).drop("extracted_at").where("updated_at IS NOT NULL")
    path = new_dir("model") + "/m"
    write_day_partitioned(feed.where("false"), path, "overwrite")
    source = feed.groupBy("id").agg(F.max_by(F.struct(*BOOK_COLUMNS), "updated_at").alias("r")).select("r.*")
    assert refresh_incremental(spark, source, path) is True
    assert read_day_partitioned(spark, path, BOOK_COLUMNS).count() == 3
    assert refresh_incremental(spark, source, path) is False


def test_history_intervals_over_three_runs(spark):
    path = new_dir("history") + "/h"
    schema = BOOK_SCHEMA.rsplit(",", 1)[0]
    run1 = spark.createDataFrame([book(1, 1, "2024-01-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 00:15:00")[:-1]], schema)
    run2 = spark.createDataFrame([book(1, 2, "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-02 00:15:00")[:-1],
                                  book(2, 1, "2024-01-02 00:00:00", "2024-01-02 00:00:00", "2024-01-02 00:15:00")[:-1]],
                                 schema)
    run3 = run2.where("id = 2")
    for src in (run1, run2, run3, run3):
        refresh_history(spark, src, path, BOOK_COLUMNS)
    h = read_day_partitioned(spark, path, BOOK_COLUMNS + ["valid_from", "valid_to", "scd_id"]).orderBy("id", "valid_from").collect()
    assert [(r["id"], r["stock"], r["valid_to"] is None) for r in h] == [(1, 1, False), (1, 2, True), (2, 1, True)]
    assert h[0]["valid_to"] == h[1]["valid_from"]
    # 2024-01-02 00:00 in Jakarta is 2024-01-01 17:00 UTC.
    assert h[1]["valid_from"].isoformat() == "2024-01-01T17:00:00"
    assert len({r["scd_id"] for r in h}) == 3


def test_backfill_twice_equals_once_and_leaves_other_days(spark):
    from tests.helpers import RENT_SCHEMA
    rows = [(i, 1, 1, ts(f"2024-02-{d:02d} 01:00:00"), ts(f"2024-02-{d:02d} 05:00:00"),
             ts(f"2024-02-{d:02d} 01:00:00"), ts(f"2024-02-{d:02d} 01:00:00"), ts(f"2024-02-{d:02d} 02:15:00"))
            for i, d in enumerate([9, 10, 10, 12, 13], start=1)]
    feed = spark.createDataFrame(rows, RENT_SCHEMA)
    path = new_dir("backfill") + "/stg"
    stage_feed(spark, feed, path, cursor="created_at")
    outside = {p: m for p, m in files_under(path).items() if "02-09" in p or "02-13" in p}
    state = feed.drop("extracted_at").where("id <> 3")
    cols = [c for c in feed.columns if c != "extracted_at"]
    backfill_days(spark, state, path, "2024-02-10", "2024-02-12", cols)
    once = sorted(tuple(r) for r in spark.read.parquet(path).select(*cols).collect())
    backfill_days(spark, state, path, "2024-02-10", "2024-02-12", cols)
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select(*cols).collect())
    assert once == twice and [r[0] for r in once] == [1, 2, 4, 5]
    assert {p: m for p, m in files_under(path).items() if "02-09" in p or "02-13" in p} == outside


def test_member_upsert_twice_equals_once(spark):
    from shelfmark.plans.members import upsert_member_frames
    from tests.helpers import MEMBER_SCHEMA
    target = spark.createDataFrame(
        [(1, "Ann", None, T0, T0), (2, "Bo", None, T0, T0)],
        "id long, name string, date_of_birth timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz")
    # The batch row for id 1 is older than the target's, and its name is NULL: it still wins.
    batch = spark.createDataFrame(
        [(1, None, None, T0, ts("2023-12-31 00:00:00"), T0), (3, "Cy", None, T0, T0, T0),
         (3, "Cy", None, T0, T0, T0)], MEMBER_SCHEMA)
    once = upsert_member_frames(target, batch)
    twice = upsert_member_frames(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["id"]: r["name"] for r in once.collect()} == {1: None, 2: "Bo", 3: "Cy"}


def test_csv_extract_round_trip_keeps_awkward_text(spark):
    from shelfmark.sources.csv import read_extract, write_extract
    # Made-up names that exercise quoting, spacing, line breaks and NULL.
    rows = [(1, 'Doe, "Jo"\nSecond line', ts("2024-01-01 10:00:00.123456")),
            (2, "  spaced  out  ", ts("2024-01-02 00:00:00")),
            (3, "NA", None), (4, "", ts("2024-01-03 00:00:00")), (5, None, None),
            (6, "Ñandú ÅÄÖ", ts("2024-01-04 23:59:59")), (7, "\\N", None), (8, "\\\\N\\", None)]
    df = spark.createDataFrame(rows, "id long, name string, at timestamp_ntz")
    path = new_dir("csv") + "/extract"
    write_extract(df, path)
    write_extract(df, path)
    back = sorted(tuple(r) for r in read_extract(spark, path, df.schema).collect())
    assert back == rows


def test_starter_models_and_their_data_tests(spark):
    from shelfmark.plans.models import starter_models
    out = starter_models(spark, new_dir("starter"))
    assert sorted(r["id"] for r in out["table"].collect() if r["id"] is not None) == [1]
    assert out["table"].count() == 2
    assert [r["id"] for r in out["view"].collect()] == [1]
    assert out["unique_failures"].count() == 0
    assert out["not_null_failures"].count() == 1


def test_previous_day_window(spark):
    from shelfmark.operators.watermark import previous_day_window
    df = spark.createDataFrame([(1, ts("2024-01-01 00:00:00"), ts("2024-01-02 10:00:00")),
                                (2, ts("2024-01-03 00:00:00"), ts("2024-01-03 00:00:00")),
                                (3, ts("2024-01-01 00:00:00"), ts("2024-01-01 23:00:00"))],
                               "id long, created_at timestamp_ntz, updated_at timestamp_ntz")
    assert sorted(r[0] for r in previous_day_window(df, "2024-01-02").collect()) == [1]


def test_upsert_stages_each_day_in_one_compact_file(spark):
    import pyarrow.parquet as pq

    path = new_dir("staged") + "/t"
    rows = lambda stock, run: spark.createDataFrame([book(i, stock, f"2024-01-0{1 + i % 3} 10:00:00", run, run) for i in range(60)], BOOK_SCHEMA)
    write_day_partitioned(rows(1, "2024-01-09 10:00:00"), path, "overwrite")
    upsert_partitioned(spark, rows(2, "2024-01-10 10:00:00").repartition(6), path)
    staged = spark.read.parquet(f"{path}/_pending/rows")
    files = staged.groupBy("created_date").agg(F.count_distinct("_metadata.file_path").alias("files")).collect()
    assert [r["files"] for r in files] == [1, 1, 1]
    assert {pq.ParquetFile(p).metadata.row_group(0).column(0).compression for p in files_under(path) if "_pending/days" not in p} == {"ZSTD"}
    assert {r["stock"] for r in read_day_partitioned(spark, path, BOOK_COLUMNS).collect()} == {2}

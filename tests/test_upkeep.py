"""Standing tables: repeated runs write nothing, compaction keeps rows, and the
published layers describe every column."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfmark.plans import docs, models, sql_for, upkeep
from shelfmark.sources import tables
from shelfmark.sources.tables import BOOK_COLUMNS, compact_days, write_day_partitioned
from tests.compare import diff, duck
from tests.helpers import BOOK_SCHEMA, MEMBER_SCHEMA, RENT_SCHEMA, files_under, new_dir, ts


def book(i, title, updated, run, created="2024-01-01 08:00:00"):
    return (i, title, "A. Writer", "Poetry", 1990, 2, ts(created), updated and ts(updated), ts(run))


def rent(i, book_id, member, out, back, updated="2024-01-05 00:00:00", run="2024-01-05 00:15:00"):
    return (i, book_id, member, out and ts(out), back and ts(back), ts("2024-01-05"), ts(updated), ts(run))


def test_history_is_closed_run_by_run_and_reruns_write_nothing(spark):
    first = spark.createDataFrame([book(1, "Old", "2024-01-01 09:00:00", "2024-01-01 09:15:00"),
                                   book(2, "Undated", None, "2024-01-01 09:15:00")], BOOK_SCHEMA)
    second = spark.createDataFrame([book(1, "New", "2024-01-01 10:00:00", "2024-01-01 10:15:00"),
                                    book(1, "Late", "2024-01-01 08:30:00", "2024-01-01 10:15:00")], BOOK_SCHEMA)
    path, columns = new_dir("history") + "/h", [*BOOK_COLUMNS, "extracted_at"]
    assert upkeep.update_history(spark, first, path, columns)
    assert upkeep.update_history(spark, second, path, columns)
    before = files_under(path)
    assert not upkeep.update_history(spark, second, path, columns)
    assert not upkeep.update_history(spark, first, path, columns)
    assert files_under(path) == before
    rows = spark.read.parquet(path).orderBy("valid_from").collect()
    assert [r["title"] for r in rows] == ["Old", "New"]
    assert rows[0]["valid_to"] == rows[1]["valid_from"] and rows[1]["valid_to"] is None


def test_compaction_keeps_rows_and_leaves_compact_days(spark):
    path = new_dir("compaction") + "/t"
    day1 = spark.createDataFrame([book(1, "A", None, "2024-01-01 09:15:00")] * 2, BOOK_SCHEMA)
    day2 = spark.createDataFrame([book(2, "B", None, "2024-01-02 09:15:00", "2024-01-02 08:00:00")], BOOK_SCHEMA)
    undated = day1.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    for part in (day1, day1, day2, undated, undated):
        write_day_partitioned(part, path)
    rows = sorted(map(str, spark.read.parquet(path).collect()))
    compact = {p: t for p, t in files_under(path).items() if "2024-01-02" in p}
    assert len(compact_days(spark, path)) == 2
    after = {p: t for p, t in files_under(path).items() if "_pending" not in p}
    assert len(after) == 3 and compact.items() <= after.items()
    assert sorted(map(str, spark.read.parquet(path).collect())) == rows
    assert compact_days(spark, path) == []


def test_published_layers_describe_every_column(spark, data_root):
    rows = docs.publish_layer_databases(spark, os.path.join(data_root, "sf0.001")).collect()
    documented = {(layer, name, c) for layer, tables in docs.LAYERS.items() for name, (_, columns) in tables.items() for c in columns}
    assert {(r["layer"], r["table_name"], r["column_name"]) for r in rows} == documented and len(rows) == len(documented)
    assert all(r["description"].strip() for r in rows)
    filled = {(r["table_name"], r["column_name"]): r["filled"] for r in rows}
    assert filled["src_books", "id"] == spark.table("source.src_books").count() > 0
    assert filled["snapshot_books", "valid_to"] < filled["snapshot_books", "valid_from"]


def matches_sql(got, folder, name):
    cols, expected = duck(folder, sql_for(name))
    assert got.columns == cols
    extra, missing = diff([tuple(r) for r in got.collect()], expected)
    assert not extra and not missing


def test_missed_runs_leave_what_single_refreshes_leave(spark):
    """Five runs given at once to a standing warehouse: an edited book, a member and a book
    that arrive after their rents, and a rent changed twice."""
    runs = [f"2024-01-0{d} 09:15:00" for d in range(1, 7)]
    books = spark.createDataFrame([book(1, "One", "2024-01-01 09:00:00", runs[0]), book(1, "Two", "2024-01-02 09:00:00", runs[1]),
                                   book(1, "Three", "2024-01-04 09:00:00", runs[3]), book(2, "Late", "2024-01-05 08:00:00", runs[4])], BOOK_SCHEMA)
    member = lambda i, name, updated, run: (i, name, ts("1990-05-01"), ts("2024-01-01"), ts(updated), ts(run))
    members = spark.createDataFrame([member(5, "Ana", "2024-01-01 09:00:00", runs[0]), member(5, "Ann", "2024-01-03 09:00:00", runs[2]),
                                     member(6, "Ben", "2024-01-03 09:10:00", runs[2])], MEMBER_SCHEMA)
    rents = spark.createDataFrame([
        rent(10, 1, 5, "2024-01-01", None, "2024-01-01 09:05:00", runs[0]), rent(10, 1, 5, "2024-01-01", "2024-01-02", "2024-01-02 09:05:00", runs[1]),
        rent(10, 1, 5, "2024-01-01", "2024-01-03", "2024-01-04 09:05:00", runs[3]), rent(11, 1, 6, "2024-01-02", None, "2024-01-02 09:06:00", runs[1]),
        rent(12, 2, 5, "2024-01-04", None, "2024-01-04 09:07:00", runs[3]), rent(13, 2, 6, "2024-01-05", None, "2024-01-05 09:07:00", runs[4]),
        rent(14, 1, 6, "2024-01-05", None, "2024-01-06 09:00:00", runs[5])], RENT_SCHEMA)
    feeds = {"books": books, "members": members, "rents": rents}
    single, together = new_dir("single"), new_dir("together")
    of = lambda *when: {t: f.where(F.col("extracted_at").isin([ts(r) for r in when])) for t, f in feeds.items()}
    written = [tuple(r) for run in runs for r in models.refresh_from_runs(spark, of(run), single).collect()]
    first = models.refresh_from_runs(spark, of(runs[0]), together).collect()
    missed = models.refresh_from_runs(spark, of(*runs[1:]), together).collect()
    assert sorted(map(tuple, first + missed)) == sorted(written)
    assert sum(r["table_name"] == "snapshot_books" and r["id"] == 1 for r in missed) == 2
    tables = [*(f"{layer}{t}" for layer in ("", "staging_", "src_", "snapshot_") for t in feeds),
              "dim_books", "dim_members", "dim_genre", "fct_rent_transactions", "mart_rent_transactions"]
    content = lambda root, t: sorted(map(str, spark.read.parquet(f"{root}/{t}").collect()))
    for t in tables:
        assert content(together, t) == content(single, t), t
    before = {p: m for p, m in files_under(together).items() if "dim_genre" not in p}
    assert models.refresh_from_runs(spark, of(*runs[1:]), together).isEmpty()
    assert {p: m for p, m in files_under(together).items() if "dim_genre" not in p} == before


def test_warehouse_keeps_books_of_many_days_in_few_partitions(spark):
    first, second, root = "2024-01-01 09:15:00", "2024-01-02 09:15:00", new_dir("partitions")
    added = [book(i, "Old", f"2024-01-01 08:00:{i:02}", first, f"{2022 + i % 2}-{1 + i % 12:02}-{1 + i % 28:02} 10:00:00") for i in range(40)]
    edited = [book(3, "New", "2024-01-02 08:00:00", second, "2023-04-04 10:00:00")]
    none = {"members": spark.createDataFrame([], MEMBER_SCHEMA), "rents": spark.createDataFrame([], RENT_SCHEMA)}
    for rows in (added, edited):
        models.refresh_from_runs(spark, {"books": spark.createDataFrame(rows, BOOK_SCHEMA), **none}, root)
    for name, titles in (("dim_books", {"New": 1, "Old": 39}), ("snapshot_books", {"New": 1, "Old": 40})):
        table = spark.read.parquet(f"{root}/{name}")
        assert {r["title"]: r["count"] for r in table.groupBy("title").count().collect()} == titles
        assert sorted(str(r[0]) for r in table.select("created_date").distinct().collect()) == ["2022-01-01", "2023-01-01"]


def test_refreshes_shuffle_each_table_by_id_once(spark, monkeypatch):
    """Production, mart and history share the versions of a run, and no table is shuffled again for its partitions."""
    first, second, root = "2024-01-01 09:15:00", "2024-01-02 09:15:00", new_dir("once")
    by_id, by_day = [], []
    versions, cluster = models.production_versions, tables.cluster_by_day
    monkeypatch.setattr(models, "production_versions", lambda rows: by_id.append(rows) or versions(rows))
    monkeypatch.setattr(tables, "cluster_by_day", lambda rows: by_day.append(rows) or cluster(rows))
    feeds = {"books": spark.createDataFrame([book(1, "Old", "2024-01-01 08:00:00", first), book(1, "New", "2024-01-02 08:00:00", second)], BOOK_SCHEMA),
             "members": spark.createDataFrame([(5, "Ana", ts("1990-05-01"), ts("2024-01-01"), ts("2024-01-01 08:00:00"), ts(first))], MEMBER_SCHEMA),
             "rents": spark.createDataFrame([rent(10, 1, 5, "2024-01-01", None, "2024-01-01 08:30:00", first)], RENT_SCHEMA)}
    models.refresh_from_runs(spark, {t: f.where(F.col("extracted_at") == ts(first)) for t, f in feeds.items()}, root)
    assert len(by_id) == len(feeds) and not by_day
    models.refresh_from_runs(spark, {t: f.where(F.col("extracted_at") == ts(second)) for t, f in feeds.items()}, root)
    assert not by_day
    assert [r["title"] for r in spark.read.parquet(f"{root}/books").collect()] == ["New"]
    assert {r["title"]: r["valid_to"] is None for r in spark.read.parquet(f"{root}/snapshot_books").collect()} == {"Old": False, "New": True}
    assert [r["book_title"] for r in spark.read.parquet(f"{root}/mart_rent_transactions").collect()] == ["Old"]

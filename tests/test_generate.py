"""Generated stand-in data: parents exist, sizes follow the feeds, and the
same seed gives the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfmark.operators.state import current_state
from shelfmark.plans.generate import generate_books, generate_members, generate_rents
from shelfmark.sources.tables import read_table


def test_generated_tables_are_consistent_and_seeded(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    books_src = current_state(read_table(spark, d, "book_feed"))
    members_src = current_state(read_table(spark, d, "member_feed"))
    books = generate_books(spark, 40, books_src, seed=3).cache()
    members = generate_members(spark, 30, members_src, seed=3).cache()
    rents = generate_rents(spark, 200, books, members, seed=3)
    assert books.count() == 40 and members.count() == 30 and rents.count() == 200
    assert rents.join(books, rents["book_id"] == books["id"], "left_anti").count() == 0
    assert rents.join(members, rents["library_member_id"] == members["id"], "left_anti").count() == 0
    assert books.where(~F.col("stock").between(10, 20)).count() == 0
    assert books.join(books_src, "genre", "left_anti").count() == 0
    r = rents.select(F.datediff(F.to_date("created_at"), F.to_date("rent_date")).alias("before"),
                     F.datediff(F.to_date("return_date"), F.to_date("created_at")).alias("after"))
    assert r.where(~F.col("before").between(2, 4) | ~F.col("after").between(2, 4)).count() == 0
    again = generate_rents(spark, 200, books.repartition(5), members.repartition(3), seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rents.collect()))


def test_sampled_foreign_keys_exist_and_repeat_with_the_seed(spark, data_root):
    from shelfmark.plans.generate import sample_foreign_keys
    d = os.path.join(data_root, "sf0.001")
    got = sample_foreign_keys(spark, d)
    rows = got.collect()
    rent_ids = {r[0] for r in read_table(spark, d, "rent_feed").select("id").distinct().collect()}
    assert sorted(r["id"] for r in rows) == sorted(rent_ids)
    book_ids = {r[0] for r in read_table(spark, d, "book_feed").select("id").distinct().collect()}
    member_ids = {r[0] for r in read_table(spark, d, "member_feed").select("id").distinct().collect()}
    assert {r["book_id"] for r in rows} <= book_ids and {r["library_member_id"] for r in rows} <= member_ids
    assert sorted(map(tuple, sample_foreign_keys(spark, d).collect())) == sorted(map(tuple, rows))

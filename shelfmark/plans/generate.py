"""Seeded, referentially consistent stand-in data for the three source tables.

Sizes come from the feeds (their distinct key counts times ``scale``), so the
work grows with the tables. Every value is a hash draw keyed by the row's id
and a seed (see :mod:`shelfmark.functions.draws`), so output does not depend
on partitioning, and a parent key is always drawn from keys that exist.
Titles, authors, genres and names are drawn from existing rows of the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.calendar import shift_days
from shelfmark.functions.draws import uniform_long, uniform_wall_clock
from shelfmark.operators.keys import sample_parents
from shelfmark.operators.state import current_state
from shelfmark.session import fresh_dir
from shelfmark.sources.tables import (BOOK_COLUMNS, MEMBER_COLUMNS, RENT_COLUMNS, read_table,
                                      write_day_partitioned, read_day_partitioned)

# Generator domains: stock 10 to 20 copies; birth dates at midnight from
# 1950-01-01 to 2010-01-01; a rent goes out 2 to 4 days before its creation
# and is due back 2 to 4 days after it.
STOCK_RANGE = (10, 20)
BIRTH_START, BIRTH_DAYS = "1950-01-01 00:00:00", 21915
RENT_BEFORE_DAYS = (2, 4)
RETURN_AFTER_DAYS = (2, 4)
CREATED_START, CREATED_DAYS = "2024-01-01 00:00:00", 89

SEED = 42


def _created(key, seed: int) -> F.Column:
    day = uniform_wall_clock(key, seed, "created_day", CREATED_START, CREATED_DAYS)
    seconds = uniform_long(key, seed, "created_second", 0, 86_399)
    return day + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def generate_books(spark: SparkSession, count: int, titles_from: DataFrame, seed: int = SEED) -> DataFrame:
    """``count`` books with ids 1..count; title and author from existing books, the
    genre uniformly from the labels that occur among them."""
    base = spark.range(1, count + 1).withColumnRenamed("id", "id")
    picked = sample_parents(base, "id", titles_from, "id", "_src", seed)
    picked = sample_parents(picked, "id", titles_from, "genre", "_genre", seed)
    src = titles_from.select(F.col("id").alias("_src"), "title", "author_name")
    years = uniform_long(F.col("id"), seed, "release_year", 1900, 2024)
    out = picked.join(src, "_src", "inner").select(
        "id", "title", "author_name",
        F.col("_genre").cast("string").alias("genre"),
        years.alias("release_year"),
        uniform_long(F.col("id"), seed, "stock", *STOCK_RANGE).alias("stock"),
        _created(F.col("id"), seed).alias("created_at"))
    return out.withColumn("updated_at", F.col("created_at")).select(*BOOK_COLUMNS)


def generate_members(spark: SparkSession, count: int, names_from: DataFrame, seed: int = SEED) -> DataFrame:
    """``count`` members with ids 1..count; names from existing members."""
    base = spark.range(1, count + 1)
    picked = sample_parents(base, "id", names_from, "id", "_src", seed)
    src = names_from.select(F.col("id").alias("_src"), "name")
    out = picked.join(src, "_src", "inner").select(
        "id", "name",
        uniform_wall_clock(F.col("id"), seed, "date_of_birth", BIRTH_START, BIRTH_DAYS).alias("date_of_birth"),
        _created(F.col("id"), seed).alias("created_at"))
    return out.withColumn("updated_at", F.col("created_at")).select(*MEMBER_COLUMNS)


def generate_rents(spark: SparkSession, count: int, books: DataFrame, members: DataFrame,
                   seed: int = SEED) -> DataFrame:
    """``count`` rents with ids 1..count referring to existing books and members."""
    base = spark.range(1, count + 1)
    with_book = sample_parents(base, "id", books, "id", "book_id", seed)
    with_member = sample_parents(with_book, "id", members, "id", "library_member_id", seed)
    created = _created(F.col("id"), seed)
    out = with_member.select(
        "id", "book_id", "library_member_id",
        shift_days(created, -uniform_long(F.col("id"), seed, "rent_before", *RENT_BEFORE_DAYS)).alias("rent_date"),
        shift_days(created, uniform_long(F.col("id"), seed, "return_after", *RETURN_AFTER_DAYS)).alias("return_date"),
        created.alias("created_at"))
    return out.withColumn("updated_at", F.col("created_at")).select(*RENT_COLUMNS)


def generate_library_data(spark: SparkSession, data_dir: str, scale: float = 1.0,
                          seed: int = SEED) -> DataFrame:
    """Generate books, members and rents sized like the feeds times ``scale``,
    write them as day-partitioned tables, and return the generated rents."""
    books_src = current_state(read_table(spark, data_dir, "book_feed"))
    members_src = current_state(read_table(spark, data_dir, "member_feed"))
    rents_src = read_table(spark, data_dir, "rent_feed")
    counts = [max(1, int(round(n * scale))) for n in (
        books_src.count(), members_src.count(),
        rents_src.agg(F.count_distinct("id")).first()[0])]
    root = fresh_dir(spark, "generated")
    books = generate_books(spark, counts[0], books_src, seed)
    members = generate_members(spark, counts[1], members_src, seed)
    write_day_partitioned(books, f"{root}/books", "overwrite")
    write_day_partitioned(members, f"{root}/members", "overwrite")
    books = read_day_partitioned(spark, f"{root}/books", BOOK_COLUMNS)
    members = read_day_partitioned(spark, f"{root}/members", MEMBER_COLUMNS)
    write_day_partitioned(generate_rents(spark, counts[2], books, members, seed), f"{root}/rents", "overwrite")
    return read_day_partitioned(spark, f"{root}/rents", RENT_COLUMNS)


def sample_foreign_keys(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """For every distinct rent id, a book id and a member id drawn uniformly
    with replacement from the distinct ids of the book and member feeds."""
    rents = read_table(spark, data_dir, "rent_feed").select("id").where(F.col("id").isNotNull()).distinct()
    with_book = sample_parents(rents, "id", read_table(spark, data_dir, "book_feed"), "id", "book_id", seed)
    return sample_parents(with_book, "id", read_table(spark, data_dir, "member_feed"), "id",
                          "library_member_id", seed)

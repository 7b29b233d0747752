"""Reports over the current state of the operational tables and their feeds.

"Current state" is the source table as the feed leaves it: per id, the row
with the greatest ``updated_at`` (NULL lowest), ties to the later run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.calendar import days_crossed, ntz, weekday_name
from shelfmark.operators.quality import null_counts
from shelfmark.operators.state import current_state
from shelfmark.operators.watermark import extract_window
from shelfmark.sources.tables import BOOK_COLUMNS, FEED_COLUMNS, RENT_COLUMNS, read_table

def _states(spark: SparkSession, data_dir: str, *wanted: tuple[str, list[str]]) -> list[DataFrame]:
    """Current state of each named feed, limited to the columns a report uses."""
    return [current_state(read_table(spark, data_dir, n), columns=cols) for n, cols in wanted]


def rents_with_genre(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` and genre of the current rents whose book and member are known (as in the mart)."""
    rents, books, members = _states(spark, data_dir, ("rent_feed", ["book_id", "library_member_id", *columns]),
                                    ("book_feed", ["genre"]), ("member_feed", []))
    known = members.select(F.col("id").alias("library_member_id"))
    return (rents.join(books.select(F.col("id").alias("book_id"), "genre"), "book_id")
            .join(known, "library_member_id", "left_semi").select("genre", *columns))


def orphan_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rents the mart's inner joins drop: unknown book, or NULL or unknown member."""
    rents, books, members = _states(spark, data_dir, ("rent_feed", ["book_id", "library_member_id"]),
                                    ("book_feed", []), ("member_feed", []))
    b = books.select(F.col("id").alias("_b"))
    m = members.select(F.col("id").alias("_m"))
    j = (rents.select("id", "book_id", "library_member_id")
         .join(b, F.col("book_id") == F.col("_b"), "left")
         .join(m, F.col("library_member_id") == F.col("_m"), "left"))
    return (j.select("id", "book_id", "library_member_id",
                     F.col("_b").isNull().alias("missing_book"),
                     F.col("_m").isNull().alias("missing_member"))
            .where(F.col("missing_book") | F.col("missing_member")))


def active_rentals_vs_stock(spark: SparkSession, data_dir: str,
                            at: str = "2024-02-15 12:00:00") -> DataFrame:
    """Rentals out at instant ``at`` per book, against the book's stock."""
    rents, books = _states(spark, data_dir, ("rent_feed", ["book_id", "rent_date", "return_date"]),
                           ("book_feed", ["stock"]))
    t = ntz(at)
    out = rents.where((F.col("rent_date") <= t)
                      & (F.col("return_date").isNull() | (t < F.col("return_date"))))
    active = out.groupBy("book_id").agg(F.count(F.lit(1)).alias("active"))
    stock = books.select(F.col("id").alias("book_id"), "stock")
    return (active.join(stock, "book_id", "left")
            .select("book_id", "active", "stock",
                    (F.col("active") > F.col("stock")).alias("over_stock")))


def top_rented_books(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most rented current books, ties to the smaller book id."""
    rents, books = _states(spark, data_dir, ("rent_feed", ["book_id"]), ("book_feed", ["title"]))
    counts = rents.groupBy("book_id").agg(F.count(F.lit(1)).alias("rentals"))
    named = counts.join(books.select(F.col("id").alias("book_id"), "title"), "book_id", "inner")
    ranked = named.orderBy(F.desc("rentals"), F.asc("book_id")).limit(top)
    order = Window.orderBy(F.desc("rentals"), F.asc("book_id"))
    return ranked.select(F.row_number().over(order).cast("long").alias("rank"),
                         "book_id", "title", "rentals")


def rentals_by_genre_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined current rents counted per book genre and weekday of the rent date."""
    return (rents_with_genre(spark, data_dir, ["rent_date"])
            .groupBy("genre", weekday_name(F.col("rent_date")).alias("rent_day"))
            .agg(F.count(F.lit(1)).alias("rentals")))


def member_rental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current member: rentals, total rental days and latest rent date."""
    members, rents = _states(spark, data_dir, ("member_feed", []),
                             ("rent_feed", ["library_member_id", "rent_date", "return_date"]))
    per_member = (rents.where(F.col("library_member_id").isNotNull())
                  .groupBy(F.col("library_member_id").alias("id"))
                  .agg(F.count(F.lit(1)).alias("rentals"),
                       F.sum(days_crossed(F.col("rent_date"), F.col("return_date"))).alias("total_days"),
                       F.max("rent_date").alias("last_rent")))
    return (members.select("id").join(per_member, "id", "left")
            .select("id",
                    F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
                    F.coalesce("total_days", F.lit(0)).cast("long").alias("total_days"),
                    "last_rent"))


def approx_distinct_renters_daily(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Distinct renters per rent day, estimated within about one percent.

    Every day gets one HyperLogLog sketch, combined partially before the shuffle,
    so a day that holds most rents costs one small sketch per task.
    """
    (rents,) = _states(spark, data_dir, ("rent_feed", ["library_member_id", "rent_date"]))
    sketch = F.hll_sketch_agg("library_member_id", log_buckets)
    return (rents.where(F.col("rent_date").isNotNull()).groupBy(F.to_date("rent_date").alias("day"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("renters")))


def approx_rental_length_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile rental length per genre with bounded rank error.

    ``percentile_approx`` with ``accuracy`` 10,000 bounds the rank error by
    n / 10,000, far inside 1% of n.
    """
    j = rents_with_genre(spark, data_dir, ["rent_date", "return_date"]).withColumn(
        "no_rent_days", days_crossed(F.col("rent_date"), F.col("return_date")))
    j = j.where(F.col("no_rent_days").isNotNull())
    return (j.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("no_rent_days", 0.5, accuracy).cast("long").alias("p50"),
                 F.percentile_approx("no_rent_days", 0.9, accuracy).cast("long").alias("p90")))


def normalized_label(label):
    """Trimmed of white space, inner runs collapsed to one space, lower-cased."""
    trimmed = F.regexp_replace(label, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def genre_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels that differ from another label only by case or spacing."""
    (books,) = _states(spark, data_dir, ("book_feed", ["genre"]))
    per_genre = (books.where(F.col("genre").isNotNull()).groupBy("genre")
                 .agg(F.count(F.lit(1)).alias("books"))
                 .withColumn("norm", normalized_label(F.col("genre"))))
    shared = (per_genre.groupBy("norm").agg(F.count(F.lit(1)).alias("_labels"))
              .where(F.col("_labels") > 1).select("norm"))
    return per_genre.join(shared, "norm", "inner").select("norm", "genre", "books")


def extract_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rental extract run: rows, rows at least an hour late, largest lag in minutes."""
    feed = read_table(spark, data_dir, "rent_feed")
    micros = F.expr("timestampdiff(MICROSECOND, updated_at, extracted_at)")
    minute = F.lit(60_000_000)
    lag_minutes = (micros - F.pmod(micros, minute)) / minute
    late = F.col("updated_at") <= F.col("extracted_at") - F.expr("INTERVAL 1 HOUR")
    return (feed.groupBy("extracted_at")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(late).alias("late_rows"),
                 F.max(lag_minutes).cast("long").alias("max_lag_minutes")))


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental ids occurring more than once in one run: rows and distinct rows."""
    feed = read_table(spark, data_dir, "rent_feed")
    per_row = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("extracted_at", "id")
            .agg(F.sum("_copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") > 1))


def find_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column of the three feeds, one aggregate per feed."""
    out = None
    for name in ("book_feed", "member_feed", "rent_feed"):
        feed = read_table(spark, data_dir, name)
        part = null_counts(feed, FEED_COLUMNS[name] + ["extracted_at"]).select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "null_count")
        out = part if out is None else out.unionByName(part)
    return out


def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct non-NULL ids and largest id of each feed."""
    out = None
    for name in ("book_feed", "member_feed", "rent_feed"):
        feed = read_table(spark, data_dir, name)
        part = feed.agg(F.lit(name).alias("table_name"),
                        F.count(F.lit(1)).alias("row_count"),
                        F.count_distinct("id").alias("distinct_ids"),
                        F.max("id").alias("max_id"))
        out = part if out is None else out.unionByName(part)
    return out


def table_high_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's greatest ``created_at`` and ``updated_at``, the epoch when none."""
    out = None
    for name in ("book_feed", "member_feed", "rent_feed"):
        feed = read_table(spark, data_dir, name)
        agg = feed.agg(*[F.coalesce(F.max(c), ntz("1970-01-01 00:00:00")).alias(c)
                         for c in ("created_at", "updated_at")])
        part = agg.select(F.lit(name).alias("table_name"),
                          F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                       F.col(c).alias("watermark"))
                                              for c in ("created_at", "updated_at")])).alias("_w"))
        part = part.select("table_name", "_w.column_name", "_w.watermark")
        out = part if out is None else out.unionByName(part)
    return out


def extract_source_window(spark: SparkSession, data_dir: str,
                          watermark: str = "2024-02-14 00:00:00",
                          cutoff: str = "2024-02-15 00:00:00") -> DataFrame:
    """Source rents changed after ``watermark`` and up to the inclusive ``cutoff``.

    Both bounds apply to ``updated_at``, so an edit can never move the
    watermark past rows not yet extracted.
    """
    # Versions at or before the watermark can't be the newest of a wanted row, so the scan skips them.
    fresh = read_table(spark, data_dir, "rent_feed").where(F.col("updated_at") > ntz(watermark))
    return extract_window(current_state(fresh, columns=RENT_COLUMNS), "updated_at", ntz(watermark), ntz(cutoff))


def scan_source_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The books source table in full, typed as declared."""
    (books,) = _states(spark, data_dir, ("book_feed", BOOK_COLUMNS))
    return books.select(F.col("id").cast("long"), "title", "author_name", "genre",
                        F.col("release_year").cast("long"), F.col("stock").cast("long"),
                        F.col("created_at").cast("timestamp_ntz"),
                        F.col("updated_at").cast("timestamp_ntz"))

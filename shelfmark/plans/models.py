"""The library's models: source layer, dimensions, fact, genre counts, the
rental mart and type-2 histories, with their write strategies.

Write strategies (all on day-partitioned Parquet, see
:mod:`shelfmark.sources.tables`):

* incremental (:func:`refresh_incremental`): a first build copies all; later
  refreshes upsert by id the rows above the model's own ``MAX(updated_at)``.
  An existing empty model counts as a first build.
* full rebuild (:func:`rebuild`): replace the table.
* snapshot (:func:`refresh_history`): type-2 history, see
  :mod:`shelfmark.operators.history`.
* run by run (:func:`refresh_history_by_run`, :func:`refresh_mart_by_run`): for models
  that depend on every run, from the staging rows they have not seen.

Each model is a plain DataFrame function, so the same code serves the hourly
refresh and a backfill.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.calendar import age_in_years, days_crossed, ntz
from shelfmark.operators.history import (HISTORY_COLUMNS, history_from_versions,
                                         snapshot_changes, with_valid_to)
from shelfmark.operators.mart import (DEFAULT_AS_OF, MART_COLUMNS, MART_CURSOR,
                                      incremental_mart_replay, mart_drift, mart_rows, mart_writes, written_rows)
from shelfmark.operators.replay import production_state, production_versions
from shelfmark.plans.replication import read_or_empty, stage_feed
from shelfmark.session import fresh_dir
from shelfmark.sources.tables import (BOOK_COLUMNS, COMPACT, MEMBER_COLUMNS, RENT_COLUMNS,
                                      high_watermark_of, read_day_partitioned, read_if_present,
                                      read_table,
                                      finish_upsert, table_exists, upsert_partitioned,
                                      write_day_partitioned)
from shelfmark.operators.watermark import counted_run_watermarks, stage_runs

MEMBER_DIM_COLUMNS = MEMBER_COLUMNS + ["age"]
FACT_COLUMNS = RENT_COLUMNS + ["no_rent_days"]


# ---------------------------------------------------------------- frames

def dim_members_frame(members: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Members plus ``age``: year boundaries crossed up to ``as_of``."""
    return members.withColumn("age", age_in_years(F.col("date_of_birth"), ntz(as_of)))


def fact_frame(rents: DataFrame) -> DataFrame:
    """Rents plus ``no_rent_days``: calendar days from rent date to return date."""
    return rents.withColumn("no_rent_days", days_crossed(F.col("rent_date"), F.col("return_date")))


def dim_genre_frame(books: DataFrame) -> DataFrame:
    """Books per exact genre label; the NULL label's row counts 0 (a count of
    non-NULL values). Grouping combines partially before the shuffle."""
    return books.groupBy("genre").agg(F.count("genre").alias("genre_count"))


# ---------------------------------------------------------------- strategies

def refresh_incremental(spark: SparkSession, source: DataFrame, path: str,
                        key: str = "id", cursor: str = "updated_at", period: str = "day",
                        clustered: bool = False) -> bool:
    """Incremental model refresh; returns whether anything was written. ``clustered``: see
    :func:`shelfmark.sources.tables.write_day_partitioned`."""
    repaired = finish_upsert(spark, path)
    mark = high_watermark_of(spark, path, cursor)
    if mark is None:
        write_day_partitioned(source, path, "overwrite", period=period, clustered=clustered)
        return True
    fresh = source.where(F.col(cursor) > ntz(mark.isoformat(sep=" ")))
    if fresh.isEmpty():
        return repaired
    upsert_partitioned(spark, fresh, path, key, period=period, clustered=clustered)
    return True


def rebuild(df: DataFrame, path: str, partitioned: bool = True, clustered: bool = False) -> None:
    """Replace the whole table."""
    if partitioned:
        write_day_partitioned(df, path, "overwrite", clustered=clustered)
    else:
        df.write.mode("overwrite").options(**COMPACT).parquet(path)


def refresh_history(spark: SparkSession, source: DataFrame, path: str,
                    data_cols: list[str], key: str = "id", cursor: str = "updated_at") -> None:
    """One snapshot run against the history table at ``path``: append opened
    versions and close the ones they replace. A rerun without newer rows
    writes nothing."""
    finish_upsert(spark, path)
    table = read_if_present(spark, path)
    history = table.select(*data_cols, *HISTORY_COLUMNS) if table is not None else None
    changes = snapshot_changes(history, source, data_cols, key, cursor)
    if changes.isEmpty():
        return
    upsert_partitioned(spark, changes, path, [key, "valid_from"])


def refresh_mart(spark: SparkSession, fact: DataFrame, books: DataFrame,
                 members: DataFrame, path: str, as_of: str = DEFAULT_AS_OF) -> bool:
    """The hourly incremental mart step: fact rows above the mart's stored
    cursor, joined to the current dimensions, upserted by id."""
    repaired = finish_upsert(spark, path)
    mark = high_watermark_of(spark, path, MART_CURSOR)
    fresh = fact if mark is None else fact.where(F.col("updated_at") > ntz(mark.isoformat(sep=" ")))
    rows = mart_rows(fresh, books, members, as_of)
    if rows.isEmpty():
        return repaired
    upsert_partitioned(spark, rows, path, "id")
    return True


def _written(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` kept in a folder of their own: what a refresh is about to write, read several times."""
    path = fresh_dir(spark, label)
    rows.write.options(**COMPACT).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _above(rows: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """The rows that a table with this high watermark has not seen."""
    return rows if mark is None else rows.where(F.col("updated_at") > ntz(mark.isoformat(sep=" ")))


def stored_versions(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """The versions that ``staged`` opens, with ``valid_to``, kept in a folder of their own.

    They are dealt out by ranges of ids. Ids grow with time, so a task holds rows of few
    periods and writes few files to a table partitioned by time without another shuffle.
    """
    return _written(spark, with_valid_to(production_versions(staged.repartitionByRange("id"))), "versions")


def refresh_history_by_run(spark: SparkSession, versions: DataFrame, path: str, columns: list[str],
                           period: str = "day") -> DataFrame:
    """Bring the history at ``path`` up to date with every run that it has not seen.

    ``versions`` comes from :func:`stored_versions`; those above the largest ``updated_at``
    of the history are new. An id staged by several new runs gets a version from each,
    and the open version that the first of them replaces is closed, all in one upsert.
    Returns the versions opened: id, extracted_at (the run) and updated_at.
    """
    finish_upsert(spark, path)
    versions = _above(versions, high_watermark_of(spark, path)).withColumnRenamed("run_from", "extracted_at")
    opened = versions.select("id", "extracted_at", "updated_at")
    stored = read_if_present(spark, path)
    if stored is not None and versions.isEmpty():
        return opened
    changes = history_from_versions(versions, columns)
    if stored is not None:
        first = changes.groupBy("id").agg(F.min("valid_from").alias("_next"))
        closed = (stored.where("valid_to IS NULL").join(first, "id")
                  .withColumn("valid_to", F.col("_next")).select(changes.columns))
        changes = changes.unionByName(closed)
    upsert_partitioned(spark, changes, path, ["id", "valid_from"], period=period, clustered=True)
    return opened


def refresh_mart_by_run(spark: SparkSession, staged: dict[str, DataFrame], path: str, as_of: str = DEFAULT_AS_OF,
                        versions: dict[str, DataFrame] | None = None) -> DataFrame:
    """Bring the mart at ``path`` up to date as refreshing it after each new run would.

    Only rents above the mart's stored cursor can still be written: new ones, and
    earlier ones whose book or member had not arrived. ``staged`` holds the staging rows
    of each table, and ``versions`` all versions that they opened, if those are known
    already; only a new mart needs them all. Returns every write: id, extracted_at (the run) and updated_at.
    """
    finish_upsert(spark, path)
    mark = high_watermark_of(spark, path, MART_CURSOR)
    if mark is None and versions is not None:
        rents, books, members = (rows.drop("valid_to") for rows in _staging_order(versions))
    else:
        rents, books, members = _staging_order(staged)
        if mark is not None:
            # Stored first: Spark then knows that they are few and need not shuffle all books and members.
            rents = _written(spark, _above(rents, mark), "new-rents")
            books = books.join(rents.select(F.col("book_id").alias("id")), "id", "left_semi")
            members = members.join(rents.select(F.col("library_member_id").alias("id")), "id", "left_semi")
        rents, books, members = (production_versions(rows) for rows in (rents, books, members))
    writes = mart_writes(rents, books, members)
    if not table_exists(spark, path) or not writes.isEmpty():
        upsert_partitioned(spark, written_rows(writes, books, as_of), path, "id", period=PERIODS["rents"], clustered=True)
    return writes.select("id", F.col("_join_run").alias("extracted_at"), "updated_at")


def starter_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The starter table (ids 1 and NULL, a bag union) rebuilt in full, its
    filtered view (``id = 1``, which drops the NULL), and the data tests run
    on the table: duplicated ids (NULLs ignored) and NULL ids."""
    from shelfmark.operators.quality import duplicated_values, null_rows
    from shelfmark.sources.catalog import publish_view

    one = spark.range(1, 2)
    starter = one.unionByName(spark.createDataFrame([(None,)], "id long"))
    rebuild(starter, f"{root}/starter", partitioned=False)
    table = spark.read.parquet(f"{root}/starter")
    view = table.where(F.col("id") == 1)
    publish_view(view, "starter_filtered")
    return {"table": table, "view": spark.table("starter_filtered"),
            "unique_failures": duplicated_values(table, "id"), "not_null_failures": null_rows(table, "id")}


# ---------------------------------------------------------------- the chain

@dataclass
class Warehouse:
    """Folders of one warehouse: staging and production per table, models, histories."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


FEEDS = {
    "books": ("book_feed", BOOK_COLUMNS),
    "members": ("member_feed", MEMBER_COLUMNS),
    "rents": ("rent_feed", RENT_COLUMNS),
}


# How the warehouse partitions what comes from each table. Edits of books and members reach
# rows of any age, so partitions by day would cost thousands of small files and save no
# rewriting; edits of rentals reach recent ones.
PERIODS = {"books": "year", "members": "year", "rents": "week"}

# The dimension or fact that each table feeds, and how its rows are derived.
TABLE_MODELS = {
    "books": ("dim_books", lambda books: books),
    "members": ("dim_members", dim_members_frame),
    "rents": ("fct_rent_transactions", fact_frame),
}


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three feeds in ``data_dir``, by the table they feed."""
    return {t: read_table(spark, data_dir, name) for t, (name, _) in FEEDS.items()}


def staged_rows(spark: SparkSession, wh: Warehouse, t: str, feed: DataFrame) -> DataFrame:
    """The staging rows of table ``t``, each with the run that brought it."""
    return read_or_empty(spark, wh.path(f"staging_{t}"), feed, [*FEEDS[t][1], "extracted_at"])


def _production(spark: SparkSession, wh: Warehouse, t: str, feed: DataFrame) -> DataFrame:
    return read_or_empty(spark, wh.path(t), feed, FEEDS[t][1])


def _src(spark: SparkSession, wh: Warehouse, t: str, feed: DataFrame) -> DataFrame:
    return read_or_empty(spark, wh.path(f"src_{t}"), feed, FEEDS[t][1])


def _history_replay(spark: SparkSession, feed: DataFrame, cols: list[str]) -> DataFrame:
    versions = production_versions(stage_runs(feed))
    return history_from_versions(versions, cols)


# ---------------------------------------------------------------- jobs
#
# A model job over the whole feed history needs production as its input;
# production after the last run is computed set-based from the feed (see
# shelfmark.operators.replay), so each job writes only its own model table.
# refresh_library_models runs the full chain with ingestion tables.

def production_frame(spark: SparkSession, data_dir: str, t: str) -> DataFrame:
    """Production ``t`` after the last run of its feed, without writing it."""
    feed_name, cols = FEEDS[t]
    return production_state(stage_runs(read_table(spark, data_dir, feed_name))).select(*cols)


def _model_job(spark: SparkSession, data_dir: str, label: str, frame: DataFrame,
               columns: list[str]) -> DataFrame:
    path = fresh_dir(spark, label) + f"/{label}"
    refresh_incremental(spark, frame, path)
    return read_day_partitioned(spark, path, columns)


def src_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-layer copy of production books, maintained incrementally."""
    return _model_job(spark, data_dir, "src_books", production_frame(spark, data_dir, "books"), BOOK_COLUMNS)


def src_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-layer copy of production members, maintained incrementally."""
    return _model_job(spark, data_dir, "src_members", production_frame(spark, data_dir, "members"),
                      MEMBER_COLUMNS)


def src_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-layer copy of production rents, maintained incrementally."""
    return _model_job(spark, data_dir, "src_rents", production_frame(spark, data_dir, "rents"), RENT_COLUMNS)


def dim_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The books dimension: the source layer unchanged, maintained incrementally."""
    return _model_job(spark, data_dir, "dim_books", production_frame(spark, data_dir, "books"), BOOK_COLUMNS)


def dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members dimension with age as of 2025-02-02, maintained incrementally."""
    return _model_job(spark, data_dir, "dim_members",
                      dim_members_frame(production_frame(spark, data_dir, "members")), MEMBER_DIM_COLUMNS)


def fct_rent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rental fact with rental length in calendar days, maintained incrementally."""
    return _model_job(spark, data_dir, "fct_rent_transactions",
                      fact_frame(production_frame(spark, data_dir, "rents")), FACT_COLUMNS)


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per genre over the books dimension, rebuilt in full."""
    path = fresh_dir(spark, "dim-genre") + "/dim_genre"
    rebuild(dim_genre_frame(production_frame(spark, data_dir, "books")), path, partitioned=False)
    return spark.read.parquet(path)


def mart_rent_transactions_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rental mart rebuilt in full from the final fact and dimensions."""
    rows = mart_rows(production_frame(spark, data_dir, "rents"),
                     production_frame(spark, data_dir, "books"),
                     production_frame(spark, data_dir, "members"))
    path = fresh_dir(spark, "mart-rebuild") + "/mart_rent_transactions"
    rebuild(rows, path)
    return read_day_partitioned(spark, path, MART_COLUMNS)


def incremental_mart_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart as the hourly job leaves it after the last run, without writing it."""
    return incremental_mart_replay(*_staging_order(_staged_feeds(spark, data_dir)))


def _staged_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows that all runs stage, by table. The watermarks are broadcast, so that no feed is shuffled by run."""
    return {t: stage_runs(feed, marks=counted_run_watermarks(feed)[0]) for t, feed in read_feeds(spark, data_dir).items()}


def _staging_order(tables: dict[str, DataFrame]) -> list[DataFrame]:
    return [tables[t] for t in ("rents", "books", "members")]


def mart_rent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rental mart as the hourly incremental job leaves it after the last run."""
    path = fresh_dir(spark, "mart") + "/mart_rent_transactions"
    rebuild(incremental_mart_frame(spark, data_dir), path)
    return read_day_partitioned(spark, path, MART_COLUMNS)


def model_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every model after the last run of the feeds, by name, without writing it.

    All follow from the versions of the three tables, which are stored once.
    """
    versions = {t: _written(spark, with_valid_to(production_versions(staged)), "versions")
                for t, staged in _staged_feeds(spark, data_dir).items()}
    # A table's last versions are its production after the last run.
    state = {t: rows.where("run_to IS NULL").select(*FEEDS[t][1]) for t, rows in versions.items()}
    rents, books, members = _staging_order(versions)
    return {
        **{f"src_{t}": rows for t, rows in state.items()},
        "dim_books": state["books"],
        "dim_members": dim_members_frame(state["members"]),
        "dim_genre": dim_genre_frame(state["books"]),
        "fct_rent_transactions": fact_frame(state["rents"]),
        "mart_rent_transactions": written_rows(mart_writes(rents.drop("valid_to"), books, members), books),
        **{f"snapshot_{t}": history_from_versions(rows, FEEDS[t][1]) for t, rows in versions.items()},
    }


def mart_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent ids where the incremental mart and a full rebuild disagree:
    ``'missing'`` (only the rebuild has the rent: its book or member arrived
    after the mart cursor passed it) or ``'stale'`` (the incremental row kept
    a title, name or age that has changed since). Tells when a rebuild is due.
    """
    return mart_drift(*map(production_versions, _staging_order(_staged_feeds(spark, data_dir))))


def _snapshot_job(spark: SparkSession, data_dir: str, t: str) -> DataFrame:
    feed_name, cols = FEEDS[t]
    path = fresh_dir(spark, f"snapshot-{t}") + f"/snapshot_{t}"
    write_day_partitioned(_history_replay(spark, read_table(spark, data_dir, feed_name), cols),
                          path, "overwrite")
    return read_day_partitioned(spark, path, cols + HISTORY_COLUMNS)


def snapshot_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of books."""
    return _snapshot_job(spark, data_dir, "books")


def snapshot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of members."""
    return _snapshot_job(spark, data_dir, "members")


def snapshot_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of rentals."""
    return _snapshot_job(spark, data_dir, "rents")


def state_as_of(history: DataFrame, columns: list[str], at_utc: str) -> DataFrame:
    """Rows of a type-2 history live at instant ``at_utc`` (UTC text
    ``'yyyy-MM-dd HH:mm:ss'``): ``valid_from <= t < valid_to``."""
    t = F.make_timestamp_ltz(*[F.lit(int(x)) for x in
                               at_utc.replace("-", " ").replace(":", " ").split()], F.lit("UTC"))
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(live).select(*columns)


def book_state_as_of(spark: SparkSession, data_dir: str,
                     at_utc: str = "2024-02-15 00:00:00") -> DataFrame:
    """Each book's state at instant ``at_utc`` (UTC), from the book history."""
    history = _history_replay(spark, read_table(spark, data_dir, "book_feed"), BOOK_COLUMNS)
    return state_as_of(history, BOOK_COLUMNS, at_utc)


def member_state_as_of(spark: SparkSession, data_dir: str,
                       at_utc: str = "2024-02-15 00:00:00") -> DataFrame:
    """Each member's state at instant ``at_utc`` (UTC), from the member history,
    e.g. the name and birth date a member had when a rent was made."""
    history = _history_replay(spark, read_table(spark, data_dir, "member_feed"), MEMBER_COLUMNS)
    return state_as_of(history, MEMBER_COLUMNS, at_utc)


def book_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a book's stock between consecutive history versions."""
    from pyspark.sql import Window

    history = _history_replay(spark, read_table(spark, data_dir, "book_feed"), BOOK_COLUMNS)
    by_book = Window.partitionBy("id").orderBy("valid_from")
    prev = F.lag("stock").over(by_book)
    has_prev = F.lag("valid_from").over(by_book).isNotNull()
    v = history.select("id", "valid_from", prev.alias("old_stock"),
                       F.col("stock").alias("new_stock"), has_prev.alias("_has_prev"))
    return (v.where(F.col("_has_prev") & ~F.col("old_stock").eqNullSafe(F.col("new_stock")))
            .select("id", "valid_from", "old_stock", "new_stock",
                    (F.col("new_stock") - F.col("old_stock")).alias("delta")))


def refresh_library_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`refresh_warehouse` over the whole feeds into a new warehouse."""
    return refresh_warehouse(spark, data_dir, fresh_dir(spark, "library-models"))


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """:func:`refresh_from_runs` with the extract runs stored in ``data_dir``; returns the mart."""
    refresh_from_runs(spark, read_feeds(spark, data_dir), root)
    return read_day_partitioned(spark, Warehouse(root).path("mart_rent_transactions"), MART_COLUMNS)


def refresh_from_runs(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Ingest ``feeds`` (rows of one extract run or many, by table), then
    refresh the whole model chain of the warehouse at ``root`` in dependency
    order: source layer, dimensions and fact, genre counts, mart, histories.

    Any number of runs, of a new warehouse or a standing one, leaves the tables as a
    refresh after each of them would: mart and histories depend on every run and
    replay those they have not seen from staging. A rerun writes no model anew but the
    genre counts, and a refresh that broke off is completed by the next.

    Returns what each run changed where an id can change in several: ``table_name``
    (the mart or a history), ``id``, ``extracted_at`` (the run) and ``updated_at``.
    """
    wh = Warehouse(root)
    # The tables don't depend on each other up to the mart; small jobs of several fill a cluster better than of one.
    with ThreadPoolExecutor(len(feeds)) as pool:
        versions, whole = zip(*pool.map(lambda t: _refresh_table(spark, wh, t, feeds[t]), feeds))
        versions = dict(zip(feeds, versions))
        staged = {t: staged_rows(spark, wh, t, feed) for t, feed in feeds.items()}
        genres = pool.submit(lambda: rebuild(dim_genre_frame(read_day_partitioned(spark, wh.path("dim_books"), BOOK_COLUMNS)),
                                             wh.path("dim_genre"), partitioned=False))
        written = refresh_mart_by_run(spark, staged, wh.path("mart_rent_transactions"), versions=versions if all(whole) else None)
        genres.result()
        opened = pool.map(lambda t: refresh_history_by_run(spark, versions[t], wh.path(f"snapshot_{t}"), FEEDS[t][1], PERIODS[t]), feeds)
        changes = {"mart_rent_transactions": written, **{f"snapshot_{t}": rows for t, rows in zip(feeds, opened)}}
    return reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("table_name"), "*") for name, rows in changes.items()))


def _refresh_table(spark: SparkSession, wh: Warehouse, t: str, feed: DataFrame) -> tuple[DataFrame, bool]:
    """Ingest the runs of one table and refresh its source layer and its dimension or fact.

    Returns the versions that production or the history had not seen, and whether these are
    all versions there are. Both tables take them from there, so the rows are shuffled by id once.
    """
    period, production, history = PERIODS[t], wh.path(t), wh.path(f"snapshot_{t}")
    stage_feed(spark, feed, wh.path(f"staging_{t}"), period=period, clustered=True)
    marks = []
    for path in (production, history):
        finish_upsert(spark, path)
        marks.append(high_watermark_of(spark, path))
    seen = None if None in marks else min(marks)
    versions = stored_versions(spark, _above(staged_rows(spark, wh, t, feed), seen))
    latest = _above(versions.where("run_to IS NULL"), marks[0]).select(*FEEDS[t][1])
    if not latest.isEmpty():
        upsert_partitioned(spark, latest, production, "id", period=period, clustered=True)
    refresh_incremental(spark, _production(spark, wh, t, feed), wh.path(f"src_{t}"), period=period, clustered=True)
    name, frame = TABLE_MODELS[t]
    refresh_incremental(spark, frame(_src(spark, wh, t, feed)), wh.path(name), period=period, clustered=True)
    return versions, seen is None

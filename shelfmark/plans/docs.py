"""Table and column descriptions stored with the data, in the catalog.

Each model is registered as a catalog table over its files, with a table
comment and one comment per column, so a catalog browser shows what each
table and column means next to the data itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.mart import MART_CURSOR
from shelfmark.plans.models import (Warehouse, dim_members_frame, fact_frame, production_frame,
                                    model_frames, rebuild)
from shelfmark.session import fresh_dir
from shelfmark.sources.catalog import ensure_database, register_table
from shelfmark.sources.tables import PARTITION_COLUMN, write_day_partitioned

MODEL_DOCS = {
    "dim_books": ("Books of the library, one row per book id, as in the source.", {
        "id": "Book id, the source key.",
        "title": "Title as stored in the source.",
        "author_name": "Author's name as stored in the source.",
        "genre": "Genre label; labels compare exactly.",
        "release_year": "Year of first publication.",
        "stock": "Copies held.",
        "created_at": "When the book row was created in the source (Asia/Jakarta wall clock).",
        "updated_at": "When the book row last changed in the source (Asia/Jakarta wall clock).",
    }),
    "dim_members": ("Library members, one row per member id, with their age.", {
        "id": "Member id, the source key.",
        "name": "Full name as stored in the source.",
        "date_of_birth": "Date of birth (midnight).",
        "created_at": "When the member row was created in the source.",
        "updated_at": "When the member row last changed in the source.",
        "age": "Year boundaries crossed from birth to the model's as-of date; birthdays ignored.",
    }),
    "fct_rent_transactions": ("Rentals, one row per rent id, with the rental length.", {
        "id": "Rent id, the source key.",
        "book_id": "The rented book's id.",
        "library_member_id": "The renting member's id.",
        "rent_date": "When the book went out.",
        "return_date": "When the book is expected back.",
        "created_at": "When the rent row was created in the source.",
        "updated_at": "When the rent row last changed in the source.",
        "no_rent_days": "Calendar days from rent date to expected return date.",
    }),
}


HISTORY_DOCS = {
    "model_updated_at": "The source row's last change, as an instant.",
    "scd_id": "Text id of the version.",
    "scd_updated_at": "The change that opened the version, as an instant.",
    "valid_from": "Start of the version, included.",
    "valid_to": "Start of the next version, excluded; NULL while the version is current.",
}
_BOOKS, _MEMBERS, _FACT = (MODEL_DOCS[n][1] for n in ("dim_books", "dim_members", "fct_rent_transactions"))
_MEMBER_ROW = {c: d for c, d in _MEMBERS.items() if c != "age"}
_RENT_ROW = {c: d for c, d in _FACT.items() if c != "no_rent_days"}

# Every model by the layer whose database holds it.
LAYERS = {
    "source": {
        "src_books": ("Copy of production books, one row per book id.", _BOOKS),
        "src_members": ("Copy of production members, one row per member id.", _MEMBER_ROW),
        "src_rents": ("Copy of production rentals, one row per rent id.", _RENT_ROW),
    },
    "production": {
        **MODEL_DOCS,
        "dim_genre": ("Books per genre label.", {
            "genre": "Genre label as stored with the books; labels compare exactly.",
            "genre_count": "Books with that label; 0 for books without one.",
        }),
    },
    "mart": {
        "mart_rent_transactions": ("Rentals with their book and renter, one row per rent id.", {
            "id": "Rent id, the source key.",
            "book_id": "The rented book's id.",
            "book_title": "The book's title when the rental entered the mart.",
            "renter_id": "The renting member's id.",
            "renter_name": "The member's name when the rental entered the mart.",
            "renter_age": "Year boundaries crossed from the member's birth to the model's as-of date.",
            "rent_day": "Weekday on which the book went out.",
            "return_day": "Weekday on which the book is expected back.",
            "rent_date": _FACT["rent_date"],
            "return_date": _FACT["return_date"],
            "no_rent_days": _FACT["no_rent_days"],
            "created_at": _FACT["created_at"],
        }),
    },
    "snapshots": {
        "snapshot_books": ("History of books, one row per version.", _BOOKS | HISTORY_DOCS),
        "snapshot_members": ("History of members, one row per version.", _MEMBER_ROW | HISTORY_DOCS),
        "snapshot_rents": ("History of rentals, one row per version.", _RENT_ROW | HISTORY_DOCS),
    },
}
# Columns that tables have only for storage and upkeep.
STORAGE_DOCS = {
    PARTITION_COLUMN: "Day of created_at, by which the table is partitioned.",
    MART_CURSOR: "The rental's last change: where the next refresh continues.",
}


def publish(spark: SparkSession, database: str, name: str, path: str, docs: tuple[str, dict[str, str]]) -> None:
    """Register the Parquet table at ``path`` as ``database.name`` and store ``docs``,
    the description of the table and one for each column, with it."""
    table_doc, column_docs = docs
    ensure_database(spark, database)
    full = f"{database}.{name}"
    register_table(spark, full, path)
    spark.sql(f"COMMENT ON TABLE {full} IS {_quoted(table_doc)}")
    for column in spark.catalog.listColumns(full):
        if not column.isPartition:  # Spark keeps no comment that is added to a partition column later
            doc = column_docs.get(column.name) or STORAGE_DOCS[column.name]
            spark.sql(f"ALTER TABLE {full} ALTER COLUMN {column.name} COMMENT {_quoted(doc)}")


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


def described_columns(spark: SparkSession, full_name: str) -> DataFrame:
    """The catalog's view of a table: one row per column with its description."""
    return spark.createDataFrame(
        [(full_name, c.name, c.dataType, c.description) for c in spark.catalog.listColumns(full_name)],
        "table_name string, column_name string, data_type string, description string")


def publish_model_docs(spark: SparkSession, data_dir: str, database: str = "library_docs") -> DataFrame:
    """Build the dimensions and fact from production, register them in the
    catalog with their descriptions, and return the described columns as the
    catalog holds them."""
    wh = Warehouse(fresh_dir(spark, "model-docs"))
    frames = {
        "dim_books": production_frame(spark, data_dir, "books"),
        "dim_members": dim_members_frame(production_frame(spark, data_dir, "members")),
        "fct_rent_transactions": fact_frame(production_frame(spark, data_dir, "rents")),
    }
    out = None
    for name, frame in frames.items():
        write_day_partitioned(frame, wh.path(name), "overwrite")
        publish(spark, database, name, wh.path(name), MODEL_DOCS[name])
        part = described_columns(spark, f"{database}.{name}")
        out = part if out is None else out.unionByName(part)
    return out


def publish_warehouse(spark: SparkSession, root: str) -> None:
    """Register every model of the warehouse at ``root`` in its layer's database."""
    for layer, models in LAYERS.items():
        for name, text in models.items():
            publish(spark, layer, name, Warehouse(root).path(name), text)


def column_inventory(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """One row per documented column of a published model: its type, how many rows
    have a value in it, and its stored description. The table is scanned once."""
    columns = [c for c in spark.catalog.listColumns(f"{layer}.{name}") if c.name in LAYERS[layer][name][1]]
    filled = spark.table(f"{layer}.{name}").agg(*[F.count(c.name).alias(c.name) for c in columns])
    return filled.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.lit(c.dataType.upper()).alias("data_type"),
                 F.col(c.name).alias("filled"), F.lit(c.description).alias("description")) for c in columns])))


def publish_layer_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model, store it in its layer's database with descriptions, and
    list every column as read back by name."""
    root = fresh_dir(spark, "layers")
    for name, frame in model_frames(spark, data_dir).items():
        rebuild(frame, Warehouse(root).path(name), partitioned=False)
    publish_warehouse(spark, root)
    return reduce(DataFrame.unionByName, [column_inventory(spark, layer, name) for layer, models in LAYERS.items() for name in models])

"""Tables from stored web API responses.

``person`` responses give member and author names; ``catalogue`` responses
list works that seed the book catalogue. A body is usable when the call
returned status 200 and the body is a JSON object; anything else (rate-limit
text, HTML error pages, truncated JSON) yields no name and no works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.keys import dense_offsets
from shelfmark.sources.tables import read_table

CATALOGUE_SCHEMA = ("struct<works: array<struct<title: string, first_publish_year: string>>, "
                    "_corrupt: string>")
PERSON_SCHEMA = ("struct<results: array<struct<name: struct<first: string, last: string>>>, "
                 "_corrupt: string>")
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}


def parse_body(body: Column, schema: str) -> Column:
    """Parse a JSON body leniently; malformed text lands in ``_corrupt``."""
    return F.from_json(body, schema, _JSON_OPTIONS)


def usable(status: Column, body: Column) -> Column:
    """Status 200 and a well-formed JSON object body, whatever its fields hold."""
    parsed = parse_body(body, "struct<_corrupt: string>")
    return ((status == 200) & F.json_object_keys(body).isNotNull()
            & parsed["_corrupt"].isNull())


def _payloads(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, "api_payloads").where(F.col("endpoint") == endpoint)


def catalogue_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable catalogue responses: ``(payload_id, works)``."""
    p = _payloads(spark, data_dir, "catalogue").withColumn("_j", parse_body(F.col("body"), CATALOGUE_SCHEMA))
    return (p.where(usable(F.col("status"), F.col("body")))
            .select("payload_id", F.coalesce(F.col("_j.works"), F.array()).alias("works")))


def _year() -> Column:
    """The first publication year of a work, given as a number or as text."""
    return F.col("_w.first_publish_year").try_cast("long").alias("first_publish_year")


def explode_works(lists: DataFrame) -> DataFrame:
    """One row per listed work: payload_id, pos (1-based), title, first_publish_year."""
    return lists.select("payload_id", F.posexplode("works").alias("_p", "_w")).select(
        "payload_id", (F.col("_p") + 1).cast("long").alias("pos"),
        F.col("_w.title").alias("title"), _year())


def catalogue_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every work of every usable catalogue response."""
    return explode_works(catalogue_lists(spark, data_dir))


def catalogue_page_slice(spark: SparkSession, data_dir: str, offset: int = 25,
                         count: int = 25) -> DataFrame:
    """Works at positions ``offset + 1`` to ``offset + count`` of each listing;
    a shorter listing gives fewer or no rows."""
    lists = catalogue_lists(spark, data_dir)
    sliced = lists.select("payload_id", F.slice("works", offset + 1, count).alias("_s"))
    return sliced.select("payload_id", F.posexplode("_s").alias("_p", "_w")).select(
        "payload_id", (F.col("_p") + offset + 1).cast("long").alias("pos"),
        F.col("_w.title").alias("title"), _year())


def person_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first last`` of the first profile of each person response; NULL for
    failed or malformed calls, empty results or a missing name part."""
    p = _payloads(spark, data_dir, "person").withColumn("_j", parse_body(F.col("body"), PERSON_SCHEMA))
    first_name = F.get(F.col("_j.results"), 0)["name"]
    full = F.concat(first_name["first"], F.lit(" "), first_name["last"])
    return p.select("payload_id",
                    F.when(usable(F.col("status"), F.col("body")), full).alias("full_name"))


def api_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per endpoint and day, and how many returned a usable body."""
    p = read_table(spark, data_dir, "api_payloads")
    ok = usable(F.col("status"), F.col("body"))
    agg = p.groupBy("endpoint", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(ok).alias("usable"))
    return agg.withColumn("failed", F.col("calls") - F.col("usable"))


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New book ids for catalogue works, continuing densely after the largest
    existing book id, in (payload_id, pos) order.

    Listings are numbered by their length (a prefix sum over payloads, see
    :mod:`shelfmark.operators.keys`); a work's id is its listing's offset plus
    its position, so the works themselves are never ordered globally.
    """
    top = read_table(spark, data_dir, "book_feed").agg(F.max("id")).first()[0] or 0
    lists = catalogue_lists(spark, data_dir)
    offsets = dense_offsets(lists.select("payload_id", F.size("works").alias("_n")), "payload_id", F.col("_n"))
    works = explode_works(lists).join(offsets, "payload_id")
    return works.select("payload_id", "pos",
                        (F.lit(top) + F.col("_before") + F.col("pos")).cast("long").alias("new_id"))


"""Benchmark passages inside documents, found by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A document can only
hold a window if it holds all of its words, so it must hold the rarest one: the
words of a window are ordered by how often they occur in the corpus, and only the
first of that order, the window's anchor, is joined with the documents' words. The
anchor's place says where the window would begin and end, which must lie inside
the document; the stretch of text there is then compared with the window.

All of this is Spark SQL. Documents are never shuffled with their texts: windows
are broadcast, in blocks of bounded size, so item sets of any size can be checked.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import fresh_dir

BLOCK_BYTES = 2 << 20  # text of the items whose windows are broadcast together
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: str, lower: bool = True) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased
    (or as written, which is cheaper where words are only counted); none for null."""
    source = F.translate(text, ascii_uppercase, ascii_lowercase) if lower else F.col(text)
    return F.coalesce(F.array_remove(F.split(source, SEPARATORS), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Every different window of ``length`` words (``words``), with the ids of the items
    that hold it (``items``, as text). Shorter items with any word are one window."""
    words = items.select(F.col("item_id").cast("string").alias("item"), split_words("text").alias("words")).where(F.size("words") > 0)
    size = F.least(F.lit(length), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return (words.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("words"))
            .groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items")))


def anchored(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """``windows`` with the rarest word of each (``anchor``) and the number of words before it
    (``before``), by how often words occur in all documents. Windows with a word that no
    document holds can't occur and are dropped."""
    each = windows.select("words", "items", F.posexplode("words").alias("before", "anchor"))
    wanted = each.select("anchor").distinct()
    counts = (documents.select(F.explode_outer(split_words("text")).alias("anchor"))
              .join(F.broadcast(wanted), "anchor", "left_semi").groupBy("anchor").agg(F.count("*").alias("n")))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "anchor", "before")).alias("rarest")
    return (each.join(counts, "anchor", "left").groupBy("words", "items").agg(rarest)
            .where("rarest.n > 0").select("words", "items", "rarest.anchor", "rarest.before"))


def occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur in documents with ``doc_id`` and ``mark``: first word (from 0) as
    ``start``, the word behind the last as ``end``, and the items."""
    # The outer form spares a filter for texts without words, which would split every text twice.
    each = documents.select("doc_id", "mark", split_words("text").alias("text_words")).select(
        "doc_id", "mark", "text_words", F.posexplode_outer("text_words").alias("place", "anchor"))
    start, size = F.col("place") - F.col("before"), F.size("words")
    fits = (start >= 0) & (start + size <= F.size("text_words"))
    # Slices count from 1; the guard keeps the bound where it is tested after the comparison.
    same = F.slice("text_words", F.greatest(start, F.lit(0)) + 1, size) == F.col("words")
    return each.join(F.broadcast(windows), "anchor").where(fits & same).select(
        "doc_id", "mark", start.alias("start"), (start + size).alias("end"), "items")


def find_contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a window of an item), ``spans`` (first word and the word
    behind the last of each window that occurs) and ``items`` (ids as text, sorted).

    Every row of ``documents`` gives a row. A null or empty text has no words. An item
    without words is ignored; one without an id marks words but isn't listed; rows
    that share an id count as one item.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "contamination")
    marked = documents.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    windows = item_windows(items, length)
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    found = []
    for b in range(blocks):
        block = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b)
        rows = anchored(block, documents)
        rows.write.parquet(f"{folder}/windows-{b}")
        found.append(occurrences(marked, spark.read.schema(rows.schema).parquet(f"{folder}/windows-{b}")))
    hits = (reduce(DataFrame.unionAll, found).groupBy("doc_id", "mark")
            .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    # Words covered: each span adds what lies behind the end of those before it.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, span: F.struct(F.greatest(seen["end"], span["end"]).alias("end"),
                                    (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("n")),
        lambda seen: seen["n"])
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark"), "spans", "items", covered.alias("n_hit"))
    rows = marked.select("doc_id", "mark", F.size(split_words("text", lower=False)).cast("long").alias("n_words"))
    return rows.join(hits, (F.col("mark") == F.col("hit_mark")) & F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast(hits.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in each document: doc_id, n_words, n_hit, n_items,
    items_sha256 (digest of the items' ids, joined by commas) and contaminated."""
    documents, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_contamination(documents, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

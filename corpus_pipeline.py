"""From raw documents to packed training sequences, one operator after another.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns the place of every piece in training
sequences. ``run`` writes each stage's result to the shared folder, so a failed
run loses no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.languages import fit_languages, identify_languages
from shelfmark.llm.near_documents import near_duplicates
from shelfmark.llm.packing import packed_documents
from shelfmark.llm.passages import remove_repeated_passages
from shelfmark.llm.toxicity import fit_toxicity, score_toxicity
from shelfmark.session import fresh_dir, shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; ``lang`` stays as it came. If no
    document to learn from has a language, all texts with a letter stay."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where("accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Repeated rows are dropped. Rows without a doc_id, or with one that others have
    too, are documents of their own.
    """
    rows = docs.withColumn("row_id", F.col("doc_id"))
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        shared_root(spark)
        # Numbered in the order of doc_id, so that the smallest of a group stays; the checkpoint fixes the numbers.
        rows = (docs.dropDuplicates().orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64(*docs.columns))
                .withColumn("row_id", F.monotonically_increasing_id()).checkpoint())
    near = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), shingle=5, threshold=0.8)
    return rows.join(near.where("NOT kept").select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one holds."""
    text = F.col("kept").cast("string")
    cut = remove_repeated_passages(docs, as_written=True).withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

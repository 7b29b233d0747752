"""Token ids of whole texts, and texts back from ids.

Long texts are encoded in parts that are cut only where the split pattern
always ends a piece: before a single space between two other characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfmark.llm.arrays import map_texts
from shelfmark.llm.vocabulary import encoder, read_vocabulary

PART = 1 << 16
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


def parts(text: str, size: int = PART) -> Iterator[str]:
    """Cut a text into parts of at least ``size`` characters whose encodings join to that of the text."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode(text: str, vocabulary: bytes, special: bool = False) -> np.ndarray:
    """Ids of a text as unsigned 32-bit integers; with ``special``, the strings of
    special tokens become their ids, else they are ordinary text."""
    coder = encoder(vocabulary)
    if special and coder.special_tokens_set and any(s in text for s in coder.special_tokens_set):
        return coder.encode_to_numpy(text, allowed_special="all")
    ids = [coder.encode_to_numpy(p, disallowed_special=()) for p in parts(text)]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def encode_texts(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (the
    bytes that they stand for) in place of ``text``.

    A null text counts as empty, with no ids. Rows are independent of each other.
    """
    others = [f for f in documents.schema.fields if f.name != "text"]
    rows = documents.select("text", F.struct(F.lit(0).alias("row"), *(
        documents[f"`{f.name}`"].alias(f"c{i}") for i, f in enumerate(others))).alias("rest"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = encoder(vocabulary)
        ids = [encode(t or "", vocabulary) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
             pa.array([coder.decode_bytes(i.tolist()) for i in ids], pa.binary())], ["rest", "ids", "decoded"])
    coded = map_texts(rows, run, StructType([rows.schema["rest"], StructField("ids", BinaryType()), StructField("decoded", BinaryType())]))
    return coded.select(*(F.col(f"rest.c{i}").alias(f.name) for i, f in enumerate(others)), "ids", "decoded")


def token_round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests that show whether each document survives encoding and decoding:
    doc_id, n_tokens, ids_sha256, decoded_sha256."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, read_vocabulary("byte_bpe_50k.tiktoken")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

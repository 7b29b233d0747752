"""Best-fit packing of tokenised documents into sequences of one length.

The packing is planned over the histogram of piece lengths, not over pieces:
longest first, each length goes where it leaves the least room, many equal
sequences at a time. The histogram and the plan are bounded by the sequence
length, however many documents there are. Pieces then take the planned slots by
their rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.arrays import map_texts
from shelfmark.llm.token_ids import encode
from shelfmark.llm.vocabulary import read_vocabulary
from shelfmark.session import shared_root

SLOTS = "length long, first_rank long, sequences long, per_sequence long, first_sequence long, first_offset long"
RANKED_TOGETHER = 100_000


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Slots (rows of SLOTS) for ``counts[length]`` pieces of each length.

    Pieces ranked from ``first_rank`` on fill ``sequences`` sequences, from
    ``first_sequence`` on, with ``per_sequence`` pieces each, side by side from
    ``first_offset``.
    """
    slots, rooms, used = [], [], 0
    free: dict[int, list[tuple[int, int]]] = {}

    def leave(room: int, first: int, sequences: int) -> None:
        if room and sequences:
            if not free.setdefault(room, []):
                insort(rooms, room)
            free[room].append((first, sequences))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, sequences = free[room].pop()
                if not free[room]:
                    rooms.pop(at)
            else:
                room, first, sequences = capacity, used, -(-left // (capacity // length))
                used += sequences
            each = min(room // length, left)
            filled = min(sequences, left // each)
            slots.append((length, rank, filled, each, first, capacity - room))
            leave(room - each * length, first, filled)
            leave(room, first + filled, sequences - filled)
            rank += filled * each
            left -= filled * each
    return slots


def token_pieces(documents: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut to ``capacity``.

    Returns doc_id, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only
    the first piece of a document may be shorter than ``capacity``. A null text
    counts as empty and gives one piece, the ``end_id``.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, piece, start, ids = [], [], [], []
        for k, text in enumerate(batch.column("text").to_pylist()):
            coded = np.append(encode(text or "", vocabulary, special=True), end_id).astype("<u4")
            cuts = [0, *range((len(coded) - 1) % capacity + 1, len(coded) + 1, capacity)]
            for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                row.append(k), piece.append(n), start.append(a), ids.append(coded[a:b].tobytes())
        length = [len(i) // 4 for i in ids]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run,
                     "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row with a ``length`` from 1 to ``capacity`` its place: adds
    ``sequence_id`` (from 0) and ``offset`` (gapless from 0 in each sequence).

    Needs doc_id and piece, which order pieces of equal length; equal rows may
    swap places. An empty table packs into nothing.
    """
    shared_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    # A common length is ranked in parts of about RANKED_TOGETHER pieces, then shifted by the parts before.
    parts = pieces.sparkSession.createDataFrame([(n, -(-c // RANKED_TOGETHER)) for n, c in counts.items()], "length long, parts int")
    rows = (pieces.join(F.broadcast(parts), "length")  # one row for each length
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), "parts")).drop("parts"))
    before = (rows.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count"))
    ranked = (rows.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
              .join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    slots = pieces.sparkSession.createDataFrame(plan_slots(counts, capacity), SLOTS)
    nth = F.col("rank") - F.col("first_rank")
    # The plan has a few thousand rows at most, whatever the number of pieces.
    return (ranked.join(F.broadcast(slots), "length")
            .where((nth >= 0) & (nth < F.col("sequences") * F.col("per_sequence")))
            .select(*pieces.columns, (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_documents(documents: DataFrame) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens:
    doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(documents, read_vocabulary("byte_bpe_50k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`packed_documents` of the whole documents table."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Near-duplicate embeddings through binary codes.

Iterative quantisation learns rotations under which the signs of the rotated
components are a balanced code that keeps angles. Several Hamming tables each
hold some bits of the code; vectors that agree in all bits of one table are
compared by their original components. Equal vectors are compared as one, so a
group of copies costs no more than its rows. Codes take more bits a table and more
tables as the number of vectors grows, so a table entry stays small. No two tables
share a bit: a rotation gives as many bits as a vector has components, and where
the tables need more, further rotations are learned. So the tables miss a link
independently, and the chance that all miss one at the threshold stays about MISSED
at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.arrays import bounded_sample
from shelfmark.llm.links import block_pairs, connected
from shelfmark.llm.vectors import dimension, matrix, unit, usable
from shelfmark.session import shared_root

MISSED = 1e-3
ENTRY = 2_000  # vectors that an entry of a table holds on average, over all labels
TOGETHER = 1_500  # vectors of one block


def learn_rotation(sample: np.ndarray, rounds: int = 40, seed: int = 1) -> np.ndarray:
    """Directions whose signs are the bits of a code, by iterative quantisation."""
    size = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample + 1e-9 * np.eye(size))
    projected = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def tables(sample: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """Directions whose signs are the bits of each table, for ``n`` vectors like those
    of ``sample``: one matrix a table, with a column for each bit."""
    size = sample.shape[1]
    width = min(max(3, round(math.log2(max(n, 1) / ENTRY))), 24)
    agree = (1 - math.acos(threshold) / math.pi) ** width
    count = math.ceil(math.log(MISSED) / math.log(1 - agree))
    code = np.concatenate([learn_rotation(sample, seed=k + 1) for k in range(-(-count * width // size))], 1)
    # A table's bits lie far apart in the code, as those of one rotation depend on each other.
    return code[:, :count * width].reshape(size, width, count).transpose(2, 0, 1)


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, sample: int = 20_000) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``threshold`` or more.

    Returns one row per row of ``embeddings``: vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id that links lead to) and
    kept (whether that is the vector itself). Vectors that are null, zero, of an
    uncommon length or with null or non-finite components link with nothing, nor
    do those without a label. Repeated rows count once; other rows that share a
    vec_id add up their links and lie in one group. The code is learned from at
    most ``sample`` vectors.
    """
    shared_root(embeddings.sparkSession)
    found = embeddings.select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<float>").alias("embedding")).where(
        usable() & F.col("label").isNotNull() & F.col("id").isNotNull())
    size = dimension(found)
    ids = embeddings.select(F.col("vec_id").alias("id"))
    if size == 0:
        return ids.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    copy = [F.xxhash64("label", "embedding").alias("copy_a"), F.xxhash64(F.lit(1), "label", "embedding").alias("copy_b")]
    found = found.where(F.size("embedding") == size).select("*", *copy)
    copy = ["copy_a", "copy_b"]
    distinct = (found.dropDuplicates(["id", *copy]).groupBy(*copy)
                .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    learned = unit(matrix(bounded_sample(distinct.select("first", "embedding"), sample, "first").select("embedding").toArrow()["embedding"], size))
    picked = tables(learned, distinct.count(), threshold)

    kept = ["id", "first", "copies", "label", "embedding"]

    def code(batches):
        for batch in batches:
            vectors = unit(matrix(batch.column("embedding"), size))
            entries = np.stack([(vectors @ directions > 0) @ (1 << np.arange(directions.shape[1])) for directions in picked], 1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * len(picked), pa.int32()), pa.array(entries.astype(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, "entries"])

    coded = distinct.select(kept).mapInArrow(
        code, f"id long, first long, copies long, label {found.schema['label'].dataType.simpleString()}, embedding array<float>, entries array<int>")
    members = coded.select("*", F.posexplode("entries").alias("table", "entry")).withColumn("one", F.lit(1))

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        id_, first_id, side, table = block["id"].to_numpy(), block["first"].to_numpy(), block["block"].to_numpy(), block["table"][0].as_py()
        vectors = unit(matrix(block["embedding"], size))
        entries = block["entries"].combine_chunks().flatten().to_numpy().reshape(-1, len(picked))
        links = (vectors @ vectors.T >= threshold) & (id_[:, None] != id_)
        if block["low"][0].as_py() != block["high"][0].as_py():
            links &= side[:, None] != side
        a, b = np.nonzero(links)
        met_before = np.zeros(len(a), bool)  # a pair counts in the first table that holds it
        for earlier in range(table):
            met_before |= entries[a, earlier] == entries[b, earlier]
        a, b = a[~met_before], b[~met_before]
        root, forest = np.arange(len(id_)), []
        cuts = np.searchsorted(a, np.arange(len(id_) + 1))
        for i in range(len(id_)):
            near = b[cuts[i]:cuts[i + 1]]
            for j in near[root[near] != root[i]].tolist():
                if root[i] != root[j]:
                    root[root == root[j]] = root[i]
                    forest.append((first_id[i], first_id[j]))
        count = np.bincount(a, block["copies"].to_numpy()[b], len(id_)).astype(np.int64)
        linked = np.flatnonzero(count)
        first, second = np.array(forest, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.concatenate((id_[linked], first)), "b": np.concatenate((id_[linked], second)),
                         "n": np.concatenate((count[linked], np.zeros(len(first), np.int64)))})

    keys = ["label", "table", "entry"]
    links = (block_pairs(members, keys, "one", TOGETHER).groupBy(*keys, "low", "high")
             .applyInArrow(compare, "a long, b long, n long").checkpoint())
    counts = links.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    counted = distinct.join(counts, "id", "left").select(*copy, "first", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    members = found.select("id", *copy).distinct().join(counted, copy).select("id", "first", "n").checkpoint()
    each = members.groupBy("id").agg(F.sum("n").alias("n_links"), F.min("first").alias("low"), F.max("first").alias("high"))
    same_id = members.join(each.where("low < high"), "id").select("first", "low")
    components = connected(links.where("n = 0").select("a", "b").unionAll(same_id)).withColumnRenamed("id", "low")
    return (ids.join(each.join(components, "low", "left"), "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "low", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings: vec_id, n_links, component_id, kept."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

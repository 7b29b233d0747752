"""Approximate nearest neighbours with a small-world graph for each shard.

Vectors are dealt over shards of about equal size. Each shard holds a
hierarchical navigable small-world graph as flat arrays: for every layer, the
members and a fixed number of neighbours each. A search walks down the layers of
every shard, and the shards' results are merged. As all vectors of a shard are
there when its graph is built, neighbours are picked from exact ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.vectors import dimension, matrix, unit, usable
from shelfmark.session import shared_root

SHARD = 4_096  # vectors of a shard
LINKS = 16  # neighbours chosen for each member; as many may link back
BEAM = 128  # candidates kept while searching the lowest layer
QUERIES = 512  # queries searched together


def _neighbours(vectors: np.ndarray) -> np.ndarray:
    """Up to 2 * LINKS neighbours of each vector, -1 where there are fewer.

    Of the nearest ones, those come first that are nearer to the vector than to
    any chosen before, so that links lead in all directions; vectors that chose
    this one fill the second half.
    """
    n, take = len(vectors), min(3 * LINKS, len(vectors) - 1)
    chosen = np.full((n, 2 * LINKS), -1, np.int32)
    if take < 1:
        return chosen
    for a in range(0, n, 512):
        some = np.arange(a, min(a + 512, n))
        near = vectors[some] @ vectors.T
        near[np.arange(len(some)), some] = -9
        best = np.argpartition(-near, take - 1, 1)[:, :take]
        score = np.take_along_axis(near, best, 1)
        order = np.argsort(-score, 1, kind="stable")
        best, score = np.take_along_axis(best, order, 1), np.take_along_axis(score, order, 1)
        among = vectors[best] @ vectors[best].transpose(0, 2, 1)
        picked = np.zeros(best.shape, bool)
        for k in range(take):
            blocked = (np.where(picked[:, :k], among[:, k, :k], -9) > score[:, k, None]).any(1)
            picked[:, k] = ~blocked & (picked.sum(1) < LINKS)
        order = np.argsort(~picked, 1, kind="stable")[:, :LINKS]
        chosen[some, :order.shape[1]] = np.take_along_axis(best, order, 1)
    source = np.repeat(np.arange(n), LINKS)
    target = chosen[:, :LINKS].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-(vectors[source] * vectors[target]).sum(1), target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    back = rank < LINKS
    chosen[target[back], LINKS + rank[back]] = source[back]
    return chosen


def build_graph(vectors: np.ndarray, seed: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Members and neighbours of every layer, the lowest (all vectors) first. A layer
    holds one in LINKS of the members below it."""
    layers, members = [], np.arange(len(vectors), dtype=np.int32)
    order = np.random.default_rng(seed).permutation(len(vectors)).astype(np.int32)
    while True:
        layers.append((members, _neighbours(vectors[members])))
        if len(members) <= 2 * LINKS:
            return layers
        members = np.sort(order[:len(members) // LINKS])


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, beam: int) -> np.ndarray:
    """Places of up to ``beam`` vectors near each query, -1 where fewer were reached."""
    entry = np.zeros((len(queries), 1), np.int64)
    rows = np.arange(len(queries))[:, None]
    for depth in range(len(layers) - 1, -1, -1):
        members, neighbours = layers[depth]
        width = min(beam if depth == 0 else 8, len(members))
        local = vectors[members]
        seen = np.zeros((len(queries), len(members) + 1), bool)
        seen[:, -1] = True  # where missing neighbours (-1) point to
        seen[rows, entry] = True
        found, score = entry, np.einsum("qkd,qd->qk", local[entry], queries)
        open_ = np.ones(found.shape, bool)
        while open_.any():
            # The four best candidates that haven't been visited hand in their neighbours.
            step = np.argsort(np.where(open_, -score, 9), 1)[:, :4]
            going = np.take_along_axis(open_, step, 1)
            np.put_along_axis(open_, step, False, 1)
            new = np.where(going[:, :, None], neighbours[np.take_along_axis(found, step, 1)], -1).reshape(len(queries), -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            near = np.where(new >= 0, np.einsum("qkd,qd->qk", local[new], queries), -9)
            found, score, open_ = np.concatenate((found, new), 1), np.concatenate((score, near), 1), np.concatenate((open_, new >= 0), 1)
            if found.shape[1] > width:
                keep = np.argpartition(-score, width - 1, 1)[:, :width]
                found, score, open_ = (np.take_along_axis(x, keep, 1) for x in (found, score, open_))
        if depth:
            best = np.argsort(-score, 1)[:, :4]
            entry = np.searchsorted(layers[depth - 1][0], members[np.take_along_axis(found, best, 1)])
            entry = np.where(np.take_along_axis(found, best, 1) >= 0, entry, entry[:, :1])
    return np.where(score > -9, found, -1)


def _pack(arrays: list[np.ndarray]) -> bytes:
    return b"".join(a.astype(np.int32).tobytes() for a in arrays)


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5, beam: int = BEAM) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, among all but itself.

    ``is_query`` marks the rows to search for. Returns query_id, rank (from 1),
    vec_id and score (the cosine in double precision); equal scores go to the
    smaller vec_id. Vectors that are null, zero, of an uncommon length or with
    null or non-finite components take no part. Repeated rows count once. Other
    rows that share a vec_id are candidates of their own, but never of each other;
    as queries they are one, and a candidate's score is that to the nearest of
    them. Recall is that of the graphs, and grows with ``beam``.
    """
    shared_root(embeddings.sparkSession)
    found = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<float>").alias("embedding"), is_query.alias("asked")).where(
        usable() & F.col("id").isNotNull())
    size = dimension(found)
    found = found.where(F.size("embedding") == size).groupBy("id", "embedding").agg(F.max("asked").alias("asked"))
    # Of equal vectors, only the k + 1 smallest ids can be in a result.
    same = Window.partitionBy("embedding").orderBy("id")
    held = found.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    shards = max(1, -(-found.count() // SHARD))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id", ignore_index=True)
        vectors = np.stack(shard["embedding"]).astype(np.float32)
        layers = build_graph(unit(vectors.astype(np.float64)).astype(np.float32))
        return pd.DataFrame({"shard": [shard["shard"][0]], "ids": [shard["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
                             "layers": [[len(m) for m, _ in layers]], "members": [_pack([m for m, _ in layers])],
                             "neighbours": [_pack([n for _, n in layers])]})

    index = (held.select("id", "embedding", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")).groupBy("shard")
             .applyInPandas(build, "shard int, ids binary, vectors binary, layers array<int>, members binary, neighbours binary").checkpoint())
    # A query goes to every shard as a row of its own, right behind the shard's graph: neither side of
    # such a pairing may be broadcast, as it grows with the number of queries times that of shards.
    queries = (found.where("asked").groupBy(F.col("id").alias("query_id")).agg(F.collect_list("embedding").alias("asked"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    together = (index.unionByName(queries, allowMissingColumns=True).repartition(shards, "shard")
                .sortWithinPartitions("shard", F.asc_nulls_first("query_id")))

    def search(batches):
        loaded = None
        for batch in batches:
            shard, is_query = batch["shard"].to_numpy(), batch["query_id"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shard) != 0) | np.diff(is_query)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shard)]):
                if not is_query[a]:
                    loaded, graph = shard[a], unpack(batch.slice(a, 1).to_pylist()[0])
                elif loaded == shard[a]:  # else a shard without vectors
                    yield from (find(*graph, batch.slice(c, min(QUERIES, b - c))) for c in range(a, b, QUERIES))

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        cuts = np.cumsum(row["layers"])[:-1]
        members = np.split(np.frombuffer(row["members"], np.int32), cuts)
        neighbours = np.split(np.frombuffer(row["neighbours"], np.int32).reshape(-1, 2 * LINKS), cuts)
        exact = unit(np.frombuffer(row["vectors"], np.float32).reshape(-1, size).astype(np.float64))
        return np.frombuffer(row["ids"], np.int64), exact, list(zip(members, neighbours))

    def find(ids: np.ndarray, exact: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], block: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = np.repeat(block["query_id"].to_numpy(), pc.list_value_length(block["asked"]).to_numpy())
        asked = unit(matrix(block["asked"].flatten(), size))
        near = search_graph(exact.astype(np.float32), layers, asked.astype(np.float32), max(beam, 2 * k))
        score = np.where((near >= 0) & (ids[near] != query_ids[:, None]), np.einsum("qkd,qd->qk", exact[near], asked), -9)
        order = np.lexsort((ids[near], -score), 1)[:, :k]
        score, near = np.take_along_axis(score, order, 1), np.take_along_axis(near, order, 1)
        q, c = np.nonzero(score > -9)
        query, place, score = query_ids[q], near[q, c], score[q, c]
        order = np.lexsort((-score, place, query))
        query, place, score = query[order], place[order], score[order]
        new = np.ones(len(query), bool)  # a candidate near several vectors of one query_id counts once
        new[1:] = (query[1:] != query[:-1]) | (place[1:] != place[:-1])
        return pa.RecordBatch.from_arrays([pa.array(query[new]), pa.array(ids[place[new]]), pa.array(score[new])], ["query_id", "vec_id", "score"])

    results = together.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest of all embeddings to every 50th: query_id, rank, vec_id, score."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)

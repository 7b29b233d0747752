"""Near and nearest embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm.near_vectors import near_vectors
from shelfmark.llm.nearest import nearest
from tests.llm.test_near_documents import components

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def some_vectors(n: int, seed: int = 2):
    """Made-up vectors in two sizes of cluster, exact copies, and rows that take no part."""
    draw = np.random.default_rng(seed)
    rows = []
    while len(rows) < n:
        base = draw.normal(size=32)
        for _ in range(draw.choice([1, 1, 3, 40])):
            rows.append((base + draw.choice([0, 0.1, 0.25]) * draw.normal(size=32)).astype(np.float32).tolist())
    rows = rows[:n]
    ids = draw.permutation(3 * n)[:n].tolist()
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0], []]
    return [(i, v, int(k % 3), "x") for k, (i, v) in enumerate(zip(ids, rows))] + [(4 * n + k, v, 1, None) for k, v in enumerate(odd)]


def cosines(rows):
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("shelfmark.llm.near_vectors.TOGETHER", 60)
    rows = some_vectors(700) + [(9_999, [1.0] * 32, None, "x"), (10_000, [1.0] * 32, None, "x")]
    good = [r for r in rows[:700]]
    near = cosines(good)
    links = [(good[a][0], good[b][0]) for a, b in zip(*np.nonzero(near >= 0.93)) if a < b and good[a][2] == good[b][2]]
    want = components([r[0] for r in rows], links)
    count = {r[0]: 0 for r in rows}
    for link in links:
        for i in link:
            count[i] += 1
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (count[i], c, i == c) for i, c in want.items()}


def test_links_are_found_with_the_tables_of_many_vectors(spark, monkeypatch):
    monkeypatch.setattr("shelfmark.llm.near_vectors.ENTRY", 0.01)  # as many bits and tables as for 200 million vectors
    draw = np.random.default_rng(3)
    one, side = np.linalg.qr(draw.normal(size=(300, 64, 2)))[0].transpose(2, 0, 1)
    other = 0.931 * one + (1 - 0.931 ** 2) ** 0.5 * side
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(np.concatenate((one, other)))]
    # The code is learned from few of them, since one fitted to these very pairs would part none.
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), sample=30).where("n_links = 1 AND component_id = vec_id % 300").count()
    assert got >= 0.99 * len(rows)


def test_copies_and_repeated_rows(spark):
    up, side = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(i, up, 1, "") for i in range(10, 310)] + [(5, [1.0, 0.1, 0.0], 1, ""), (400, up, 2, ""), (500, side, 1, ""), (500, side, 1, "")]
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(5, 300, 5, True), *((i, 300, 5, False) for i in range(10, 310)), (400, 0, 400, True), *[(500, 0, 500, True)] * 2]


def test_different_vectors_of_one_id_lie_in_one_group(spark):
    up, side = [1.0, 0.0], [0.0, 1.0]
    rows = [(3, up, 1, ""), (3, side, 1, ""), (1, up, 1, ""), (2, side, 1, "")]
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 2, 1), (3, 2, 1)]


@pytest.mark.parametrize("shard", [4096, 300])
def test_recall_of_nearest(spark, monkeypatch, shard):
    monkeypatch.setattr("shelfmark.llm.nearest.SHARD", shard)
    rows = some_vectors(1500)
    good = rows[:1500]
    near, ids = cosines(good), np.array([r[0] for r in good])
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    hits = total = 0
    for q in np.flatnonzero(ids % 10 == 0):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == ids[q])
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - near[q, np.flatnonzero(ids == v)[0]]) < 1e-12 and v != ids[q] for _, v, s in mine)
        order = [k for k in np.lexsort((ids, -near[q].round(12))) if k != q][:5]
        hits += len({int(ids[k]) for k in order} & {v for _, v, _ in mine})
        total += 5
    assert hits >= 0.97 * total


def test_queries_of_all_shards_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr("shelfmark.llm.nearest.SHARD", 50)
    found = nearest(spark.createDataFrame(some_vectors(400), SCHEMA), F.lit(True))
    assert len({r.query_id for r in found.collect()}) == 400
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_take_no_places_of_nearest(spark):
    fan = [(i, [1.0, i / 10], 1, "") for i in range(1, 9)]
    copies = [(i, [-1.0, 0.0], 1, "") for i in range(21, 26)]
    rows = fan + [(10, [1.0, 0.0], 1, "")] * 3 + [(20, [-1.0, 0.0], 1, "")] * 7 + copies + [(30, [-1.0, -0.1], 1, ""), (40, [1.0, 0.0], 1, ""), (40, [1.0, 0.01], 1, "")]
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(10, 30, 40)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {10: [40, 40, 1, 2, 3], 30: [20, 21, 22, 23, 24], 40: [10, 1, 2, 3, 4]}


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors(none).count() == 0 and nearest(none, F.lit(True)).count() == 0
    three = spark.createDataFrame([(i, [1.0, float(i)], 1, "") for i in (1, 2, 3)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(three, F.col("vec_id") == 2).collect()] == [(2, 1, 3), (2, 2, 1)]

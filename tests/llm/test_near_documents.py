"""Near-duplicate documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from shelfmark.llm.links import connected
from shelfmark.llm.near_documents import near_duplicates


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_connected_long_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (200, 199)] * 2
    random.Random(1).shuffle(links)
    want = components({i for link in links for i in link}, links)
    got = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: c for i, c in want.items() if i != c}


@pytest.mark.parametrize("shingle, threshold, together", [(3, 0.85, 200_000), (5, 0.8, 300)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, shingle, threshold, together):
    monkeypatch.setattr("shelfmark.llm.near_documents.TOGETHER", together)
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    rows = []
    for _ in range(12):  # made-up families of texts with ever more edits
        base = [word() for _ in range(draw.randint(3, 120))]
        for _ in range(draw.randint(1, 14)):
            rows.append([word() if draw.random() < draw.choice([0, 0.01, 0.03, 0.1]) else w for w in base])
    texts = [" ".join(r) for r in rows] + [rows[0][0].upper(), rows[0][0], "", " \t", None, None, " ".join(rows[5]).upper()]
    ids = draw.sample(range(1000), len(texts))

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i:i + shingle]) for i in range(max(1, len(found) - shingle + 1))} if found else set()
    sets = dict(zip(ids, map(shingles, texts)))
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * threshold) * len(sets[a] | sets[b])]
    df = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, component int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, shingle, threshold).collect()}
    assert got == {i: (len(sets[i]), c, i == c) for i, c in components(ids, links).items()}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

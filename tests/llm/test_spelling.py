"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfmark.llm import spelling
from shelfmark.llm.spelling import spelling_variants, word_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(spellings: list[str | None], min_length: int, min_count: int, times: int) -> list[tuple]:
    n = {w: k for w, k in Counter(w for w in spellings if w and len(w) >= min_length).items() if k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= times * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])
    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def some_words(seed: int, letters: str, sizes: tuple[int, int]) -> list[str]:
    """Made-up words with edits of each other, some of them frequent."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(*sizes))) for _ in range(25)]
    for _ in range(150):
        w = draw.choice(words)
        i = draw.randint(0, len(w))
        words.append(draw.choice([w[:i] + draw.choice(letters) + w[i:], w[:i] + w[i + 1:], w[:i] + draw.choice(letters) + w[i + 1:]]))
    return [w for w in words for _ in range(draw.choice([1, 2, 3, 5, 40, 300]))]


@pytest.mark.parametrize("letters,sizes,ahead", [("ab", (1, 9), 32), ("abcé漢😀", (5, 12), 32), ("ab", (10, 20), 3), ("abc", (60, 90), 32)])
def test_variants_match_all_pairs(spark, monkeypatch, letters, sizes, ahead):
    monkeypatch.setattr(spelling, "AHEAD", ahead)
    rows = some_words(len(letters) + sizes[0], letters, sizes) + [None, None, "", ""]
    df = spark.createDataFrame([(w, 1) for w in rows], "word string, node int").repartition(4)
    for min_length, min_count, times in ((7, 2, 10), (1, 1, 3)):
        got = spelling_variants(df, min_length, min_count, times).collect()
        assert sorted(map(tuple, got)) == grouped(rows, min_length, min_count, times)


def test_runs_of_letters(spark):
    df = spark.createDataFrame([(1, "L'Été, ÉTÉ x9y"), (2, None), (3, ""), (None, "漢a")], "doc_id long, text string")
    assert sorted(map(tuple, word_runs(df).collect()), key=str) == [
        (1, "l"), (1, "x"), (1, "y"), (1, "ÉtÉ"), (1, "Été"), (None, "a")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0

"""Ranked search and benchmark passages, against direct computation on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from shelfmark.llm import contamination, term_search
from shelfmark.llm.contamination import contamination_report, find_contamination
from shelfmark.llm.term_search import search_documents, search_report

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def some_rows(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Made-up documents and items that share words and passages, with odd rows."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["the", "The", "of", "É", "é", "x9", "ñu", "qu'il", "Zed", "ab", "cd", "ef", "gh", "ij"]) + draw.choice(["", "", "s", "t"])
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 5, 8, 20]))) for i in range(12)]
    items += [(50, None), (51, ""), (52, " .,- "), items[0], items[3], (items[4][0], "the of"), (None, text(6))]
    docs = []
    for i in range(80):
        parts = [text(draw.randint(0, 12))]
        for _ in range(draw.randint(0, 2)):
            passage = (draw.choice(items)[1] or "").split()
            parts += [" ".join(passage[draw.randint(0, 2):]), text(draw.randint(0, 3))]
        docs.append((i, " ".join(parts)))
    docs += [(90, None), (91, ""), (92, "?!"), docs[3], docs[3], (None, docs[4][1]), (93, docs[5][1]), (94, "the " * 3000 + docs[6][1])]
    return docs, items


def best_documents(docs, items, most):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in {x for x in items if x[1] is not None}:
        scores = []
        for (doc, bag), n in zip(bags, sizes):
            m = 75 + 25 * n * n_docs // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if bag[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:most])]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,blocks", [(1, False), (2, True)])
def test_search_finds_the_best_documents(spark, monkeypatch, seed, blocks):
    if blocks:  # several blocks of items, and documents scored one by one
        monkeypatch.setattr(term_search, "BLOCK_BYTES", 100)
        monkeypatch.setattr(term_search, "SCORED_AT_ONCE", 10)
    docs, items = some_rows(seed)
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                             spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert sorted(map(tuple, found), key=str) == best_documents(docs, items, 4)


def windows_in(docs, items, length):
    out = []
    for doc, text in docs:
        words, hit, held = terms(text), set(), set()
        for item, passage in items:
            wanted = terms(passage)
            size = min(length, len(wanted))
            windows = {tuple(wanted[s:s + size]) for s in range(len(wanted) - size + 1)} if size else set()
            for s in range(len(words) - size + 1 if size else 0):
                if tuple(words[s:s + size]) in windows:
                    hit.update(range(s, s + size))
                    held.add(item)
        out.append((doc, len(words), len(hit), sorted(str(i) for i in held if i is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length,blocks", [(10, False), (4, True), (1, False)])
def test_windows_of_items_are_found(spark, monkeypatch, length, blocks):
    if blocks:
        monkeypatch.setattr(contamination, "BLOCK_BYTES", 100)
    docs, items = some_rows(length)
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                               spark.createDataFrame(items, "item_id long, text string"), length).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == windows_in(docs, items, length)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search_documents(docs.limit(0), items).count() == search_documents(docs, items.limit(0)).count() == 0
    assert find_contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0]


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, None, 1)], "doc_id long, text string, mark int, `words` string, items int")
    items = spark.createDataFrame([("k", "b c", 2.0, None)], "item_id string, text string, doc_id double, anchor string")
    assert [tuple(r)[:3] for r in search_documents(docs, items).collect()] == [("k", 1, 1)]
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, items).collect()] == [(3, 2, ["k"])]


def test_reports(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, "x " + passage), (2, "y z"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, passage), (9, passage.upper())], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    report = contamination_report(spark, str(tmp_path))
    assert report.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, report.collect())) == [
        (1, 13, 12, 2, digest("10,9"), True), (2, 2, 0, 0, digest(""), False), (3, 0, 0, 0, digest(""), False)]
    assert sorted(tuple(r)[:3] for r in search_report(spark, str(tmp_path)).collect()) == [(9, 1, 1), (10, 1, 1)]

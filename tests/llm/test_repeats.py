"""Removal of repeated strings and passages, against a direct comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shelfmark.llm.byte_repeats import byte_repeats_report, remove_repeated_bytes
from shelfmark.llm.passages import remove_repeated_passages, repeated_passages_report


def some_texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up documents that share passages, with edits, overlaps and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    shared = [" ".join(word() for _ in range(draw.randint(10, 90))) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(draw.randint(0, 40)))]
        for _ in range(draw.randint(0, 4)):
            p = draw.choice(shared)
            cut = draw.randint(0, len(p) // 3)
            parts += [p[cut:], draw.choice([" ", "\n", "\t", "x", " "]), word()]
        rows.append((draw.randrange(10_000), " ".join(parts)))
    rows += [(20_000, None), (20_001, ""), (20_002, " \n "), (None, shared[0] + " " + shared[1]), (20_003, "ab" * 400),
             (20_004, "a a " * 120), rows[3], rows[3]]
    return rows


def expected(rows, units, length, joined, spare_first):
    where = defaultdict(list)
    parts = [units(t or "") for _, t in rows]
    order = [(1 << 63) - 1 if i is None else i for i, _ in rows]
    for k, p in enumerate(parts):
        for s in range(len(p) - length + 1):
            where[tuple(p[s:s + length])].append((order[k], k, s))
    out = []
    for k, p in enumerate(parts):
        gone = [False] * len(p)
        for s in range(len(p) - length + 1):
            places = where[tuple(p[s:s + length])]
            if min(places)[0] < order[k] if spare_first else len(places) > 1:
                gone[s:s + length] = [True] * length
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out.append((rows[k][0], len(p), sum(gone), spans, joined([x for x, g in zip(p, gone) if not g])))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [1, 7, 40])
def test_repeated_bytes(spark, length):
    rows = some_texts(length)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.n_units, r.n_removed, len(r.removed), bytes(r.kept)) for r in remove_repeated_bytes(df, length).collect()]
    assert sorted(got, key=str) == expected(rows, lambda t: t.encode(), length, bytes, False)


@pytest.mark.parametrize("length", [1, 5, 20])
def test_repeated_passages(spark, length):
    rows = some_texts(length)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.n_units, r.n_removed, len(r.removed), bytes(r.kept)) for r in remove_repeated_passages(df, length).collect()]
    split = lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t.encode())
    assert sorted(got, key=str) == expected(rows, split, length, b" ".join, True)


def test_other_columns_stay_whatever_their_names(spark):
    df = spark.createDataFrame([(1, "a b c", 5, None), (2, "a b c", 6, "x")], "doc_id long, text string, core int, `ord` string")
    out = remove_repeated_passages(df, 2).orderBy("doc_id").collect()
    assert [(r.doc_id, r.core, r.ord, bytes(r.kept)) for r in out] == [(1, 5, None, b"a b c"), (2, 6, "x", b"")]


def test_cut_texts_keep_their_white_space(spark):
    df = spark.createDataFrame([(1, "x a b c"), (2, " q\n\na  b\tc\n r "), (3, "a b c"), (4, "\nu v ")], "doc_id long, text string")
    out = remove_repeated_passages(df, 3, as_written=True).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode() for r in out] == ["x a b c", " q\n\nr ", "", "\nu v "]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(df).count() == 0 and remove_repeated_passages(df).count() == 0


def test_reports_return_digests_of_what_is_left(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(150))
    spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(map(tuple, repeated_passages_report(spark, str(tmp_path)).collect())) == [
        (1, 150, 0, digest(text)), (2, 151, 150, digest("end"))]
    assert sorted(map(tuple, byte_repeats_report(spark, str(tmp_path)).collect())) == [
        (1, len(text), len(text), 1, digest("")), (2, len(text) + 4, len(text), 1, digest(" end"))]

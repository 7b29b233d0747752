"""The corpus pipeline as a whole, and what each stage does to rows made for it."""

from __future__ import annotations

import os
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    left = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(out.columns)
    assert 0.5 * 200 < len(left) <= 200


def test_texts_stay_where_no_language_is_given(spark):
    texts = ["some words", "\u0434\u0430", "12 34", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    left = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 1}


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(7, a), (7, a), (None, b), (None, b), (None, f"{b} end"), (None, c), (3, c), (5, d), (5, f"{d} end"), (9, None), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    got = sorted((r.doc_id or 0, (r.text or "-")[0]) for r in left.collect())
    assert got == [(0, "b"), (3, "c"), (5, "d"), (7, "a"), (9, "-")]


def test_empty_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

"""Language and toxicity models: held-out accuracy, segments against brute force, odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.languages import fit_languages, identify_languages, language_report
from shelfmark.llm.toxicity import ToxicWords, _hashed_words, _segments, fit_toxicity, score_toxicity, segments, toxicity_report


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in language_report(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.97 * len(rows)
    assert sum(r.accepted for r in rows) >= 0.97 * len(rows)


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity_report(spark, folder).collect() if r.held_out and truth.get(r.doc_id) is not None]
    toxic = [r for r in rows if truth[r.doc_id]]
    assert toxic and sum(r.predicted for r in toxic) >= 0.6 * len(toxic)
    clean = [r for r in rows if not truth[r.doc_id]]
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def test_odd_texts(spark):
    # Made-up rows: null, empty, no letters, one very long text, clashing column names.
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 !? 3", None), (4, "das Haus " * 50_000, "y"), (4, "das Haus", "y"), (None, "le mot", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, rest string")
    train = spark.createDataFrame([(i, ["das Haus und der Hund", "le mot et la chose"][i % 2], ["de", "fr"][i % 2]) for i in range(60)],
                                  "doc_id long, text string, lang string")
    out = identify_languages(df, fit_languages(train)).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in out) == [("1", "und"), ("2", "und"), ("3", "und"), ("4", "de"), ("4", "de"), ("None", "fr")]
    assert all(r.rest == dict(zip((str(x[0]) + str(x[1]) for x in rows), (x[2] for x in rows)))[str(r.doc_id) + str(r.text)] for r in out)
    none = train.limit(0)
    assert {r.lang_pred for r in identify_languages(df, fit_languages(none)).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(0 <= r.toxicity < 0.5 for r in score_toxicity(df, fit_toxicity(df, labels)).collect())
    assert score_toxicity(none, fit_toxicity(none, labels)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_segments_are_the_maximal_ones(seed):
    draw = random.Random(seed)
    scores = [draw.choice([-1.0, -1.0, draw.randint(1, 4) + draw.random()]) for _ in range(40)]

    def split(a, b):  # the definition: the best segment, then the same on both sides
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return [*split(a, i), (i, j - 1, round(best[0], 6)), *split(j, b)]
    places = [k for k, s in enumerate(scores) if s > 0]
    got = segments(places, [scores[k] for k in places], -1.0)
    assert [(a, b, round(s, 6)) for a, b, s in got] == split(0, len(scores))


def test_a_word_repeated_at_length_adds_little():
    texts = pa.array(["bad " * 200, "bad worse", None])
    hashes = np.sort(np.unique(_hashed_words(pa.array(["bad worse"]))[0]))
    found, n_words = _segments(texts, ToxicWords(hashes, np.ones(2), -0.01))
    assert n_words.tolist() == [200, 2, 0] and found[2] == []
    assert found[0][0][2] == pytest.approx(sum(1 / k for k in range(1, 201)))
    assert found[1][0][2] == pytest.approx(2)

"""Spelling variants: words one edit apart, found by walking a trie held in tables.

A state of the walk is a word, the characters of it still to come, and the node of
the trie reached so far. Every word starts along its own path, takes one edit by
stepping to a branch beside it, and from there follows the trie level by level: each
level joins the frontier of states with the table of edges. Where a state ends at the
end of a word, the two words are neighbours.

One edit leaves one half of a word as it is. Words are therefore also spelled
backward, in a second trie, and edits are only tried in the latter half, where few
words share a node. Edges know which characters may follow them, so states that
can't go on are dropped before they are shuffled. The characters of a very long word
beyond the first ``AHEAD`` make up one edge, so the number of levels is bounded.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import BASE, RangeHashes, mix
from shelfmark.session import fresh_dir

AHEAD = 32  # characters that a word follows one by one after an edit
LEVELS = 4  # levels walked before what has ended is set aside
# Labels of edges: the code of a character, or for all that is left of a word its hash
# from REST on. A word's end leads back to itself by DONE.
REST, DONE = 1 << 62, 0
# All but A-Z, a-z and U+00C0 to U+00FF, as ranges: Java matches these several times faster than a negated class.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"


def word_runs(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``min_length`` letters (A-Z, a-z,
    U+00C0 to U+00FF) in ``text``, with A-Z lower-cased; none for null."""
    runs = F.filter(F.split("text", BETWEEN), lambda run: F.length(run) >= max(1, min_length))
    lowered = F.transform(runs, lambda run: F.translate(run, ascii_uppercase, ascii_lowercase))
    return documents.select("doc_id", F.explode_outer(lowered).alias("word")).where("word IS NOT NULL")


class _Paths:
    """Ids of trie nodes along the words of a batch, forward or backward."""

    def __init__(self, words: pa.Array, backward: bool):
        self.texts = [w[::-1] for w in words.to_pylist()] if backward else words.to_pylist()
        self.codes = np.frombuffer("".join(self.texts).encode("utf-32-le"), np.uint32)
        self.size = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.end = np.cumsum(self.size)
        self.begin = self.end - self.size
        self._hashes = RangeHashes(mix((self.codes.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)))
        self._trie = np.uint64(2 if backward else 1)
        # Edits happen at or behind the middle of the word as written.
        self.middle = self.size - self.size // 2 if backward else self.size // 2

    def places(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places from ``first`` to ``last``: the number of the word, and characters before the place."""
        n = last - first + 1
        word = np.repeat(np.arange(len(n)), n)
        return word, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)

    def node(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        return mix(self._hashes.of(self.begin[word], self.begin[word] + place) ^ self._trie).view(np.int64)

    def rest(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        hashes = self._hashes.of(np.minimum(self.begin[word] + place, self.end[word]), self.end[word])
        return ((hashes >> np.uint64(2)) | np.uint64(REST)).view(np.int64)


def _edges(words: DataFrame) -> DataFrame:
    """The edges of both tries behind the middle of each word: ``node``, ``label``, ``child``,
    and ``follows``, the labels that leave the child (-1 for any rest of a word)."""
    def run(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            parts = [(ids, np.full(len(ids), DONE), ids)]
            for backward in (False, True):
                paths = _Paths(batch.column("word"), backward)
                first = paths.middle
                word, place = paths.places(first, paths.size)
                inner = place < paths.size[word]
                w, p = word[inner], place[inner]
                parts.append((paths.node(w, p), paths.codes[paths.begin[w] + p].astype(np.int64), paths.node(w, p + 1)))
                ends = ~inner | (place >= first[word] + AHEAD - 1)
                w, p = word[ends], place[ends]
                parts.append((paths.node(w, p), paths.rest(w, p), ids[w]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], ["node", "label", "child"])
    edges = words.mapInArrow(run, "node long, label long, child long").distinct()
    leaving = edges.groupBy(F.col("node").alias("child")).agg(F.collect_set(_kind(F.col("label"))).alias("follows"))
    return edges.join(leaving, "child").select("node", "label", "child", "follows")


def _own_paths(words: DataFrame) -> DataFrame:
    """States before the edit: each word at every place from its middle on, in both tries."""
    def run(batches):
        for batch in batches:
            for backward in (False, True):
                paths = _Paths(batch.column("word"), backward)
                word, place = paths.places(paths.middle, paths.size)
                ahead = [paths.texts[w][p:p + AHEAD] for w, p in zip(word.tolist(), place.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(word)), pa.array(paths.node(word, place)), pa.array(ahead, pa.string()),
                     pa.array(paths.rest(word, place + AHEAD))], ["word", "node", "ahead", "far"])
    return words.mapInArrow(run, "word long, node long, ahead string, far long")


def _kind(label: Column) -> Column:
    return F.when(label >= REST, F.lit(-1)).otherwise(label)


def _next(ahead: Column, far: Column) -> Column:
    """The label that a state has to follow."""
    return F.when(ahead == "", far).otherwise(F.ascii(ahead).cast("long"))


def _behind(ahead: Column, far: Column) -> tuple[Column, Column]:
    """What is left of a state that has followed its next label."""
    return F.substring(ahead, 2, AHEAD), F.when(ahead == "", F.lit(DONE)).otherwise(far)


def _edited(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """States after one edit: a character replaced by a larger one, or left out. The other
    edits are these seen from the neighbour.

    An edit always leaves the word's own path, so each neighbour is met once: of equal
    characters in a row, the last is the one left out.
    """
    ahead, far, label = F.col("ahead"), F.col("far"), F.col("label")
    rest, _ = _behind(ahead, far)
    left, far_left = _behind(rest, far)
    # Labels are read once for each state, not for each edge beside it.
    paths = paths.where(ahead != "").select(
        "*", _next(ahead, far).alias("own"), _next(rest, far).alias("second"), _kind(_next(left, far_left)).alias("third"))
    beside = lambda after: F.array_contains("follows", after)
    replaced = (label > F.col("own")) & (label < REST) & beside(_kind(F.col("second")))
    shorter = (label != F.col("own")) & (label == F.col("second")) & beside(F.col("third"))
    option = lambda valid, a, f: F.when(valid, F.struct(a.alias("ahead"), f.alias("far")))
    options = F.array_compact(F.array(option(replaced, rest, far), option(shorter, left, far_left)))
    # Merged, as the number of states is far above what the size of the words suggests.
    return (paths.hint("merge").join(edges, (paths["node"] == edges["node"]) & (replaced | shorter))
            .select("word", F.col("child").alias("node"), F.explode(options).alias("state")).select("word", "node", "state.*"))


def _followed(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one level further; those at the end of a word stay there."""
    left, far_left = _behind(F.col("ahead"), F.col("far"))
    at = edges.withColumnRenamed("node", "at")
    return (states.join(at, (F.col("node") == F.col("at")) & (F.col("label") == _next(F.col("ahead"), F.col("far")))
                        & F.array_contains("follows", _kind(_next(left, far_left))))
            .select("word", F.col("child").alias("node"), left.alias("ahead"), far_left.alias("far")))


def _neighbours(words: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``near`` (an id) of all words with an edit between them, both ways."""
    spark = words.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    edges = written(_edges(words), "edges")
    states, ended, done = _edited(_own_paths(words), edges), [], (F.col("ahead") == "") & (F.col("far") == DONE)
    while not ended or not states.isEmpty():
        for _ in range(LEVELS):
            states = _followed(states, edges)
        states = written(states, f"levels-{len(ended)}")
        ended.append(states.where(done).select("word", "node"))
        states = states.where(~done)
    both = F.array(F.struct(F.col("word").alias("id"), F.col("node").alias("near")),
                   F.struct(F.col("node").alias("id"), F.col("word").alias("near")))
    return reduce(DataFrame.unionAll, ended).distinct().select(F.explode(both).alias("pair")).select("pair.*")


def _roots(forms: DataFrame, steps: int, folder: str) -> DataFrame:
    """The last form that each ``word`` leads to, after at most ``steps`` forms. Each
    round doubles the distance covered."""
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    for k in range(math.ceil(math.log2(max(1, steps))) + 1):
        roots.write.parquet(f"{folder}/roots-{k}")
        roots = spark.read.schema("word string, root string").parquet(f"{folder}/roots-{k}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(spellings: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Groups the words of ``spellings`` (column ``word``, a row for each occurrence) with
    the common words that they are one edit away from.

    Takes words of at least ``min_length`` characters with at least ``min_count``
    occurrences. Two words are near if one character inserted, deleted or replaced
    makes one the other. A word's form is its most frequent near word (of equal ones,
    the first in code-point order) if that is at least ``times`` (2 or more) as frequent.

    Returns ``word``, ``form`` or null, ``root`` (the end of the chain of forms, or the word
    itself), ``n`` (occurrences), ``n_near`` and ``form_n``. Null and empty words are left out.
    """
    spark, folder = spellings.sparkSession, fresh_dir(spellings.sparkSession, "spelling")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    words = written(spellings.where(F.length("word") >= max(1, min_length)).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_count).select(F.xxhash64("word").alias("id"), "word", "n"), "words")
    pairs = (_neighbours(words.select("id", "word"), folder).join(words, "id")
             .join(words.select(F.col("id").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n")), "near")
             # Tries and words are keyed by hashes; this settles what they can't tell apart.
             .where(F.levenshtein("word", "other", 1) == 1))
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other"))).alias("best")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.order") >= times * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n")), "forms")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form IS NOT NULL"), int(math.log(most, times)) + 1, folder)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

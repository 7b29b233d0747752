"""Token counts, ids and packing, against the vocabulary's own library."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfmark.llm.packing import pack, plan_slots, token_pieces
from shelfmark.llm.token_counts import count_tokens, tokens_emitted
from shelfmark.llm.token_ids import encode, encode_texts, parts
from shelfmark.llm.vocabulary import read_vocabulary


def odd_texts() -> list[str | None]:
    """Made-up texts that mix all classes of characters."""
    draw = random.Random(5)
    bits = ["a", "Zug", "é", "ß", "漢字", "12", "٣", "Ⅷ", "²", " ", "  ", "\n", "\r\n", "\t ", " ", "　", "\x85", "\x1c", "​",
            "'", "'s", "'S", "'re", "'ll", "'v", "''ve", "!", "…", "🙂", "é", "<|endoftext|>", "<|endof", " '", "\x00", "don't", "﻿"]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randint(1, 60))) for _ in range(600)]
    return [None, "", " ", "\n\n", *texts, *texts[:3], "x" * 5000, "word " * 30_000, "<|endoftext|>", " <|endoftext|> a", "a <|endo", "ftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_library(spark, tokenizer):
    texts = odd_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r.id: (r.n_bytes, r.n_tokens) for r in count_tokens(df, read_vocabulary("byte_bpe_50k.json")).collect()}
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert {i: (texts[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}


def test_transducer_emits_whole_tokens_only(tokenizer):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    pieces = [" the", "the", "'s", "é", " ", "!", "thethe", " zqxjkv", "x" * 500, "漢字漢字", "tokens", " tokenizers"]
    ends = np.cumsum([len(p.encode()) for p in pieces])
    data = np.frombuffer("".join(pieces).encode(), np.uint8)
    emitted = tokens_emitted(data, np.concatenate(([0], ends[:-1])), ends, vocabulary)
    assert emitted.tolist() == [int(len(tokenizer.encode(p, add_special_tokens=False).ids) == 1) for p in pieces]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ordinary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ordinary.encode_special_tokens = True
    texts = odd_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "ids long, text string")
    for i, coded, decoded in encode_texts(df, read_vocabulary("byte_bpe_50k.tiktoken")).collect():
        text = texts[i] or ""
        assert np.frombuffer(coded, "<u4").tolist() == ordinary.encode(text, add_special_tokens=False).ids
        assert bytes(decoded) == text.encode()


def test_parts_join_to_the_encoding_of_the_text():
    vocabulary = read_vocabulary("byte_bpe_50k.tiktoken")
    for text in filter(None, odd_texts()):
        cut = list(parts(text, 7))
        assert "".join(cut) == text
        assert sum((encode(p, vocabulary).tolist() for p in cut), []) == encode(text, vocabulary).tolist()


def test_pieces_hold_the_ids_of_their_document(spark, tokenizer):
    texts = odd_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = defaultdict(list)
    for r in token_pieces(df, read_vocabulary("byte_bpe_50k.json"), 100).orderBy("doc_id", "piece").collect():
        assert r.start == sum(map(len, pieces[r.doc_id])) and r.piece == len(pieces[r.doc_id])
        assert len(r.ids) == 4 * r.length and (r.length == 100 or r.piece == 0)
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    for i, text in enumerate(texts):
        assert sum(pieces[i], []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("seed", range(4))
def test_plan_fills_sequences_without_gaps(seed):
    draw = random.Random(seed)
    counts = {draw.randint(1, 64): draw.randint(1, 300) for _ in range(draw.randint(1, 40))}
    filled, seen = defaultdict(list), defaultdict(int)
    for length, rank, sequences, each, first, offset in plan_slots(counts, 64):
        assert rank == seen[length]
        seen[length] += sequences * each
        for s in range(first, first + sequences):
            filled[s] += [(offset + k * length, length) for k in range(each)]
    assert dict(seen) == counts
    for slots in filled.values():
        slots.sort()
        assert [o for o, _ in slots] == [sum(n for _, n in slots[:k]) for k in range(len(slots))]
        assert sum(n for _, n in slots) <= 64
    rooms: list[int] = []  # best fit, one piece at a time
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 64) - length)
    assert len(filled) <= len(rooms)


def test_packing_gives_every_piece_one_place(spark, monkeypatch):
    monkeypatch.setattr("shelfmark.llm.packing.RANKED_TOGETHER", 50)
    draw = random.Random(1)
    rows = [(i, 0, draw.choice([3, 3, 3, 7, 20, draw.randint(1, 32)])) for i in range(900)] + [(7, 0, 3), (None, 0, 3)]
    placed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 32).collect()
    assert sorted((str(r.doc_id), r.length) for r in placed) == sorted((str(i), n) for i, _, n in rows)
    by = defaultdict(list)
    for r in placed:
        by[r.sequence_id].append((r.offset, r.length))
    for slots in by.values():
        slots.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(slots, slots[1:])) and slots[0][0] == 0 and sum(slots[-1]) <= 32
    assert pack(spark.createDataFrame([], "doc_id long, piece int, length long"), 32).count() == 0


def test_packing_with_every_length_common(spark, monkeypatch):
    monkeypatch.setattr("shelfmark.llm.packing.RANKED_TOGETHER", 1)
    pieces = spark.range(2 * 2048).selectExpr("id AS doc_id", "0 AS piece", "id % 2048 + 1 AS length")
    placed = pack(pieces).groupBy("sequence_id").agg({"length": "sum", "*": "count"}).collect()
    assert sum(r["count(1)"] for r in placed) == 2 * 2048
    assert max(r["sum(length)"] for r in placed) <= 2048 and len(placed) <= 2051

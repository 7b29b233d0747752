"""Token counts by a finite-state transducer over whole texts.

The split pattern of a byte-level vocabulary is a deterministic transducer with
eight states over classes of characters; it says where a piece starts. Texts are
read in chunks of equal length, all chunks at once: each chunk gives a map from
the state before it to the state after it, a prefix scan composes the maps, and
a second reading from the known states marks the pieces.

Within a piece, a second transducer made from the vocabulary reads bytes: its states
are the beginnings of tokens, and the transition that ends a piece emits one token if
the piece is a token as a whole. Every piece starts it anew, so equal pieces are read
once. Pieces of several tokens leave it; their merges are left to the encoder.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.llm.arrays import BYTE_CODES, RangeHashes, map_texts, text_bytes
from shelfmark.llm.vocabulary import encoder, read_vocabulary

CHUNK = 256
LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)
# States: in a run of one class; in white space that goes on; after a space that
# joins what follows; one or two letters before the end of a contraction; done.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, JOINING, ONE_LEFT, TWO_LEFT, DONE = range(8)
# Symbols after the three classes: an apostrophe that one or two letters can
# complete, white space before more of it or the end, the last of a run as a
# space or another character. From FIRST on: the same at the start of a text.
SHORT, LONG, MORE_BLANKS, LAST_SPACE, LAST_BLANK, FIRST = 3, 4, 5, 6, 7, 8


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """next_state and starts_piece, by symbol * 8 + state."""
    step, starts = np.zeros(128, np.uint8), np.zeros(128, bool)
    for symbol in range(16):
        for state in range(8):
            s, now = symbol % 8, DONE if symbol >= FIRST else state
            if now in (ONE_LEFT, TWO_LEFT):
                after, start = DONE if now == ONE_LEFT else ONE_LEFT, False
            elif s in (MORE_BLANKS, LAST_SPACE, LAST_BLANK):
                after = {MORE_BLANKS: IN_BLANKS, LAST_SPACE: JOINING, LAST_BLANK: DONE}[s]
                start = now != IN_BLANKS or s != MORE_BLANKS
            else:
                run = min(s, IN_OTHERS)
                start = now not in (run, JOINING)
                after = {SHORT: ONE_LEFT, LONG: TWO_LEFT}.get(s, run) if start else run
            step[symbol * 8 + state], starts[symbol * 8 + state] = after, start
    return step, starts


STEP, STARTS = _transducer()
_classes = np.full(0x110000, 255, np.uint8)


def _class_of(character: str) -> int:
    for found, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, " "), (BLANK, r"\p{White_Space}")):
        if regex.fullmatch(pattern, character):
            return found
    return OTHER


def classes(points: np.ndarray) -> np.ndarray:
    """Class of each code point; those not seen before are classified first."""
    found = _classes[points]
    if (found == 255).any():
        for p in np.unique(points[found == 255]).tolist():
            _classes[p] = _class_of(chr(p))
        found = _classes[points]
    return found


def _entry_states(symbols: np.ndarray) -> np.ndarray:
    """State before each chunk (row): maps of all chunks, composed by a prefix scan."""
    state = np.tile(np.arange(8, dtype=np.uint8), (len(symbols), 1))
    for column in symbols.T:
        state = STEP[column[:, None] * np.uint8(8) + state]
    distance = 1
    while distance < len(state):
        state[distance:] = np.take_along_axis(state[distance:], state[:-distance].astype(np.intp), 1)
        distance *= 2
    return np.concatenate(([DONE], state[:-1, DONE])).astype(np.uint8)


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the characters that start a piece; ``first`` marks those that start a text."""
    kind = classes(points)
    blank = kind >= SPACE
    last = np.append(~(blank[1:] | first[1:]), False)
    symbols = np.where(blank, np.where(last, np.where(kind == SPACE, LAST_SPACE, LAST_BLANK), MORE_BLANKS), kind).astype(np.uint8)
    quotes = np.flatnonzero(points == ord("'"))
    ahead = np.append(points, [0, 0])
    until = np.append(first, [True, True])
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    follows = ~until[quotes + 1]
    symbols[quotes[follows & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = np.isin(one * 0x10000 + two, [ord(a) * 0x10000 + ord(b) for a, b in ("re", "ve", "ll")])
    symbols[quotes[follows & ~until[quotes + 2] & pairs]] = LONG
    symbols[first] += FIRST
    padded = np.full(-(-len(points) // CHUNK) * CHUNK, OTHER, np.uint8)
    padded[:len(points)] = symbols
    rows = padded.reshape(-1, CHUNK)
    starts, state = np.zeros(rows.shape, bool), _entry_states(rows)
    for k, column in enumerate(rows.T):
        at = column * np.uint8(8) + state
        starts[:, k], state = STARTS[at], STEP[at]
    return starts.ravel()[:len(points)]


@lru_cache(maxsize=4)
def token_transducer(vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transitions, as sorted keys (state * 256 + byte) and their next states, and the
    tokens that each state emits when a piece ends in it. The last entry of those is 0, for
    pieces that have left the transducer (state -1)."""
    tokens = encoder(vocabulary).token_byte_values()
    states = {b"": 0}
    for token in tokens:
        for k in range(1, len(token) + 1):
            states.setdefault(token[:k], len(states))
    keys = np.array([states[begun[:-1]] * 256 + begun[-1] for begun in states if begun], np.int64)
    order = np.argsort(keys)
    emits = np.zeros(len(states) + 1, np.int64)
    emits[[states[token] for token in tokens]] = 1
    return keys[order], order + 1, emits


def tokens_emitted(data: np.ndarray, begin: np.ndarray, end: np.ndarray, vocabulary: bytes) -> np.ndarray:
    """1 for each piece (a range of ``data``) that is a token as a whole, 0 for others. All
    pieces are read at once, a byte each at a time, for no longer than the longest token."""
    keys, following, emits = token_transducer(vocabulary)
    state, reading, k = np.zeros(len(begin), np.int64), np.arange(len(begin)), 0
    while len(reading):
        key = state[reading] * 256 + data[begin[reading] + k]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        state[reading] = np.where(keys[at] == key, following[at], -1)
        k += 1
        reading = reading[(state[reading] >= 0) & (begin[reading] + k < end[reading])]
    return emits[state]


def _special_ranges(text: bytes, offsets: np.ndarray, names: list[str]) -> np.ndarray:
    """Start and end of every special token's string that lies within one text."""
    found = []
    for name in map(str.encode, names):
        at = text.find(name)
        while at >= 0:
            inside = np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(name), "left")
            if inside:
                found.append((at, at + len(name)))
            at = text.find(name, at + (len(name) if inside else 1))
    return np.array(sorted(found), np.int64).reshape(-1, 2)


def count_tokens_of(data: np.ndarray, offsets: np.ndarray, vocabulary: bytes) -> np.ndarray:
    """Number of tokens of each of the texts that lie on end in ``data``."""
    coder = encoder(vocabulary)
    if not len(data):
        return np.zeros(len(offsets) - 1, np.int64)
    text = data.tobytes()
    special = _special_ranges(text, offsets, list(coder.special_tokens_set))
    points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((data & 0xC0) != 0x80)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = edge[special] = True
    starts = piece_starts(points, edge[place])
    begin = place[starts]
    end = np.append(begin[1:], len(data))
    hashes = RangeHashes(BYTE_CODES[data]).of(begin, end)
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    emitted = tokens_emitted(data, begin[sample], end[sample], vocabulary)
    several = np.flatnonzero(emitted == 0)
    encode = coder.encode_ordinary
    emitted[several] = [len(encode(text[a:b].decode())) for a, b in zip(begin[sample[several]], end[sample[several]])]
    tokens = emitted[which]
    if len(special):
        skipped = np.searchsorted(special[:, 0], begin, "right") - 1
        tokens[(skipped >= 0) & (begin < special[skipped, 1])] = 0
        tokens[np.searchsorted(begin, special[:, 0])] = 1
    total = np.concatenate(([0], np.cumsum(tokens)))
    at = np.searchsorted(begin, offsets)
    return total[at[1:]] - total[at[:-1]]


def count_tokens(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Size of every text in tokens: all columns but ``text``, then ``n_bytes`` (UTF-8)
    and ``n_tokens``.

    Counts are those of the vocabulary's own library without added tokens; the
    string of a special token within a text is one token. A null text counts as
    empty. Rows are independent of each other, so repeated ones give equal rows.
    """
    others = [f for f in documents.schema.fields if f.name != "text"]
    rows = documents.select("text", F.struct(F.lit(0).alias("row"), *(
        documents[f"`{f.name}`"].alias(f"c{i}") for i, f in enumerate(others))).alias("rest"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(np.diff(offsets), pa.int64()), pa.array(count_tokens_of(data, offsets, vocabulary), pa.int64())],
            ["rest", "n_bytes", "n_tokens"])
    counted = map_texts(rows, count, StructType([rows.schema["rest"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]))
    return counted.select(*(F.col(f"rest.c{i}").alias(f.name) for i, f in enumerate(others)), "n_bytes", "n_tokens")


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document, and whether it exceeds a context of 1,024 tokens:
    doc_id, n_bytes, n_tokens, over_limit."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, read_vocabulary("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > 1024)

"""Byte-level BPE vocabularies: reading their files and encoding with them.

Files are read where a job is planned and travel to the executors with its
code (1 to 2 MB), so executors need no copy of their own.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

# The split pattern that byte-level BPE vocabularies of this family were made with.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in JSON vocabularies: printable bytes
    are themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """An encoder for a rank file or for the JSON file of a byte-level BPE model.

    The ids of a JSON model must follow the order of its merges; its special
    tokens are known to the encoder.
    """
    if not vocabulary.startswith(b"{"):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    model = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters, ids = _byte_letters(), model["model"]["vocab"]
    ranks = {bytes(letters[c] for c in token): i for token, i in ids.items() if token not in special}
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    return tiktoken.Encoding("json", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

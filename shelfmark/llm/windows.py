"""Fixed-length windows of sequences, gathered into runs that can be compared cheaply.

The starts of all windows of a text fall into runs that share an anchor: the
place with the smallest gram hash among the first ``reach`` places of the
window. Equal windows have their anchor at the same distance, so a repeated
window always lies in runs with an equal core, the stretch after the anchor that
all windows of the run hold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfmark.llm.arrays import RangeHashes, mix


class Runs(NamedTuple):
    """text: number of the text; start: first window's start in it; count: windows;
    core: hash of the stretch after the anchor; span: hash of all that the run covers."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    core: np.ndarray
    span: np.ndarray


def window_runs(codes: np.ndarray, offsets: np.ndarray, length: int, reach: int, gram: int,
                wanted: np.ndarray | None = None) -> Runs:
    """Runs of the windows of ``length`` codes of each text.

    ``offsets`` says where texts start in ``codes``; ``wanted`` marks, by their
    start, the windows to take (all, if not given).
    """
    n = len(codes) - length + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.arange(max(n, 0))
    inside = at + length <= ends[:len(at)]
    if wanted is not None:
        inside &= wanted[:len(at)]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    hashes = RangeHashes(codes)
    grams = np.arange(len(codes) - gram + 1)
    low = np.uint64((1 << 28) - 1)
    # The hash in the high bits and the place in the low ones: the least value names the leftmost place.
    value = (hashes.of(grams, grams + gram) & ~low) | grams.astype(np.uint64)
    padded = np.full(-(-(len(grams) + reach) // reach) * reach, ~np.uint64(0))
    padded[:len(grams)] = value
    blocks = padded.reshape(-1, reach)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[:n], before[reach - 1:reach - 1 + n]) & low).astype(np.int64)
    first = inside.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    start = np.flatnonzero(first)
    total = np.cumsum(inside)
    count = np.diff(np.append(total[start] - 1, total[-1]))
    anchor = anchor[start]
    text = np.searchsorted(offsets, start, "right") - 1
    core = hashes.of(anchor, anchor + length - reach + 1)
    span = hashes.of(start, start + count + length - 1)
    span = mix(span ^ mix((anchor - start).astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)))
    return Runs(text, start - offsets[text], count, core, span)

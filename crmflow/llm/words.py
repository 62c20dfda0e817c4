"""Words, lines and their fingerprints as numpy arrays over Arrow text columns.

Functions for use inside ``mapInArrow`` tasks. A word is a run of characters
other than space and the control characters 0x09-0x0D; a line is a non-empty
run between line feeds. NULL texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BREAKS = b" \t\n\x0b\x0c\r"
LINE_BREAKS = b"\n"
_STEP = 0x9E3779B97F4A7C17  # odd, 3 modulo 4: powers stay invertible modulo 2**64
_WINDOW_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Runs:
    """The words (or lines) of several texts: byte ranges in ``data`` and the text each belongs to."""

    data: np.ndarray    # bytes of all texts, one after the other
    starts: np.ndarray  # first byte of each run
    ends: np.ndarray    # byte after its last
    text: np.ndarray    # index of the run's text
    first: np.ndarray   # per text, index of its first run; one more entry at the end
    offsets: np.ndarray  # per text, its first byte; one more entry at the end


def text_slices(batches, column: str = "text", max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of at most ``max_bytes`` of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, total[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def split_runs(texts: pa.Array, breaks: bytes = WORD_BREAKS) -> Runs:
    """Find every run of bytes other than ``breaks``; the breaks are ASCII, so UTF-8 text stays whole."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None and raw.size else np.empty(0, np.uint8)
    offsets = bounds - bounds[0]
    is_break = np.zeros(256, bool)
    is_break[list(breaks)] = True
    inside = ~is_break[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = inside[filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Runs(data, starts, np.flatnonzero(stops) + 1, text, first, offsets)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    up, down = np.full(size, _STEP, np.uint64), np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=4)
def _byte_codes(fold: bool) -> np.ndarray:
    codes = np.random.default_rng(20240917).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(runs: Runs, fold: bool = False) -> np.ndarray:
    """A 64-bit fingerprint of each run's bytes; ``fold`` treats A-Z as a-z."""
    size = 1 << max(4, int(len(runs.data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(runs.data) + 1, np.uint64)
    np.cumsum(_byte_codes(fold)[runs.data] * up[:len(runs.data)], out=sums[1:])
    return scramble((sums[runs.ends] - sums[runs.starts]) * down[runs.starts])


def window_hashes(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every ``size`` consecutive runs of one text, and the index of each one's first run."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    joined = hashes[:n].copy()
    for k in range(1, size):
        joined *= _WINDOW_STEP
        joined += hashes[k:n + k]
    at = np.flatnonzero(text[:n] == text[size - 1:])
    return scramble(joined[at]), at

"""Texts of an Arrow batch as flat numpy arrays, so that words and lines of many texts are handled at once.

A batch becomes one array of UTF-8 bytes with the bounds of its texts. Words are the runs of bytes other
than the six ASCII white-space characters; words and lines are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes handled at once; longer texts are handled alone.
SLICE_BYTES = 1 << 19

_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(2 * n, _BASE))])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that nearby inputs end up far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into row ranges of bounded size: (first row, end row, bytes, bounds).

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text where its words begin in those arrays."""
    gap = SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    starts = np.flatnonzero(~gap & (before | cut[:-1]))
    ends = np.flatnonzero(~gap & (after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; empty spans hash alike."""
    lengths = ends - starts
    out = np.zeros(len(starts), np.uint64)
    full = lengths > 0
    if full.any():
        n = lengths[full]
        first = np.cumsum(n) - n
        place = np.arange(int(n.sum())) - np.repeat(first, n)
        values = _BYTE[data[np.repeat(starts[full], n) + place]] * _power_table(int(n.max()))[place]
        out[full] = np.add.reduceat(values, first)
    return mix(out + lengths.astype(np.uint64))


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each text, 0 for an empty range."""
    total = np.concatenate([np.zeros(1, np.result_type(values.dtype, np.int64)), np.cumsum(values, dtype=np.result_type(values.dtype, np.int64))])
    return total[bounds[1:]] - total[bounds[:-1]]


def find_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all lines; a text without a line break is one line."""
    breaks = np.flatnonzero(data == 10)
    text = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1])
    starts, ends = np.concatenate([bounds[:-1], breaks + 1]), np.concatenate([bounds[1:], breaks])
    return starts[np.lexsort((starts, text))], ends[np.lexsort((ends, text))], np.sort(text)


def repeated(codes: np.ndarray) -> np.ndarray:
    """Which codes occur more than once."""
    ordered = np.sort(codes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(codes), bool)
    return twice[np.minimum(np.searchsorted(twice, codes), len(twice) - 1)] == codes


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, by place of the first word, and which runs stay in one text.

    ``first`` bounds the words of each text. The last ``width - 1`` places are left out.
    """
    n = max(len(words) - width + 1, 0)
    inside = np.ones(len(words), bool)
    for back in range(1, width):
        ends = first[1:] - back
        inside[ends[ends >= first[:-1]]] = False
    codes = np.zeros(n, np.uint64)
    for i in range(width):
        codes = codes * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mix(codes), inside[:n]

"""Vectorized views of a batch of texts: one flat byte buffer with document bounds.

Python tasks that scan whole texts work on an Arrow string array's own buffer, so
words, windows and rolling hashes of many documents come from a few numpy passes
instead of a loop over characters.  ``blocks`` keeps each pass small: it cuts a
batch into runs of documents of a few megabytes, whatever the batch size (one
longer document is a run of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

#: White space is what ``bytes.split`` splits on.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Digits, lower-case ASCII letters, and every byte of a non-ASCII character.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, end to end, and the n + 1 document bounds; null is empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of documents of about ``size`` bytes: the rows, their bytes and their bounds."""
    data, bounds = flat(batch.column(text))
    first, n = 0, batch.num_rows
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 4 * BLOCK_BYTES:  # powers for one very long text are not kept
            _POWERS[base] = have
    return have[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """n + 1 prefix values from which ``span_hash`` reads the hash of any range."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges ``[starts, ends)``: equal content, equal hash."""
    raw = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts]
    return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def span_hash_without(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``[starts, ends)`` without the value at ``at``, equal to those of such content."""
    inverse = _powers(_INVERSE, len(sums) + 1)
    raw = (sums[at] - sums[starts]) * inverse[starts] + (sums[ends] - sums[at + 1]) * inverse[starts + 1]
    return mix(raw + (ends - starts - 1).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each document bound the index of its first word.

    ``inside`` marks the bytes that words are made of; no word crosses a document bound.
    """
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def lines(data: np.ndarray, bounds: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends (without the line feed) and documents of all lines that have a word."""
    filled = bounds[:-1][np.diff(bounds) > 0]
    starts = np.unique(np.r_[filled, np.flatnonzero(data == 0x0A) + 1])
    starts = starts[starts < len(data)]
    owner = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.r_[starts[1:], len(data)], bounds[owner + 1])
    ends = ends - (data[ends - 1] == 0x0A) if len(ends) else ends
    inked = np.r_[0, np.cumsum(~space)]
    some = inked[ends] > inked[starts]
    return starts[some], ends[some], owner[some]


def ranges(firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers ``first, first + 1, ...`` (``count`` each), and which range each came from."""
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(owner)) + (firsts - before)[owner], owner


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in at least one of the ranges ``[starts, ends)``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def strings_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of the ranges ``[starts, ends)``."""
    lengths = ends - starts
    at, _ = ranges(starts, lengths)
    offsets = pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int32))
    return pa.Array.from_buffers(pa.string(), len(starts), [None, offsets, pa.py_buffer(data[at])])


def signed(x: np.ndarray) -> pa.Array:
    """Hashes as a column of Spark's long type."""
    return pa.array(x.view(np.int64))

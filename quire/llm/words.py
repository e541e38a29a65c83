"""Words of whole texts as NumPy arrays.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
An Arrow column of texts is turned into the positions of its words and a
64-bit hash of each, without a Python object per word, so the operators that
compare windows of words can work on whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the arrays a task holds.
PIECE_BYTES = 2 << 20
_RUN = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of several texts, in order.

    ``data`` holds the texts' bytes, ``starts`` and ``ends`` the byte range of
    each word, and ``bounds[i]:bounds[i + 1]`` the words of text ``i``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts joined, and the offset of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def split(texts: pa.Array, lower: bool = True) -> Words:
    """Words of every text; A-Z are lower-cased if ``lower``."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data - np.uint8(9)) > 4)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 2 * _RUN), _powers(_INVERSE, 2 * _RUN)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges must be in order and apart.

    Equal bytes have equal hashes wherever they stand: prefix sums of a
    polynomial in an odd base are differenced and divided by the base's power.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + _RUN, "right")))
        span = int(ends[last - 1] - at)
        up, down = _POWERS if span <= 2 * _RUN else (_powers(_BASE, span), _powers(_INVERSE, span))
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum((data[at : at + span] + np.uint64(1)) * up[:span], out=sums[1:])
        a, b = starts[first:last] - at, ends[first:last] - at
        out[first:last] = (sums[b] - sums[a]) * down[np.minimum(a, span - 1)]
        first = last
    return mix(out)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + size]
    return mix(out)


def shingles(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows inside a text, and the text of each.

    A text with fewer words has its whole sequence as one window, a text
    without words has none.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    all_windows = windows(hashes, n)
    inside = owner[: len(all_windows)] == owner[n - 1 :]
    values, owners = all_windows[inside], owner[: len(all_windows)][inside]
    if len(short := np.flatnonzero((counts > 0) & (counts < n))):
        whole = np.concatenate([windows(hashes[bounds[i] : bounds[i + 1]], int(counts[i])) for i in short])
        values, owners = np.concatenate([values, whole]), np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        values, owners = values[order], owners[order]
    return values, owners


#: Four bits as four counters of 16 bits.
_COUNTERS = np.array([sum((x >> k & 1) << 16 * k for k in range(4)) for x in range(16)], np.uint64)


def simhash(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Fingerprint of each range of hashes: per bit, what most of them have."""
    prints, sizes = np.zeros(len(first), np.uint64), last - first
    if not len(first):
        return prints
    hashes, ranges = np.append(hashes, np.uint64(0)), np.stack([first, last], axis=1).ravel()
    for at in range(0, 64, 4):
        sums = np.add.reduceat(_COUNTERS[hashes >> np.uint64(at) & np.uint64(15)], ranges)[::2]
        for k in range(4):
            most = 2 * (sums >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64) > sizes
            prints |= most.astype(np.uint64) << np.uint64(at + k)
    for i in np.flatnonzero(sizes >= 1 << 16):  # too long for the counters
        own = hashes[first[i] : last[i]]
        prints[i] = sum(1 << k for k in range(64) if 2 * int((own >> np.uint64(k) & np.uint64(1)).sum()) > sizes[i])
    return prints

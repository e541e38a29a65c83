"""Benchmark decontamination.

Windows as long as a benchmark item get a SimHash of their word shingles, and
are compared with the items that have enough shingles in common with the text.
Fingerprints are cut into more blocks than the radius has bits, so two within
the radius agree in some block; pairs that do are compared in full, and those
within the radius are verified by the exact similarity of their weighted
shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm import words
from quire.llm.tables import read

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ; similar
#: pairs differ in 10 on average.
RADIUS = 20
_BLOCKS = [(3 * k, 7) for k in range(RADIUS + 1)]
#: Benchmark words sent to the executors at once; larger benchmarks take several scans.
ITEM_WORDS_AT_ONCE = 20_000_000

LEAK = "struct<item_id: long, first_word: long, n_words: long, similarity: double>"


#: Fingerprints of windows and items compared at once.
_PAIRS_AT_ONCE = 1 << 20


def near(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs from ``a`` and ``b`` that differ in at most ``RADIUS`` bits."""
    step = max(1, _PAIRS_AT_ONCE // max(1, len(b)))
    found = [(i + start, j) for start in range(0, len(a), step) for i, j in [_near(a[start : start + step], b)]]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _near(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    agree = np.zeros((len(a), len(b)), bool)
    for shift, mask in _BLOCKS:
        cut = lambda x: x >> np.uint64(shift) & np.uint64(mask)
        agree |= cut(a)[:, None] == cut(b)
    i, j = np.nonzero(agree)
    close = np.bitwise_count(a[i] ^ b[j]) <= RADIUS
    return i[close], j[close]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, weighted by how often each occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / (x | y).total()


class Items(NamedTuple):
    """Benchmark items of one length in words."""

    ids: list[int | None]
    shingles: list[np.ndarray]
    prints: np.ndarray
    postings: np.ndarray  # all shingles of all items, sorted
    holders: np.ndarray  # the item of each

    def sharing(self, values: np.ndarray, least: float) -> np.ndarray:
        """Items of whose shingles at least so many are among ``values``."""
        values = np.unique(values)
        first, last = (np.searchsorted(self.postings, values, side) for side in ("left", "right"))
        n = last - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        items, counts = np.unique(self.holders[at], return_counts=True)
        return items[counts >= least]


def _items(ids: list[int | None], shingles: list[np.ndarray]) -> Items:
    prints = np.concatenate([words.simhash(x, np.array([0]), np.array([len(x)])) for x in shingles])
    postings, holders = np.concatenate(shingles), np.repeat(np.arange(len(ids)), [len(x) for x in shingles])
    order = np.argsort(postings, kind="stable")
    return Items(ids, shingles, prints, postings[order], holders[order])


def index(ids: list[int | None], texts: list[str | None]) -> tuple[dict[int, Items], np.ndarray]:
    """Items by their length, and the sorted shingles of all."""
    found = words.split(pa.array(texts, pa.string()))
    values, owners = words.shingles(found.hashes(), found.bounds, SHINGLE)
    by_size: dict[int, list[int]] = {}
    for i, n in enumerate(found.counts):
        if n:
            by_size.setdefault(int(n), []).append(i)
    own = np.split(values, np.searchsorted(owners, np.arange(1, max(1, len(texts)))))
    return {n: _items([ids[i] for i in which], [own[i] for i in which]) for n, which in by_size.items()}, np.unique(values)


def leaks(hashes: np.ndarray, by_size: dict[int, Items], known: np.ndarray) -> list[dict]:
    """Items found in one text, given its words' hashes: the most similar window of each, the first of equals."""
    best: dict[tuple[int, int], dict] = {}  # by length and place among the items of that length
    for shingle in sorted({min(n, SHINGLE) for n in by_size}):
        values = words.windows(hashes, shingle)
        shared = np.concatenate([[0], np.cumsum(_among(values, known))])
        if not shared[-1]:
            continue
        for n, items in by_size.items():
            size = n - shingle + 1
            if min(n, SHINGLE) != shingle:
                continue
            # a text shorter than the item is one window
            width = min(size, len(values))
            # a window as similar as asked for shares at least that part of the item's shingles
            starts = np.flatnonzero(shared[width:] - shared[:-width] >= SIMILARITY * size)
            if not len(starts):
                continue
            at, end = starts[0], starts[-1] + width
            likely = items.sharing(values[at:end], SIMILARITY * size)
            if not len(likely):
                continue
            for i, which in zip(*near(words.simhash(values[at:end], starts - at, starts - at + width), items.prints[likely])):
                start, j = int(starts[i]), likely[which]
                score = similarity(values[start : start + width], items.shingles[j])
                old = best.get((n, int(j)))
                if score >= SIMILARITY and (old is None or score > old["similarity"]):
                    best[n, int(j)] = {"item_id": items.ids[j], "first_word": start, "n_words": width + shingle - 1, "similarity": score}
    return list(best.values())


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items their texts hold, and where.

    ``items`` has item_id and text.  A leak is a window of as many words as
    the item, or a whole shorter text, whose five-word shingles are at least
    0.8 similar; items with fewer than five words must match whole.  Null and empty texts and items match
    nothing.  Rows are neither added nor lost; a column ``leaks`` is replaced.
    """
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(f"array<{LEAK}>"))
    schema = StructType(docs.schema.fields)
    items = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // (4 * ITEM_WORDS_AT_ONCE) + 1
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(index(own["item_id"].to_pylist(), own["text"].to_pylist()))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            by_size, known = shared.value
            probe = _Probe(known)
            for piece in words.pieces(batches):
                found = words.split(piece.column("text"))
                hashes = found.hashes()
                column = piece.column("leaks").to_pylist()
                for row in probe.rows(hashes, found.bounds, {min(n, SHINGLE) for n in by_size}):
                    column[row] = column[row] + leaks(hashes[found.bounds[row] : found.bounds[row + 1]], by_size, known)
                yield piece.set_column(piece.schema.get_field_index("leaks"), "leaks", pa.array(column, arrow))

        docs = docs.mapInArrow(searched, schema)
    return docs


class _Probe:
    """Tells quickly which texts share a shingle with the benchmark."""

    def __init__(self, known: np.ndarray):
        self.known, self.bits = known, max(16, int(len(known) * 16).bit_length())
        self.seen = np.zeros(1 << self.bits - 3, np.uint8)
        at = known >> np.uint64(64 - self.bits)
        np.bitwise_or.at(self.seen, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def rows(self, hashes: np.ndarray, bounds: np.ndarray, sizes: set[int]) -> list[int]:
        found: set[int] = set()
        for size in sizes:
            values = words.windows(hashes, size)
            places = values >> np.uint64(64 - self.bits)
            at = np.flatnonzero(self.seen[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & np.uint8(1))
            at = at[_among(values[at], self.known)]
            found.update((np.searchsorted(bounds, at, "right") - 1).tolist())
        return sorted(found)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place there."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))

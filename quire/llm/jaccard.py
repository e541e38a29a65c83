"""N-gram Jaccard self-join over groups of similar documents.

Documents become sets of word shingles.  Equal sets count once.  Sets that
agree on a whole slice of their shingles are put in one group of similar
documents, and links are looked for inside groups only.  There, a token-group
matrix holds the union of every few sets: its overlap with a query set bounds
the overlap with each member, and only groups whose bound qualifies are
opened and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import words
from quire.llm.graph import components
from quire.llm.tables import read, staged, staged_small

#: Slices of its shingles that a set is looked up by.
SLICES = 60
#: Shingles that only one of two sets at the threshold has, in a slice, at most on average.
_SLICE_DIFFERS = 1.8
#: Smaller sets are cut into more slices than two similar ones differ in.
_SLICED_FROM = 64
#: Sets compared by one task; a larger group is split into pairs of such blocks.
BLOCK = 512
#: Sets whose union is one row of the token-group matrix.
UNION_OF = 16
_COLUMNS = 1 << 14


def distinct_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``n``-word shingles of each text, and the bounds of each text's in them."""
    found = words.split(texts)
    values, owners = words.shingles(found.hashes(), found.bounds, n)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number that equal sets share."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(values))])
    return words.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _slices(values: np.ndarray, bounds: np.ndarray, band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of slices of the sets, and the set of each; ``band`` sets how finely a set is cut.

    Two sets cut alike agree on a slice if no shingle that only one of them
    has falls into it.
    """
    least = np.ceil(2 ** (band / 2))
    # the larger set may be beyond its band by as much as the threshold allows
    tokens = max(1, int(_SLICE_DIFFERS * percent / (2 ** 0.5 * max(100 - percent, 1))))
    differ = np.floor(np.ceil(2 ** ((band + 1) / 2)) * (100 - percent) / percent)
    parts = np.where(least >= max(_SLICED_FROM, tokens), least // tokens, differ + 1).astype(np.int64)
    rounds = np.where(parts > 1, -(-SLICES // parts), 0)
    need = np.maximum(1, np.minimum(5, least // parts // 2))
    owner = np.repeat(np.arange(len(band)), np.diff(bounds))
    sums, counts = np.zeros(len(band) * SLICES, np.uint64), np.zeros(len(band) * SLICES, np.int64)
    for k in range(int(rounds.max(initial=0))):
        if k:
            left = rounds[owner] > k
            owner, values = owner[left], values[left]
        dealt = words.mix(values + np.uint64(k * 0x51ED2701 + 1))
        slot = k * parts[owner] + (dealt >> np.uint64(33)).astype(np.int64) % parts[owner]
        used = (slot < SLICES) & (rounds[owner] > k)
        at = owner[used] * SLICES + slot[used]
        np.add.at(sums, at, dealt[used])
        counts += np.bincount(at, minlength=len(counts))
    full = np.flatnonzero(counts >= np.repeat(need, SLICES))
    salt = words.mix((np.repeat(band, SLICES)[full] * SLICES + full % SLICES).astype(np.uint64) + np.uint64(1))
    return words.mix(sums[full] ^ salt).view(np.int64), full // SLICES


def shingle_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id, slices)`` of ``docs (doc_id, text)``."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            values, bounds = distinct_shingles(piece.column("text"), n)
            sizes = np.diff(bounds)
            band = np.floor(2 * np.log2(np.maximum(sizes, 1)) + 1e-9).astype(np.int64)
            band += np.ceil(2 ** ((band + 1) / 2)) <= sizes
            hashes, owners = _slices(values, bounds, band, percent)
            # a set just above the lower end of its band may be like one in the band below
            low = np.flatnonzero((band > 0) & (sizes * percent <= 100 * (np.ceil(2 ** (band / 2)) - 1)))
            own = np.isin(np.repeat(np.arange(len(sizes)), sizes), low)
            more, whose = _slices(values[own], np.concatenate([[0], np.cumsum(sizes[low])]), band[low] - 1, percent)
            hashes, owners = np.concatenate([hashes, more]), np.concatenate([owners, low[whose]])
            hashes = hashes[np.argsort(owners, kind="stable")]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(sizes)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), pa.array(_set_ids(values, bounds)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes))],
                ["doc_id", "n_shingles", "set_id", "slices"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measured, "doc_id long, n_shingles long, set_id long, slices array<long>")


def _sharing(sets: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` from each set to the first one with the same slice."""
    rows = sets.select(F.explode("slices").alias("slice"), "set_id")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            slices, ids = batch.column("slice").to_numpy(), batch.column("set_id").to_numpy()
            new = np.ones(len(ids), bool)
            new[1:] = slices[1:] != slices[:-1]
            heads = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
            if slices[0] == last:
                heads[: np.argmax(new[1:]) + 1 if new[1:].any() else len(ids)] = first
            last, first = slices[-1], heads[-1]
            pairs = np.unique(np.stack([ids, heads])[:, ids != heads], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return rows.repartition("slice").sortWithinPartitions("slice", "set_id").mapInArrow(scanned, "a long, b long")


def links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Indexes (2, links) of linked sets in ``left``, or between ``left`` and ``right``.

    Sets link when their overlap is at least ``percent`` of their union.
    """
    sets = left + (right or [])
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1  # a token of one set overlaps with nothing
    column = np.cumsum(shared) - 1
    owner, token = owner[shared[token]], column[token[shared[token]]]
    width = int(shared.sum())
    queries, stored = np.arange(len(left)), np.arange(len(sets) - len(right or []), len(sets)) if right else np.arange(len(left))
    # similar sets share their smallest tokens, so they come to stand in one union
    stored = stored[np.argsort([sets[i][0] for i in stored], kind="stable")]
    unions = [stored[i : i + UNION_OF] for i in range(0, len(stored), UNION_OF)]
    bound = np.zeros((len(queries), len(unions)), np.float32)
    blocks = []
    for start in range(0, width, _COLUMNS):
        inside = (token >= start) & (token < start + _COLUMNS)
        rows = np.zeros((len(sets), min(_COLUMNS, width - start)), np.float32)
        rows[owner[inside], token[inside] - start] = 1
        matrix = np.stack([rows[u].max(0) for u in unions])
        bound += rows[queries] @ matrix.T
        blocks.append((inside, rows.shape[1]) if width > _COLUMNS else rows)
    found = []
    opened = 100 * bound >= percent * sizes[queries, None]
    for k, union in enumerate(unions):
        own = queries[opened[:, k]]
        if not len(own):
            continue
        overlap = np.zeros((len(own), len(union)), np.float32)
        for i, block in enumerate(blocks):
            if isinstance(block, tuple):
                inside, size = block
                block = np.zeros((len(sets), size), np.float32)
                block[owner[inside], token[inside] - i * _COLUMNS] = 1
            overlap += block[own] @ block[union].T
        total = sizes[own, None] + sizes[union] - overlap
        a, b = np.nonzero(100 * overlap >= percent * total)
        found.append(np.stack([own[a], union[b]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[:, pairs[0] != pairs[1]]


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` by the pairs."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, pairs[0], before[pairs[1]])
        np.minimum.at(label, pairs[1], before[pairs[0]])
        label = label[label]
        if (label == before).all():
            return label


def _linked_sets(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all linked sets."""
    groups = staged(components(_sharing(sets)), "similar-groups")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    chosen = (sets.join(groups, sets.set_id == groups.node).groupBy("set_id", "component")
              .agg(F.min("doc_id").alias("doc_id")).join(blocks, "component"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(staged_small(chosen, "similar-sets"), "doc_id")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            values, bounds = distinct_shingles(piece.column("text"), n)
            same = pa.array(_set_ids(values, bounds) == piece.column("set_id").to_numpy())
            raw = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column("set_id"), piece.column("component"), piece.column("blocks"), pa.array(raw, pa.binary())],
                ["set_id", "component", "blocks", "shingles"]).filter(same)

    members = texts.mapInArrow(opened, "set_id long, component long, blocks long, shingles binary")
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    dealt = (members.withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "set_id", "shingles"))

    def compared(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        raw = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        first = table.column("block").to_numpy() == table.column("i")[0].as_py()
        order = np.concatenate([np.flatnonzero(first), np.flatnonzero(~first)])
        ids, raw, cut = ids[order], [raw[i] for i in order], int(first.sum())
        pairs = links(raw[:cut], raw[cut:] or None, percent) if len(raw) > 1 and cut else np.zeros((2, 0), np.int64)
        root = _roots(len(ids), pairs)
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return dealt.groupBy("component", "i", "j").applyInArrow(compared, "a long, b long")


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs (doc_id, text)``.

    Two documents link when their sets of ``n``-word shingles overlap in at
    least ``percent`` percent (75 or more) of their union; ``component_id`` is
    the smallest doc_id reachable by links.  A text with fewer words is one
    shingle; one without words, or null, has none and links with nothing.  A
    row without doc_id is not linked and has no component.
    """
    if percent < 75:
        raise ValueError("sets less than 75 percent similar are not grouped reliably")
    sets = staged(shingle_sets(docs, n, percent), "shingle-sets")
    full = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    labels = staged(components(_linked_sets(docs, full, n, percent)), "linked-sets")
    named = full.select("doc_id", "set_id").join(labels, full.set_id == labels.node, "left").select(
        "doc_id", "set_id", F.coalesce("component", "set_id").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.select("set_id", "component").distinct().join(least, "component").select("set_id", "component_id")
    found = sets.drop("slices").join(by_set, "set_id", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNull(), None).when(
        F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def link_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles are at least 85 percent alike."""
    return link_documents(read(spark, tables_dir, "documents"), 4, 85)

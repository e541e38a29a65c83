"""Scoring texts with a weighted backoff automaton.

The model is a smoothed bigram automaton.  Its states are the words seen in
training and an empty state.  A state has an arc for every word seen after
its own; on other words a failure arc leads to the empty state, which has an
arc for every word.  A text is scored in one pass from left to right that
carries the state and adds up the weights of the arcs taken.

Counts of the whole corpus stay distributed.  The corpus is cut into blocks of
texts; each block asks for the counts of the words and word pairs it holds,
and so receives just the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import words
from quire.llm.tables import read, staged

BLOCK_BYTES = 4 << 20
#: Words or pairs whose counts one task adds up at a time, about.
_COUNTED_AT_ONCE = 2_000_000
_END = words.mix(np.array([0xE0D], np.uint64))[0]
_BINS = 64

BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, bounds array<int>, words binary, tokens binary"


class Block(NamedTuple):
    """Tokens of several texts, each closed by an end."""

    words: np.ndarray  # hashes of the distinct tokens, sorted
    tokens: np.ndarray  # index of each token in words
    bounds: np.ndarray  # tokens of each text

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct hashes of a token and the one before it, and the pair of each token.

        The first token of a text follows an end.
        """
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[self.bounds[:-1]] = self.tokens[-1]
        hashes = words.mix(self.words[before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens])
        return np.unique(hashes, return_inverse=True)


def _blocks(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches, size=BLOCK_BYTES):
            found = words.split(piece.column("text"))
            hashes = np.insert(found.hashes(), found.bounds[1:], _END)
            distinct, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            bounds = found.bounds + np.arange(len(found.bounds))
            # frequent words get small numbers, whose upper bytes pack well
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            planes = np.ascontiguousarray(rank[tokens].view(np.uint8).reshape(-1, 4).T)
            yield pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().int >> 65], "doc_ids": [piece.column("doc_id").to_pylist()], "held_out": [piece.column("held_out").to_pylist()],
                "bounds": pa.array([bounds.tolist()], pa.list_(pa.int32())), "words": [distinct[order].tobytes()],
                "tokens": [zlib.compress(planes.tobytes(), 1)]})

    return docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(cut, BLOCKS)


def _read(row: dict) -> Block:
    planes = np.frombuffer(zlib.decompress(row["tokens"]), np.uint8).reshape(4, -1)
    distinct = np.frombuffer(row["words"], np.uint64)
    order = np.argsort(distinct)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Block(distinct[order], place[np.ascontiguousarray(planes.T).view("<u4").ravel()], np.array(row["bounds"]))


def _parts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of 64-bit numbers begins in the sorted hashes."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _asked(blocks: DataFrame, parts: int) -> DataFrame:
    """For every block and range of hashes, the words or pairs it holds and their training counts."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            block = _read(row)
            learned = np.repeat(~np.array(row["held_out"]), np.diff(block.bounds))
            for kind, (hashes, which) in enumerate([(block.words, block.tokens), block.pairs()]):
                counts = np.bincount(which[learned], minlength=len(hashes)).astype(np.uint32)
                cuts = _parts(hashes, parts)
                # the range gives the upper bits, so the lower 48 tell the members of a range apart
                low = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :6])
                spans = list(zip(cuts[:-1], cuts[1:]))
                yield pa.RecordBatch.from_pydict({
                    "kind": [kind] * parts, "part": list(range(parts)), "block": [row["block"]] * parts,
                    "hashes": [low[a:b].tobytes() for a, b in spans], "counts": [counts[a:b].tobytes() for a, b in spans]})

    return blocks.mapInArrow(asked, "kind long, part long, block long, hashes binary, counts binary")


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest one takes, four or eight, and which."""
    kind = "<u4" if counts.max(initial=0) < 1 << 32 else "<u8"
    return kind[-1].encode() + counts.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{chr(data[0])}", offset=1)


def _answered(table: pa.Table) -> pa.Table:
    """The corpus counts of what each block asked for, and a summary as block -1."""
    sizes = np.array([len(x) // 4 for x in table.column("counts").to_pylist()])
    low = np.zeros((sizes.sum(), 8), np.uint8)
    low[:, :6] = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(-1, 6)
    _, which = np.unique(low.view(np.uint64).ravel(), return_inverse=True)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
    totals = np.zeros(which.max(initial=-1) + 1, np.int64)
    np.add.at(totals, which, counts.astype(np.int64))
    kind, part = table.column("kind")[0].as_py(), table.column("part")[0].as_py()
    answers = [_packed(x) for x in np.split(totals[which], np.cumsum(sizes)[:-1])]
    seen = totals[totals > 0]
    bins = np.floor(np.log2(seen)).astype(np.int64)
    summary = np.concatenate([[len(seen), (seen == 1).sum()], np.bincount(bins, minlength=_BINS), np.bincount(bins, seen, _BINS)])
    return pa.table({
        "kind": pa.array([kind] * (len(answers) + 1), pa.int64()), "part": pa.array([part] * (len(answers) + 1), pa.int64()),
        "block": pa.array([*table.column("block").to_pylist(), -1]), "counts": [*answers, summary.astype(np.int64).tobytes()]})


class Model(NamedTuple):
    """What is common to all states of the automaton."""

    tokens: int
    types: int
    strength: float

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts in the empty state."""
        return (counts + 1) / (self.tokens + self.types + 1)

    def arcs(self, pairs: np.ndarray, states: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 weight of the way from a state to a word's arc.

        A state seen ``states`` times gives ``strength`` further observations to
        what the empty state expects.  Without an arc of its own for the word,
        the failure arc's weight and the empty state's arc remain.
        """
        return np.log10((pairs + self.strength * self.root(counts)) / (states + self.strength))


def _model(summaries: list[tuple[int, bytes]]) -> Model:
    """Sums over all ranges, and the strength at which states fail as often as new pairs occur."""
    sums = np.zeros((2, 2 + 2 * _BINS))
    for kind, packed in summaries:
        sums[kind] += np.frombuffer(packed, np.int64)
    types, tokens = int(sums[0][0]), int(sums[0][2 + _BINS :].sum())
    held, total = sums[0][2 : 2 + _BINS], sums[0][2 + _BINS :]
    mean = total / np.maximum(held, 1)
    low, high = 1e-3, 1e12
    for _ in range(100):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if (total * middle / (mean + middle)).sum() < sums[1][1] else (low, middle)
    return Model(tokens, types, low)


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs (doc_id, held_out, text)``.

    The automaton is learned from the rows that are not held out.  ``score``
    is its log10 probability of the text, ``base_score`` that of the empty
    state alone.  Tokens are words and one end a text; a null or empty text
    is an end.  Columns other than these three are dropped; repeated rows
    count and are scored repeatedly.
    """
    blocks = staged(_blocks(docs), "lm-blocks")
    parts = max(8, blocks.count() * BLOCK_BYTES // 6 // _COUNTED_AT_ONCE)
    counts = _asked(blocks, parts).groupBy("kind", "part").applyInArrow(
        _answered, "kind long, part long, block long, counts binary")
    counts = staged(counts, "lm-counts")
    model = _model([tuple(x) for x in counts.where("block = -1").select("kind", "counts").collect()])
    own = counts.where("block >= 0").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("kind", "part", "counts"))).alias("known"))

    def traversed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            block = _read(row)
            once, twice = (np.concatenate([_unpacked(x["counts"]) for x in row["known"] if x["kind"] == kind])
                           .astype(np.float64) for kind in (0, 1))
            _, pair = block.pairs()
            seen = once[block.tokens]
            # after each token the automaton is in that token's state
            state = np.concatenate([[0], seen[:-1]])
            state[block.bounds[:-1]] = seen[-1]
            sums = lambda x: np.add.reduceat(x, block.bounds[:-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": row["held_out"], "n_tokens": np.diff(block.bounds).astype(np.int64),
                "n_known": sums((seen > 0).astype(np.int64)), "train_tokens": np.full(len(row["doc_ids"]), model.tokens),
                "base_score": sums(np.log10(model.root(seen))), "score": sums(model.arcs(twice[pair], state, seen))})

    return blocks.join(own, "block").mapInArrow(traversed, SCORES)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from six sevenths of them."""
    docs = read(spark, tables_dir, "documents").withColumn("held_out", _held_out(F.col("doc_id")))
    return score(docs)

"""Quality rules from tokenizer fertility.

A public vocabulary splits natural prose into few, varied tokens.  Markup,
boilerplate lists, wrongly decoded bytes and stuttering text need more tokens
a letter, fall back to single bytes, or repeat few tokens.  Each text is
measured with the vocabulary and rejected when a measure leaves the band of
the text's script.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm import words
from quire.llm.tables import read

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


LEAST_SPREAD = 0.64


class Band(NamedTuple):
    """Accepted measures of a script's texts.

    Short texts scatter more, so the bounds on letters a token are relaxed by
    ``slack`` divided by the square root of the token count, and no text needs
    more than ``LEAST_SPREAD`` of the entropy of tokens that never repeat.
    """

    min_letters: float
    max_letters: float
    max_fallback: float = 0.1
    min_entropy: float = 4.0
    slack: float = 2.0


#: Accepted letters a token and token entropy (bits) for a 32,000-piece vocabulary.
BANDS = {
    "latin": Band(1.82, 9.0, 0.1, 5.9),
    "greek": Band(0.8, 4.0, 0.3),
    "cyrillic": Band(1.2, 6.0, 0.2),
    "semitic": Band(0.6, 4.0, 0.5),
    "indic": Band(0.3, 3.0, 0.9),
    "east_asian": Band(0.3, 3.0, 0.7),
    "other": Band(0.2, 9.0, 0.9),
}
_SCRIPTS = list(BANDS)


_SYMBOL, _INNER, _REST = len(BANDS), len(BANDS) + 1, len(BANDS) + 2


def _byte_kinds() -> np.ndarray:
    """What a UTF-8 byte is: a letter's first byte (by script), a symbol, a character's inner byte, or other."""
    table = np.full(256, _REST, np.int64)
    for name, first, last in [
        ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC3, 0xCA),
        ("greek", 0xCD, 0xCF), ("cyrillic", 0xD0, 0xD4), ("semitic", 0xD6, 0xDE),
        ("other", 0xDF, 0xDF), ("indic", 0xE0, 0xE0), ("latin", 0xE1, 0xE1),
        ("east_asian", 0xE3, 0xED), ("other", 0xEE, 0xF4),
    ]:
        table[first : last + 1] = _SCRIPTS.index(name)
    table[list(SYMBOLS)] = _SYMBOL
    table[0x80:0xC0] = _INNER
    return table


_KINDS = _byte_kinds()

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "script string, n_tokens long, letters_per_token double, fallback_share double, "
            "token_entropy double, in_band boolean")


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values in each range of ``bounds``, which may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, n: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text inside ``n``-word windows that the text holds twice or more."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = words.windows(hashes, n)
    first = np.flatnonzero(owner[: len(keys)] == owner[n - 1 :])
    first = first[_repeats(words.mix(keys[first] ^ words.mix(owner[first] + np.uint64(1))))]
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, first + n, -1)
    return _per_text(np.cumsum(depth)[:-1] > 0, bounds)


def repeated_lines(found: words.Words, offsets: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    ends = np.union1d(np.flatnonzero(found.data == 10), offsets[1:])
    starts = np.concatenate([[0], ends[:-1] + (found.data[np.minimum(ends[:-1], len(found.data) - 1)] == 10)])
    # a text that begins with a line break has an empty line there
    owner = np.searchsorted(offsets, starts, "right") - 1
    full = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends, owner = starts[full], ends[full], owner[full].astype(np.uint64)
    keys = words.mix(words.span_hashes(found.data, starts, ends) ^ words.mix(owner + np.uint64(1)))
    _, first = np.unique(keys, return_index=True)
    n = len(offsets) - 1
    return np.bincount(owner.astype(np.int64), minlength=n) - np.bincount(owner[first].astype(np.int64), minlength=n)


class Vocabulary:
    """Token statistics of texts under one SentencePiece vocabulary."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.pieces.get_piece_size()
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.size)])

    def measure(self, found: words.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, byte-fallback tokens and token entropy of each text.

        White space always ends a token, so each distinct word is encoded once.
        """
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        raw = found.data.tobytes()
        distinct = [raw[a:b].decode("utf-8", "replace") for a, b in
                    zip(found.starts[first].tolist(), found.ends[first].tolist())]
        encoded = self.pieces.encode(distinct, num_threads=1) if distinct else []
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int64, sizes.sum())
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        tokens = ids[np.arange(lengths.sum()) + np.repeat(begins[which] - ends + lengths, lengths)]
        bounds = np.concatenate([[0], ends])[found.bounds]
        counts = np.diff(bounds)
        owner = np.repeat(np.arange(len(counts)), counts)
        keys = np.sort(owner * self.size + tokens)
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)
        times = np.diff(edges)
        held = np.bincount(keys[edges[:-1]] // self.size, times * np.log2(times), len(counts))
        total = np.maximum(counts, 1)
        return counts, _per_text(self.is_byte[tokens], bounds), np.maximum(0, np.log2(total) - held / total)


def _measure(texts: pa.Array, vocabulary: Vocabulary, bands: dict[str, Band]) -> dict[str, object]:
    found = words.split(texts, lower=False)
    _, offsets = words.text_bytes(texts)
    hashes = found.hashes()
    inside = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    begins = np.repeat(np.arange(len(texts)) * (_REST + 1), np.diff(offsets))
    kinds = np.bincount(begins + _KINDS[found.data], minlength=len(texts) * (_REST + 1)).reshape(len(texts), -1)
    counts, fallback, entropy = vocabulary.measure(found, hashes)
    letters = kinds[:, :_SYMBOL]
    total = np.maximum(counts, 1)
    script = letters.argmax(1)
    script[letters.max(1) == 0] = _SCRIPTS.index("other")
    per_token, share = letters.sum(1) / total, fallback / total
    low, high, most, least, slack = np.array([bands[name] for name in _SCRIPTS]).T[:, script]
    slack = slack / np.sqrt(total)
    return {
        "n_words": found.counts,
        "word_chars": np.diff(inside[found.bounds]) - kinds[:, _INNER],
        "n_symbols": kinds[:, _SYMBOL],
        "n_dup_lines": repeated_lines(found, offsets) if len(found.data) else np.zeros(len(texts), int),
        "n_repeat_words": repeated_words(hashes, found.bounds),
        "script": np.array(_SCRIPTS, object)[script],
        "n_tokens": counts,
        "letters_per_token": per_token,
        "fallback_share": share,
        "token_entropy": entropy,
        "in_band": (per_token >= low - slack) & (per_token <= high + slack) & (share <= most)
        & (entropy >= np.minimum(least, LEAST_SPREAD * np.log2(total))),
    }


def judge(docs: DataFrame, vocabulary: str | None = None, bands: dict[str, Band] = BANDS) -> DataFrame:
    """``docs`` with the measures of ``text``, ``base_failed`` and ``kept``.

    ``vocabulary`` is a SentencePiece model file, by default the 32,000-piece
    one in ``TOKENIZER_DIR``.  ``base_failed`` marks texts with fewer than
    ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent of them in
    repeated windows; ``kept`` texts pass that and lie in their script's band.
    A null or empty text has zeros and fails.  Columns of ``docs`` with the
    name of a measure are replaced; rows are neither added nor lost.
    """
    path = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = path.read_bytes()
    added = StructType.fromDDL(MEASURES)
    names = added.names
    docs = docs.drop(*names, "base_failed", "kept")
    schema = StructType(docs.schema.fields + added.fields)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(model)
        for piece in words.pieces(batches):
            found = _measure(piece.column("text"), own, bands)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, *(pa.array(found[name]) for name in names)], [*piece.schema.names, *names])

    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (docs.mapInArrow(measured, schema).withColumn("base_failed", F.expr(failed))
            .withColumn("kept", F.expr("NOT base_failed AND in_band")))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, without its text."""
    judged = judge(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.drop("text", "in_band")

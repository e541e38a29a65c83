"""License scans by ordered signature rules.

Every rule is a regular expression with a keyword.  A plain search for the
keywords tells which texts can match which rules, so most texts meet none.
Where found licenses overlap, rules take precedence in their order: a match
inside that of an earlier rule is dropped, so that the header of one license
is not also reported as a mention of another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm import license_rules, words
from quire.llm.tables import read

#: Phrases always reported, wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How sure a match of each group of rules is.
_CERTAINTY = {"TEXTS": 1.0, "TAGS": 1.0, "VERSIONS": 0.9, "NAMES": 0.7, "NOTICES": 0.4}

FOUND = "struct<label: string, first_word: long, n_words: long, certainty: double>"
_FOUND = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("certainty", pa.float64())]))


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    certainty: float


class Match(NamedTuple):
    """Where a rule matched, in bytes of the normalised text."""

    start: int
    end: int
    priority: int


@cache
def rules() -> list[Rule]:
    """All rules, the first ones taking precedence."""
    groups = {name: [tuple(x.strip() for x in line.split("|", 2)) for line in getattr(license_rules, name).strip().splitlines()]
              for name in ("TEXTS", "VERSIONS", "NAMES", "NOTICES")}
    labels = dict.fromkeys(label for name in ("TEXTS", "VERSIONS", "NAMES") for label, *_ in groups[name])
    # a longer identifier comes first, as it may begin with a shorter one
    tags = [(label, "spdx license identifier", f"spdx license identifier {re.sub('[-.]', ' ', label)}(?: only| or later)?")
            for label in sorted(labels, key=lambda x: (-len(x), x))]
    ordered = {"TEXTS": groups.pop("TEXTS"), "TAGS": tags, **groups}
    return [Rule(label, keyword.encode(), re.compile(rf"(?<![^ \n])(?:{pattern})(?![^ \n])".encode()), _CERTAINTY[name])
            for name, own in ordered.items() for label, keyword, pattern in own]


_WORD = np.full(256, 32, np.uint8)
_WORD[48:58] = np.arange(48, 58)
_WORD[65:91] = _WORD[97:123] = np.arange(97, 123)
_WORD[128:] = np.arange(128, 256)


class Normal(NamedTuple):
    """Texts as lower-cased words with single spaces between them, a line each."""

    data: bytes
    bounds: np.ndarray  # where each text begins, and the end
    starts: np.ndarray  # where each word begins
    first: np.ndarray  # first word of each text, and their number

    def places(self, phrase: bytes) -> Iterator[int]:
        """Where the phrase's words stand one after another."""
        at = self.data.find(phrase)
        while at >= 0:
            if (at == 0 or self.data[at - 1] in b" \n") and self.data[at + len(phrase)] in b" \n":
                yield at
            at = self.data.find(phrase, at + 1)

    def holding(self, keyword: bytes) -> Iterator[int]:
        """Texts in which the keyword occurs."""
        at = self.data.find(keyword)
        while at >= 0:
            text = int(np.searchsorted(self.bounds, at, "right")) - 1
            yield text
            at = self.data.find(keyword, int(self.bounds[text + 1]))

    def word(self, text: int, at: int) -> int:
        """Number of the word of a text that begins at a byte."""
        return int(np.searchsorted(self.starts, at) - self.first[text])


def normal(texts: pa.Array) -> Normal:
    large = lambda x: pa.scalar(x, pa.large_string())
    data, offsets = words.text_bytes(pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), large(""), large("\n")))
    data = _WORD[data]
    inside = data != 32
    data[offsets[1:] - 1] = 10
    stays = inside | (data == 10)
    stays[1:] |= inside[:-1]
    kept = np.concatenate([[0], np.cumsum(stays)])
    inside = inside[stays]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    bounds = kept[offsets]
    return Normal(data[stays].tobytes(), bounds, starts, np.searchsorted(starts, bounds))


def undominated(matches: list[Match]) -> list[Match]:
    """The matches that don't lie in one of an earlier rule or of the same, in order of their place."""
    kept: list[Match] = []
    around: list[Match] = []
    for match in sorted(matches, key=lambda m: (m.start, -m.end, m.priority)):
        # whatever the match lies in has come before it and is still open
        around = [x for x in around if x.end > match.start]
        if not any(x.end >= match.end and x.priority <= match.priority for x in around):
            around.append(match)
            kept.append(match)
    return kept


def _found(piece: Normal) -> dict[int, list[dict]]:
    """Licenses found in each text that has any."""
    matches: dict[int, list[Match]] = {}
    by_keyword: dict[bytes, list[int]] = {}
    for priority, rule in enumerate(rules()):
        by_keyword.setdefault(rule.keyword, []).append(priority)
    for keyword, own in by_keyword.items():
        for text in piece.holding(keyword):
            a, b = int(piece.bounds[text]), int(piece.bounds[text + 1]) - 1
            matches.setdefault(text, []).extend(
                Match(*found.span(), priority) for priority in own for found in rules()[priority].pattern.finditer(piece.data, a, b))
    return {text: [{"label": rules()[m.priority].label, "first_word": piece.word(text, m.start),
                    "n_words": piece.word(text, m.end) - piece.word(text, m.start), "certainty": rules()[m.priority].certainty}
                   for m in undominated(own)] for text, own in matches.items() if own}


_ADDED = f"n_words long, phrases array<struct<label: string, first_word: long>>, licenses array<{FOUND}>"


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with the licenses and notices that their ``text`` holds.

    Adds n_words; phrases (label, first_word), every place of ``PHRASES``; and
    licenses (label, first_word, n_words, certainty), what the rules find, in
    order of their place.  Words are runs of ASCII letters and digits and
    non-ASCII characters, counted from 0.  A null text has none.  Columns with
    the added names are replaced, others stay.
    """
    docs = docs.drop("n_words", "phrases", "licenses")
    schema = StructType(docs.schema.fields + StructType.fromDDL(_ADDED).fields)
    places = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            own = normal(piece.column("text"))
            phrases: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            for phrase, label in PHRASES.items():
                for at in own.places(phrase.encode()):
                    text = int(np.searchsorted(own.bounds, at, "right")) - 1
                    phrases[text].append({"label": label, "first_word": own.word(text, at)})
            found = _found(own)
            added = [pa.array(np.diff(own.first)), pa.array(phrases, places), pa.array([found.get(i, []) for i in range(piece.num_rows)], _FOUND)]
            yield pa.RecordBatch.from_arrays([*piece.columns, *added], schema.names)

    return docs.mapInArrow(scanned, schema)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the licenses and notices in every document."""
    found = scan(read(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    places = F.col("phrases.first_word")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"), joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.certainty"), F.lit(0.0)).alias("score"))

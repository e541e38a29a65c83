"""Fill-in-the-middle transformation.

A text is cut into prefix, middle and suffix, which are put in another order
with a marker before each, so that a model learns to fill gaps.  Cuts are made
in the text's UTF-8 bytes but counted in code points.  An index of the rare
exceptions, the characters of several bytes, converts between the two: a
binary search tells how many of them come before a place, and the ASCII spans
between them need only a subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from quire.llm import words
from quire.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares, in percent, of texts left plain, and of the others that begin with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
_ADDED = {"n_units": LongType(), "form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType(), "output": StringType()}


class Exceptions:
    """The characters of several bytes in UTF-8 data: their positions and excess bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        # excess of the exceptions before each one, and at last of all
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        self.points = self.bytes - self.excess[:-1]

    def to_bytes(self, points: np.ndarray) -> np.ndarray:
        """Byte offsets of places counted in code points."""
        return points + self.excess[np.searchsorted(self.points, points)]

    def to_points(self, offsets: np.ndarray) -> np.ndarray:
        """Places in code points of byte offsets at which characters begin."""
        return offsets - self.excess[np.searchsorted(self.bytes, offsets)]


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets where units begin: runs of ASCII letters, and every other character."""
    letter = _LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


def _cuts(batch: pa.RecordBatch, unit: str) -> tuple[np.ndarray, ...]:
    """Of every text: its number of units, and the bytes and code points where the middle begins and ends."""
    data, offsets = words.text_bytes(batch.column("text"))
    exceptions = Exceptions(data)
    if unit == "word":
        places = np.append(word_starts(data, offsets), len(data))
        first = np.searchsorted(places[:-1], offsets)
    else:
        first = exceptions.to_points(offsets)
    sizes = np.diff(first)
    draws = np.stack([batch.column(x).to_numpy() for x in ("_draw1", "_draw2")]) % (sizes + 1)
    ends = np.sort(first[:-1] + draws, axis=0)
    cuts = places[ends] if unit == "word" else exceptions.to_bytes(ends)
    return sizes, cuts - offsets[:-1], exceptions.to_points(cuts) - exceptions.to_points(offsets[:-1])


def _draws(doc_id: Column, seed: int) -> list[Column]:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"_draw{k + 1}") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "word") -> DataFrame:
    """``docs (doc_id, text)`` with their texts rearranged.

    Adds n_units, form, prefix_chars and middle_chars (code points) and
    output.  A ``psm`` output is prefix, suffix and middle, an ``spm`` one
    suffix, prefix and middle, each behind its marker.  Texts that are null or
    empty or hold a marker, and a share of the others, stay ``plain``, without
    counts of characters; null gives an empty output.  ``unit`` is ``word``
    (a run of ASCII letters or one other character) or ``character``.  Cuts
    and forms follow from doc_id and ``seed`` alone, so repeated ids are cut
    alike, and reruns agree.  Columns with the added names are replaced,
    others stay.
    """
    docs = docs.drop(*_ADDED)
    schema = StructType(docs.schema.fields)
    for name, kind in _ADDED.items():
        schema = schema.add(name, kind)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            sizes, at, chars = _cuts(piece, unit)
            third, fourth = (piece.column(x).to_numpy() % 100 for x in ("_draw3", "_draw4"))
            forms, outputs = [], []
            for i, text in enumerate(piece.column("text").to_pylist()):
                text = text or ""
                form = "spm" if fourth[i] < SUFFIX_FIRST_PERCENT else "psm"
                if not text or third[i] >= 100 - PLAIN_PERCENT or any(x in text for x in (PREFIX, SUFFIX, MIDDLE)):
                    form = "plain"
                else:
                    raw, (a, b) = text.encode(), at[:, i]
                    prefix, middle, suffix = PREFIX.encode() + raw[:a], MIDDLE.encode() + raw[a:b], SUFFIX.encode() + raw[b:]
                    text = (suffix + prefix + middle if form == "spm" else prefix + suffix + middle).decode()
                forms.append(form)
                outputs.append(text)
            plain = np.array(forms) == "plain"
            added = [pa.array(sizes), pa.array(forms), pa.array(chars[0], mask=plain),
                     pa.array(chars[1] - chars[0], mask=plain), pa.array(outputs, pa.string())]
            yield pa.RecordBatch.from_arrays([piece.column(i) for i in range(len(schema) - len(_ADDED))] + added, schema.names)

    return docs.select("*", *_draws(F.col("doc_id"), seed)).mapInArrow(moved, schema)


def restored(form: Column, output: Column) -> Column:
    """The text that an output was made from."""
    def part(marker: str, until: str | None) -> Column:
        start = F.instr(output, marker) + len(marker)
        return F.substring(output, start, F.instr(output, until) - start if until else F.length(output))

    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX)))
            .otherwise(output))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of its output and of the text restored from that."""
    found = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        digest(F.col("output")).alias("output_sha256"),
                        digest(restored(F.col("form"), F.col("output"))).alias("restored_sha256"))

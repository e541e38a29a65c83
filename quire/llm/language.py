"""Language identification as a mixture of languages.

Each language has the likelihoods of hashed letter trigrams.  A text is a
mixture: every word is drawn from one of its languages.  Expectation
maximisation estimates the proportions, and of the nested sets of likeliest
languages the one with the best penalised likelihood is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm import words
from quire.llm.tables import read

#: Trigram buckets; the model holds one number for each of them and each language.
BUCKETS = 1 << 16
_ROUNDS = 8
_SMOOTHING = 0.5
_SPACE = 32
_LETTER = np.full(256, _SPACE, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around each byte, first byte of each word, and first word of each text.

    Texts are lower-cased; whatever is no letter separates words and counts
    as a space at their ends.
    """
    parted = [pa.scalar(x, pa.large_string()) for x in ("", " ")]
    lowered = pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), *parted)
    data, offsets = words.text_bytes(lowered)
    data = _LETTER[data]
    around = np.concatenate([[_SPACE], data, [_SPACE]]).astype(np.uint32)
    code = (around[:-2] << 16 | around[1:-1] << 8 | around[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    inside = data != _SPACE
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    # the separator after a word closes its last trigram and is counted with the word
    code[~(inside | np.concatenate([[False], inside[:-1]]))] = BUCKETS
    return code, starts, np.searchsorted(starts, offsets)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and log-likelihoods (languages, BUCKETS + 1) of trigrams, of ``docs (text, lang)``.

    All texts count.  Counts are summed on the executors; what reaches the
    driver is bounded by ``BUCKETS`` times the number of languages.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for piece in words.pieces(batches):
            langs = piece.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                code, *_ = _trigrams(piece.column("text").filter(pa.array(langs == lang)))
                sums[lang] = sums.get(lang, 0) + np.bincount(code, minlength=BUCKETS + 1)[:BUCKETS]
        for lang, n in sums.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen, "n": n[seen]})

    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sums = labelled.mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.full((len(langs), BUCKETS), _SMOOTHING)
    counts[table["lang"].map({x: i for i, x in enumerate(langs)}), table["bucket"]] += table["n"]
    logs = np.log(counts / counts.sum(1, keepdims=True))
    return langs, np.pad(logs, ((0, 0), (0, 1))).astype(np.float32)


def mixtures(likelihoods: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (languages, texts) before and after choosing a set of languages.

    ``likelihoods`` (languages, words) are scaled to at most 1 a word, and
    ``bounds`` gives the words of each text, at least one.
    """
    languages, n = len(likelihoods), np.diff(bounds)

    def parts(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        drawn = likelihoods * np.repeat(shares.astype(np.float32), n, axis=1)
        return drawn, drawn.sum(0) + np.float32(1e-30)

    def fitted(shares: np.ndarray) -> np.ndarray:
        for _ in range(_ROUNDS):
            drawn, total = parts(shares)
            drawn /= total
            shares = np.add.reduceat(drawn, bounds[:-1], axis=1) / n
        return shares

    whole = fitted(np.full((languages, len(n)), 1 / languages))
    rank = np.argsort(np.argsort(-whole, axis=0, kind="stable"), axis=0)
    best, chosen = np.full(len(n), -np.inf), whole.copy()
    total = parts(whole)[1]
    # no proportions fit better than these by more than the steepest way up (the fit is concave)
    steepest = np.add.reduceat(likelihoods / total, bounds[:-1], axis=1).max(0) / n
    most = np.add.reduceat(np.log(total), bounds[:-1], dtype=np.float64) + n * np.log(np.maximum(steepest, 1))
    left = np.arange(len(n))
    for size in range(1, languages + 1):
        # larger sets are tried only where they can outweigh their penalty
        may = most[left] - (size - 1) * np.log(n + 1) > best[left]
        if not may.any():
            break
        if not may.all():
            likelihoods, left, n = likelihoods[:, np.repeat(may, n)], left[may], n[may]
            bounds = np.concatenate([[0], np.cumsum(n)])
        shares = np.where(rank[:, left] < size, np.maximum(whole[:, left], 1e-6), 0)
        shares = fitted(shares / shares.sum(0)) if size > 1 else (rank[:, left] == 0) * 1.0
        fit = np.add.reduceat(np.log(parts(shares)[1]), bounds[:-1], dtype=np.float64) - (size - 1) * np.log(n + 1)
        better = fit > best[left]
        chosen[:, left[better]], best[left[better]] = shares[:, better], fit[better]
    return whole, chosen


def identify(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages``.

    ``languages`` maps each language of the chosen set to its proportion,
    ``lang_pred`` is the largest of them and ``score`` its proportion before
    the choice.  A text that is null or has no letter, or any text when
    nothing was learned, is ``und`` with score 0.  Columns with the added
    names are replaced.
    """
    added = StructType.fromDDL("lang_pred string, score double, languages map<string, double>")
    docs = docs.drop(*added.names).withColumn("_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = StructType(docs.schema.fields + added.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches, size=words.PIECE_BYTES // 2):
            names = np.full(piece.num_rows, "und", object)
            scores, found = np.zeros(piece.num_rows), [[] for _ in names]
            code, starts, bounds = _trigrams(piece.column("text"))
            rows = np.flatnonzero(piece.column("_letter").to_numpy(zero_copy_only=False) & (np.diff(bounds) > 0))
            if langs and len(rows):
                logs = np.stack([np.add.reduceat(row[code], starts) for row in shared.value])
                logs -= logs.max(0)
                full = np.flatnonzero(np.diff(bounds))
                whole, chosen = mixtures(np.exp(logs), np.append(bounds[full], bounds[-1]))
                kept = np.isin(full, rows)
                whole, chosen = whole[:, kept], chosen[:, kept]
                top = chosen.argmax(0)
                names[rows], scores[rows] = np.array(langs, object)[top], np.clip(whole[top, np.arange(len(top))], 0, 1)
                for row, shares in zip(rows, chosen.T):
                    found[row] = [(langs[k], float(shares[k])) for k in np.flatnonzero(shares)]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(names, pa.string()), pa.array(scores),
                 pa.array(found, pa.map_(pa.string(), pa.float64()))], [*piece.schema.names, *added.names])

    return docs.mapInArrow(identified, schema).drop("_letter")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read(spark, tables_dir, "documents").withColumn("held_out", _held_out(F.col("doc_id")))
    langs, model = train(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), langs, model).drop("text")

"""Staging: turn a chunk table into keyed, validated rows ready to embed.

Two input shapes are accepted, as the index job accepts them:

* a plain chunk table (``source_path``, ``text_chunk``): ``doc_id`` is
  derived from the path and ``chunk_id`` numbers a document's rows from 1 in
  file order;
* a staged table that carries its own ``doc_id`` and ``chunk_id``: the ids
  are coerced to canonical types.

Validation is a set of counted rules, so a report can list every broken
rule, and ``require_valid`` raises before anything is embedded or written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.ids import derive_doc_id, parse_chunk_number, record_id
from quire.sources.collections import METADATA_TYPE
from quire.sources.tables import number_within

RULES = ["missing_text_column", "missing_id_source", "null_source_path",
         "null_doc_id", "bad_chunk_id"]

RULE_MESSAGES = {
    "missing_text_column": "the table has no column text_chunk",
    "missing_id_source": "documents cannot be told apart without doc_id or source_path",
    "null_source_path": "a row without source_path belongs to no document",
    "null_doc_id": "a supplied doc_id is null",
    "bad_chunk_id": "a supplied chunk_id is no number",
}


class StagingError(ValueError):
    """Raised when staged rows break a validation rule."""

    def __init__(self, rule: str, violations: int):
        self.rule = rule
        self.violations = violations
        super().__init__(f"{rule}: {RULE_MESSAGES[rule]} ({violations} rows)")


def rule_violations(df: DataFrame) -> dict[str, int]:
    """Count the rows breaking each rule in one pass over ``df``.

    Column rules count 0 or 1; rules that do not apply to the table's shape
    count 0.
    """
    cols = set(df.columns)
    counts = {r: 0 for r in RULES}
    if "text_chunk" not in cols:
        counts["missing_text_column"] = 1
    if "doc_id" not in cols and "source_path" not in cols:
        counts["missing_id_source"] = 1
    aggs = []
    if "doc_id" not in cols and "source_path" in cols:
        aggs.append(F.count_if(F.col("source_path").isNull()).alias("null_source_path"))
    if "doc_id" in cols:
        aggs.append(F.count_if(F.col("doc_id").isNull()).alias("null_doc_id"))
    if "chunk_id" in cols:
        aggs.append(F.count_if(parse_chunk_number("chunk_id").isNull()).alias("bad_chunk_id"))
    if aggs:
        row = df.agg(*aggs).first()
        for name in row.asDict():
            counts[name] = int(row[name] or 0)
    return counts


def require_valid(df: DataFrame) -> None:
    """Raise ``StagingError`` naming the first broken rule, in rule order."""
    counts = rule_violations(df)
    for rule in RULES:
        if counts[rule]:
            raise StagingError(rule, counts[rule])


def number_chunks(df: DataFrame) -> DataFrame:
    """Add ``doc_id`` (derived from ``source_path``) and ``chunk_id`` (1-based
    per document in file order) to a table read with ``with_file_order``.

    Rows with a null path get null ids.  Paths that differ only by padding
    share one document and one numbering.
    """
    keyed = df.withColumn("doc_id", derive_doc_id("source_path"))
    return number_within(keyed, "doc_id", "chunk_id")


def coerce_ids(df: DataFrame) -> DataFrame:
    """Canonical types for a staged table: ``doc_id`` as text (as given),
    ``chunk_id`` as BIGINT truncated toward zero, null text as ''; ``ok`` is
    false when an id is missing or not a number."""
    chunk = parse_chunk_number("chunk_id")
    out = (
        df.withColumn("doc_id", F.col("doc_id").cast("string"))
        .withColumn("chunk_id", chunk)
        .withColumn("text_chunk", F.coalesce(F.col("text_chunk").cast("string"), F.lit("")))
        .withColumn("ok", F.col("doc_id").isNotNull() & F.col("chunk_id").isNotNull())
    )
    if "source_path" not in df.columns:
        out = out.withColumn("source_path", F.lit(None).cast("string"))
    return out


def stage_ids(df: DataFrame) -> DataFrame:
    """Ids of a table read with ``with_file_order``, column by column.

    A supplied ``doc_id`` or ``chunk_id`` is kept in its canonical type; a
    missing ``doc_id`` is derived from ``source_path``, and a missing
    ``chunk_id`` numbers the document's rows from 1 in file order.
    """
    out = df.withColumn("doc_id", F.col("doc_id").cast("string") if "doc_id" in df.columns
                        else derive_doc_id("source_path"))
    if "chunk_id" in df.columns:
        return out.withColumn("chunk_id", parse_chunk_number("chunk_id"))
    return number_within(out, "doc_id", "chunk_id")


def id_error(df: DataFrame) -> Column:
    """The first rule that the supplied ids of a row of ``df`` break, or null."""
    source = "doc_id" if "doc_id" in df.columns else "source_path"
    error = F.when(F.col(source).isNull(), F.lit(f"null_{source}"))
    if "chunk_id" in df.columns:
        error = error.when(parse_chunk_number("chunk_id").isNull(), F.lit("bad_chunk_id"))
    return error


def metadata(doc_id: Column | str = "doc_id", chunk_id: Column | str = "chunk_id",
             source_path: Column | str | None = "source_path") -> Column:
    path = F.lit(None).cast("string") if source_path is None else F.col(source_path) \
        if isinstance(source_path, str) else source_path
    return F.struct(
        F.col(doc_id).cast("string").alias("doc_id") if isinstance(doc_id, str) else doc_id,
        F.col(chunk_id).cast("bigint").alias("chunk_id") if isinstance(chunk_id, str) else chunk_id,
        path.cast("string").alias("source_path"),
    ).cast(METADATA_TYPE)


def build_records(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Record rows: id ``doc_id:chunk_id``, text ('' for null), metadata.
    Other input columns are dropped except those named in ``keep``."""
    keep = keep or []
    has_path = "source_path" in df.columns
    return df.select(
        *keep,
        record_id("doc_id", "chunk_id").alias("id"),
        F.coalesce(F.col("text_chunk"), F.lit("")).alias("text_chunk"),
        metadata("doc_id", "chunk_id", "source_path" if has_path else None).alias("metadata"),
    )


def last_per_id(df: DataFrame, order: str = "row_no", key: list[str] | None = None) -> DataFrame:
    """One row per id: the one with the largest ``order``; adds ``n_rows``.

    A grouped ``max_by`` combines partially before the shuffle, so even an id
    repeated very often moves one row per partition.
    """
    key = key or ["id"]
    payload = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*payload), F.col(order)).alias("_last"),
             F.count(F.lit(1)).alias("n_rows"))
        .select(*key, "_last.*", "n_rows")
    )


def first_rows(df: DataFrame, n: int, order: str = "row_no") -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-n: each partition keeps n)."""
    if n < 0:
        raise ValueError("the row limit must not be negative")
    return df.orderBy(order).limit(n)


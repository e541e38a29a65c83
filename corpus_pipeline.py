"""Turns raw documents into a weighted training mix.

Each stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontaminate, jaccard, lines, mixing, quality
from quire.llm.tables import read, staged, staged_small


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves or leave their script's bands."""
    return quality.judge(docs).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one occurrence of every repeated line; drops documents left without words."""
    return lines.dedupe_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies.

    Documents without doc_id stay.  If ids repeat, rows equal in doc_id and
    text count once, and different texts with one id are judged each for itself.
    """
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").take(1):
        linked = jaccard.link_documents(docs)
        copies = staged_small(linked.where("doc_id != component_id").select("doc_id"), "near-copies")
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    rows = staged(docs.dropDuplicates(["doc_id", "text"]).withColumn("_row", F.xxhash64("doc_id", "text")), "near-rows")
    ids = rows.where("doc_id IS NOT NULL").select("_row", F.col("doc_id").alias("_id"))
    linked = jaccard.link_documents(rows.where("doc_id IS NOT NULL").select(F.col("_row").alias("doc_id"), "text"))
    linked = staged(linked.join(ids, linked.doc_id == ids._row), "near-links")
    first = linked.groupBy("component_id").agg(F.min(F.struct("_id", "_row")).alias("first"))
    copies = linked.join(first, "component_id").where("_row != first._row").select("_row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def remove_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    found = decontaminate.find_leaks(docs, read(spark, sf_dir, "benchmark"))
    return found.where("size(leaks) = 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words it takes of each, repeats counted."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_leaked_benchmarks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the mix."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

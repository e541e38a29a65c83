"""Papers like other papers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import config
from quire.operators.neighbors import CellIndex
from quire.plans.collections import DESCRIPTORS_TABLE, RECORDS_TABLE
from quire.sources import tables


def paper_vectors(records: DataFrame) -> DataFrame:
    """``(collection, doc_id, vec)``: for every paper, the sum of its records' unit vectors.

    ``records`` has collection, doc_id and embedding, of one width in each
    collection.  Every task adds up what it reads first, so a long paper
    reaches the shuffle as a few sums.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("collection").to_numpy(zero_copy_only=False)
            for name in set(names):
                own = batch.filter(pa.array(names == name))
                x = own.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(own.num_rows, -1)
                norms = np.linalg.norm(x, axis=1, keepdims=True)
                docs = own.column("doc_id").dictionary_encode()
                sums = np.zeros((len(docs.dictionary), x.shape[1]))
                np.add.at(sums, docs.indices.to_numpy(), np.divide(x, norms, out=np.zeros_like(x), where=norms > 0))
                yield pa.RecordBatch.from_pydict({
                    "collection": pa.array([name] * len(sums), pa.string()), "doc_id": docs.dictionary, "vec": list(sums)})

    partial = records.select("collection", "doc_id", "embedding").mapInArrow(summed, "collection string, doc_id string, vec array<double>")
    total = F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0], lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    return partial.groupBy("collection", "doc_id").agg(F.collect_list("vec").alias("parts")).select("collection", "doc_id", total.alias("vec"))


def related_papers(spark: SparkSession, tables_dir: str, k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` papers most like each paper of every collection, nearest first.

    A paper is all records of a collection with one doc_id.  Records without
    one, or whose vector hasn't the collection's width, don't count, and
    papers whose vector is all zeros are left out.
    """
    widths = tables.read_table(spark, tables_dir, DESCRIPTORS_TABLE).select(F.col("name").alias("collection"), "dimension")
    records = (tables.read_table(spark, tables_dir, RECORDS_TABLE).select("collection", "metadata.doc_id", "embedding")
               .join(F.broadcast(widths), "collection").where("doc_id IS NOT NULL AND size(embedding) = dimension"))
    papers = paper_vectors(records).where(F.exists("vec", lambda x: x != 0))
    papers = papers.select(F.col("collection").alias("space"), F.col("doc_id").alias("id"), "vec")
    index = CellIndex.build(papers)
    asked = index.records.select("space", F.col("id").alias("qkey"), "vec", F.lit(k).alias("k"), F.col("id").alias("own"))
    return index.nearest(asked).select(F.col("space").alias("collection"), F.col("qkey").alias("doc_id"), "rank",
                                       F.col("id").alias("related_doc_id"), "distance")

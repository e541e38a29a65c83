"""Nearest papers: search hits are whole documents instead of records.

A paper is as near to a query as its nearest record.  Each partition keeps,
per query, the k papers nearest by its own records.  A paper among the k
nearest overall is among them in every partition that holds its nearest
record, so merging these candidates gives the exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.embed import unit_rows
from quire.operators.search import MAX_TILE_VALUES, k_best, query_blocks

_CANDIDATES = "qkey long, k int, doc_id string, distance double, best_id string"
#: Groups that the candidate papers of one query are first merged in.
_MERGED_APART = 64


def _best_per_paper(found: list[np.ndarray], k: np.ndarray) -> list[np.ndarray]:
    """Of (query, distance, paper, record) columns, the nearest record of each
    paper, for the ``k[query]`` nearest papers of each query."""
    query, distance, paper, record = found
    order = np.lexsort((record, distance, paper, query))
    query, distance, paper, record = (x[order] for x in found)
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (paper[1:] != paper[:-1])
    query, distance, paper, record = (x[new] for x in (query, distance, paper, record))
    order = np.lexsort((paper, distance, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    kept = order[rank < k[query]]
    return [query[rank < k[query]], distance[kept], paper[kept], record[kept]]


def _tile(unit: np.ndarray, papers: np.ndarray, ids: np.ndarray, queries: np.ndarray,
          wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """(query, distance, paper, record) of the papers nearest to each query;
    the rows are sorted by paper and record id."""
    starts = np.flatnonzero(np.r_[True, papers[1:] != papers[:-1]])
    distance = np.round(1.0 - unit @ queries.T, 12)
    nearest = np.minimum.reduceat(distance, starts, axis=0)
    own = np.minimum(wanted, len(starts)) - 1
    limit = np.partition(nearest, np.unique(own), axis=0)[own, np.arange(len(queries))]
    paper, query = np.nonzero(nearest <= limit)
    ends = np.r_[starts[1:], len(papers)]
    record = [starts[p] + np.argmin(distance[starts[p]:ends[p], q]) for p, q in zip(paper, query)]
    return query, nearest[paper, query], papers[starts[paper]], ids[np.array(record, np.int64)]


def nearest_papers(spark: SparkSession, records: DataFrame, queries: DataFrame) -> DataFrame:
    """``(qkey, rank, doc_id, distance, best_id)`` for ``queries (qkey,
    collection, qvec, k)`` over ``records (collection, id, embedding,
    metadata)``.

    Ties between papers go by doc_id, between records of a paper by id.
    Records without a doc_id, or as wide as no query, are left out.
    """
    named = records.select("collection", "id", "embedding", F.col("metadata.doc_id").alias("doc_id")).where(
        "doc_id IS NOT NULL")
    found = spark.createDataFrame([], _CANDIDATES)
    for block in query_blocks(queries, None):
        shared = spark.sparkContext.broadcast(block)

        def scored(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            k, held, size = block["k"], [], 0
            for batch in batches:
                names, ids, papers = (np.array(batch.column(c).to_pylist(), dtype=str)
                                      for c in ("collection", "id", "doc_id"))
                vectors = batch.column("embedding")
                widths, starts = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
                values = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
                for name in np.unique(names):
                    for members, asking, width, _ in block["by_collection"].get(str(name), []):
                        rows = np.flatnonzero((names == name) & (widths == width))
                        if not len(rows):
                            continue
                        rows = rows[np.lexsort((ids[rows], papers[rows]))]
                        own = unit_rows(values[starts[rows][:, None] + np.arange(width)])
                        step = max(1, MAX_TILE_VALUES // len(rows))
                        for i in range(0, len(members), step):
                            asked = members[i:i + step]
                            query, *rest = _tile(own, papers[rows], ids[rows], unit_rows(asking[i:i + step].astype(np.float64)), k[asked])
                            held.append((asked[query], *rest))
                            size += len(query)
                if size > 4 * int(k.sum()) + 1024:
                    held = [_best_per_paper([np.concatenate(x) for x in zip(*held)], k)]
                    size = len(held[0][0])
            if held:
                query, distance, paper, record = _best_per_paper([np.concatenate(x) for x in zip(*held)], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["qkeys"][query], pa.int64()), pa.array(k[query], pa.int32()),
                     pa.array(paper.tolist(), pa.string()), pa.array(distance), pa.array(record.tolist(), pa.string())],
                    ["qkey", "k", "doc_id", "distance", "best_id"])

        scoped = named.where(F.col("collection").isin(sorted(block["by_collection"])))
        found = found.unionByName(scoped.mapInArrow(scored, _CANDIDATES))
    nearest = found.groupBy("qkey", "k", "doc_id").agg(F.min(F.struct("distance", "best_id")).alias("_n")).select(
        "qkey", "k", "doc_id", "_n.*")
    ranked = k_best(nearest, "doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGED_APART)))
    return ranked.select("qkey", F.col("rank").cast("int").alias("rank"), "doc_id", "distance", "best_id")

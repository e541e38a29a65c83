"""Exact nearest neighbours of many vectors at once, found through cells.

For tables of queries as large as the records themselves.  Records are dealt
to cells around centroids, and each cell knows its largest angle to its
centroid.  A query is first sent to the cells nearest to it, until they hold
enough records.  The k-th distance found there tells which other cells can
hold a nearer record, by the triangle inequality for angles; the query is sent
to those and to no others.  So the result equals that of a full comparison.

Records and queries meet by shuffles, in blocks of bounded size, and a cell
with many records or queries is worked on by many tasks.  Only the cells'
centroids, sizes and angles pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.workspace import new_run_folder

#: Cells are learned from about this many records of each collection at most.
LEARNED_FROM = 20_000
MAX_CELLS = 1024
#: Records and queries compared by one task at a time.
BLOCK = 4096
#: Vectors dealt or sent to cells at a time.
SENT_AT_ONCE = 2048
#: Angles are computed to about 1e-8; cells this much too far are still searched.
_SLACK = 1e-6
_ZERO_CELL = -1
_RIGHT = np.pi / 2

_VECTORS = "space string, cell int, id string, vec array<double>, angle double"
_SENT = "space string, cell int, qkey string, vec array<double>, k int, own string"
_FOUND = "space string, qkey string, k int, id string, distance double"


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal width as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))


def centroids(x: np.ndarray, m: int, rounds: int = 12) -> np.ndarray:
    """Up to ``m`` unit vectors around which the unit vectors ``x`` gather."""
    found = np.unique(x, axis=0)
    found = found[np.random.default_rng(0).permutation(len(found))[:m]]
    for _ in range(rounds):
        near = np.argmax(x @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, near, x)
        moved = _unit(sums)
        kept = moved.any(axis=1)
        if np.array_equal(moved[kept], found):
            break
        found = moved[kept]
    return found


class Cells(NamedTuple):
    """The cells of one space; those of zero vectors have no centroid."""

    centroids: np.ndarray
    sizes: np.ndarray
    angles: np.ndarray  # largest angle between a member and the centroid
    zeros: int

    def nearest_angles(self, x: np.ndarray) -> np.ndarray:
        """For unit vectors and cells, the least angle that a member can have; the cell of zeros comes last."""
        to = np.arccos(np.clip(x @ self.centroids.T, -1, 1))
        return np.hstack([np.maximum(to - self.angles, 0), np.full((len(x), 1), _RIGHT)])

    def first(self, x: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Which cells each vector is sent to first: the nearest ones that hold more than ``k`` records."""
        to = np.hstack([np.arccos(np.clip(x @ self.centroids.T, -1, 1)), np.full((len(x), 1), np.pi)])
        order = np.argsort(to, axis=1, kind="stable")
        held = np.append(self.sizes, self.zeros)[order]
        before = np.cumsum(held, axis=1) - held
        chosen = np.zeros(to.shape, bool)
        np.put_along_axis(chosen, order, before <= k[:, None], axis=1)
        return chosen


def _staged(df: DataFrame, label: str) -> DataFrame:
    path = f"{new_run_folder(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_space(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in (b.slice(at, SENT_AT_ONCE) for b in batches for at in range(0, b.num_rows, SENT_AT_ONCE)):
        spaces = batch.column("space").to_numpy(zero_copy_only=False)
        for space in np.unique(spaces.astype(str)) if len(spaces) else ():
            yield space, batch.filter(pa.array(spaces == space))


def learn_centroids(records: DataFrame) -> dict[str, np.ndarray]:
    """Centroids of every space of ``records (space, id, vec)``, from a sample chosen by a hash of the id.

    A space of zero vectors has none.
    """
    sizes = records.groupBy("space").agg(F.count("*").alias("n"))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("n") < LEARNED_FROM * 1_000_000
    sample = records.select("space", "id", "vec").join(F.broadcast(sizes), "space").where(chosen).select("space", "n", "vec")

    def learned(table: pa.Table) -> pa.Table:
        x = _unit(_rows(table.column("vec").combine_chunks()))
        x = x[x.any(axis=1)]
        m = int(np.clip(table.column("n")[0].as_py() ** 0.5 / 2, 1, MAX_CELLS))
        found = centroids(x, m) if len(x) else np.zeros((0, 1))
        return pa.table({"space": pa.array([table.column("space")[0].as_py()] * len(found), pa.string()), "centroid": _lists(found)})

    rows = sample.groupBy("space").applyInArrow(learned, "space string, centroid array<double>").toArrow()
    spaces = np.array(rows.column("space").to_pylist(), object)
    return {space: _rows(rows.column("centroid").combine_chunks().filter(pa.array(spaces == space))) for space in set(spaces)}


def deal(records: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """``records (space, id, vec)`` as unit vectors with their cell and the angle to its centroid."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, batch in _by_space(batches):
            x = _unit(_rows(batch.column("vec")))
            cell, angle = np.full(len(x), _ZERO_CELL), np.full(len(x), _RIGHT)
            real = np.flatnonzero(x.any(axis=1))
            if len(real):
                near = x[real] @ known[space].T
                cell[real], angle[real] = near.argmax(axis=1), np.arccos(np.clip(near.max(axis=1), -1, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("space"), pa.array(cell, pa.int32()), batch.column("id"), _lists(x), pa.array(angle)],
                ["space", "cell", "id", "vec", "angle"])

    return records.select("space", F.col("id").cast("string"), F.col("vec").cast("array<double>")).mapInArrow(dealt, _VECTORS)


class CellIndex:
    """Records dealt to cells, ready to be searched by any number of queries."""

    def __init__(self, records: DataFrame, known: dict[str, np.ndarray]):
        """``records`` as ``deal`` returns them for the centroids ``known``; they are read several times."""
        self.records, self.cells = records, {}
        self.spark: SparkSession = records.sparkSession
        stats = records.groupBy("space", "cell").agg(F.count("*"), F.max("angle")).collect()
        for space in {row[0] for row in stats}:
            centre = known.get(space, np.zeros((0, 1)))
            sizes, angles, zeros = np.zeros(len(centre), np.int64), np.zeros(len(centre)), 0
            for _, cell, n, angle in (row for row in stats if row[0] == space):
                if cell == _ZERO_CELL:
                    zeros = n
                else:
                    sizes[cell], angles[cell] = n, angle
            self.cells[space] = Cells(centre, sizes, angles, zeros)

    @classmethod
    def build(cls, records: DataFrame) -> CellIndex:
        """Index ``records (space, id, vec)``; vectors of one space have one width."""
        records = records.where("space IS NOT NULL AND id IS NOT NULL AND vec IS NOT NULL")
        known = learn_centroids(records)
        return cls(_staged(deal(records, known), "cells"), known)

    def _send(self, queries: DataFrame, again: bool) -> DataFrame:
        """Queries with the cells they go to: first the nearest ones, and then all others within ``reach``."""
        shared = self.spark.sparkContext.broadcast(self.cells)

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for space, batch in _by_space(batches):
                cells = shared.value.get(space)
                if cells is None:
                    continue
                for start in range(0, batch.num_rows, 1024):
                    part = batch.slice(start, 1024)
                    x = _unit(_rows(part.column("vec")))
                    if len(cells.centroids) and x.shape[1] != cells.centroids.shape[1]:
                        continue
                    if not len(cells.centroids):
                        x = np.zeros((len(x), 1))
                    goes = cells.first(x, part.column("k").to_numpy())
                    if again:
                        reach = part.column("reach").to_numpy(zero_copy_only=False)
                        goes = ~goes & (cells.nearest_angles(x) <= reach[:, None] + _SLACK)
                    goes &= np.append(cells.sizes, cells.zeros) > 0
                    i, cell = np.nonzero(goes)
                    cell[cell == len(cells.centroids)] = _ZERO_CELL
                    # a query may go to every cell, so its copies are made a few at a time
                    for at in range(0, len(i), SENT_AT_ONCE):
                        rows = part.take(pa.array(i[at : at + SENT_AT_ONCE]))
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("space"), pa.array(cell[at : at + SENT_AT_ONCE], pa.int32()), *(rows.column(x) for x in ("qkey", "vec", "k", "own"))],
                            ["space", "cell", "qkey", "vec", "k", "own"])

        return queries.mapInArrow(sent, _SENT)

    def _scored(self, sent: DataFrame) -> DataFrame:
        """The ``k`` nearest records of each cell for the queries sent there."""
        sent = _staged(sent, "cell-queries")
        sizes = self.spark.createDataFrame(
            [(space, cell, int(n)) for space, own in self.cells.items() for cell, n in [*enumerate(own.sizes.tolist()), (_ZERO_CELL, own.zeros)]],
            "space string, cell int, n long")
        blocks = F.broadcast(sent.groupBy("space", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("asked")).join(
            F.broadcast(sizes), ["space", "cell"]).select("space", "cell", "asked", F.ceil(F.col("n") / BLOCK).alias("held")))
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        place = ["space", "cell", "i", "j"]
        none = F.lit(None).cast("string")
        stored = self.records.join(blocks, ["space", "cell"]).withColumn("j", F.pmod(F.xxhash64("id"), "held")).select(
            "*", each("asked").alias("i")).select(*place, F.lit(False).alias("asks"), F.col("id").alias("key"), "vec", F.lit(0).alias("k"), none.alias("own"))
        asking = sent.join(blocks, ["space", "cell"]).withColumn("i", F.pmod(F.xxhash64("qkey"), "asked")).select(
            "*", each("held").alias("j")).select(*place, F.lit(True).alias("asks"), F.col("qkey").alias("key"), "vec", "k", "own")

        def scored(table: pa.Table) -> pa.Table:
            asks = table.column("asks").to_numpy()
            held, asked = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
            found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, str))]
            if len(held) and len(asked):
                ids = np.array(held.column("key").to_pylist())
                x, y = (_rows(t.column("vec").combine_chunks()) for t in (held, asked))
                own, limit = np.array(asked.column("own").to_pylist(), object), asked.column("k").to_numpy()
                order = np.argsort(ids)
                ids, x = ids[order], x[order]
                for start in range(0, len(y), 512):
                    distance = np.round(1 - _unit(y[start : start + 512]) @ x.T, 12)
                    distance[own[start : start + 512, None] == ids] = np.inf
                    # ids are sorted, so equal distances stay in their order
                    nearest = np.argsort(distance, axis=1, kind="stable")[:, : limit.max()]
                    best = np.take_along_axis(distance, nearest, axis=1)
                    i, j = np.nonzero((np.arange(best.shape[1]) < limit[start : start + 512, None]) & np.isfinite(best))
                    found.append((start + i, best[i, j], ids[nearest[i, j]]))
            which, distance, ids = (np.concatenate(x) for x in zip(*found))
            rows = asked.take(pa.array(which))
            return pa.table({"space": rows.column("space"), "qkey": rows.column("key"), "k": rows.column("k"),
                             "id": pa.array(ids.tolist(), pa.string()), "distance": distance})

        return stored.union(asking).groupBy(*place).applyInArrow(scored, _FOUND)

    def nearest(self, queries: DataFrame) -> DataFrame:
        """``(space, qkey, rank, id, distance)``: the ``k`` nearest records of every query.

        ``queries`` has space, qkey (unique in its space), vec, k and own, an
        id that is no answer to its query, or null.  Distances are 1 - cosine
        similarity, 1 for zero vectors; equal ones are ranked by id.
        """
        queries = queries.select("space", F.col("qkey").cast("string"), F.col("vec").cast("array<double>"), F.col("k").cast("int"),
                                 F.col("own").cast("string")).where("space IS NOT NULL AND qkey IS NOT NULL AND vec IS NOT NULL AND k > 0")
        queries = _staged(queries, "neighbor-queries")
        best = Window.partitionBy("space", "qkey").orderBy("distance", "id")
        ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where("rank <= k")
        near = _staged(ranked(self._scored(self._send(queries, again=False))).drop("rank"), "near")
        reach = near.groupBy("space", "qkey").agg(F.when(F.count("*") == F.max("k"), F.acos(F.greatest(1 - F.max("distance"), F.lit(-1.0)))).alias("reach"))
        # queries with too few answers so far go everywhere
        rest = queries.join(reach, ["space", "qkey"], "left").fillna(float(np.pi), ["reach"])
        far = self._scored(self._send(rest, again=True))
        return ranked(near.union(far)).select("space", "qkey", "rank", "id", "distance")

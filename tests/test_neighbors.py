"""Neighbours found through cells against a comparison of all vectors."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from quire.operators.neighbors import CellIndex
from quire.plans.related import related_papers
from quire.plans.search import cosine_top_k
from tabledata import tables_dir


def unit(x):
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)


def brute_force(ids, x, keys, y, k, own=None):
    """(key, rank, id, distance) by comparing everything."""
    distance = np.round(1 - unit(np.asarray(y, float)) @ unit(np.asarray(x, float)).T, 12)
    for i, key in enumerate(keys):
        found = sorted((d, id_) for d, id_ in zip(distance[i].tolist(), ids) if own is None or id_ != own[i])
        yield from ((key, rank, id_, round(d, 9)) for rank, (d, id_) in enumerate(found[:k], 1))


@pytest.fixture(scope="module")
def points():
    """Gathered and stray vectors, copies and zero vectors."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    x = np.vstack([centres[rng.integers(0, 12, 900)] + 0.15 * rng.normal(size=(900, 8)), rng.normal(size=(60, 8)), np.zeros((4, 8))])
    x[100:110] = x[7]
    return [f"p{i:04d}" for i in range(len(x))], x


def test_nearest_equals_brute_force(spark, points):
    ids, x = points
    records = spark.createDataFrame([("a", i, v.tolist()) for i, v in zip(ids, x)] + [("b", "only", [1.0, 0.0]), ("z", "zero", [0.0]), (None, "x", [1.0])],
                                    "space string, id string, vec array<double>")
    queries = [("a", i, v.tolist(), 7, i) for i, v in zip(ids, x)] + [("b", "q", [0.0, 2.0], 5, None), ("z", "q", [3.0], 5, None), ("none", "q", [1.0], 5, None), ("a", "null", None, 5, None)]
    index = CellIndex.build(records)
    found = index.nearest(spark.createDataFrame(queries, "space string, qkey string, vec array<double>, k int, own string")).collect()
    got = sorted((r.qkey, r["rank"], r.id, round(r.distance, 9)) for r in found if r.space == "a")
    assert got == sorted(brute_force(ids, x, ids, x, 7, ids))
    assert sorted((r.space, r.id, r.distance) for r in found if r.space != "a") == [("b", "only", 1.0), ("z", "zero", 1.0)]


def test_queries_reach_few_cells(spark, points):
    ids, x = points
    index = CellIndex.build(spark.createDataFrame([("a", i, v.tolist()) for i, v in zip(ids, x)], "space string, id string, vec array<double>"))
    asked = index.records.where("cell >= 0").selectExpr("space", "id AS qkey", "vec", "5 AS k", "id AS own")
    near = index.nearest(asked).groupBy("space", "qkey").agg({"distance": "max"}).selectExpr("space", "qkey", "acos(1 - `max(distance)`) AS reach")
    again = index._send(asked.join(near, ["space", "qkey"]), again=True).count()
    assert again < 0.5 * asked.count() * len(index.cells["a"].sizes)


def test_empty_tables(spark, points):
    none = spark.createDataFrame([], "space string, id string, vec array<double>")
    asked = spark.createDataFrame([("a", "q", [1.0], 3, None)], "space string, qkey string, vec array<double>, k int, own string")
    assert CellIndex.build(none).nearest(asked).count() == 0
    assert CellIndex.build(spark.createDataFrame([("a", "x", [1.0])], none.schema)).nearest(asked.limit(0)).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_related_papers(spark, data):
    widths = {r["name"]: r["dimension"] for r in pq.read_table(f"{tables_dir(data)}/collections.parquet").to_pylist()}
    papers = {}
    for row in pq.read_table(f"{tables_dir(data)}/collection_records.parquet").to_pylist():
        doc, v = row["metadata"]["doc_id"], np.array(row["embedding"], float)
        if doc is not None and len(v) == widths.get(row["collection"]):
            own = papers.setdefault(row["collection"], {})
            own[doc] = own.get(doc, 0) + unit(v[None])[0]
    want = []
    for name, own in papers.items():
        own = {doc: v for doc, v in own.items() if v.any()}
        want += [(name, *row) for row in brute_force(list(own), list(own.values()), list(own), list(own.values()), 10, list(own))]
    got = [(r.collection, r.doc_id, r["rank"], r.related_doc_id, round(r.distance, 9)) for r in related_papers(spark, tables_dir(data)).collect()]
    assert len(got) == len(want) and sorted(r[:3] for r in got) == sorted(r[:3] for r in want)
    assert {(r[0], r[1], r[3], r[4]) for r in got} == {(r[0], r[1], r[3], r[4]) for r in want}

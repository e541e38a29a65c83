"""Writers that publish into one store at the same time."""

import pytest
from quire.sources.collections import RECORD_SCHEMA, CollectionStore
from quire.workspace import new_run_folder


def records(spark, collection, *ids, text="t"):
    return spark.createDataFrame([(collection, i, [1.0, float(n)], text, None) for n, i in enumerate(ids)], RECORD_SCHEMA)


def overtaken(store, monkeypatch, other):
    """Lets ``other`` publish just before the store's next commit."""
    commit = store._commit

    def late(version, entry):
        monkeypatch.setattr(store, "_commit", commit)
        other()
        return commit(version, entry)

    monkeypatch.setattr(store, "_commit", late)


@pytest.fixture
def stores(spark):
    root = new_run_folder(spark, "writers") + "/store"
    return CollectionStore.create(spark, root, records=records(spark, "c", "a", "b")), CollectionStore(spark, root)


def held(store):
    return {(r.collection, r.id): r.text_chunk for r in store.records().collect()}


def test_both_upserts_end_up_in_the_collection(spark, stores, monkeypatch):
    one, two = stores
    overtaken(one, monkeypatch, lambda: two.upsert(records(spark, "c", "b", "x", text="two")))
    assert one.upsert(records(spark, "c", "b", "y", text="one")) == 3
    assert held(two) == {("c", "a"): "t", ("c", "b"): "one", ("c", "x"): "two", ("c", "y"): "one"}


def test_creating_and_compacting_lose_nothing(spark, stores, monkeypatch):
    one, two = stores
    overtaken(one, monkeypatch, lambda: two.get_or_create(spark.createDataFrame([("p",), ("q",)], "name string")))
    found = one.get_or_create(spark.createDataFrame([("q",), ("r",)], "name string"))
    assert {(r.name, r.existed) for r in found.collect()} == {("q", True), ("r", False)}
    assert {r.name for r in two.descriptors().collect()} == {"p", "q", "r"}
    overtaken(one, monkeypatch, lambda: two.upsert(records(spark, "c", "x")))
    with pytest.raises(FileExistsError):
        one.publish(records=one.records())
    assert ("c", "x") in held(one)

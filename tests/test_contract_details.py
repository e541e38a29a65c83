"""Details that are easily lost: file names, tables of new collections, trial runs of staged tables."""
from quire.sources.collections import RECORD_COLUMNS, CollectionStore
from quire.workspace import new_run_folder


def test_created_collections_have_an_empty_table(spark):
    store = CollectionStore.create(spark, new_run_folder(spark, "store") + "/store")
    store.get_or_create(spark.createDataFrame([("one",), ("two/2",), (None,)], "name string"), dimension=2)
    record = spark.createDataFrame([("one", "a:1", [1.0, 0.0], "text", ("a", 1, None))], store.records().schema)
    store.upsert(record)
    store.publish(records=store.records())
    created = store._pointer()["created"]
    assert set(created) == {"one", "two/2"}
    for path in created.values():
        table = spark.read.parquet(path)
        assert table.columns == RECORD_COLUMNS and table.count() == 0
    assert store.records("one").count() == 1 and store.records("two/2").count() == 0

"""Streams whose result must not depend on the order of arrival."""

import datetime as dt
import tempfile

import pytest

from pdf_fixtures import pdf_bytes
from quire.sources.collections import RECORD_SCHEMA, CollectionStore
from quire.streaming import ingest, upsert

REQUESTS = ("batch_id long, seq long, sent_at timestamp, collection string, id string, embedding array<float>, "
            "text_chunk string, metadata struct<doc_id: string, chunk_id: long, source_path: string>")


def _request(batch, minute, name, vector):
    return (batch, 1, dt.datetime(2026, 1, 5, 0, minute), "new", name, vector, name, (name[0], 1, None))


@pytest.mark.parametrize("late", [False, True])
@pytest.mark.parametrize("stored", [False, True])
def test_the_earliest_request_sets_the_width_whenever_it_arrives(spark, late, stored):
    # Made-up requests: the first one sent has three numbers, the other two.
    requests = [_request(1, 1, "e:1", [1.0, 0.0, 0.0]), _request(2, 2, "d:1", [1.0, 0.0])]
    root = tempfile.mkdtemp(prefix="quire-stream-")
    before = [("new", "d:1", [0.0, 1.0, 0.0], "before", ("d", 1, None))] if stored else []
    store = CollectionStore.create(spark, f"{root}/store", records=spark.createDataFrame(before, RECORD_SCHEMA))
    for request in reversed(requests) if late else requests:
        spark.createDataFrame([request], REQUESTS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(REQUESTS).parquet(f"{root}/in")
        upsert.start_upsert(stream, store, spark.createDataFrame([], store.descriptors().schema),
                            f"{root}/state", f"{root}/checkpoint").awaitTermination()
    left = {r["id"]: r["text_chunk"] for r in store.records().collect()}
    assert left == ({"e:1": "e:1", "d:1": "before"} if stored else {"e:1": "e:1"})
    assert [r["dimension"] for r in store.descriptors().collect()] == [3]


def test_a_changed_file_replaces_its_chunks(spark):
    root = tempfile.mkdtemp(prefix="quire-stream-")
    schema = "path string, modification_time timestamp, length long, content binary"
    # Made-up papers: the longer text arrives first, then again, then a shorter one.
    long, short = pdf_bytes([["old " * 600]]), pdf_bytes([["new text"]])
    counts = []
    for minute, content in [(1, long), (1, long), (2, short), (1, long)]:
        row = ("file:/in/a.pdf", dt.datetime(2026, 1, 5, 0, minute), len(content), content)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        ingest.start_ingest(spark.readStream.schema(schema).parquet(f"{root}/in"), "file:/in/", f"{root}/out",
                            f"{root}/checkpoint").awaitTermination()
        counts.append(ingest.chunk_table(spark, f"{root}/out").count())
    assert counts == [2, 2, 1, 1]
    assert [tuple(r) for r in ingest.chunk_table(spark, f"{root}/out").collect()] == [("file:/in/a.pdf", 1, "new text")]

"""Streaming search: requests are answered as they arrive.

Requests logged twice are identical rows, so a streaming de-duplication on
request_id answers each once.  It keeps no watermark: a request is answered
however late it arrives, and the seen ids live in the query's state store
(one key per request; use the RocksDB provider for large streams).  Each
micro-batch is scored against the store's current snapshot and its hits are
written under ``epoch=<batch id>``, replaced if the batch is replayed, so a
restart neither loses nor repeats answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quire.plans.search import answer, resolve_requests
from quire.sources import fs
from quire.sources.collections import CollectionStore

HIT_SCHEMA = ("request_id bigint, rank int, id string, distance double, text_chunk string, "
              "metadata struct<doc_id:string,chunk_id:bigint,source_path:string>")


def results_table(spark: SparkSession, out_folder: str) -> DataFrame:
    path = f"{out_folder.rstrip('/')}/hits"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], HIT_SCHEMA)
    return spark.read.parquet(path).drop("epoch")


def start_search(stream: DataFrame, store: CollectionStore, out_folder: str,
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    out = out_folder.rstrip("/")
    deduped = stream.dropDuplicates(["request_id"])

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        requests = resolve_requests(batch.dropDuplicates(["request_id"]))
        hits = answer(spark, store, requests)
        hits.write.mode("overwrite").parquet(f"{out}/hits/epoch={epoch}")

    return (
        deduped.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

"""Streaming upsert: logged upsert requests are merged as they arrive.

The result after any split into micro-batches equals the batch upsert of the
whole log: order among rows is (sent_at, batch_id, seq), not arrival, so a
late batch never overrides a row sent later, and duplicated batches change
nothing.

State kept between micro-batches (versioned folders under ``state_root``):

* ``latest``: per (collection, id, vector width) the request with the
  largest order seen so far: whatever the widths turn out to be valid,
  the winner per key is among these rows.  It is a keyed delta table, so a
  micro-batch writes only the rows of the keys it touches;
* ``firsts``: per collection the width of its earliest request, which fixes
  the dimension of collections the log creates;
* ``start.json``: the store's version before the first micro-batch.

Each micro-batch merges its rows into both tables (grouped ``max_by`` /
``min_by``: replaying a batch gives the same state), upserts into the store
the current winners of just the keys the batch touched (a delta the size of
the batch), and writes the batch's rejected rows under
``rejects/epoch=<batch id>``.  When a collection's earliest request arrives
late with another width, all requests for that collection are judged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire import config
from quire.operators.upsert import KEY, ORDER, PAYLOAD
from quire.sources import fs, versioned
from quire.sources.collections import DESCRIPTOR_COLUMNS, RECORD_COLUMNS, CollectionStore
from quire.sources.tables import broadcast_small


def _order() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _start_version(spark: SparkSession, store: CollectionStore, root: str) -> int:
    """The store's version before the stream first ran."""
    path = f"{root}/start.json"
    if not fs.exists(spark, path):
        fs.write_text_new(spark, path, str(store.version()))
    return int(fs.read_text(spark, path))


def _merge_latest(state: versioned.KeyedDeltaTable, rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Keep the last request per key and width; returns the merged table."""
    cols = KEY + ["width"] + PAYLOAD + ORDER
    merged, held = rows.select(*cols), state.read()
    if held is not None:
        merged = held.join(touched, KEY, "left_semi").select(*cols).unionByName(merged)
    state.merge(merged.groupBy(*KEY, "width").agg(
        F.max_by(F.struct(*PAYLOAD, *ORDER), _order()).alias("_r")).select(*KEY, "width", "_r.*"))
    return state.read()


def _merge_firsts(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Keep the width of each collection's earliest request."""
    found = rows.groupBy("collection").agg(
        F.min(_order()).alias("first"), F.min_by("width", _order()).alias("width"))
    if versioned.current_path(spark, folder):
        found = versioned.read(spark, folder).unionByName(found)
    versioned.write(found.groupBy("collection").agg(
        F.min("first").alias("first"), F.min_by("width", "first").alias("width")), folder)
    return versioned.read(spark, folder)


def _withdrawn(keys: DataFrame, winners: DataFrame, before: DataFrame) -> DataFrame:
    """Records for ``keys`` that no request may write any more: those from
    before the stream, or rows without a vector, which remove the record."""
    lost = keys.join(winners, KEY, "left_anti")
    return lost.join(before, KEY, "left").select(*RECORD_COLUMNS)


def start_upsert(stream: DataFrame, store: CollectionStore, seed_descriptors: DataFrame,
                 state_root: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    root = state_root.rstrip("/")
    start = _start_version(stream.sparkSession, store, root)

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["batch_id", "seq"]).withColumn(
            "width", F.size("embedding").cast("int"))
        touched = broadcast_small(rows.select(*KEY).distinct())
        latest = _merge_latest(versioned.KeyedDeltaTable(spark, f"{root}/latest", KEY + ["width"]), rows, touched)
        firsts = _merge_firsts(spark, f"{root}/firsts", rows)

        seeds = seed_descriptors.withColumnRenamed("name", "collection")
        expected = broadcast_small(firsts.join(seeds.select("collection", "dimension"), "collection", "full").select(
            "collection", F.coalesce("dimension", "width").cast("int").alias("expected")))
        held = store.descriptors().select(F.col("name").alias("collection"), "dimension")
        changed = broadcast_small(
            expected.join(held, "collection").where("dimension != expected").select("collection"))

        judged = latest.join(expected, "collection")
        winners = judged.join(touched, KEY, "left_semi").where("width = expected").select(*RECORD_COLUMNS)
        rejects = rows.join(expected, "collection")
        if changed.take(1):
            again = judged.join(changed, "collection", "left_semi")
            valid = again.where("width = expected").select(*RECORD_COLUMNS)
            winners = (winners.join(changed, "collection", "left_anti").unionByName(valid)
                       .unionByName(_withdrawn(again.select(*KEY).distinct(), valid.select(*KEY),
                                               store.records(version=start))))
            columns = ["batch_id", "seq", *KEY, "expected", "width"]
            rejects = rejects.select(*columns).union(again.select(*columns)).distinct()

        known = seeds.join(expected, "collection", "left").withColumn("dimension", F.coalesce("dimension", "expected"))
        created = firsts.join(seeds, "collection", "left_anti").select(
            "collection", F.lit(config.METRIC).alias("metric"), F.col("width").alias("dimension"),
            F.lit(None).cast("string").alias("encoder"), F.col("first.sent_at").alias("created_at"))
        descriptors = known.select(*created.columns).unionByName(created).withColumnRenamed("collection", "name")
        store.upsert(winners, descriptors=descriptors.select(*DESCRIPTOR_COLUMNS))
        rejects.where("width != expected").select(
            "batch_id", "seq", *KEY, "expected", F.col("width").alias("actual"),
            F.lit("wrong_width").alias("reason")).write.mode("overwrite").parquet(f"{root}/rejects/epoch={epoch}")

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

"""Streaming ingest: papers are chunked as they land in the input folder.

The source is any streaming DataFrame with the binary-file columns (path,
modification_time, length, content), normally
``spark.readStream.format("binaryFile")`` over the input folder, which hands
files to micro-batches in modification-time order.  Each micro-batch:

1. keeps the files an ingest run reads (``scan_listing`` rules), each path
   in its last modified state;
2. writes their chunks, and the list of these files, under
   ``epoch=<batch id>``, replacing that epoch's output if the batch is
   replayed after a failure.

The chunk table holds each path's chunks from its last modified delivery, so
a file delivered again adds nothing and a changed file replaces its chunks.
Progress lives in the query's checkpoint, so a restart neither skips nor
repeats files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.plans import ingest
from quire.sources import files, fs, tables


def _write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")


def chunk_table(spark: SparkSession, out_folder: str) -> DataFrame:
    """The chunk table so far: source_path, chunk_id, text_chunk."""
    out = out_folder.rstrip("/")
    if not fs.exists(spark, f"{out}/files"):
        return spark.createDataFrame([], "source_path string, chunk_id bigint, text_chunk string")
    last = spark.read.parquet(f"{out}/files").groupBy(F.col("path").alias("source_path")).agg(
        F.max_by("epoch", F.struct("modification_time", "epoch")).alias("epoch"))
    return spark.read.parquet(f"{out}/chunks").join(
        tables.broadcast_small(last), ["source_path", "epoch"]).select("source_path", "chunk_id", "text_chunk")


def start_ingest(stream: DataFrame, root: str, out_folder: str, checkpoint: str,
                 decoder=None, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest stream over files listed under ``root``; returns the
    running query."""
    out = out_folder.rstrip("/")
    root = fs.qualify(stream.sparkSession, root)

    def process(batch: DataFrame, epoch: int) -> None:
        # Only paths and times are shuffled here, never the files' bytes.
        last = tables.broadcast_small(batch.groupBy("path").agg(F.max("modification_time").alias("modification_time")))
        scanned = files.scan_listing(batch.join(last, ["path", "modification_time"]), root)
        table = ingest.chunk_table(ingest.chunk_files(scanned, decoder=decoder))
        _write_epoch(table.dropDuplicates(["source_path", "chunk_id"]), f"{out}/chunks", epoch)
        _write_epoch(last, f"{out}/files", epoch)

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

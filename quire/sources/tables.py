"""Reading input tables, with their stored row order when a job needs it.

A table folder holds one Parquet dataset per table name.  File order is the
order a single reader would meet the rows: files sorted by name, rows in
stored order.  Spark exposes it through the hidden ``_metadata`` column, so
numbering rows in file order needs no sort of the data itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Per-file row counts are broadcast to number rows while the files' names take
# at most this many bytes (some two million files).
MAX_BROADCAST_FILE_NAMES = 256 << 20


# A side of a join is sent to every executor only up to this many narrow rows.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for a broadcast join while it has few rows.

    ``rows`` is an upper bound of its size where one is known cheaply; else
    the rows are counted.
    """
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame read in fewer partitions than there are task
    slots (one row group holding a whole table), so per-row text and decode
    work uses every slot.  Inputs that already fill the slots are left where
    they were read, so this never adds a shuffle at scale."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_in_file_order(spark: SparkSession, path: str,
                       row_no: str = "row_no") -> DataFrame:
    """Read a Parquet dataset and add ``row_no``, its 1-based file order.

    Each row's number is the row count of all files sorting before its file
    plus its index inside the file, so the result does not depend on how the
    read is split.  Only the per-file counts (one row per file) are gathered
    into one partition.
    """
    df = spark.read.parquet(path)
    return with_file_order(df, row_no)


def with_file_order(df: DataFrame, row_no: str = "row_no") -> DataFrame:
    """Add ``row_no`` (1-based file order) to a DataFrame read from Parquet,
    before any filter, and keep ``_file`` / ``_row`` for later ordering."""
    base = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
    files = df.inputFiles()
    if len(files) <= 1:
        # One file: its row index is the file order.
        return base.withColumn(row_no, (F.col("_row") + 1).cast("bigint"))
    counts = base.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_file",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    if sum(map(len, files)) <= MAX_BROADCAST_FILE_NAMES:
        offsets = F.broadcast(offsets)
    return (
        base.join(offsets, "_file")
        .withColumn(row_no, (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
        .drop("_offset")
    )


def number_within(df: DataFrame, key: str, out: str, file_col: str = "_file",
                  row_col: str = "_row", segment_rows: int = 1 << 16) -> DataFrame:
    """Number each key's rows from 1 in file order; null keys get null.

    A key can hold a large share of the table (one huge document), so rows
    are numbered inside (key, file, segment of ``segment_rows`` rows) groups,
    which are bounded in size, and each group is shifted by the row count of
    the same key in earlier groups.  Only the per-group counts are ordered
    per key.
    """
    seg = F.floor(F.col(row_col) / F.lit(segment_rows)).cast("bigint")
    keyed = df.withColumn("_seg", seg)
    local = keyed.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(key, file_col, "_seg").orderBy(row_col)),
    )
    group_counts = keyed.where(F.col(key).isNotNull()).groupBy(key, file_col, "_seg").agg(
        F.count(F.lit(1)).alias("_gn")
    )
    group_offsets = group_counts.select(
        key, file_col, "_seg",
        F.coalesce(
            F.sum("_gn").over(
                Window.partitionBy(key).orderBy(file_col, "_seg")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_goff"),
    )
    return (
        local.join(group_offsets, [key, file_col, "_seg"], "left")
        .withColumn(out, F.when(F.col(key).isNotNull(),
                                (F.col("_goff") + F.col("_local")).cast("bigint")))
        .drop("_seg", "_local", "_goff")
    )

"""Reading corpus tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.workspace import new_run_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps reread the files instead of recomputing the plan, also after
    an executor is lost.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, label)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Most rows of a few numbers each that are sent to every executor, about 50 MB.
SENT_ROWS = 1_000_000


def staged_small(df: DataFrame, label: str, rows: int = SENT_ROWS) -> DataFrame:
    """``df`` staged, and joined by sending it to every executor while it has few rows.

    That spares the other side of the join a shuffle.  A larger ``df`` is
    joined as Spark sees fit.
    """
    df = staged(df, label)
    return F.broadcast(df) if df.count() <= rows else df

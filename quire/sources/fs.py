"""Small file-system helpers over Hadoop's FileSystem, so the same code works
on local disk, HDFS or an object store.  Used only for pointer files and
folder checks; all data moves through Spark readers and writers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_jvm_path(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    stream = _fs(spark, path).open(_jvm_path(spark, path))
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_new(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; it appears whole or not at all.

    The text goes to a uniquely named sibling first and is then renamed onto
    a name that must not exist yet, so a concurrent or repeated publish fails
    instead of overwriting.
    """
    fs = _fs(spark, path)
    target = _jvm_path(spark, path)
    tmp = _jvm_path(spark, f"{target.getParent().toString()}/_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise FileExistsError(f"{path} was published by another writer")


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included)."""
    p = _jvm_path(spark, path)
    return str(_fs(spark, path).makeQualified(p).toString())

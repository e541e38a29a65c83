"""Where jobs keep the tables they write.

Jobs write collection snapshots, chunk tables and stream progress into a
shared folder.  That folder comes from the session's ``spark.checkpoint.dir``
so every executor sees it.  When the setting is missing and the session runs
in local mode (one machine), a fresh folder is made and set on the session;
on a cluster a missing setting is an error, because a machine-local folder
would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from quire.sources import fs

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="quire-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
    fs.mkdirs(spark, path)
    return path

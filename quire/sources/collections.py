"""Named vector collections kept as versioned Parquet snapshots.

A store is a folder with:

* ``_vNNNNNNNN.json`` pointer files, one per published version, naming the
  descriptor table and the records table of that version;
* ``descriptors/vNNNNNNNN-XXXXXXXX/``: one row per collection (name, metric,
  dimension, encoder, created_at);
* ``records/vNNNNNNNN-XXXXXXXX/``: the base snapshot, one row per (collection, id),
  partitioned by collection so a search reads only the collection it needs;
* ``deltas/vNNNNNNNN-XXXXXXXX/``: records upserted since the base, one folder per
  upsert, newest last;
* ``created/vNNNNNNNN-XXXXXXXX-N/``: the empty table that a collection created without
  records starts with; the pointer's ``created`` names it by collection.

An upsert writes only its own records as a delta, so its cost follows the
size of the batch, not of the collection.  Readers resolve the deltas (the
newest row per key wins) and drop the base rows they replace with an
anti-join whose build side is the delta keys, broadcast while they are few.
Once the deltas hold more than a share of the base, the next upsert
compacts them into a new base.

Readers take the highest pointer.  A writer writes a whole new version and
then creates the next pointer, so a job that stops half-way leaves the
previous version whole, and readers never see a partly written snapshot.

Several writers may work at once: each writes under names of its own, and only
one of them gets the next version number.  An upsert that comes second is put
on top of the version that came first, without writing its records again; a
second whole snapshot of the records fails instead of hiding the first writer's.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import config
from quire.sources import fs

METADATA_TYPE = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("chunk_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("text_chunk", T.StringType()),
    T.StructField("metadata", METADATA_TYPE),
])

DESCRIPTOR_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("dimension", T.IntegerType()),
    T.StructField("encoder", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Delta keys are broadcast to the base anti-join while they number at most
# this many rows; deltas are compacted into the base once they exceed
# COMPACT_SHARE of its rows (and at least COMPACT_MIN_ROWS).
MAX_BROADCAST_DELTA_ROWS = 2_000_000
COMPACT_SHARE = 0.1
COMPACT_MIN_ROWS = 100_000
DESCRIPTOR_COLUMNS = [f.name for f in DESCRIPTOR_SCHEMA.fields]


class StoreConflict(ValueError):
    """Two writers described one collection differently at the same time."""


class CollectionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- versions -------------------------------------------------------
    def _pointers(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, self.root)
                if n.startswith("_v") and n.endswith(".json")]

    def version(self) -> int:
        names = self._pointers()
        return int(names[-1][2:-5]) if names else 0

    def _pointer(self, version: int | None = None) -> dict:
        names = self._pointers() if version is None else [f"_v{version:08d}.json"]
        if not names:
            raise FileNotFoundError(f"no collection store at {self.root}")
        return json.loads(fs.read_text(self.spark, f"{self.root}/{names[-1]}"))

    @classmethod
    def create(cls, spark: SparkSession, root: str, descriptors: DataFrame | None = None,
               records: DataFrame | None = None) -> CollectionStore:
        """A new store whose first version holds the given tables (or none)."""
        store = cls(spark, root)
        if store._pointers():
            raise FileExistsError(f"a collection store already exists at {root}")
        if descriptors is None:
            descriptors = spark.createDataFrame([], DESCRIPTOR_SCHEMA)
        rows = None
        if records is None:
            records, rows = spark.createDataFrame([], RECORD_SCHEMA), 0
        store.publish(descriptors=descriptors, records=records, rows=rows)
        return store

    @classmethod
    def over_tables(cls, spark: SparkSession, root: str, descriptors_path: str,
                    records_path: str) -> CollectionStore:
        """A new store whose first version is existing Parquet tables, used in
        place (nothing is copied)."""
        store = cls(spark, root)
        fs.mkdirs(spark, store.root)
        fs.write_text_new(spark, f"{store.root}/_v{1:08d}.json", json.dumps(
            {"version": 1, "descriptors": descriptors_path, "records": records_path}))
        return store

    # ---- reading --------------------------------------------------------
    def descriptors(self, version: int | None = None) -> DataFrame:
        p = self._pointer(version)
        return self.spark.read.schema(DESCRIPTOR_SCHEMA).parquet(p["descriptors"]).select(
            *DESCRIPTOR_COLUMNS)

    def _read_records(self, path: str) -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)

    def records(self, collection: str | None = None, version: int | None = None) -> DataFrame:
        """The records of the current or an earlier version: the base with
        the deltas applied.  A delta row without a vector removes a record."""
        p = self._pointer(version)
        base = self._read_records(p["records"])
        deltas = p.get("deltas", [])
        if collection is not None:
            base = base.where(F.col("collection") == F.lit(collection))
        if not deltas:
            return base
        parts = None
        for n, d in enumerate(deltas):
            part = self._read_records(d["path"]).withColumn("_seg", F.lit(n))
            if collection is not None:
                part = part.where(F.col("collection") == F.lit(collection))
            parts = part if parts is None else parts.unionByName(part)
        newest = (
            parts.groupBy("collection", "id")
            .agg(F.max_by(F.struct("embedding", "text_chunk", "metadata"), "_seg").alias("_r"))
            .select("collection", "id", "_r.*")
        )
        keys = newest.select("collection", "id")
        if sum(d["rows"] for d in deltas) <= MAX_BROADCAST_DELTA_ROWS:
            keys = F.broadcast(keys)
        kept = base.join(keys, ["collection", "id"], "left_anti")
        return kept.unionByName(newest.where(F.col("embedding").isNotNull()).select(*RECORD_COLUMNS))

    def count(self) -> DataFrame:
        """collection, n_records for every described or populated collection."""
        counts = self.records().groupBy("collection").agg(F.count(F.lit(1)).alias("n_records"))
        names = self.descriptors().select(F.col("name").alias("collection"))
        return (
            names.unionByName(counts.select("collection")).distinct()
            .join(counts, "collection", "left")
            .select("collection", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))
        )

    # ---- writing --------------------------------------------------------
    def publish(self, descriptors: DataFrame | None = None,
                records: DataFrame | None = None, rows: int | None = None,
                created: tuple[str, ...] = (), index: dict | None = None, after: int | None = None) -> int:
        """Write a new version from the given tables (unchanged parts are
        carried over unchanged) and make it current.  Each collection in
        ``created`` gets an empty table.  ``index`` describes the search index
        of these records; one of records that are replaced is dropped.

        The tables were made from version ``after``, by default the current
        one.  Raises FileExistsError if another writer has followed it by then."""
        after = self.version() if after is None else after
        current = self._pointer(after) if after else {}
        version, tag = after + 1, self._tag(after + 1)
        entry = {"version": version, "created": dict(current.get("created", {}))}
        for n, name in enumerate(created):
            path = f"{self.root}/created/{tag}-{n}"
            self.spark.createDataFrame([], RECORD_SCHEMA).write.mode("errorifexists").parquet(path)
            entry["created"][name] = path
        entry["descriptors"] = current["descriptors"] if descriptors is None else self._write_descriptors(descriptors, tag)
        if records is not None:
            path = f"{self.root}/records/{tag}"
            (records.select(*RECORD_COLUMNS).write.mode("errorifexists")
             .partitionBy("collection").parquet(path))
            entry["records"] = path
            entry["base_rows"] = self._read_records(path).count() if rows is None else rows
            entry["deltas"] = []
        else:
            entry["records"] = current["records"]
            entry["base_rows"] = current.get("base_rows")
            entry["deltas"] = current.get("deltas", [])
            index = index or current.get("index")
        if index:
            entry["index"] = index
        return self._commit(version, entry)

    @staticmethod
    def _tag(version: int) -> str:
        """A folder name that no other writer of the same version takes."""
        return f"v{version:08d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, version: int, entry: dict) -> int:
        fs.mkdirs(self.spark, self.root)
        fs.write_text_new(self.spark, f"{self.root}/_v{version:08d}.json", json.dumps(entry))
        return version

    def index(self, version: int | None = None) -> dict | None:
        """What describes the search index of the current or an earlier version's records, if they have one."""
        return self._pointer(version).get("index")

    def upsert(self, records: DataFrame, descriptors: DataFrame | None = None, index: dict | None = None,
               after: int | None = None) -> int:
        """Insert or replace ``records`` (one row per (collection, id); one
        without a vector is removed) by
        writing them as a new delta, together with new ``descriptors`` if
        given and what describes their search ``index``, in one version; compacts the deltas into a new base once they
        outgrow their share of it.  Returns the new version.

        If another writer publishes first, the delta goes on top of that
        version.  An ``index`` was made for version ``after``, so then
        FileExistsError is raised and the caller makes it anew.  Raises
        StoreConflict if both gave a collection another encoder or width."""
        start = self.version() if after is None else after
        current, tag = self._pointer(start), self._tag(start + 1)
        if descriptors is not None:
            descriptors = self._write_descriptors(descriptors, tag)
        path = f"{self.root}/deltas/{tag}"
        (records.select(*RECORD_COLUMNS).write.mode("errorifexists")
         .partitionBy("collection").parquet(path))
        delta = {"path": path, "rows": self._read_records(path).count()}
        base_rows = current.get("base_rows")
        if base_rows is None:
            base_rows = self._read_records(current["records"]).count()
        version, now = start + 1, current
        while True:
            entry = {"version": version, "descriptors": descriptors or now["descriptors"],
                     "records": now["records"], "base_rows": now.get("base_rows") or base_rows,
                     "deltas": now.get("deltas", []) + [delta], "created": now.get("created", {})}
            if index:
                entry["index"] = index
            try:
                self._commit(version, entry)
                break
            except FileExistsError:
                if index:
                    raise
            before, version = now, self.version() + 1
            now = self._pointer(version - 1)
            if descriptors and now["descriptors"] != before["descriptors"]:
                descriptors = self._write_descriptors(self._merged(descriptors, before["descriptors"], now["descriptors"]), self._tag(version))
        if sum(d["rows"] for d in entry["deltas"]) > max(COMPACT_MIN_ROWS, COMPACT_SHARE * entry["base_rows"]):
            try:
                return self.publish(records=self.records(version=version), index=index, after=version)
            except FileExistsError:
                pass  # another writer went on from the deltas, and a later upsert compacts them
        return version

    def _write_descriptors(self, descriptors: DataFrame, tag: str) -> str:
        path = f"{self.root}/descriptors/{tag}"
        descriptors.select(*DESCRIPTOR_COLUMNS).write.mode("errorifexists").parquet(path)
        return path

    def _merged(self, ours: str, before: str, theirs: str) -> DataFrame:
        """The descriptors at ``ours`` with what another writer changed from ``before`` to ``theirs``."""
        ours, before, theirs = (self.spark.read.schema(DESCRIPTOR_SCHEMA).parquet(x) for x in (ours, before, theirs))
        changed = theirs.subtract(before)
        both = ours.subtract(before).alias("a").join(changed.alias("b"), "name")
        clash = both.where("NOT (a.dimension <=> b.dimension AND a.encoder <=> b.encoder AND a.metric <=> b.metric)").select("name").first()
        if clash:
            raise StoreConflict(f"another writer described collection {clash['name']} differently at the same time")
        return ours.join(changed, "name", "left_anti").unionByName(changed)

    def get_or_create(self, names: DataFrame, encoder: str | None = None,
                      dimension: int | None = None) -> DataFrame:
        """Open each name in ``names`` (column ``name``), creating an empty
        cosine collection with a descriptor and an empty table for every unknown one.

        Returns name, existed, n_records, metric, dimension.  Running it again
        finds every collection and changes nothing.
        """
        asked = names.select("name").where(F.col("name").isNotNull()).distinct()
        start = self.version()
        known = self.descriptors(start)
        missing = asked.join(known.select("name"), "name", "left_anti")
        listing_existed = asked.join(known.select("name").withColumn("existed", F.lit(True)),
                                     "name", "left").fillna(False, ["existed"])
        if missing.limit(1).count() > 0:
            created = missing.select(
                "name",
                F.lit(config.METRIC).alias("metric"),
                F.lit(dimension).cast("int").alias("dimension"),
                F.lit(encoder).cast("string").alias("encoder"),
                F.current_timestamp().alias("created_at"),
            )
            try:
                self.publish(descriptors=known.unionByName(created), created=tuple(r["name"] for r in missing.collect()), after=start)
            except FileExistsError:  # another writer may have created some of them
                return self.get_or_create(names, encoder, dimension)
        descriptors = self.descriptors()
        counts = self.records().groupBy(F.col("collection").alias("name")).agg(
            F.count(F.lit(1)).alias("n_records"))
        return (
            listing_existed.join(descriptors, "name", "left")
            .join(counts, "name", "left")
            .select("name", "existed",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce("metric", F.lit(config.METRIC)).alias("metric"),
                    F.col("dimension").cast("int").alias("dimension"))
        )

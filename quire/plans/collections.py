"""Jobs over the collection store: listing, counts, checks and upserts.

Each job opens a store whose first version is the ``collections`` and
``collection_records`` tables of the given folder (used in place), so the
input tables are never modified; jobs that change collections publish new
versions in a run folder under the shared work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import config
from quire.functions import text as T
from quire.functions import vectors as V
from quire.operators import upsert
from quire.plans import sql_text
from quire.sources import tables
from quire.sources.collections import CollectionStore
from quire.workspace import new_run_folder

DESCRIPTORS_TABLE = "collections"
RECORDS_TABLE = "collection_records"
UPSERTS_TABLE = "record_upserts"
REQUESTS_TABLE = "search_requests"


def open_store(spark: SparkSession, tables_dir: str, label: str = "store") -> CollectionStore:
    """A store in a new run folder whose first version is the given tables."""
    return CollectionStore.over_tables(
        spark, new_run_folder(spark, label),
        tables.table_path(tables_dir, DESCRIPTORS_TABLE),
        tables.table_path(tables_dir, RECORDS_TABLE),
    )


def _descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, DESCRIPTORS_TABLE)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, RECORDS_TABLE)


def collection_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per collection, 0 for described collections without any."""
    return open_store(spark, tables_dir, "count").count()


def list_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every described collection with its record and document counts."""
    counts = _records(spark, tables_dir).groupBy(F.col("collection").alias("name")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("metadata.doc_id").alias("n_docs"))
    return (
        _descriptors(spark, tables_dir).join(counts, "name", "left")
        .select("name", "metric", "dimension", "encoder",
                F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"))
    )


def collection_vector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: wrong widths, zero vectors, non-unit vectors, empty texts."""
    dims = _descriptors(spark, tables_dir).select(F.col("name").alias("collection"), "dimension")
    recs = (
        _records(spark, tables_dir)
        .withColumn("_norm", V.l2_norm("embedding"))
        .join(tables.broadcast_small(dims), "collection", "left")
    )
    zero = V.is_zero("embedding")
    return recs.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("dimension").isNull()
                   | (F.size("embedding") != F.col("dimension"))).alias("wrong_width"),
        F.count_if(zero).alias("zero"),
        F.count_if(~zero & (F.abs(F.col("_norm") - 1.0) > 1e-3)).alias("not_unit"),
        F.count_if(F.col("text_chunk") == "").alias("empty_text"),
    )


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector scaled to unit length, with its original norm."""
    return (
        _records(spark, tables_dir)
        .select("collection", "id", "embedding", V.l2_norm("embedding").alias("norm"))
        .select("collection", "id", V.scale("embedding", "norm").alias("embedding"), "norm")
    )


def snippet(spark: SparkSession, tables_dir: str, limit: int = config.SNIPPET_LIMIT) -> DataFrame:
    """Display snippet of every stored chunk text."""
    return _records(spark, tables_dir).select(
        "collection", "id", T.snippet("text_chunk", limit).alias("snippet"))


def collection_doc_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document: records, chunk-number range and how many numbers
    in 1..max are missing, to find documents indexed only in part.

    One row per (collection, metadata.doc_id); a grouped aggregate with
    partial combining, so a document with very many chunks is still summed
    map-side first.
    """
    return (
        _records(spark, tables_dir)
        .select("collection", F.col("metadata.doc_id").alias("doc_id"),
                F.col("metadata.chunk_id").alias("chunk_id"))
        .groupBy("collection", "doc_id")
        .agg(F.count(F.lit(1)).alias("n_records"),
             F.min("chunk_id").alias("min_chunk_id"),
             F.max("chunk_id").alias("max_chunk_id"),
             F.count_distinct("chunk_id").alias("_distinct"))
        .select("collection", "doc_id", "n_records", "min_chunk_id", "max_chunk_id",
                F.greatest(F.col("max_chunk_id") - F.col("_distinct"), F.lit(0))
                .cast("bigint").alias("missing"))
    )


def requested_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection names the search requests ask for (null means the default)."""
    return tables.read_table(spark, tables_dir, REQUESTS_TABLE).select(
        F.coalesce("collection", F.lit(config.DEFAULT_COLLECTION)).alias("name")).distinct()


def collection_get_or_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open every collection the search requests name, creating unknown ones
    empty with a cosine descriptor; running it again changes nothing."""
    store = open_store(spark, tables_dir, "get-or-create")
    return store.get_or_create(requested_names(spark, tables_dir))


def _apply_log(spark: SparkSession, tables_dir: str, label: str):
    store = open_store(spark, tables_dir, label)
    log = tables.read_table(spark, tables_dir, UPSERTS_TABLE)
    result = upsert.apply_upserts(store.records(), store.descriptors(), log)
    return store, log, result


def collection_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the logged upserts and publish the new snapshot whole; the
    rejected rows are written next to it with their reason."""
    store, _, result = _apply_log(spark, tables_dir, "upsert")
    result.rejects.write.parquet(f"{store.root}/rejects/v{store.version() + 1:08d}")
    store.upsert(result.winners, descriptors=result.descriptors)
    return store.records()


def upsert_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert rows that cannot be applied, with expected and actual widths."""
    store = open_store(spark, tables_dir, "rejects")
    log = tables.read_table(spark, tables_dir, UPSERTS_TABLE)
    checked = upsert.check_widths(log, store.descriptors())
    return checked.where(~F.col("ok")).select(
        "batch_id", "seq", "collection", "id", "expected", "actual")


def upsert_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows inserted, replaced, unchanged, rejected; count after."""
    store = open_store(spark, tables_dir, "batch-summary")
    log = tables.read_table(spark, tables_dir, UPSERTS_TABLE)
    return upsert.batch_summary(store.records(), store.descriptors(), log)


def stale_tail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records beyond the newest chunk count upserted for their document."""
    store, _, result = _apply_log(spark, tables_dir, "stale-tail")
    return upsert.stale_tails(store.records(), result.applied)


# ---- the same results stated in SQL (DuckDB, tables registered as views) ----

COLLECTION_COUNT_SQL = """
SELECT n.collection, CAST(count(r.id) AS BIGINT) AS n_records
FROM (SELECT name AS collection FROM collections
      UNION SELECT DISTINCT collection FROM collection_records) n
LEFT JOIN collection_records r ON r.collection = n.collection
GROUP BY n.collection
"""

LIST_COLLECTIONS_SQL = """
SELECT c.name, c.metric, c.dimension, c.encoder,
       CAST(count(r.id) AS BIGINT) AS n_records,
       CAST(count(DISTINCT r.metadata.doc_id) AS BIGINT) AS n_docs
FROM collections c LEFT JOIN collection_records r ON r.collection = c.name
GROUP BY c.name, c.metric, c.dimension, c.encoder
"""

COLLECTION_VECTOR_CHECK_SQL = """
WITH r AS (
  SELECT r.*, d.dimension,
         sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS norm,
         list_bool_and(list_transform(embedding, lambda x: x = 0)) AS is_zero
  FROM collection_records r LEFT JOIN collections d ON d.name = r.collection)
SELECT collection, count(*) AS n_records,
       count_if(dimension IS NULL OR len(embedding) <> dimension) AS wrong_width,
       count_if(coalesce(is_zero, true)) AS zero,
       count_if(NOT coalesce(is_zero, true) AND abs(norm - 1.0) > 1e-3) AS not_unit,
       count_if(text_chunk = '') AS empty_text
FROM r GROUP BY collection
"""

SNIPPET_SQL = f"""
WITH n AS (SELECT collection, id,
                  array_to_string({sql_text.words_sql('text_chunk')}, ' ') AS norm
           FROM collection_records)
SELECT collection, id,
       CASE WHEN length(norm) <= 220 THEN norm
            ELSE rtrim(substr(norm, 1, 217), ' ') || '...' END AS snippet
FROM n
"""

_WIDTHS = """
WITH u AS (SELECT DISTINCT ON (batch_id, seq) * FROM record_upserts ORDER BY batch_id, seq),
     firsts AS (SELECT collection, arg_min(len(embedding), (sent_at, batch_id, seq)) AS first_width
                FROM u GROUP BY collection),
     widths AS (SELECT coalesce(f.collection, c.name) AS collection,
                       CAST(coalesce(c.dimension, f.first_width) AS INTEGER) AS expected
                FROM firsts f FULL JOIN collections c ON c.name = f.collection),
     checked AS (SELECT u.*, w.expected, CAST(len(u.embedding) AS INTEGER) AS actual
                 FROM u LEFT JOIN widths w USING (collection))
"""

UPSERT_REJECTS_SQL = _WIDTHS + """
SELECT batch_id, seq, collection, id, expected, actual FROM checked
WHERE actual IS DISTINCT FROM expected
"""

COLLECTION_UPSERT_SQL = _WIDTHS + """,
     winners AS (SELECT collection, id,
                        arg_max(embedding, (sent_at, batch_id, seq)) AS embedding,
                        arg_max(text_chunk, (sent_at, batch_id, seq)) AS text_chunk,
                        arg_max(metadata, (sent_at, batch_id, seq)) AS metadata
                 FROM checked WHERE actual = expected GROUP BY collection, id)
SELECT collection, id, embedding, text_chunk, metadata FROM collection_records r
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.collection = r.collection AND w.id = r.id)
UNION ALL
SELECT collection, id, embedding, text_chunk, metadata FROM winners
"""

COLLECTION_GET_OR_CREATE_SQL = f"""
WITH n AS (SELECT DISTINCT coalesce(collection, '{config.DEFAULT_COLLECTION}') AS name
           FROM search_requests)
SELECT n.name, c.name IS NOT NULL AS existed, CAST(count(r.id) AS BIGINT) AS n_records,
       'cosine' AS metric, c.dimension
FROM n LEFT JOIN collections c ON c.name = n.name
       LEFT JOIN collection_records r ON r.collection = n.name
GROUP BY n.name, c.name, c.dimension
"""

UPSERT_BATCH_SUMMARY_SQL = _WIDTHS + """,
     applied AS (SELECT * FROM checked WHERE actual = expected),
     cls AS (
       SELECT a.batch_id, a.sent_at,
              lag(struct_pack(e := a.embedding, t := a.text_chunk, m := a.metadata)) OVER w AS prev,
              CASE WHEN r.id IS NOT NULL
                   THEN struct_pack(e := r.embedding, t := r.text_chunk, m := r.metadata) END AS stored,
              struct_pack(e := a.embedding, t := a.text_chunk, m := a.metadata) AS cur
       FROM applied a LEFT JOIN collection_records r ON r.collection = a.collection AND r.id = a.id
       WINDOW w AS (PARTITION BY a.collection, a.id ORDER BY a.sent_at, a.batch_id, a.seq)),
     kinds AS (
       SELECT batch_id, sent_at,
              CASE WHEN coalesce(prev, stored) IS NULL THEN 'inserted'
                   WHEN coalesce(prev, stored) IS NOT DISTINCT FROM cur THEN 'unchanged'
                   ELSE 'replaced' END AS kind
       FROM cls
       UNION ALL
       SELECT batch_id, sent_at, 'rejected' FROM checked WHERE actual IS DISTINCT FROM expected),
     per AS (
       SELECT batch_id, min(sent_at) AS sent_at,
              count_if(kind = 'inserted') AS inserted, count_if(kind = 'replaced') AS replaced,
              count_if(kind = 'unchanged') AS unchanged, count_if(kind = 'rejected') AS rejected
       FROM kinds GROUP BY batch_id)
SELECT batch_id, inserted, replaced, unchanged, rejected,
       CAST((SELECT count(*) FROM collection_records)
            + sum(inserted) OVER (ORDER BY sent_at, batch_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS count_after
FROM per
"""

STALE_TAIL_RECORDS_SQL = _WIDTHS + f""",
     applied AS (SELECT * FROM checked WHERE actual = expected),
     snap AS ({COLLECTION_UPSERT_SQL}),
     reach AS (SELECT collection, metadata.doc_id AS doc_id, max(metadata.chunk_id) AS m
               FROM applied GROUP BY collection, metadata.doc_id)
SELECT s.collection, s.id, s.metadata.doc_id AS doc_id, s.metadata.chunk_id AS chunk_id
FROM snap s JOIN reach r ON r.collection = s.collection AND r.doc_id = s.metadata.doc_id
WHERE s.metadata.chunk_id > r.m
  AND NOT EXISTS (SELECT 1 FROM applied a WHERE a.collection = s.collection AND a.id = s.id)
"""

L2_NORMALIZE_SQL = """
WITH n AS (SELECT collection, id, embedding,
                  sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS norm
           FROM collection_records)
SELECT collection, id,
       CASE WHEN norm = 0 THEN embedding
            ELSE CAST(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x / norm) AS FLOAT[])
       END AS embedding,
       norm
FROM n
"""

COLLECTION_DOC_GAPS_SQL = """
SELECT collection, metadata.doc_id AS doc_id, count(*) AS n_records,
       min(metadata.chunk_id) AS min_chunk_id, max(metadata.chunk_id) AS max_chunk_id,
       CAST(greatest(max(metadata.chunk_id) - count(DISTINCT metadata.chunk_id), 0) AS BIGINT)
         AS missing
FROM collection_records GROUP BY collection, metadata.doc_id
"""

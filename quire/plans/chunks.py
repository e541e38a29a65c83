"""Jobs over a stored chunk table and a staged chunk table.

Every job takes the SparkSession and the folder holding the input tables
(``chunk_rows`` / ``staged_chunks`` Parquet datasets) and returns a
DataFrame.  Row numbers (``row_no``) are 1-based file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import config
from quire.functions import text as T
from quire.functions.ids import derive_doc_id as doc_id_of
from quire.operators import staging
from quire.operators.embed import HashingEncoder, OnnxSentenceEncoder, embed
from quire.plans import sql_text
from quire.sources import tables, versioned
from quire.workspace import new_run_folder

CHUNK_TABLE = "chunk_rows"
STAGED_TABLE = "staged_chunks"
INGESTED_TABLE = "ingested_chunks"

# Trial index runs keep this many staged rows unless told otherwise.
DEFAULT_ROW_LIMIT = 100


def _chunk_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_in_file_order(spark, tables.table_path(tables_dir, CHUNK_TABLE))


def read_chunk_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored chunk table with its file order as ``row_no``."""
    return _chunk_rows(spark, tables_dir).select("row_no", "source_path", "text_chunk")


def write_chunk_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the chunk table to a fresh folder, replacing what was there, and
    read it back.  The write goes through a versioned folder, so replacing a
    table that the same plan reads is safe."""
    folder = new_run_folder(spark, "chunk-table")
    src = tables.read_table(spark, tables_dir, CHUNK_TABLE).select(
        F.col("source_path").cast("string"), F.col("text_chunk").cast("string"))
    versioned.write(src, folder)
    # Overwrite the folder with a plan that reads the folder itself.
    versioned.write(versioned.read(spark, folder), folder)
    return versioned.read(spark, folder).select("source_path", "text_chunk")


def clean_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk text with ASCII whitespace runs collapsed and trimmed."""
    return _chunk_rows(spark, tables_dir).select(
        "row_no", T.clean_whitespace("text_chunk").alias("clean"))


def sliding_window_chunks(spark: SparkSession, tables_dir: str,
                          size: int = config.CHUNK_SIZE,
                          overlap: int = config.CHUNK_OVERLAP) -> DataFrame:
    """Each text split into overlapping word windows, one array per row."""
    return (
        _chunk_rows(spark, tables_dir)
        .select("row_no", T.words("text_chunk").alias("w"))
        .select("row_no", T.sliding_window_chunks("w", size, overlap).alias("chunks"))
    )


def derive_doc_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document id of every distinct non-null source path."""
    return (
        tables.read_table(spark, tables_dir, CHUNK_TABLE)
        .select("source_path").where(F.col("source_path").isNotNull()).distinct()
        .select("source_path", doc_id_of("source_path").alias("doc_id"))
    )


def _numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.number_chunks(_chunk_rows(spark, tables_dir))


def assign_chunk_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and chunk_id (1-based per document in file order) per row."""
    return _numbered(spark, tables_dir).select("row_no", "doc_id", "chunk_id")


def limit_chunks(spark: SparkSession, tables_dir: str, n: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """The first ``n`` numbered rows with a path, in file order; chunk ids
    are those of the whole table."""
    numbered = _numbered(spark, tables_dir).where(F.col("source_path").isNotNull())
    return staging.first_rows(numbered, n).select("row_no", "doc_id", "chunk_id", "text_chunk")


def staging_acceptance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: row count, chunk id range, contiguity and path variants."""
    numbered = _numbered(spark, tables_dir).where(F.col("source_path").isNotNull())
    return (
        numbered.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("chunk_id").alias("min_chunk_id"),
            F.max("chunk_id").alias("max_chunk_id"),
            F.count_distinct("chunk_id").alias("_distinct"),
            F.count_distinct("source_path").alias("n_paths"),
        )
        .select(
            "doc_id", "n_rows", "min_chunk_id", "max_chunk_id",
            ((F.col("min_chunk_id") == 1) & (F.col("max_chunk_id") == F.col("n_rows"))
             & (F.col("_distinct") == F.col("n_rows"))).alias("contiguous"),
            F.col("n_paths").cast("bigint"),
        )
    )


def embed_text_hashing(spark: SparkSession, tables_dir: str,
                       dim: int = config.HASHED_DIMENSION) -> DataFrame:
    """Hashing-encoder unit vector of every chunk text."""
    rows = _chunk_rows(spark, tables_dir).select("row_no", "text_chunk")
    return embed(rows, "text_chunk", HashingEncoder(dim)).select("row_no", "embedding")


def table_encoder(spark: SparkSession, tables_dir: str, collection: str) -> OnnxSentenceEncoder:
    """The encoder that the descriptor of ``collection`` names, from the
    ``encoders`` table (one small model)."""
    described = tables.read_table(spark, tables_dir, "collections").where(F.col("name") == collection)
    row = tables.read_table(spark, tables_dir, "encoders").join(described.select("encoder"), "encoder").first()
    if row is None:
        raise ValueError(f"collection {collection} names no known encoder")
    return OnnxSentenceEncoder(bytes(row["model"]), row["tokenizer"], row["encoder"], row["dimension"],
                               max_tokens=row["max_tokens"])


def embed_text_model(spark: SparkSession, tables_dir: str,
                     collection: str = config.DEFAULT_COLLECTION) -> DataFrame:
    """Unit vector of every chunk text by the collection's sentence encoder."""
    rows = _chunk_rows(spark, tables_dir).select("row_no", "text_chunk")
    return embed(rows, "text_chunk", table_encoder(spark, tables_dir, collection)).select("row_no", "embedding")


# ---- staged tables ---------------------------------------------------------

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_in_file_order(spark, tables.table_path(tables_dir, STAGED_TABLE))


def stage_by_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the staged table as they come out when it has both id columns,
    one of them, or neither, with the first broken rule of each row."""
    staged = _staged(spark, tables_dir)
    found = None
    for shape, missing in [("both", []), ("doc_id", ["chunk_id"]), ("chunk_id", ["doc_id"]), ("neither", ["doc_id", "chunk_id"])]:
        own = staged.drop(*missing)
        own = staging.stage_ids(own.withColumn("error", staging.id_error(own))).select(
            F.lit(shape).alias("shape"), "row_no", "doc_id", "chunk_id", "error")
        found = own if found is None else found.unionByName(own)
    return found


def coerce_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied ids in canonical types, with an ``ok`` flag per row."""
    return staging.coerce_ids(_staged(spark, tables_dir)).select(
        "row_no", "doc_id", "chunk_id", "text_chunk", "source_path", "ok")


def build_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection records built from the valid staged rows."""
    ok = staging.coerce_ids(_staged(spark, tables_dir)).where("ok")
    return staging.build_records(ok, keep=["row_no"])


def dedupe_staged_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per id, the last staged row winning, before embedding."""
    ok = staging.coerce_ids(_staged(spark, tables_dir)).where("ok")
    records = staging.build_records(ok, keep=["row_no"])
    return staging.last_per_id(records).select("id", "text_chunk", "metadata", "n_rows")


def validate_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per staging rule for both input tables, and whether each
    table may be indexed."""
    rows = []
    for name in (CHUNK_TABLE, STAGED_TABLE):
        counts = staging.rule_violations(tables.read_table(spark, tables_dir, name))
        passes = all(v == 0 for v in counts.values())
        rows += [(name, rule, int(counts[rule]), passes) for rule in staging.RULES]
    return spark.createDataFrame(
        rows, "table_name string, rule string, violations bigint, passes boolean")


# ---- the same results stated in SQL (DuckDB, tables registered as views) ----

_ROWS = "SELECT row_number() OVER () AS row_no, * FROM chunk_rows"

READ_CHUNK_TABLE_SQL = f"SELECT row_no, source_path, text_chunk FROM ({_ROWS})"

CLEAN_WHITESPACE_SQL = (
    "SELECT row_no, trim(regexp_replace(text_chunk, '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g'), ' ') "
    f"AS clean FROM ({_ROWS})"
)

SLIDING_WINDOW_CHUNKS_SQL = f"""
WITH w AS (SELECT row_no, {sql_text.words_sql('text_chunk')} AS w FROM ({_ROWS}))
SELECT row_no,
       CASE WHEN len(w) = 0 THEN CAST([] AS VARCHAR[])
            ELSE list_transform(generate_series(0, greatest(len(w) - 51, 0), 450),
                                lambda s: array_to_string(w[s + 1:s + 500], ' ')) END AS chunks
FROM w
"""

DERIVE_DOC_ID_SQL = f"""
SELECT source_path, {sql_text.doc_id_sql('source_path')} AS doc_id
FROM (SELECT DISTINCT source_path FROM chunk_rows WHERE source_path IS NOT NULL)
"""

_NUMBERED = f"""
WITH k AS (SELECT row_no, source_path, text_chunk, {sql_text.doc_id_sql('source_path')} AS doc_id
           FROM ({_ROWS}))
SELECT row_no, source_path, text_chunk, doc_id,
       CASE WHEN doc_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY doc_id ORDER BY row_no) END AS chunk_id
FROM k
"""

ASSIGN_CHUNK_ID_SQL = f"SELECT row_no, doc_id, CAST(chunk_id AS BIGINT) AS chunk_id FROM ({_NUMBERED})"

LIMIT_CHUNKS_SQL = f"""
SELECT row_no, doc_id, CAST(chunk_id AS BIGINT) AS chunk_id, text_chunk FROM ({_NUMBERED})
WHERE source_path IS NOT NULL ORDER BY row_no LIMIT {DEFAULT_ROW_LIMIT}
"""

STAGING_ACCEPTANCE_CHECK_SQL = f"""
SELECT doc_id, count(*) AS n_rows, min(chunk_id) AS min_chunk_id, max(chunk_id) AS max_chunk_id,
       (min(chunk_id) = 1 AND max(chunk_id) = count(*) AND count(DISTINCT chunk_id) = count(*))
         AS contiguous,
       count(DISTINCT source_path) AS n_paths
FROM ({_NUMBERED}) WHERE source_path IS NOT NULL GROUP BY doc_id
"""

_STAGED = f"""
SELECT row_number() OVER () AS row_no, CAST(doc_id AS VARCHAR) AS doc_id,
       {sql_text.chunk_number_sql('chunk_id')} AS chunk_id,
       coalesce(text_chunk, '') AS text_chunk, source_path
FROM staged_chunks
"""

COERCE_STAGING_SQL = f"""
SELECT row_no, doc_id, chunk_id, text_chunk, source_path,
       (doc_id IS NOT NULL AND chunk_id IS NOT NULL) AS ok
FROM ({_STAGED})
"""

BUILD_RECORDS_SQL = f"""
SELECT row_no, doc_id || ':' || CAST(chunk_id AS VARCHAR) AS id, text_chunk,
       {{'doc_id': doc_id, 'chunk_id': chunk_id, 'source_path': source_path}} AS metadata
FROM ({_STAGED}) WHERE doc_id IS NOT NULL AND chunk_id IS NOT NULL
"""

DEDUPE_STAGED_IDS_SQL = f"""
SELECT id, arg_max(text_chunk, row_no) AS text_chunk, arg_max(metadata, row_no) AS metadata,
       count(*) AS n_rows
FROM ({BUILD_RECORDS_SQL}) GROUP BY id
"""

WRITE_CHUNK_TABLE_SQL = "SELECT source_path, text_chunk FROM chunk_rows"

VALIDATE_STAGING_SQL = f"""
WITH c AS (SELECT count_if(source_path IS NULL) AS null_path FROM chunk_rows),
     s AS (SELECT count_if(doc_id IS NULL) AS null_doc,
                  count_if({sql_text.chunk_number_sql('chunk_id')} IS NULL) AS bad_chunk
           FROM staged_chunks),
     v AS (SELECT 'chunk_rows' AS table_name, r.rule, r.n AS violations
           FROM c, (VALUES ('missing_text_column', 0), ('missing_id_source', 0),
                           ('null_doc_id', 0), ('bad_chunk_id', 0)) r(rule, n)
           UNION ALL SELECT 'chunk_rows', 'null_source_path', null_path FROM c
           UNION ALL SELECT 'staged_chunks', r.rule, r.n
           FROM (VALUES ('missing_text_column', 0), ('missing_id_source', 0),
                        ('null_source_path', 0)) r(rule, n)
           UNION ALL SELECT 'staged_chunks', 'null_doc_id', null_doc FROM s
           UNION ALL SELECT 'staged_chunks', 'bad_chunk_id', bad_chunk FROM s)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations,
       bool_and(violations = 0) OVER (PARTITION BY table_name) AS passes
FROM v
"""

EMBED_TEXT_HASHING_SQL = f"""
WITH r AS ({_ROWS}),
     w AS (SELECT row_no, unnest({sql_text.words_sql('text_chunk')}) AS word FROM r),
     h AS (SELECT row_no, CAST(('0x' || substr(md5(word), 1, 8)) AS UBIGINT) AS h FROM w),
     b AS (SELECT row_no, CAST(h % {config.HASHED_DIMENSION} AS INTEGER) AS bucket,
                  sum(CASE WHEN h >= 2147483648 THEN -1.0 ELSE 1.0 END)::DOUBLE AS s
           FROM h GROUP BY row_no, bucket),
     v AS (SELECT row_no, map_from_entries(list({{'k': bucket, 'v': s}})) AS m,
                  sqrt(sum(s * s)) AS norm
           FROM b GROUP BY row_no)
SELECT r.row_no,
       CAST(list_transform(range(0, {config.HASHED_DIMENSION}),
            lambda i: CASE WHEN coalesce(v.norm, 0) = 0 THEN 0.0
                           ELSE coalesce(v.m[i], 0.0) / v.norm END) AS FLOAT[]) AS embedding
FROM r LEFT JOIN v USING (row_no)
"""

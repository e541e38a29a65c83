"""Search jobs: answer logged search requests against the collection store.

A request names a collection (null means the default), a query text, the
number of hits wanted (null means 10) and the query's vector from the
collection's encoder.  A request gets no hits when its query is blank, its
vector is missing or of the wrong width, its collection is unknown, or it
asks for k <= 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import config
from quire.functions import text as T
from quire.operators import papers, report, search
from quire.plans import sql_text
from quire.plans.collections import REQUESTS_TABLE, open_store, requested_names
from quire.sources import tables
from quire.sources.collections import CollectionStore


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add the collection (``collection_name``) and ``k`` each request
    resolves to: null collection means the default, null top_k means 10."""
    return (
        requests
        .withColumn("collection_name",
                    F.coalesce(F.col("collection"), F.lit(config.DEFAULT_COLLECTION)))
        .withColumn("k", F.coalesce(F.col("top_k"), F.lit(config.DEFAULT_TOP_K)).cast("int"))
    )


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id (logged copies are identical), resolved."""
    return resolve_requests(
        tables.read_table(spark, tables_dir, REQUESTS_TABLE).dropDuplicates(["request_id"]))


def vector_reason(requests: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Add ``reason``: why a request cannot be answered from its vector (the
    first rule that applies), or 'ok'."""
    known = descriptors.select(F.col("name").alias("collection_name"), "dimension",
                               F.lit(True).alias("_known"))
    return (
        requests.join(tables.broadcast_small(known), "collection_name", "left")
        .withColumn(
            "reason",
            F.when(T.is_blank("query"), "blank_query")
            .when(F.col("_known").isNull(), "unknown_collection")
            .when(F.col("query_embedding").isNull(), "missing_vector")
            .when(F.col("dimension").isNull()
                  | (F.size("query_embedding") != F.col("dimension")), "wrong_width")
            .when(F.col("k") <= 0, "bad_k")
            .otherwise("ok"),
        )
        .drop("_known")
    )


def answerable(store: CollectionStore, requests: DataFrame) -> DataFrame:
    """The vectors of all requests that can be answered: qkey, collection, qvec, k."""
    return vector_reason(requests, store.descriptors()).where("reason = 'ok'").select(
        F.col("request_id").alias("qkey"), F.col("collection_name").alias("collection"),
        F.col("query_embedding").alias("qvec"), "k")


def answer(spark: SparkSession, store: CollectionStore, requests: DataFrame,
           with_payload: bool = True) -> DataFrame:
    """Ranked hits for every answerable request: request_id, rank, id,
    distance[, text_chunk, metadata]."""
    hits = search.cosine_top_k(spark, store.records(), answerable(store, requests), with_payload=with_payload)
    return hits.withColumnRenamed("qkey", "request_id")


def _store_with_requested(spark: SparkSession, tables_dir: str, label: str) -> CollectionStore:
    """Open the store; unknown requested collections are created empty, as a
    search against a missing collection does."""
    store = open_store(spark, tables_dir, label)
    store.get_or_create(requested_names(spark, tables_dir))
    return store


def search_requests_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request answered with its k nearest records."""
    store = _store_with_requested(spark, tables_dir, "search")
    return answer(spark, store, distinct_requests(spark, tables_dir))


def search_papers_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request answered with its k nearest papers, so one long
    paper fills one place only; ``best_id`` is the record that is nearest."""
    store = _store_with_requested(spark, tables_dir, "search-papers")
    queries = answerable(store, distinct_requests(spark, tables_dir))
    return papers.nearest_papers(spark, store.records(), queries).withColumnRenamed("qkey", "request_id")


def cosine_top_k(spark: SparkSession, tables_dir: str,
                 collection: str = config.DEFAULT_COLLECTION,
                 k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """Exact k nearest records of one collection for every request vector of
    that collection's width (query text and requested k are not used)."""
    store = open_store(spark, tables_dir, "cosine-top-k")
    dims = store.descriptors().where(F.col("name") == collection).select("dimension")
    queries = (
        distinct_requests(spark, tables_dir)
        .where(F.col("collection_name") == collection)
        .join(F.broadcast(dims.withColumn("collection_name", F.lit(collection))),
              "collection_name")
        .where(F.size("query_embedding") == F.col("dimension"))
    )
    q = queries.select(F.col("request_id").alias("qkey"), F.lit(collection).alias("collection"),
                       F.col("query_embedding").alias("qvec"), F.lit(k).cast("int").alias("k"))
    return search.cosine_top_k(spark, store.records(), q, with_payload=False).withColumnRenamed(
        "qkey", "request_id")


def record_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stored record is returned among the logged requests'
    hits, with its best rank and mean distance: records that dominate
    answers (often repeated or boilerplate chunks) show up first.

    One row per (collection, id) returned at least once.  Built on the
    ranked hits (at most k per request), grouped with partial aggregation.
    """
    store = _store_with_requested(spark, tables_dir, "hit-counts")
    requests = distinct_requests(spark, tables_dir)
    hits = answer(spark, store, requests, with_payload=False)
    named = hits.join(requests.select("request_id", "collection_name"), "request_id")
    return named.groupBy(F.col("collection_name").alias("collection"), "id").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.min("rank").alias("best_rank"),
        F.avg("distance").alias("mean_distance"),
    )


def request_vector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per reason they cannot be answered from their vector."""
    store = open_store(spark, tables_dir, "request-check")
    checked = vector_reason(distinct_requests(spark, tables_dir), store.descriptors())
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n_requests"))


def prepare_queries_default(spark: SparkSession, tables_dir: str,
                            default_question: str = config.DEFAULT_QUESTION) -> DataFrame:
    """Query text stripped; a blank query becomes the default question."""
    stripped = T.strip_unicode("query")
    blank = F.coalesce(stripped == "", F.lit(True))
    return distinct_requests(spark, tables_dir).select(
        "request_id",
        F.when(blank, F.lit(default_question)).otherwise(stripped).alias("query_clean"),
        blank.alias("defaulted"),
    )


def prepare_queries_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query text stripped; a blank query is rejected with an error."""
    stripped = T.strip_unicode("query")
    blank = F.coalesce(stripped == "", F.lit(True))
    return distinct_requests(spark, tables_dir).select(
        "request_id",
        F.when(~blank, stripped).alias("query_clean"),
        F.when(blank, F.lit(config.MISSING_QUERY_ERROR)).alias("error"),
    )


def _nested(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    store = _store_with_requested(spark, tables_dir, label)
    requests = distinct_requests(spark, tables_dir)
    hits = answer(spark, store, requests)
    base = requests.select("request_id", "query", "collection_name",
                           F.col("k").alias("top_k"))
    return report.nest_results(base, hits)


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request with its hits as an ordered nested list."""
    return _nested(spark, tables_dir, "report").select(
        "request_id", "query", "collection_name", "top_k", "results")


def search_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's result as one JSON document (query, top_k, results)."""
    nested = _nested(spark, tables_dir, "json")
    # Top-level fields keep explicit nulls; inside the hits a null
    # source_path is left out of the metadata object.
    head = F.to_json(F.struct("query", "top_k"), {"ignoreNullFields": "false"})
    return nested.withColumn("_head", head).select(
        "request_id",
        F.concat(F.expr("substr(_head, 1, length(_head) - 1)"), F.lit(',"results":'),
                 F.to_json("results"), F.lit("}")).alias("json"),
    )


def search_cli_report(spark: SparkSession, tables_dir: str,
                      default_question: str = config.DEFAULT_QUESTION) -> DataFrame:
    """The command-line report for every cli request."""
    store = _store_with_requested(spark, tables_dir, "cli")
    requests = distinct_requests(spark, tables_dir).where(F.col("front_end") == "cli")
    hits = answer(spark, store, requests)
    stripped = T.strip_unicode("query")
    shown = F.when(F.coalesce(stripped == "", F.lit(True)), F.lit(default_question)).otherwise(stripped)
    base = requests.select("request_id", shown.alias("query"), "collection_name",
                           F.col("k").alias("top_k"))
    return report.nest_results(base, hits).select(
        "request_id", report.report_text().alias("report"))


def search_tool_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tool's answer for every tool request: an error for a blank query,
    else a header block and one block per hit from the default collection."""
    store = _store_with_requested(spark, tables_dir, "tool")
    requests = (
        distinct_requests(spark, tables_dir).where(F.col("front_end") == "tool")
        .withColumn("query", T.strip_unicode("query"))
        .withColumn("collection_name", F.lit(config.DEFAULT_COLLECTION))
        .withColumn("k", F.lit(config.DEFAULT_TOP_K))
    )
    hits = answer(spark, store, requests)
    base = requests.select("request_id", "query", "collection_name", F.col("k").alias("top_k"))
    blank = F.coalesce(F.col("query") == "", F.lit(True))
    return report.nest_results(base, hits).select(
        "request_id",
        blank.alias("is_error"),
        F.when(blank, report.missing_query_blocks()).otherwise(report.tool_blocks()).alias("blocks"),
    )


# ---- the same results stated in SQL (DuckDB, tables registered as views) ----

_REQUESTS = """
SELECT DISTINCT ON (request_id) *,
       coalesce(collection, 'academic_papers_collection') AS collection_name,
       CAST(coalesce(top_k, 10) AS INTEGER) AS k
FROM search_requests ORDER BY request_id
"""

_STRIPPED = f"""
SELECT request_id, {sql_text.strip_sql('query')} AS q FROM ({_REQUESTS})
"""

PREPARE_QUERIES_DEFAULT_SQL = f"""
SELECT request_id, CASE WHEN coalesce(q, '') = '' THEN '{config.DEFAULT_QUESTION}' ELSE q END
         AS query_clean,
       coalesce(q, '') = '' AS defaulted
FROM ({_STRIPPED})
"""

PREPARE_QUERIES_REJECT_SQL = f"""
SELECT request_id, CASE WHEN coalesce(q, '') <> '' THEN q END AS query_clean,
       CASE WHEN coalesce(q, '') = '' THEN '{config.MISSING_QUERY_ERROR}' END AS error
FROM ({_STRIPPED})
"""

_REASONS = f"""
SELECT r.*, c.dimension,
       CASE WHEN coalesce({sql_text.strip_sql('r.query')}, '') = '' THEN 'blank_query'
            WHEN c.name IS NULL THEN 'unknown_collection'
            WHEN r.query_embedding IS NULL THEN 'missing_vector'
            WHEN len(r.query_embedding) <> c.dimension THEN 'wrong_width'
            WHEN r.k <= 0 THEN 'bad_k'
            ELSE 'ok' END AS reason
FROM ({_REQUESTS}) r LEFT JOIN collections c ON c.name = r.collection_name
"""

REQUEST_VECTOR_CHECK_SQL = f"SELECT reason, count(*) AS n_requests FROM ({_REASONS}) GROUP BY reason"

SEARCH_REQUESTS_TOP_K_SQL = f"""
WITH q AS (SELECT * FROM ({_REASONS}) WHERE reason = 'ok'),
     s AS (SELECT q.request_id, q.k, v.id, v.text_chunk, v.metadata,
                  {sql_text.cosine_distance_sql('q.query_embedding', 'v.embedding')} AS distance
           FROM q JOIN collection_records v
             ON v.collection = q.collection_name AND len(v.embedding) = len(q.query_embedding)),
     r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank
           FROM s)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, distance, text_chunk, metadata
FROM r WHERE rank <= k
"""

COSINE_TOP_K_SQL = f"""
WITH q AS (SELECT r.* FROM ({_REQUESTS}) r JOIN collections c ON c.name = r.collection_name
           WHERE r.collection_name = '{config.DEFAULT_COLLECTION}'
             AND len(r.query_embedding) = c.dimension),
     s AS (SELECT q.request_id, v.id,
                  {sql_text.cosine_distance_sql('q.query_embedding', 'v.embedding')} AS distance
           FROM q JOIN collection_records v
             ON v.collection = q.collection_name AND len(v.embedding) = len(q.query_embedding)),
     r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank
           FROM s)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, distance FROM r WHERE rank <= {config.DEFAULT_TOP_K}
"""

RECORD_HIT_COUNTS_SQL = f"""
WITH h AS ({SEARCH_REQUESTS_TOP_K_SQL}),
     r AS ({_REQUESTS})
SELECT r.collection_name AS collection, h.id, count(*) AS n_hits, min(h.rank) AS best_rank,
       avg(h.distance) AS mean_distance
FROM h JOIN r USING (request_id) GROUP BY r.collection_name, h.id
"""

_SNIPPET = f"""
CASE WHEN length(array_to_string({sql_text.words_sql('text_chunk')}, ' ')) <= {config.SNIPPET_LIMIT}
     THEN array_to_string({sql_text.words_sql('text_chunk')}, ' ')
     ELSE rtrim(substr(array_to_string({sql_text.words_sql('text_chunk')}, ' '), 1,
                       {config.SNIPPET_LIMIT - 3}), ' ') || '...' END
"""


def _hit_block_sql(indent: str) -> str:
    nl = "chr(10)"
    return f"""
CAST(rank AS VARCHAR) || '. ' || id || ' | distance=' || printf('%.4f', distance)
  || {nl} || '{indent}doc_id=' || coalesce(metadata.doc_id, 'n/a')
  || ' | chunk_id=' || coalesce(CAST(metadata.chunk_id AS VARCHAR), 'n/a')
  || CASE WHEN coalesce(metadata.source_path, '') <> ''
          THEN {nl} || '{indent}source_path=' || metadata.source_path ELSE '' END
  || CASE WHEN snip <> '' THEN {nl} || '{indent}snippet=' || snip ELSE '' END
"""


SEARCH_REPORT_SQL = f"""
WITH h AS ({SEARCH_REQUESTS_TOP_K_SQL})
SELECT r.request_id, r.query, r.collection_name, r.k AS top_k,
       coalesce(list({{'rank': h.rank, 'id': h.id, 'distance': h.distance,
                      'text_chunk': h.text_chunk, 'metadata': h.metadata}} ORDER BY h.rank)
                FILTER (WHERE h.rank IS NOT NULL), []) AS results
FROM ({_REQUESTS}) r LEFT JOIN h USING (request_id)
GROUP BY r.request_id, r.query, r.collection_name, r.k
"""

SEARCH_CLI_REPORT_SQL = f"""
WITH h AS ({SEARCH_REQUESTS_TOP_K_SQL}),
     b AS (SELECT request_id, rank, {_hit_block_sql('   ')} AS block
           FROM (SELECT *, {_SNIPPET} AS snip FROM h)),
     r AS (SELECT request_id, collection_name, k,
                  CASE WHEN coalesce({sql_text.strip_sql('query')}, '') = ''
                       THEN '{config.DEFAULT_QUESTION}' ELSE {sql_text.strip_sql('query')} END AS shown
           FROM ({_REQUESTS}) WHERE front_end = 'cli')
SELECT r.request_id,
       regexp_replace('Query: ' || r.shown || chr(10) || 'Collection: ' || r.collection_name
         || chr(10) || 'Top-' || CAST(r.k AS VARCHAR) || ' results: ' || CAST(count(b.rank) AS VARCHAR)
         || CASE WHEN count(b.rank) = 0 THEN chr(10) || 'No matches found.'
                 ELSE chr(10) || chr(10) || string_agg(b.block, chr(10) || chr(10) ORDER BY b.rank) END,
         '{sql_text.W}+$', '') AS report
FROM r LEFT JOIN b USING (request_id)
GROUP BY r.request_id, r.shown, r.collection_name, r.k
"""

SEARCH_TOOL_CONTENT_SQL = f"""
WITH r AS (SELECT request_id, query_embedding, {sql_text.strip_sql('query')} AS q
           FROM ({_REQUESTS}) WHERE front_end = 'tool'),
     c AS (SELECT dimension FROM collections WHERE name = '{config.DEFAULT_COLLECTION}'),
     q AS (SELECT r.* FROM r, c WHERE coalesce(r.q, '') <> ''
             AND len(r.query_embedding) = c.dimension),
     s AS (SELECT q.request_id, v.id, v.text_chunk, v.metadata,
                  {sql_text.cosine_distance_sql('q.query_embedding', 'v.embedding')} AS distance
           FROM q JOIN collection_records v
             ON v.collection = '{config.DEFAULT_COLLECTION}'
            AND len(v.embedding) = len(q.query_embedding)),
     h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                                       ORDER BY distance, id) AS rank FROM s)
           WHERE rank <= {config.DEFAULT_TOP_K}),
     b AS (SELECT request_id, rank, {_hit_block_sql('')} AS block
           FROM (SELECT *, {_SNIPPET} AS snip FROM h))
SELECT r.request_id, coalesce(r.q, '') = '' AS is_error,
       CASE WHEN coalesce(r.q, '') = '' THEN ['{config.MISSING_QUERY_ERROR}']
            WHEN count(b.rank) = 0
            THEN ['Query: ' || r.q || chr(10) || 'Collection: {config.DEFAULT_COLLECTION}'
                  || chr(10) || 'Top-{config.DEFAULT_TOP_K} results: 0', 'No matches found.']
            ELSE list_concat(['Query: ' || r.q || chr(10) || 'Collection: {config.DEFAULT_COLLECTION}'
                  || chr(10) || 'Top-{config.DEFAULT_TOP_K} results: ' || CAST(count(b.rank) AS VARCHAR)],
                  list(b.block ORDER BY b.rank)) END AS blocks
FROM r LEFT JOIN b USING (request_id)
GROUP BY r.request_id, r.q
"""

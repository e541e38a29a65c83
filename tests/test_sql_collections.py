"""Collection and search jobs against their SQL restatements."""

import pytest

from tabledata import tables_dir
from quire.plans import collections, search
from sqlcheck import assert_same

CASES = [
    (collections.collection_count, collections.COLLECTION_COUNT_SQL),
    (collections.list_collections, collections.LIST_COLLECTIONS_SQL),
    (collections.collection_vector_check, collections.COLLECTION_VECTOR_CHECK_SQL),
    (collections.snippet, collections.SNIPPET_SQL),
    (collections.l2_normalize, collections.L2_NORMALIZE_SQL),
    (collections.upsert_rejects, collections.UPSERT_REJECTS_SQL),
    (collections.collection_upsert, collections.COLLECTION_UPSERT_SQL),
    (collections.collection_get_or_create, collections.COLLECTION_GET_OR_CREATE_SQL),
    (collections.upsert_batch_summary, collections.UPSERT_BATCH_SUMMARY_SQL),
    (collections.stale_tail_records, collections.STALE_TAIL_RECORDS_SQL),
    (search.prepare_queries_default, search.PREPARE_QUERIES_DEFAULT_SQL),
    (search.prepare_queries_reject, search.PREPARE_QUERIES_REJECT_SQL),
    (search.request_vector_check, search.REQUEST_VECTOR_CHECK_SQL),
    (search.search_requests_top_k, search.SEARCH_REQUESTS_TOP_K_SQL),
    (search.cosine_top_k, search.COSINE_TOP_K_SQL),
    (search.search_report, search.SEARCH_REPORT_SQL),
    (search.search_cli_report, search.SEARCH_CLI_REPORT_SQL),
    (search.search_tool_content, search.SEARCH_TOOL_CONTENT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data, job, sql):
    d = tables_dir(data)
    assert_same(job(spark, d), d, sql)

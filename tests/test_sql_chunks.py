"""Chunk-table and staging jobs against their SQL restatements."""

import pytest

from tabledata import tables_dir
from quire.plans import chunks
from sqlcheck import assert_same

CASES = [
    (chunks.read_chunk_table, chunks.READ_CHUNK_TABLE_SQL),
    (chunks.clean_whitespace, chunks.CLEAN_WHITESPACE_SQL),
    (chunks.sliding_window_chunks, chunks.SLIDING_WINDOW_CHUNKS_SQL),
    (chunks.derive_doc_id, chunks.DERIVE_DOC_ID_SQL),
    (chunks.assign_chunk_id, chunks.ASSIGN_CHUNK_ID_SQL),
    (chunks.limit_chunks, chunks.LIMIT_CHUNKS_SQL),
    (chunks.staging_acceptance_check, chunks.STAGING_ACCEPTANCE_CHECK_SQL),
    (chunks.coerce_staging, chunks.COERCE_STAGING_SQL),
    (chunks.build_records, chunks.BUILD_RECORDS_SQL),
    (chunks.dedupe_staged_ids, chunks.DEDUPE_STAGED_IDS_SQL),
    (chunks.write_chunk_table, chunks.WRITE_CHUNK_TABLE_SQL),
    (chunks.validate_staging, chunks.VALIDATE_STAGING_SQL),
    (chunks.embed_text_hashing, chunks.EMBED_TEXT_HASHING_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data, job, sql):
    d = tables_dir(data)
    assert_same(job(spark, d), d, sql)

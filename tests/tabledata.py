"""Where the test tables live: TEST_DATA_DIR holds one folder per data size."""

import os

TABLE_NAMES = ["paper_files", "chunk_rows", "staged_chunks", "collections",
               "collection_records", "record_upserts", "search_requests"]


def tables_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)

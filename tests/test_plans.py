"""Physical-plan checks: the plans keep the shape the jobs were tuned for."""

import contextlib
import io
import re

from quire.plans import chunks, search
from tabledata import tables_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scoring_scan_reads_only_keys_and_vectors(spark):
    plan = plan_of(search.search_requests_top_k(spark, tables_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    scoring = [s for s in schemas if "embedding" in s and "collection" in s]
    assert scoring and all("text_chunk" not in s for s in scoring)
    assert "MapInArrow" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_chunk_numbering_prunes_the_text(spark):
    plan = plan_of(chunks.assign_chunk_id(spark, tables_dir("sf0.01")))
    assert all("text_chunk" not in s for s in re.findall(r"ReadSchema: (struct<.*>)", plan))

"""Report, JSON and tool outputs agree with the ranked hits they show."""

import json

import pytest

from quire import config
from quire.plans import search
from tabledata import tables_dir


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_json_matches_nested_results(spark, data):
    d = tables_dir(data)
    nested = {r["request_id"]: r for r in search.search_report(spark, d).collect()}
    docs = {r["request_id"]: json.loads(r["json"]) for r in search.search_results_json(spark, d).collect()}
    assert set(docs) == set(nested)
    for rid, doc in docs.items():
        row = nested[rid]
        assert set(doc) == {"query", "top_k", "results"}
        assert doc["query"] == row["query"] and doc["top_k"] == row["top_k"]
        assert [h["id"] for h in doc["results"]] == [h["id"] for h in row["results"]]
        for h, want in zip(doc["results"], row["results"]):
            assert h["distance"] == pytest.approx(want["distance"], rel=1e-9, abs=1e-12)
            meta = want["metadata"]
            assert ("source_path" in h["metadata"]) == (meta["source_path"] is not None)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_front_ends(spark, data):
    d = tables_dir(data)
    hits = search.search_requests_top_k(spark, d).collect()
    n_hits = {}
    for h in hits:
        n_hits[h["request_id"]] = n_hits.get(h["request_id"], 0) + 1
    for r in search.search_cli_report(spark, d).collect():
        lines = r["report"].split("\n")
        assert lines[0].startswith("Query: ") and lines[0] != "Query: "
        assert lines[2].endswith(f" results: {n_hits.get(r['request_id'], 0)}")
        if not n_hits.get(r["request_id"]):
            assert lines[3] == "No matches found."
    for r in search.search_tool_content(spark, d).collect():
        if r["is_error"]:
            assert r["blocks"] == [config.MISSING_QUERY_ERROR]
        else:
            assert r["blocks"][0].split("\n")[1] == f"Collection: {config.DEFAULT_COLLECTION}"
            assert len(r["blocks"]) >= 2

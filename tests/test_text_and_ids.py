"""Whitespace, chunk windows, snippets, document ids and chunk numbers."""

import pytest
from pyspark.sql import functions as F

from quire.functions import ids, text


def _one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("n,ranges", [
    (1, [(1, 1)]),
    (451, [(1, 451)]),
    (500, [(1, 500)]),
    (501, [(1, 500), (451, 501)]),
    (950, [(1, 500), (451, 950)]),
    (951, [(1, 500), (451, 950), (901, 951)]),
    (1401, [(1, 500), (451, 950), (901, 1400), (1351, 1401)]),
])
def test_window_boundaries(spark, n, ranges):
    body = " ".join(f"w{i}" for i in range(1, n + 1))
    df = spark.createDataFrame([(body,)], "s string").select(text.words("s").alias("w"))
    chunks = df.select(text.sliding_window_chunks("w").alias("c")).first()["c"]
    expected = [" ".join(f"w{i}" for i in range(a, b + 1)) for a, b in ranges]
    assert chunks == expected
    count = df.select(text.chunk_count(F.size("w")).alias("n")).first()["n"]
    assert count == len(ranges)


@pytest.mark.parametrize("value", [None, "", "  \t\n ", "\u3000\u00a0"])
def test_no_words_no_chunks(spark, value):
    df = spark.createDataFrame([(value,)], "s string").select(text.words("s").alias("w"))
    assert df.select(text.sliding_window_chunks("w").alias("c")).first()["c"] == []


def test_cleaning_keeps_unicode_spaces_but_words_split_on_them(spark):
    assert _one(spark, "a\u00a0b", text.clean_whitespace("s")) == "a\u00a0b"
    assert _one(spark, " a \t\n b  ", text.clean_whitespace("s")) == "a b"
    assert _one(spark, "a\u00a0b", text.normalize_space("s")) == "a b"
    assert _one(spark, "a\u001fb", text.normalize_space("s")) == "a b"
    assert _one(spark, "a\u200bb", text.normalize_space("s")) == "a\u200bb"
    assert _one(spark, None, text.clean_whitespace("s")) is None


def test_clean_is_idempotent(spark):
    once = _one(spark, "  x \x0b\x0c y\r\n\tz ", text.clean_whitespace("s"))
    assert once == "x y z"
    assert _one(spark, once, text.clean_whitespace("s")) == once


def test_snippets(spark):
    s220 = "a" * 220
    assert _one(spark, s220, text.snippet("s")) == s220
    cut = _one(spark, "a" * 221, text.snippet("s"))
    assert cut == "a" * 217 + "..." and len(cut) == 220
    emoji = _one(spark, "\U0001F600" * 221, text.snippet("s"))
    assert emoji == "\U0001F600" * 217 + "..."
    spaced = _one(spark, "a" * 216 + " " + "b" * 10, text.snippet("s"))
    assert spaced == "a" * 216 + "..." and len(spaced) == 219
    assert _one(spark, None, text.snippet("s")) == ""


@pytest.mark.parametrize("path,doc_id", [
    ("file:/data/pdfs/paper.pdf", "paper-6a1bd071"),
    ("  file:/data/pdfs/paper.pdf\u3000", "paper-6a1bd071"),
    ("file:/other/paper.pdf", "paper-b53d8cdb"),
    ("file:/data/pdfs/a.b.pdf", "a.b-2e4bf3d9"),
    ("file:/data/pdfs/sp ace#1.pdf", "sp ace-5a28f3e6"),
    ("/data/sp ace#1.pdf", "sp ace#1-849731b9"),
    ("s3a://bucket/x/a%20b.pdf", "a%20b-d6502d38"),
    ("https://h.example/en/25?x=1#top", "25-21eb9b0d"),
    ("https://h.example/en/25/", "25-66e0b593"),
    ("https://h.example/a;v=1.pdf", "a-64038a49"),
    ("https://h.example/", "4ecd9bca"),
    ("/d/.hidden", ".hidden-cc8f4bf6"),
    ("", "da39a3ee"),
])
def test_doc_ids(spark, path, doc_id):
    assert _one(spark, path, ids.derive_doc_id("s")) == doc_id


def test_null_path_gives_null_id(spark):
    assert _one(spark, None, ids.derive_doc_id("s")) is None


@pytest.mark.parametrize("value,number", [
    ("7", 7), ("7.0", 7), (" 7 ", 7), ("7.7", 7), ("1e2", 100), ("3.7", 3), ("-3.7", -3),
    ("x", None), ("", None), ("n/a", None), (None, None),
])
def test_chunk_numbers(spark, value, number):
    assert _one(spark, value, ids.parse_chunk_number("s")) == number

"""Fill-in-the-middle against a plain version, and back."""

import hashlib
import random
import re

import numpy as np
import pytest

from quire.llm import middle


def expected(doc_id, text, unit=r"[A-Za-z]+|[^A-Za-z]"):
    text = text or ""
    units = re.findall("(?s)" + unit, text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, form, first = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    i, j = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or form % 100 >= 90:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if first % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit, pattern", [("word", r"[A-Za-z]+|[^A-Za-z]"), ("character", ".")])
def test_rearranged_texts(spark, unit, pattern):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abZ  \n.é漢😀<>PSM") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "<P>", "a<M>b", "é", "word" * 50_000, "漢" * 50_000, texts[5]]
    rows = [*enumerate(texts), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS output", "2 AS form", "3 AS kept")
    found = middle.fill_in_middle(docs, unit=unit).withColumn("back", middle.restored(middle.F.col("form"), middle.F.col("output"))).collect()
    assert len(found) == len(rows) and found[0].kept == 3
    for row in found:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(row.doc_id, row.text, pattern)
        assert row.back == (row.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_places_in_bytes_and_code_points():
    text = "aé漢b😀😀c" * 3
    at = middle.Exceptions(np.frombuffer(text.encode(), np.uint8))
    points = np.arange(len(text) + 1)
    offsets = np.array([len(text[:i].encode()) for i in points])
    assert (at.to_bytes(points) == offsets).all() and (at.to_points(offsets) == points).all()


def test_empty_table(spark):
    assert middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0

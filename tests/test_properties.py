"""Property tests: chunk windows against a plain Python statement of the
rule, and upsert idempotence, each checked over many generated inputs in
one Spark job."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire.functions import text

SPACES = "\t\n\x0b\x0c\r\x1c\x1f \x85\xa0 　"
word = st.text(alphabet="ab​", min_size=1, max_size=3)
gap = st.text(alphabet=SPACES, min_size=1, max_size=2)


def expected_windows(s, size, overlap):
    """Window k starts at word k * step; as many windows as it takes to reach the last word."""
    words, step = (s or "").split(), size - overlap
    count = 1 + max(0, math.ceil((len(words) - size) / step)) if words else 0
    return [" ".join(words[k * step:k * step + size]) for k in range(count)]


@st.composite
def texts(draw):
    n = draw(st.integers(0, 40))
    parts = [draw(gap) if draw(st.booleans()) else ""]
    for _ in range(n):
        parts += [draw(word), draw(gap)]
    return "".join(parts) if n or draw(st.booleans()) else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts(), min_size=1, max_size=30), st.integers(1, 8), st.integers(0, 7))
def test_windows_match_the_rule(spark, values, size, overlap):
    overlap = overlap % size
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["c"] for r in df.select(
        "i", text.sliding_window_chunks(text.words("s"), size, overlap).alias("c")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected_windows(v, size, overlap)


KEYS = st.sampled_from(["a:1", "a:2", "b:1", "c:1"])

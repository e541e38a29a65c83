"""Large counts, repeated ids and extra columns with clashing names change no result."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from quire.llm import chat, decontaminate, lm, mixing, urls


def prose(seed, n):
    """Made-up words for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "pre"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_counts_beyond_32_bits():
    hashes = np.array([5, 9], np.uint64).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
    counts = np.array([3_000_000_000, 1], np.uint32).tobytes()
    table = pa.table({"kind": [0, 0], "part": [0, 0], "block": [1, 2], "hashes": [hashes] * 2, "counts": [counts] * 2})
    answers = {b: x for b, x in zip(*(lm._answered(table).column(c).to_pylist() for c in ("block", "counts")))}
    assert lm._unpacked(answers[1]).tolist() == lm._unpacked(answers[2]).tolist() == [6_000_000_000, 2]
    assert lm._model([(0, answers[-1])]).tokens == 6_000_000_002


def test_items_without_or_with_one_id_are_all_reported(spark):
    items = spark.createDataFrame([(None, prose(1, 30)), (None, prose(2, 30)), (7, prose(3, 30)), (7, prose(4, 20))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(prose(i, 30 if i < 4 else 20) for i in range(1, 5)))], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, items).first().leaks
    assert sorted(x.first_word for x in found) == [0, 30, 60, 90]


def test_only_the_copy_goes_where_texts_share_an_id(spark):
    docs = spark.createDataFrame([(1, prose(1, 80)), (2, prose(1, 80)), (2, prose(2, 80)), (3, prose(3, 80)), (3, prose(3, 80)), (None, prose(1, 80))],
                                 "doc_id long, text string")
    kept = corpus_pipeline.remove_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(1, prose(1, 80)), (2, prose(2, 80)), (3, prose(3, 80)), (None, prose(1, 80))], key=repr)


def test_extra_columns_with_the_names_of_steps(spark):
    pages = spark.createDataFrame([(1, "http://net/es/x", "")], "page_id long, url string, html string")
    more = pages.selectExpr("*", "1 AS own", "2 AS reached", "3 AS component", "4 AS node", "5 AS best")
    row = urls.judge(more).first()
    assert (row.verdict, row.own, row.reached, row.component, row.node, row.best) == ("block", 1, 2, 3, 4, 5)
    docs = spark.createDataFrame([(i, f"a b {i}", "s") for i in range(4)], "doc_id long, text string, source string")
    clashing = ["rounds", "of", "weight", "below", "budget", "bucket"]
    mixed = mixing.mix(docs.selectExpr("*", *(f"'{x}' AS {x}" for x in clashing)))
    plain = {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    for row in mixed.collect():
        assert [row[x] for x in clashing] == clashing and row.taken == plain[row.doc_id]


def test_leaks_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(6)
    items = [prose(i, rng.choice([5, 12, 30, 31])) for i in range(25)] + ["lo lo lo lo lo lo lo lo", "ka mi"]
    texts = []
    for i in range(60):
        own = prose(100 + i, 40).split()
        for k in rng.sample(range(len(items)), 2):
            piece = items[k].split()
            for _ in range(rng.randint(0, 2)):
                piece[rng.randrange(len(piece))] = "changed"
            at = rng.randrange(len(own))
            own[at:at] = piece
        texts.append(" ".join(own))

    def similarity(a, b, n):
        a, b = (Counter(tuple(x[i : i + n]) for i in range(len(x) - n + 1)) for x in (a, b))
        return (a & b).total() / (a | b).total()

    want = {}
    for d, text in enumerate(texts):
        own = text.split()
        for k, item in enumerate(items):
            item = item.split()
            best = max(((similarity(own[i : i + len(item)], item, min(5, len(item))), -i) for i in range(len(own) - len(item) + 1)), default=(0, 0))
            if best[0] >= 0.8:
                want[d, k] = (-best[1], round(best[0], 9))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(enumerate(items), "item_id long, text string")).collect()
    assert {(r.doc_id, x.item_id): (x.first_word, round(x.similarity, 9)) for r in found for x in r.leaks} == want
    assert len(want) > 40


def test_attachments_of_unknown_types_are_recorded(spark):
    part = lambda kind, text, ref: (kind, text, ref, None, None, None, None)
    content = [part("text", "See <this>", None), part("video", None, "a.mp4"), part("code", "x < 1", "b.py"), part("poem", "la", None)]
    turns = spark.createDataFrame([(1, 1, "assistant", content)], f"conv_id long, turn long, role string, content array<{chat.PART}>")
    row = chat.format_turns(turns).first()
    assert row.formatted == r"<turn assistant>See \lthis\g<file><file>x \l 1la</turn>" + "\n"
    assert [(x.type, x.ref, x.tokens) for x in row.attachments] == [("video", "a.mp4", 0), ("code", "b.py", 0)]
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss] == [r"See \lthis\g", "la"]
    said = "assistant\nSee <this>x < 1la\n"
    assert chat.read_back(chat.format_turns(turns)).first().turns_sha256 == hashlib.sha256(said.encode()).hexdigest()

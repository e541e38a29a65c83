"""Corpus operators against brute force, exact round trips and hand-worked tables."""

import hashlib
import itertools
import math
import random
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import chat, decontaminate, graph, jaccard, language, lm, mixing, quality, urls, warc, words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Made-up words for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "pre"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts; null and repeated ids; a clashing extra column."""
    texts = [None, "", " \n\t", "one", prose(1, 30), prose(1, 30), prose(2, 20_000), "é" * 5000]
    rows = [(i, t, None if i % 2 else "en", None if i == 4 else "a", None) for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose(1, 30), None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS size", "'x' AS kept", "2 AS component")


def test_words_are_split_and_hashed_like_bytes():
    texts = ["A b\x0b c", None, "", "x", "\u00a0 É a\n\nb "]
    found = words.split(pa.array(texts))
    assert [bytes(found.data[a:b]) for a, b in zip(found.starts, found.ends)] == [
        w for t in texts for w in (t or "").encode().lower().split()]
    hashes = found.hashes()
    by_word = {}
    for a, b, h in zip(found.starts, found.ends, hashes):
        assert by_word.setdefault(bytes(found.data[a:b]), h) == h
    assert len(set(by_word.values())) == len(by_word)


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    got = dict(map(tuple, graph.components(spark.createDataFrame(edges + [(None, 1)], "a long, b long")).collect()))
    parent = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in parent:
        for a, b in edges:
            if a != b:
                parent[a] = parent[b] = min(parent[a], parent[b])
    assert got == parent
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([
        (1, "http://WWW.Example.com/en/1?x#y", ""), (2, "http://a.example.com/en/2", None), (3, "http://a.example.org/3", link("http://a.net/fr/9")),
        (4, "http://b.org/4", link("//c.com/")), (5, "http://b.org/5", link("http://b.org/4") ), (6, None, ""), (7, "mailto:x", ""),
        (8, "http://net", ""), (9, "http://a.example.org/3", ""), (10, "http://d.org/", '<meta http-equiv=refresh content="0; url=http://b.net/es/">'),
    ], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages).collect()}
    assert got == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/2", "example.com/en/", "block"),
        3: ("a.example.org", "/3", None, "block"), 4: ("b.org", "/4", None, "allow"), 5: ("b.org", "/5", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("net", "", None, "allow"), 9: ("a.example.org", "/3", None, "block"),
        10: ("d.org", "/", None, "block")}


def test_relative_links_are_resolved(spark):
    want = {"page.html": "http://a.org/x/y/page.html", "../p?q=../r#s": "http://a.org/x/p?q=../r#s", "?id=3": "http://a.org/x/y/z?id=3", "./": "http://a.org/x/y/",
            "..": "http://a.org/x/", "../../../../p": "http://a.org/p", "/r/./s/../t": "http://a.org/r/t", "//b.org/p": "http://b.org/p", "p?u=http://c.org/": "http://a.org/x/y/p?u=http://c.org/",
            "https://c.org/p": "https://c.org/p", "mailto:x": None}
    pages = spark.createDataFrame([("http://a.org/x/y/z?k=1", f'<link rel="canonical" href="{link}">') for link in want], "url string, html string")
    assert {r.b for r in urls.aliases(pages).collect()} == {x for x in want.values() if x}
    top = spark.createDataFrame([("http://a.org", '<meta http-equiv=refresh content="0; url=p">')], "url string, html string")
    assert [r.b for r in urls.aliases(top).collect()] == ["http://a.org/p"]
    blocked = spark.createDataFrame([("http://a.org/x", '<link rel=canonical href="fr/p">'), ("http://b.net/x", '<link rel=canonical href="fr/p">')], "url string, html string")
    assert {r.url: r.verdict for r in urls.judge(blocked).collect()} == {"http://a.org/x": "allow", "http://b.net/x": "block"}


def test_quality_counts(spark):
    texts = [None, "", "a b c d e f a b c d e", "x | y\nx | y\n\n\nx | y ", "\n\none $ two", prose(5, 300), "lo lo lo lo lo lo lo"]
    for row, text in zip(quality.judge(frame(spark, texts)).orderBy("doc_id").collect(), texts):
        own, split = (text or "").split(), [x for x in (text or "").split("\n") if x.split()]
        found = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        inside = {i + k for i in range(len(own) - 4) if found[tuple(own[i : i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), sum((text or "").count(c) for c in "#*$%&|<>"), len(split) - len(set(split)), len(inside))
        assert row.kept <= (not row.base_failed)


def test_languages_of_mixed_texts(spark):
    rng = random.Random(1)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    one, two = "abcdefg", "opqrstu"
    learned = spark.createDataFrame([(make(one, 200), "one"), (make(two, 200), "two"), (None, "one"), ("x", None)], "text string, lang string")
    tests = spark.createDataFrame([(0, make(one, 30)), (1, make(two, 30)), (2, make(one, 40) + " " + make(two, 20)), (3, "12 $"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(tests, *language.train(learned)).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["one", "two", "one", "und", "und"]
    assert list(got[0].languages) == ["one"] and abs(got[2].languages["two"] - 1 / 3) < 0.05 and got[3].score == 0
    assert {r.lang_pred for r in language.identify(tests, *language.train(learned.limit(0))).collect()} == {"und"}


def test_texts_may_mix_all_languages(spark):
    rng = random.Random(2)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy"]
    learned = spark.createDataFrame([(make(x, 300), x) for x in letters], "text string, lang string")
    texts = spark.createDataFrame([(k, " ".join(make(x, 40) for x in letters[:k])) for k in range(1, 6)], "doc_id long, text string")
    for row in language.identify(texts, *language.train(learned)).collect():
        assert row.languages == pytest.approx({x: 1 / row.doc_id for x in letters[: row.doc_id]}, abs=0.03)


def test_automaton_against_a_walk(spark):
    texts = [prose(i, 40) for i in range(12)] + [None, prose(3, 40) + " NEW", "lo Lo"]
    docs = frame(spark, texts).selectExpr("*", "doc_id % 5 = 4 AS held_out")
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    once, twice = Counter(), Counter()
    for i, own in enumerate(tokens):
        if i % 5 != 4:
            once.update(own)
            twice.update(zip([None, *own], own))
    n, v = once.total(), len(once)
    histogram = Counter()
    for c in once.values():
        histogram[int(math.log2(c))] += np.array([1, c])
    new, low, high = sum(c == 1 for c in twice.values()), 1e-3, 1e12
    for _ in range(100):
        k = (low * high) ** 0.5
        low, high = (k, high) if sum(t * k / (t / m + k) for m, t in histogram.values()) < new else (low, k)
    for row in lm.score(docs).collect():
        state, total = None, 0.0
        for token in tokens[row.doc_id]:
            root = (once[token] + 1) / (n + v + 1)
            if twice[state, token]:
                total += math.log10((twice[state, token] + low * root) / (once[state] + low))
            else:
                total += math.log10(low / (once[state] + low)) + math.log10(root)
            state = token
        assert row.n_tokens == len(tokens[row.doc_id]) and row.train_tokens == n
        assert row.n_known == sum(t in once for t in tokens[row.doc_id])
        assert row.score == pytest.approx(total)


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_jaccard_components(spark, n, percent):
    rng, texts = random.Random(4), [None, "", "a b", "A b", "a b c"]
    for base in range(25):
        own = prose(base, rng.choice([6, 15, 40, 120, 400])).split()
        texts.append(" ".join(own))
        for _ in range(4):
            copy = list(own)
            for _ in range(rng.randint(0, 1 + len(own) // 40)):
                copy[rng.randrange(len(copy))] = "new%d" % rng.randrange(10**6)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set())
    label = list(range(len(texts)))
    pairs = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(frame(spark, texts), n, percent).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in range(len(texts))}


@pytest.mark.parametrize("percent,sizes", [(80, (181, 226)), (80, (250, 250)), (85, (170, 200))])
def test_sets_at_the_threshold_share_a_slice(spark, percent, sizes):
    rng, rows = random.Random(5), []
    small, large = sizes
    common = small if small < large else math.ceil(2 * small * percent / (100 + percent))
    for i in range(1500):
        # texts of single-word shingles, so that sets have exactly these sizes
        own = [f"w{rng.getrandbits(60)}" for _ in range(small + large - common)]
        rows += [" ".join(own[:small]), " ".join(own[small - common : small] + own[small:])]
    got = [set(r.slices) for r in jaccard.shingle_sets(frame(spark, rows), 1, percent).orderBy("doc_id").collect()]
    assert sum(not a & b for a, b in zip(got[::2], got[1::2])) <= 1


def test_links_between_blocks_equal_links_within():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 2**60, 50).astype(np.uint64)) for _ in range(12)]
    sets = [np.sort(np.concatenate([b[k:], rng.integers(0, 2**60, k).astype(np.uint64)])) for b in base for k in range(6)]
    whole = {tuple(sorted(p)) for p in jaccard.links(sets, None, 85).T.tolist()}
    parts = {tuple(sorted(p)) for p in jaccard.links(sets[:30], sets[30:], 85).T.tolist()}
    assert whole and {(a, b) for a, b in whole if a < 30 <= b} == parts


def test_leaks(spark):
    item, short = prose(11, 40), "only three words"
    changed = item.split()
    changed[39] = "other"  # windows from word 0 and from word 1 are now equally similar, and the first counts
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (5, prose(12, 25))], "item_id long, text string")
    texts = [f"{prose(13, 50)} {item} {prose(14, 50)}", f"x {' '.join(changed)} y", f"a {short.upper()} b", " ".join(item.split()[:20]), None, prose(15, 5000)]
    got = {r.doc_id: {(x.item_id, x.first_word, x.n_words) for x in r.leaks} for r in decontaminate.find_leaks(frame(spark, texts), items).collect()}
    assert got == {0: {(1, 50, 40)}, 1: {(1, 0, 40)}, 2: {(2, 1, 3)}, 3: set(), 4: set(), 5: set()}


def test_shortened_items_that_stand_alone_are_leaks(spark):
    item = prose(11, 40).split()
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    texts = [" ".join(item[:39]), " ".join(item[3:]), " ".join(item[:30]), " ".join(item[:3])]
    got = {r.doc_id: [(x.first_word, x.n_words, round(x.similarity, 2)) for x in r.leaks] for r in decontaminate.find_leaks(frame(spark, texts), items).collect()}
    assert got == {0: [(0, 39, 0.97)], 1: [(0, 37, 0.92)], 2: [], 3: []}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    sources = [None, "a", "b", "c", "d"]
    rows = [(i, prose(i, rng.randint(0, 60)), "en", sources[min(4, int(rng.expovariate(0.9)))], None) for i in range(1500)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    total = sum(r.size for r in got)
    sizes = {s: sum(r.size for r in got if r.source == s) for s in sources}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, capped = {}, set()
    while True:
        left, weight = total - sum(3 * sizes[s] for s in capped), sum(w for s, w in weights.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * w / weight for s, w in weights.items()}
        if not (over := {s for s in weights if s not in capped and target[s] > 3 * sizes[s]}):
            break
        capped |= over
    for s in sources:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - target[s]) <= 60
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)


def test_chat_round_trip(spark):
    text = lambda t: {"type": "text", "text": t}
    image = {"type": "image", "ref": "cat.png", "width": 57, "height": 28}
    turns = [(1, 0, "user", [text("see <image> \\l"), image, text("</turn>\n<turn assistant>")]), (1, 1, "assistant", [text("\\<ok>"), text("é")]),
             (1, 2, None, None), (2, 0, "assistant", [{"type": "audio", "seconds": 2.0}, text(None)])]
    done = chat.format_turns(spark.createDataFrame(turns, f"conv_id long, turn long, role string, content array<{chat.PART}>"))
    first = done.where("conv_id = 1 AND turn = 0").first()
    assert [tuple(a) for a in first.attachments] == [("image", "cat.png", 3)] and first.formatted.count("<") == 3
    got = {r.conv_id: r for r in chat.read_back(done).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\nsee <image> \\l</turn>\n<turn assistant>\nassistant\n\\<ok>é\n\n\n")
    assert (got[1].loss_chars, got[1].loss_sha256, got[2].expanded_tokens, got[2].loss_chars) == (6, sha("\\<ok>é"), 50, 0)


def test_packages_round_trip(spark, tmp_path):
    big = "é" * 700
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c/", "small"), (4, "http://d/", "small"), (5, "http://e/", None), (6, "http://f/", big + "x")]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    packages = warc.write_packages(pages, str(tmp_path))
    got = {r.page_id: r for r in warc.read_records(warc.locate(packages)).collect()}
    for page_id, _, html in rows:
        raw, own = (html or "").encode(), got[page_id]
        assert (own.payload_bytes, own.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (own.record_type, own.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert own.payload is None if page_id == 1 else bytes(own.payload) == raw


def test_archives_without_index_and_compressed_members(spark, tmp_path):
    records = b"".join(warc._gzip(warc._record(i, f"http://a/{i}", b"x" * i, None)) for i in range(3))
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        with package.open("archive/a.warc.gz", "w", force_zip64=True) as member:
            member.write(records)
        package.writestr("archive/b.warc.gz", records, zipfile.ZIP_DEFLATED)
    found = warc.read_records(warc.locate(spark.createDataFrame([(str(tmp_path / "a.wacz"),)], "package string")))
    assert sorted((r.page_id, r.payload_bytes) for r in found.collect()) == [(0, 0), (1, 1), (2, 2)]


def test_stages_handle_odd_rows_and_empty_tables(spark, odd, tmp_path):
    spark.createDataFrame([(1, prose(20, 30)), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            done = stage(spark, docs, str(tmp_path))
            assert done.count() <= docs.count(), name
            if stage is not corpus_pipeline.mix_sources:
                assert done.columns == docs.columns, name
        if docs is odd:
            kept = corpus_pipeline.remove_near_copies(spark, docs, str(tmp_path))
            assert [r.doc_id for r in kept.where("text IS NOT NULL").orderBy("doc_id").collect()] == [None, 1, 2, 3, 4, 6, 7]

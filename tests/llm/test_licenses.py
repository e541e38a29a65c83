"""License scans: places of phrases against a plain count, rules on hand-written notices."""

import random
import re

import pyarrow as pa
import pytest

from quire.llm import licenses

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_phrases_against_a_plain_count(spark):
    rng = random.Random(4)
    parts = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "é", "x1"]
    texts = [rng.choice([" ", "-", ". ", "\n"]).join(rng.choice(parts) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    texts += [None, "", "  . ", "ccby cc by", "All rights reserved " * 3000, "cc by cc by", "CC—BY"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").selectExpr("*", "1 AS phrases", "2 AS n_words", "3 AS kept")
    for row in licenses.scan(docs).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(own))
                        if own[i : i + phrase.count(" ") + 1] == phrase.split())
        assert row.n_words == len(own) and row.kept == 3
        assert sorted((x.first_word, x.label) for x in row.phrases) == places


#: Made-up notices and what they should be found to say.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1"],
    "Released under the MIT License.": ["mit"],
    "Den mit der Lizenz. Mit.": [],
    "Licensed under CC BY-NC 4.0. All rights reserved.": ["cc-by-nc-4.0", "reserved"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0", "cc-by-sa"],
    "Copyright (c) 2021 A. Writer. Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:":
        ["bsd-2-clause"],
    "A text about apaches and the public.": [],
}


@pytest.mark.parametrize("notice", NOTICES)
def test_rules_on_notices(spark, notice):
    own = licenses.normal(pa.array(["", notice, None]))
    found = licenses._found(own).get(1, [])
    assert sorted(x["label"] for x in found) == sorted(NOTICES[notice])


def test_precedence():
    match = licenses.Match
    assert licenses.undominated([match(2, 5, 9), match(0, 9, 3), match(0, 9, 4), match(1, 4, 2), match(8, 12, 9)]) == [
        match(0, 9, 3), match(1, 4, 2), match(8, 12, 9)]
    assert licenses.undominated([]) == []


def test_no_rule_occurs_twice():
    found = [(rule.label, rule.pattern.pattern) for rule in licenses.rules()]
    assert len(set(found)) == len(found) > 200


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0

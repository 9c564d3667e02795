"""Licence terms: phrases against a plain search, expressions by example."""

from __future__ import annotations

import random
import re

import pytest

from carepulse.llm.licenses import evaluate, license_terms

PHRASES = {"cc by": "cc-by", "by by": "twice", "all rights reserved": "reserved"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _places(text: str | None) -> tuple[int, list[tuple[str, int]]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(label, at) for at in range(len(words)) for phrase, label in PHRASES.items() if words[at : at + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_equal_a_plain_search(spark):
    """The texts are made up of words that come close to the phrases."""
    draw = random.Random(4)
    parts = ["cc", "CC", "by", "By", "-", " ", "\n", "all", "rights", "reserved", "é", "ß", " ", ".", "ccby", "1"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " ", " "]) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += [None, "", "cc", "by", "cc by", "by by by by", "all rights", "reserved", "CC BY " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    for row in license_terms(docs, PHRASES).collect():
        assert (row["n_words"], sorted((p["label"], p["word"]) for p in row["places"])) == _places(texts[row["doc_id"]])


@pytest.mark.parametrize(
    ("text", "restriction", "licenses"),
    [
        ("SPDX-License-Identifier: MIT", 0.2, ["mit"]),
        ("x\n// SPDX-License-Identifier: (GPL-2.0+ OR MIT) AND CC-BY-4.0\nMIT", 0.3, ["cc-by-4.0", "gpl-2.0-or-later", "mit"]),
        ('{"license": "GPL-3.0-only WITH GCC-exception-3.1"}', 0.4, ["gpl-3.0-only"]),
        ("license = MIT OR GPL-3.0-only AND AGPL-3.0-only", 0.2, ["agpl-3.0-only", "gpl-3.0-only", "mit"]),
        ("License: MIT AND House-Rules", 0.9, ["mit", "unlisted"]),
        ("Licensed under the Apache License, Version 2.0.", 0.2, ["apache-2.0"]),
        ("Licensed under CC BY-NC 4.0.", 0.8, ["cc-by-nc-4.0"]),
        ("License: see below. Get a license, mit Freude", 0.0, []),
        ("", 0.0, []),
        (None, 0.0, []),
    ],
)
def test_terms(spark, text, restriction, licenses):
    docs = spark.createDataFrame([(text, "kept", 1)], "text string, `a.b` string, n_words int")
    row = license_terms(docs, {}).first()
    assert (row["restriction"], row["licenses"], row["a.b"]) == (restriction, licenses, "kept")


@pytest.mark.parametrize("text", ["", "(", "((", ")", "OR MIT", "( )", "WITH"])
def test_what_is_no_expression(text):
    assert evaluate(text.encode())[0] is None


@pytest.mark.parametrize("text", ["MIT", "((MIT", "MIT)", "MIT OR", "MIT AND (", "(MIT) OR (", "MIT MIT", "MIT."])
def test_open_ends_are_ignored(text):
    assert evaluate(text.encode())[0] == (0.2, {"mit"})


def test_an_empty_table(spark):
    assert license_terms(spark.createDataFrame([], "doc_id long, text string"), PHRASES).count() == 0

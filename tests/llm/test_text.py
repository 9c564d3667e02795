"""Words, groups and components against plain Python."""

import re

import numpy as np
import pyarrow as pa

from carepulse.llm.components import connected_components
from carepulse.llm.groups import spanning_links, whole_groups
from carepulse.llm.text import ALPHANUMERIC, SEGMENT_BYTES, SPACED, find_words

TEXTS = ["", None, "One two\tTWO", "  ", "x" * (SEGMENT_BYTES + 5) + " end", "é1-É2 a_b", "last", "a b " * 300_000]


def test_words_match_a_pattern_search():
    for marks, pattern in ((SPACED, rb"[^ \t-\r]+"), (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        words = find_words(pa.array(TEXTS), marks)
        expected = [(i, w) for i, t in enumerate(TEXTS) for w in re.findall(pattern, (t or "").encode().lower())]
        assert words.row.tolist() == [i for i, _ in expected]
        hashes = {}
        for (_, word), value in zip(expected, words.hash.tolist(), strict=True):
            assert hashes.setdefault(word, value) == value
        assert len(set(hashes.values())) == len(hashes)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_survive_batch_borders():
    keys = [1, 1, 1, 2, 3, 3, 3, 3, 3, 4]
    for size in range(1, 11):
        batches = [pa.RecordBatch.from_pydict({"k": keys[i : i + size]}) for i in range(0, 10, size)]
        parts = [(t["k"].to_pylist(), whole) for t, whole in whole_groups(iter(batches), ["k"])]
        assert [k for part, _ in parts for k in part] == keys
        assert all(whole for _, whole in parts)
        seen = [set(part) for part, _ in parts]
        assert sum(map(len, seen)) == 4  # no group is in two tables


def test_groups_beyond_the_limit_are_marked():
    batches = [pa.RecordBatch.from_pydict({"k": k}) for k in ([1, 2, 2], [2, 2, 2], [2, 3, 3])]
    parts = [(t["k"].to_pylist(), whole) for t, whole in whole_groups(iter(batches), ["k"], most=3)]
    assert sorted(k for part, whole in parts if not whole for k in part) == [2] * 6
    assert sorted(k for part, whole in parts if whole for k in part) == [1, 3, 3]


def test_spanning_links_connect_a_chain():
    links = spanning_links(6, lambda i, rest: np.abs(rest - i) == 2)
    assert sorted(tuple(sorted(x)) for x in links) == [(0, 2), (1, 3), (2, 4), (3, 5)]

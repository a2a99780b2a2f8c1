"""Exact and near duplicates against brute force over made-up texts."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np

from closebook.llm import near_duplicates
from closebook.llm.components import connected_components
from closebook.llm.exact_duplicates import duplicate_groups
from closebook.llm.skew import join_groups
from tests.llm.conftest import SCHEMA, sentence


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest_reachable(texts, percent: int = 75) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts}
    near = {i: [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in sets}
    found = {}
    for start in sorted(sets):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_exact_groups(documents, texts):
    found = {r.doc_id: r for r in duplicate_groups(documents).collect()}
    for doc, text in texts:
        copies = [i for i, t in texts if lower(t) == lower(text)]
        digest = hashlib.sha256(lower(text).encode()).hexdigest()
        assert tuple(found[doc]) == (doc, max(copies), len(copies), doc == max(copies), digest)


def test_near_groups(documents, texts):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents).collect()}
    expected = smallest_reachable(texts)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(shingles(t)) for i, t in texts}
    assert all(r.kept == (i == expected[i]) for i, r in found.items())


def test_near_groups_in_blocks(spark, monkeypatch):
    """A family larger than a block gives the same groups as brute force."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    base, texts = sentence(3, 80).split(), []
    for doc in range(40):  # made-up copies with one to four changed words
        words = list(base)
        for change in range(doc % 5):
            words[(doc * 7 + change * 19) % 80] = f"w{doc}{change}"
        texts.append((doc, " ".join(words)))
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert found == smallest_reachable(texts)


def test_a_group_of_most_rows_is_spread(spark):
    """Made-up copies: 300 of 320 rows share a text; they join their group in many parts, never twice."""
    rows = [(i, "one text that most rows have" if i < 300 else sentence(i, 20)) for i in range(320)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    exact = {r.doc_id: (r.keep_id, r.group_size) for r in duplicate_groups(documents).collect()}
    assert exact == {i: (299, 300) if i < 300 else (i, 1) for i in range(320)}
    near = near_duplicates.near_duplicate_groups(documents).collect()
    assert len(near) == 320 and {r.doc_id: r.component_id for r in near} == {i: 0 if i < 300 else i for i in range(320)}
    groups = spark.createDataFrame([(7, "seven", 0b1001), (-1, "none", -(2**63))], "key long, value string, parts long")
    rows = spark.createDataFrame([(7, 0), (7, 3), (7, 3), (-1, 63), (5, 0)], "key long, part int")
    joined = sorted(map(tuple, join_groups(rows, groups, ["key"]).collect()))
    assert joined == [(-1, "none"), (7, "seven"), (7, "seven"), (7, "seven")]


def test_empty_tables(no_documents):
    assert duplicate_groups(no_documents).count() == 0
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_repeated_row_and_missing_id(spark):
    rows = spark.createDataFrame([(1, "a b", "", "", ""), (1, "a b", "", "", ""), (None, "a b", "", "", "")], SCHEMA)
    assert [(r.doc_id, r.group_size) for r in duplicate_groups(rows).collect()] == [(1, 2), (1, 2)]
    assert [(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(rows).collect()] == [(1, 1), (1, 1)]


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 99), (99, 99), (200, 200), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {100: 99}


def test_exact_links_need_the_threshold():
    # 6 of 8 shared shingles are 75 percent, 5 of 8 are not.
    sets = [np.arange(8), np.arange(6), np.arange(5), np.zeros(0, int)]
    first = np.cumsum([0] + [len(s) for s in sets])
    roots, members = near_duplicates.exact_links(np.concatenate(sets).astype(np.uint64), first)
    assert list(zip(roots, members)) == [(0, 1), (0, 2)]  # the third through the second: 5 of 6


def test_comparing_a_large_family_takes_little_memory():
    sets, size = 3000, 8  # set i and i + 1000 are equal, all others have nothing in common
    values = (np.arange(sets)[:, None] % 1000 * size + np.arange(size)).astype(np.uint64)
    tracemalloc.start()
    try:
        roots, members = near_duplicates.exact_links(values.ravel(), np.arange(sets + 1) * size)
        assert tracemalloc.get_traced_memory()[1] < 12 * sets**2
    finally:
        tracemalloc.stop()
    assert members.tolist() == list(range(1000, sets))
    assert (roots == members % 1000).all()

"""Groups of overlapping documents against brute force over made-up texts."""

from __future__ import annotations

import random

import pytest

from closebook.llm import near_duplicates, set_join
from tests.llm.conftest import SCHEMA, sentence
from tests.llm.test_duplicates import shingles, smallest_reachable


def groups(rows) -> dict[int, int]:
    return {r.doc_id: r.component_id for r in set_join.overlap_groups(rows).collect()}


def test_groups(documents, texts):
    found = set_join.overlap_groups(documents).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(texts, 80)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts}


@pytest.mark.parametrize("short_list", [1, 1000])
def test_large_family(spark, monkeypatch, short_list):
    """Lists compared pair by pair or in blocks give the groups of brute force, some copies linked through others only."""
    monkeypatch.setattr(set_join, "SHORT_LIST", short_list)
    monkeypatch.setattr(near_duplicates, "BLOCK", 9)
    base, texts = sentence(3, 90).split(), []
    for doc in range(60):  # made-up copies with up to five changed words
        words = list(base)
        for change in range(doc % 6):
            words[(doc * 7 + change * 19) % 90] = f"w{doc}{change}"
        texts.append((doc, " ".join(words)))
    expected = smallest_reachable(texts, 80)
    assert 1 < len(set(expected.values())) < 60
    assert groups(spark.createDataFrame(texts, "doc_id long, text string")) == expected


def test_threshold(spark):
    """8 of 10 shingles in common link two texts, 7 of 9 do not."""
    words = sentence(5, 14).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[:11]))]
    assert groups(spark.createDataFrame(rows, "doc_id long, text string")) == {1: 1, 2: 1, 3: 1}
    assert groups(spark.createDataFrame([rows[0], rows[2]], "doc_id long, text string")) == {1: 1, 3: 3}


def test_odd_rows(spark, no_documents):
    assert set_join.overlap_groups(no_documents).count() == 0
    rows = spark.createDataFrame([(1, "a b", "", "", ""), (1, "a b", "", "", ""), (1, "c d", "", "", ""), (None, "a b", "", "", "")], SCHEMA)
    assert [tuple(r) for r in set_join.overlap_groups(rows).collect()] == [(1, 1, 1)] * 3


def test_a_passage_in_common_moves_no_texts(spark, monkeypatch):
    """Only texts that may be similar as a whole are moved; short ones of all sizes keep their links."""
    moved, texts_of = [], set_join._texts_of
    monkeypatch.setattr(set_join, "_texts_of", lambda needed, *rest: moved.append(needed.count()) or texts_of(needed, *rest))
    passage = sentence(7, 6)
    texts = [(doc, f"{sentence(100 + doc, 80)} {passage}") for doc in range(30)]  # made-up texts that share a passage
    assert groups(spark.createDataFrame(texts, "doc_id long, text string")) == {doc: doc for doc, _ in texts}
    assert sum(moved) == 0
    source = random.Random(5)
    for doc in range(30, 150):  # made-up beginnings of a few sentences, some with one word replaced
        words = sentence(source.randrange(4), 40).split()[: source.randint(1, 40)]
        if source.random() < 0.3:
            words[source.randrange(len(words))] = "replaced"
        texts.append((doc, " ".join(words)))
    assert groups(spark.createDataFrame(texts, "doc_id long, text string")) == smallest_reachable(texts, 80)

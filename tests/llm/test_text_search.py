"""Benchmark overlap and license phrases against brute force over made-up texts."""

from __future__ import annotations

import hashlib
import re

from closebook.llm.decontaminate import benchmark_overlap
from closebook.llm.license_notices import NOTICES
from closebook.llm.licenses import PHRASES, license_scan
from tests.llm.conftest import SCHEMA, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        sought = words(passage)
        size = min(10, len(sought))
        windows = {tuple(sought[i : i + size]) for i in range(len(sought) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit)


def test_benchmark_overlap(spark, documents, texts, no_documents):
    passage = sentence(1, 120).split()
    items = [  # made-up items: overlapping, repeated, short, shorter than a shingle, without words
        (20, " ".join(passage[10:40])),
        (3, " ".join(passage[30:45]).title()),
        (3, " ".join(passage[30:45]).title()),
        (100, " ".join(passage[10:40])),
        (5, "Two words!"),
        (6, "one two three four five"),
        (7, "école"),
        (8, ""),
        (9, None),
        (10, sentence(99, 12)),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in benchmark_overlap(documents, benchmark).collect()}
    assert found == {doc: overlap(text, items) for doc, text in texts}
    assert benchmark_overlap(no_documents, benchmark).count() == 0
    assert not any(r.contaminated for r in benchmark_overlap(documents, benchmark.limit(0)).collect())


def test_license_phrases_and_notices(spark, texts, no_documents):
    # Made-up texts around the phrases; one notice has a word left out.
    notice = dict(NOTICES)["bsd"][:400].replace("source and binary", "binary")
    rows = texts + [
        (30, "MIT License. The MIT licence, mit\nlicense; GNU General Public License GNU General Public"),
        (31, f"words before {notice} words after"),
        (32, "cc by cc by-nc"),
        (33, "general public license apache the license"),
    ]
    documents = spark.createDataFrame([(i, t, "", "", "") for i, t in rows], SCHEMA)
    found = {r.doc_id: r for r in license_scan(documents).collect()}
    for doc, text in rows:
        own, places, labels = words(text), [], set()
        for label, phrase in PHRASES:
            sought = phrase.split()
            at = [i for i in range(len(own)) if own[i : i + len(sought)] == sought]
            places += at
            labels |= {label} if at else set()
        row = found[doc]
        assert (row.n_words, row.n_phrases, row.first_word, row.last_word, row.phrase_labels) == (
            len(own), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
        )
    assert (found[31].labels, found[32].labels, found[33].labels) == ("bsd", "cc-by,cc-by-nc", "")
    assert license_scan(no_documents).count() == 0


def test_any_part_of_a_notice_names_its_license(spark):
    """Every third of a long notice has the label of that license alone; words in another order have none."""
    rows = []
    for label, notice in NOTICES:
        own = notice.split()
        size = max(len(own) // 3, min(len(own), 30))
        rows += [(label, " ".join(own[i : i + size])) for i in range(0, len(own) - size + 1, size)]
        rows.append(("", " ".join(sorted(own))))
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in license_scan(documents).collect()}
    assert {i: labels for i, (labels, _) in found.items()} == {i: label for i, (label, _) in enumerate(rows)}
    assert all(0 <= score <= 1 and (score == 1) == bool(labels) for labels, score in found.values())

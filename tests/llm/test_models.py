"""Language, quality and likelihood models: exact where possible, else accuracy on texts not learned from."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import language, language_model, ppm, quality
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_language_of_unseen_texts(corpus, documents, no_documents):
    texts, _ = corpus
    names, prototypes = language.learn_prototypes(texts.where("doc_id % 4 != 0"))
    unseen = texts.where("doc_id % 4 = 0")
    found = language.identify_language(unseen, names, prototypes).join(unseen.select("doc_id", "lang"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * unseen.count()
    odd = {r.doc_id: r for r in language.identify_language(documents, names, prototypes).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {5, 6, 7, 13, 15}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.learn_prototypes(no_documents.withColumnRenamed("label", "lang"))[0] == []
    assert {r.lang_pred for r in language.identify_language(documents, [], prototypes[:0]).collect()} == {"und"}


def test_quality_of_unseen_texts(corpus, documents, no_documents):
    texts, labels = corpus
    model = quality.learn_quality(labels.where("doc_id % 5 != 0"), texts)
    scored = quality.score_quality(texts, model).join(labels.where("doc_id % 5 = 0"), "doc_id").toPandas()
    good, bad = (scored.quality_score[scored.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.85
    assert (good >= 0.3).mean() > 0.95
    odd = quality.score_quality(documents, model)
    assert odd.columns == [*documents.columns, "quality_score"]
    assert {r.doc_id for r in odd.collect() if r.quality_score == 0} == {5, 6, 15}
    assert quality.learn_quality(labels.limit(0), texts) is None
    assert quality.score_quality(no_documents, model).count() == 0


def test_quality_learns_from_all_parts_of_a_text(spark):
    """Made-up texts that begin alike and differ only after 20,000 characters."""
    source = random.Random(4)
    alike, good, bad = (sentence(seed, 300).split() for seed in (20, 21, 22))
    texts = [
        (i, " ".join(source.choices(alike, k=4500) + source.choices(good if i % 2 else bad, k=4500)), i % 2)
        for i in range(80)
    ]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.learn_quality(rows.where("doc_id < 60").select("doc_id", "quality"), rows)
    scored = quality.score_quality(rows.where("doc_id >= 60"), model).collect()
    assert min(r.quality_score for r in scored if r.quality) > 0.9
    assert max(r.quality_score for r in scored if not r.quality) < 0.1


def test_word_score_and_counts(documents, texts, monkeypatch, no_documents):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 50)  # so that rare words go through the join
    training = documents.where("doc_id != 12")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for i, t in texts}
    counts = collections.Counter(t for i, own in tokens.items() if i != 12 for t in own)
    total = sum(counts.values())
    for row in language_model.score_documents(documents, training).collect():
        own = tokens[row.doc_id]
        expected = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.word_score == pytest.approx(expected)
        assert row.score < 0
    assert language_model.score_documents(no_documents, no_documents).count() == 0


def followers(texts) -> dict[bytes, collections.Counter]:
    """How often each byte followed each context of up to four bytes, in plain Python."""
    found = collections.defaultdict(collections.Counter)
    for text in texts:
        data = b"\xff" * 4 + (text or "").encode() + b"\xff"
        for at in range(4, len(data)):
            for size in range(5):
                found[data[at - size : at]][data[at]] += 1
    return found


def byte_probability(found, context: bytes, byte: int) -> float:
    escape, excluded = 1.0, set()
    for size in range(4, -1, -1):
        here = {b: n for b, n in found.get(context[4 - size :], {}).items() if b not in excluded}
        if here:
            total = sum(here.values()) + len(here)
            if byte in here:
                return escape * here[byte] / total
            escape *= len(here) / total
            excluded |= set(here)
    return escape / (256 - len(excluded))


@pytest.mark.parametrize("slot_bits", [22, 6])
def test_score_uses_every_context(spark, monkeypatch, slot_bits):
    """Contexts seen once count too, whether a task has them at hand or they go through the join."""
    monkeypatch.setattr(ppm, "SLOT_BITS", slot_bits)
    monkeypatch.setattr(ppm, "GROUP_GRAMS", 500)
    known = [sentence(seed, 400) for seed in range(8)] + [None, "É é ÉCOLE école"]
    texts = [*known, sentence(50, 60), "ZQXJ 0123 " * 20, "", "école"]
    rows = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")  # ids repeat
    training = spark.createDataFrame([(t,) for t in known], "text string")
    found, expected = followers(known), []
    for i, text in enumerate(texts):
        data = b"\xff" * 4 + (text or "").encode() + b"\xff"
        logs = [math.log10(byte_probability(found, data[at - 4 : at], data[at])) for at in range(4, len(data))]
        expected.append((i // 2, sum(logs)))
    got = [(r.doc_id, r.score) for r in language_model.score_documents(rows, training).collect()]
    assert [i for i, _ in sorted(got)] == [i for i, _ in sorted(expected)]
    assert [x for _, x in sorted(got)] == pytest.approx([x for _, x in sorted(expected)], rel=1e-5)


def test_probabilities_add_up_and_prefer_known_text(spark):
    training = spark.createDataFrame([(sentence(5, 400),), (None,)], "text string")
    seen, n = np.unique(ppm.text_grams(pa.array([sentence(5, 400), None]))[0].view(np.int64), return_counts=True)
    pairs = np.zeros((256, 256))
    np.add.at(pairs, ((seen >> 8) & 255, seen & 255), n)
    every = (np.unique(seen >> 8)[:, None] << 8 | np.arange(256)).ravel()
    counts = np.zeros(len(every))
    counts[np.searchsorted(every, seen)] = n
    assert np.allclose(ppm.probabilities(every, counts, pairs).reshape(-1, 256).sum(axis=1), 1, atol=1e-3)
    texts = spark.createDataFrame([(1, sentence(5, 40)), (2, "ZQXJ 0123 " * 20), (3, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_documents(texts, training).collect()}
    assert score[1] / len(sentence(5, 40)) > score[2] / 200 and score[3] < 0


def test_model_grows_with_the_corpus(corpus):
    texts, _ = corpus
    tenth, whole = (ppm.gram_scores(rows, rows) for rows in (texts.where("doc_id % 10 = 0"), texts))
    assert whole.count() > 1.2 * tenth.count()

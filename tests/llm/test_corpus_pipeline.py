"""The stages from raw documents to training sequences, on rows with repeated and missing ids."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    benchmark = spark.createDataFrame([("b", sentence(90, 40))], "item_id string, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_one_row_of_each_group_stays(spark, tables):
    """Made-up documents: a row stored three times, an id with two texts, and rows without an id."""
    a, b, c, d, e = (sentence(seed, 60) for seed in range(70, 75))
    rows = [(1, a, "x")] * 3 + [(2, b, "x"), (2, c, "x"), (3, b.upper(), "x"), (4, e, "x"), (5, e, "x")]
    rows += [(None, d, "x")] * 2 + [(None, a, "x"), (None, sentence(76, 60), None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    rest = [(1, a, "x"), (2, c, "x"), (None, d, "x"), (None, sentence(76, 60), None)]
    exact = corpus_pipeline.drop_exact_copies(spark, docs, tables)
    assert exact.columns == docs.columns
    assert sorted(map(tuple, exact.collect()), key=str) == sorted([*rest, (3, b.upper(), "x"), (5, e, "x")], key=str)
    near = corpus_pipeline.drop_near_copies(spark, docs, tables)
    assert sorted(map(tuple, near.collect()), key=str) == sorted([*rest, (2, b, "x"), (4, e, "x")], key=str)


def test_rows_that_share_a_hash_have_keys_of_their_own(spark):
    rows = [(i, sentence(i, 5)) for i in range(100)] + [(None, None), (None, ""), (0, None), (3, sentence(3, 5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for bits in (4, 64):  # sixteen different hashes are too few for a hundred rows
        keyed = corpus_pipeline._keyed(docs, bits).collect()
        assert len(keyed) == len(rows) and len({r[corpus_pipeline.ROW_KEY] for r in keyed}) == len(set(rows))


def test_whole_run(spark, tmp_path):
    """Made-up documents: a copy, a near copy, a benchmark passage, a null text and a clean document."""
    base = sentence(91, 80)
    near = base.split()
    near[40] = "other"
    rows = [(1, base), (2, base.upper()), (3, " ".join(near)), (4, sentence(90, 40)), (5, None), (6, sentence(92, 3000))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", sentence(90, 40))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {2, 6}  # the quality stage rejects the empty text
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_stages_take_empty_tables(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_benchmark_text_goes_by_row(spark, tables):
    """Made-up documents: of two texts under one id, and of two without an id, one holds benchmark text."""
    clean, copied = sentence(80, 60), sentence(90, 40)
    docs = spark.createDataFrame([(1, clean, "x"), (1, copied, "x"), (None, clean, "y"), (None, copied, "y")], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, tables)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, clean, "x"), (None, clean, "y")], key=str)


def test_quality_stage_keeps_a_column_named_like_its_score(spark, tables):
    docs = spark.createDataFrame([(1, 0.25, "some text"), (2, 0.5, None)], "doc_id long, quality_score double, text string")
    kept = corpus_pipeline.accept_quality(spark, docs, tables)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, 0.25, "some text")]

"""The corpus pipeline stage by stage, on small rows with every odd case."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, n int, doc long, score double"


def _prose(seed: int, words: int = 60) -> str:
    """Made-up prose of random words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Names of other columns clash with those that the stages use inside."""
    shared = "this line stands in more than one document"
    texts = [
        (1, _prose(1)), (2, _prose(1)), (3, _prose(1) + " end"), (4, _prose(4)), (4, _prose(4)), (4, _prose(5)),
        (None, _prose(6)), (None, _prose(7)), (None, _prose(6)), (8, None), (9, ""), (10, "12 34 !"),
        (11, f"{_prose(11)}\n{shared}"), (12, f"{shared}\n{_prose(12)}"), (13, _prose(13, 60_000)),
    ]
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 1, 5, 0.5) for i, t in texts], SCHEMA)


def _rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def test_language_stage_drops_what_has_no_letters(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert _rows(kept) == [r for r in _rows(docs) if r[0] not in (8, 9, 10)]
    assert pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_language_stage_keeps_corpora_with_few_or_no_labels(spark, docs):
    with_letters = [r for r in _rows(docs) if r[0] not in (8, 9, 10)]
    for label in (F.lit(None).cast("string"), F.when(F.col("doc_id") == 1, "en")):
        assert _rows(pipeline.keep_known_languages(spark, docs.withColumn("lang", label), "")) == with_letters


def test_line_stage_keeps_the_first_of_each_line(spark, docs):
    kept = pipeline.remove_repeated_lines(spark, docs.where("doc_id > 7"), "")
    assert kept.schema == docs.schema
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    before = {r["doc_id"]: r["text"] for r in docs.where("doc_id > 7").collect()}
    assert texts == before | {12: _prose(12)}
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept.collect())


def test_one_of_each_group_of_near_duplicates_stays(spark, docs):
    kept = pipeline.keep_one_of_near_duplicates(spark, docs.where("doc_id IS NULL OR doc_id NOT IN (8, 9, 10)"), "")
    assert kept.schema.names == docs.schema.names
    got = _rows(kept)
    assert [i for i, _ in got] == sorted([1, 4, 4, None, None, 11, 12, 13], key=lambda i: repr((i, "")))
    assert len(set(got)) == len(got)
    assert pipeline.keep_one_of_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_all_stages_in_order(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    # Documents 2 and 4 repeat single lines and so become empty; one empty document stays.
    assert {r["doc_id"] for r in pieces} == {1, 2, 4, None, 11, 12, 13}
    taken = sorted((r["sequence_id"], r["offset"], r["length"]) for r in pieces)
    assert [s * 2048 + o for s, o, _ in taken] == [sum(n for *_, n in taken[:i]) for i in range(len(taken))]

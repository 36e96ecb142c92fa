"""The corpus pipeline on made-up documents with odd rows, and on an empty table."""

from __future__ import annotations

import os

import pytest

from larder.sources.tables import read_table
from testdata import data_root

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int"


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def _stages(spark, docs, data_dir):
    """Each stage's rows, given all that the stage before it kept."""
    found = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir).cache()
        found.append(docs)
    return found


def test_stages_on_odd_rows(spark, data_dir):
    good = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0"), "doc_id"
    )
    text = good.where("length(text) between 1000 and 3000").orderBy("doc_id").first().text
    item = read_table(spark, data_dir, "benchmark").orderBy("item_id").first().text
    # made-up rows: nulls, an empty text, copies, a repeated row and a leaked benchmark item
    rows = [
        (1, text, "en", "a", 1, 0.5, 1),
        (1, text, "en", "a", 1, 0.5, 1),
        (2, text, None, None, None, None, None),
        (3, None, "en", "a", 0, 0.5, 1),
        (4, "", "en", "a", 0, 0.5, 1),
        (5, " ".join(reversed(text.split())) + "\n" + item, "en", "a", 1, 0.5, 1),
    ]
    stages = _stages(spark, spark.createDataFrame(rows, SCHEMA), data_dir)
    ids = [sorted(r.doc_id for r in s.select("doc_id").collect()) for s in stages]
    assert {1, 2, 5} <= set(ids[0])
    assert ids[1] == [1, 1, 2, 5]
    assert ids[2] == [1, 5]
    assert ids[3] == [1]
    assert set(ids[4]) == {1}
    assert all(s.columns == SCHEMA_COLUMNS for s in stages[:-1])


def test_rows_without_an_id_of_their_own_are_judged_by_themselves(spark, data_dir):
    texts = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0"), "doc_id"
    )
    texts = [r.text for r in texts.where("lang = 'en' and length(text) between 800 and 4000").orderBy("doc_id").limit(60).collect()]
    # of these texts, those that all but the last stage keep when each has an id
    named = spark.createDataFrame([(k, t, "en", "a", 1, 0.5, 1) for k, t in enumerate(texts)], SCHEMA)
    want = sorted(r.text for r in _stages(spark, named, data_dir)[3].collect())
    assert len(want) > 20
    # made-up rows: the same texts under null and repeated ids, beside short ones that fail
    ids = [None, 7, None, 8]
    rows = [(ids[k % 4], t, "en", "a", 1, 0.5, 1) for k, t in enumerate(texts)] + [(i, "too short", "en", "a", 1, 0.5, 1) for i in ids]
    assert sorted(r.text for r in _stages(spark, spark.createDataFrame(rows, SCHEMA), data_dir)[3].collect()) == want


SCHEMA_COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def test_stages_on_an_empty_table(spark, data_dir):
    stages = _stages(spark, spark.createDataFrame([], SCHEMA), data_dir)
    assert [s.count() for s in stages] == [0] * 5


def test_run(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    assert pieces.count() > 0
    assert "token_ids" in pieces.columns

"""The pipeline from documents to packed sequences.  Credentials are made up for the test."""

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_decide_what_stays(spark):
    prose = "the water of the river was cold and the people of the town did not like it at all today"
    other = "we went to a house by the sea and saw that there was no light in it for most of the night"
    texts = [prose, prose, prose + " again", "12345 !!", None, f'{other} token = "0123456789abcdef01"', other[:40]]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    kept = []
    for name in list(stages)[:-1]:
        docs = stages[name](spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[0, 1, 2, 5, 6], [1, 2, 5, 6], [1, 5, 6], [1, 5, 6]]
    text = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert text[5] == (f"{other} [SECRET]\"", len(other) + 10) and text[1][0] == prose
    pieces = stages["packing"](spark, docs, "")
    assert {r.doc_id for r in pieces.collect()} == {1, 5, 6}


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_stay_when_none_has_a_language(spark, lang):
    texts = ["the water of the river", "вода", "12345 !!", "", None]
    docs = spark.createDataFrame([(i, t, lang, "s", 1) for i, t in enumerate(texts)], COLUMNS)
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted((r.doc_id, r.text, r.lang) for r in kept.collect()) == [(0, texts[0], lang), (1, texts[1], lang)]


def test_whole_run_and_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 0
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0

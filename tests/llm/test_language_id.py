"""Language identification: held-out accuracy, backoff and unusual rows."""

import os
import random

import numpy as np
import pytest

from plantstream.llm import language_id

WORDS = {
    "en": "the of and to in is that for it was with on as be at by this house water light".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht haus wasser".split(),
    "es": "de la que el en y a los se del las un por con no una su para es casa agua luz".split(),
}


def labelled(spark, n=60):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=30)), lang, 1) for i, lang in enumerate(list(WORDS) * n)]
    return spark.createDataFrame([*rows, (None, None, "en", 1), (1, "x", None, 1)], "doc_id long, text string, lang string, score int")


def test_known_words_unseen_words_and_texts_without_letters(spark):
    model = language_id.fit_languages(labelled(spark))
    texts = ["The water is light", "Die Häuser und Wassers", "por las casas", None, "", "12 !? 34", "the " * 100_000, "ж"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    rows = language_id.predict_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:7]] == ["en", "de", "es", "und", "und", "und", "en"]
    assert rows[7].lang_pred in WORDS
    assert all(0 <= r.score <= 1 for r in rows)
    assert rows[0].text == texts[0]


def test_longest_known_ngram_decides_for_an_unseen_word(spark):
    langs, tables = language_id.fit_languages(labelled(spark))
    runs = language_id.LetterRuns([b"wassery"])
    scores = language_id.word_scores(runs, tables)[0]
    names, logs = tables[5]
    grams, _ = runs.grams(5, np.arange(1))
    known = np.isin(grams, names)
    assert known.any() and not known.all()
    assert np.allclose(scores, logs[np.searchsorted(names, grams[known])].mean(axis=0), atol=1e-5)
    assert langs[scores.argmax()] == "de"


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.fit_languages(empty)
    assert language_id.predict_languages(empty, model).count() == 0
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert language_id.predict_languages(docs, model).first().lang_pred == "und"


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_held_out_accuracy(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = language_id.document_languages(spark, folder).where("held_out")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL")
    joined = found.join(docs, "doc_id")
    assert joined.where("lang = lang_pred").count() >= 0.98 * joined.count()

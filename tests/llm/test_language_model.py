"""Language-model scores against plain counting, and their normalisation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantstream.llm import language_model

SCHEMA = "doc_id long, text string, score string"


def texts():
    """Two made-up languages, so that a word tells which words may follow."""
    rng = random.Random(1)
    words = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("x", "q")]
    made = [" ".join(rng.choices(rng.choice(words), k=rng.randrange(1, 60))) for _ in range(300)]
    return [None, "", " \n", "Baq baX unseen-word", "word " * 50_000, *made]


@pytest.mark.parametrize("frequent", [500_000, 10])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "MAX_FREQUENT", frequent)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], SCHEMA)
    found = language_model.score_texts(docs, F.col("doc_id") % 3 > 0).collect()
    tokens = {i: (t or "").lower().split() + ["\n"] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total = sum(counts.values())
    whole = total + 0.5 * (len(counts) + 1)
    better = 0
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(own), total)
        assert r.n_known == sum(w in counts for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / whole) for w in own))
        better += r.doc_id > 4 and r.doc_id % 3 == 0 and r.score > r.base_score
    assert better > 80


def test_probabilities_sum_to_one():
    pairs = np.random.default_rng(1).integers(0, 50, (40, 40))
    pairs[:20, :20] *= 20
    model = language_model.train_log_bilinear(pairs.astype(float))
    assert np.allclose((10**model).sum(axis=1), 1)
    assert (10 ** model[:20, :20]).sum(axis=1).min() > 0.7


def test_unusual_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    docs = spark.createDataFrame([(None, "a b", ""), (None, "a b", "")], SCHEMA)
    rows = language_model.score_texts(docs, F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(3, 0, 0)] * 2

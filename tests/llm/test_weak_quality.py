"""The weak-label model: recovered accuracies, agreement with labels, unusual rows."""

import os

import numpy as np

from plantstream.llm import weak_quality


def test_em_recovers_the_truth_behind_noisy_votes():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.7
    right = np.array([0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.9, 0.6])
    votes = np.where(rng.random((len(truth), 8)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = weak_quality.SILENT
    patterns, of, counts = np.unique(votes @ 3 ** np.arange(8), return_inverse=True, return_counts=True)
    good = weak_quality.estimate_votes(patterns, counts.astype(float))[of]
    majority = (votes == 1).sum(1) > (votes == 0).sum(1)
    assert ((good > 0.5) == truth).mean() > max(0.97, (majority == truth).mean())


def test_scores_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = weak_quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    found = found.toPandas()
    assert found.keep[found.quality == 1].mean() >= 0.98
    assert found.keep[found.quality == 0].mean() <= 0.4


def test_unusual_rows(spark):
    schema = "doc_id long, text string, quality_score string"
    texts = [None, "", " \n ", "word", "%%% $$$", "x" * 300_000, "A plain sentence, as people write them."]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(None, "no id", None)], schema)
    found = weak_quality.score_quality(docs, weak_quality.fit_quality(docs)).collect()
    assert len(found) == 8
    assert [r.quality_score for r in found if r.doc_id in (0, 1, 2)] == [0, 0, 0]
    empty = spark.createDataFrame([], schema)
    assert weak_quality.score_quality(empty, weak_quality.fit_quality(empty)).count() == 0

"""Classifier chains: accuracy on held-out rows and unusual tables.  All texts are made up."""

import os
import random

import numpy as np

from plantstream.llm import linear, toxicity

SCHEMA = "doc_id long, text string, rude int, toxic int, p_toxic string"


def rows(n, seed):
    """Rude texts hold one word, toxic ones are rude and hold another as well."""
    rng = random.Random(seed)
    for i in range(n):
        rude = rng.random() < 0.5
        toxic = rude and rng.random() < 0.5
        words = rng.choices([f"word{k}x" for k in "abcdefghijklmnop"], k=rng.choice([5, 40, 200]))
        words += ["Blockhead!"] * rude + ["vanish,"] * toxic
        rng.shuffle(words)
        yield i, " ".join(words), int(rude), int(toxic), "old"


def test_chain_predicts_unseen_texts(spark):
    labelled = spark.createDataFrame([*rows(400, 1), (900, None, 0, 0, ""), (901, "x", None, 1, "")], SCHEMA)
    chain = toxicity.fit_chain(labelled, ["rude", "toxic"])
    new = spark.createDataFrame([*rows(300, 2), (900, None, 0, 0, ""), (901, "", 0, 0, "")], SCHEMA)
    found = toxicity.predict_chain(new, chain, ["rude", "toxic"]).collect()
    assert len(found) == 302
    for judgment in ("rude", "toxic"):
        right = [(r[f"p_{judgment}"] >= 0.5) == bool(r[judgment]) for r in found]
        assert sum(right) >= 0.95 * len(right)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    chain = toxicity.fit_chain(none, ["rude", "toxic"])
    assert toxicity.predict_chain(none, chain, ["rude", "toxic"]).count() == 0
    one = spark.createDataFrame([(1, "a word", 1, 0, "")], SCHEMA)
    found = toxicity.predict_chain(one, toxicity.fit_chain(one, ["rude", "toxic"]), ["rude", "toxic"]).first()
    assert found.p_rude > 0.99 and found.p_toxic < 0.01


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id")
    chain = toxicity.fit_chain(rows.where("doc_id % 3 > 0"), ["quality", "toxic"])
    found = toxicity.predict_chain(rows.where("doc_id % 3 = 0"), chain, ["quality", "toxic"], ["toxic"]).toPandas()
    said = found.p_toxic >= 0.5
    assert found.toxic[said].mean() >= 0.95
    assert said[found.toxic == 1].mean() >= 0.8


def test_weights_recover_the_telling_column():
    row = np.repeat(np.arange(200), 2)
    y = (np.arange(200) % 2).astype(float)
    column = np.column_stack([np.full(200, 7), np.where(y > 0, 11, 12)]).ravel()
    x = linear.Features(row, column, np.ones(400), 200)
    weights, _ = linear.fit_linear(x, np.empty((200, 0)), y, linear.telling_columns(x, y, 10))
    assert weights[11] > 1 and weights[12] < -1 and abs(weights[7]) < 0.1

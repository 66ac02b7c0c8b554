"""Predict toxicity judgments with a chain of linear classifiers.

The judgments are predicted in a given order.  Each model sees hashed words and word
beginnings, and the probabilities that the earlier models gave.  For training, those
probabilities are predicted out of fold: by models that haven't seen the text, as will be
the case for new texts.

The models are fitted on at most ``MAX_TRAINING`` labelled texts; prediction reads every
word of every text.  A word counts with the logarithm of its frequency, whatever the
length of the text, so an insult weighs as much in a long text as in a short one.
Defined cases: a null or empty text is scored as one without
words; rows with a null judgment aren't learned from; without any labelled row, or with
only one kind of label, the probability is the share of that label (0 if there is none).
Repeated texts are always in the same fold, and each of them counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.letters import LetterRuns
from plantstream.llm.linear import (
    WIDTH,
    Features,
    count_features,
    fit_linear,
    linear_score,
    sigmoid,
    telling_counts,
)
from plantstream.llm.samples import bounded_sample
from plantstream.llm.words import add_columns, mix
from plantstream.session import materialize

MAX_TRAINING = 20_000
MAX_FEATURES = 3_000
FOLDS = 3
PREFIX = 5

Chain = list[tuple[np.ndarray, np.ndarray]]


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and word beginning."""
    runs = LetterRuns(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(runs.bounds))
    starts = mix(runs.prefixes(PREFIX) ^ np.uint64(PREFIX))
    return np.concatenate([row, row]), np.concatenate([runs.words(), starts])


def _features(texts: list[bytes], used: np.ndarray | None = None) -> Features:
    row, hashes = _hashes(texts)
    if used is not None:
        own = used[(hashes & np.uint64(len(used) - 1)).astype(np.int64)]
        row, hashes = row[own], hashes[own]
    found = count_features(row, hashes, len(texts))
    return found._replace(value=np.log2(1 + found.value))


def _column_lists(texts: list[bytes]) -> list[list]:
    x = _features(texts)
    return [np.split(x.column.astype(np.int32), np.searchsorted(x.row, np.arange(1, len(texts))))]


def _telling(rows: DataFrame, judgments: list[str]) -> list[list[np.ndarray]]:
    """For each judgment, the columns to learn from: without each fold in turn, then with all.
    Spark counts them; what reaches the driver is bounded by the number of columns."""
    found = add_columns(rows, "found array<int>", _column_lists, ["fold", *judgments])
    sums = [F.count("*").alias("n"), *(F.sum(j).cast("double").alias(f"sum {i}") for i, j in enumerate(judgments))]
    counts = found.select(F.explode("found").alias("at"), "fold", *judgments).groupBy("fold", "at").agg(*sums)
    counts, totals = counts.toArrow(), rows.groupBy("fold").agg(*sums).toArrow()

    def table(name: str) -> tuple[np.ndarray, np.ndarray]:
        """A sum by fold and column, and by fold alone."""
        cells, whole = np.zeros((FOLDS, WIDTH)), np.zeros(FOLDS)
        cells[counts["fold"].to_numpy(), counts["at"].to_numpy()] = counts[name].to_numpy()
        whole[totals["fold"].to_numpy()] = totals[name].to_numpy()
        return cells, whole

    n, size = table("n")
    chosen = []
    for i in range(len(judgments)):
        positive, of = table(f"sum {i}")
        subsets = [np.arange(FOLDS) != k for k in range(FOLDS + 1)]
        chosen.append([
            telling_counts(n[s].sum(0), positive[s].sum(0), of[s].sum() / max(1, size[s].sum()), MAX_FEATURES)
            for s in subsets
        ])
    return chosen


def _collect(rows: DataFrame, judgments: list[str], columns: np.ndarray) -> tuple[Features, np.ndarray, np.ndarray]:
    """The chosen columns of the training texts, their folds and their judgments."""
    used = np.zeros(WIDTH, bool)
    used[columns] = True
    shared = rows.sparkSession.sparkContext.broadcast(used)

    def lists(texts: list[bytes]) -> list[list]:
        x = _features(texts, shared.value)
        cuts = np.searchsorted(x.row, np.arange(1, len(texts)))
        return [np.split(x.column.astype(np.int32), cuts), np.split(x.value.astype(np.float32), cuts)]

    found = add_columns(rows, "found array<int>, value array<float>", lists, ["fold", *judgments])
    found = found.toArrow().combine_chunks()
    n = found.num_rows
    if not n:
        empty = np.zeros(0, int)
        return Features(empty, empty, empty.astype(float), 0), empty, np.zeros((0, len(judgments)))
    arrays = found["found"].combine_chunks()
    row = np.repeat(np.arange(n), np.diff(arrays.offsets.to_numpy()))
    value = found["value"].combine_chunks().flatten().to_numpy().astype(float)
    x = Features(row, arrays.flatten().to_numpy().astype(np.int64), value, n)
    return x, found["fold"].to_numpy(), np.column_stack([found[j].to_numpy().astype(float) for j in judgments])


def fit_chain(labelled: DataFrame, judgments: list[str]) -> Chain:
    """Learn from rows with ``doc_id``, ``text`` and a 0/1 column for each judgment."""
    known = labelled.where(" AND ".join(f"`{j}` IS NOT NULL" for j in judgments))
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")
    rows = bounded_sample(known, MAX_TRAINING).select("text", fold.alias("fold"), *judgments)
    rows = materialize(rows, "training-texts")
    telling = _telling(rows, judgments)
    x, fold, labels = _collect(rows, judgments, np.concatenate([c for own in telling for c in own]))
    earlier, chain = np.empty((x.rows, 0)), []
    for y, columns in zip(labels.T, telling, strict=True):
        if not x.rows or y.min() == y.max():
            # Nothing to tell apart: a constant.
            rest = np.zeros(earlier.shape[1] + 1)
            rest[-1] = 30.0 if x.rows and y[0] else -30.0
            chain.append((np.zeros(WIDTH), rest))
            earlier = np.column_stack([earlier, y])
            continue
        chain.append(fit_linear(x, earlier, y, columns[FOLDS]))
        unseen = np.zeros(x.rows)
        for k in range(FOLDS):
            out = fold == k
            if out.any() and not out.all():
                model = fit_linear(x.take(~out), earlier[~out], y[~out], columns[k])
                unseen[out] = sigmoid(linear_score(x.take(out), earlier[out], model))
        earlier = np.column_stack([earlier, unseen])
    return chain


def predict_chain(docs: DataFrame, chain: Chain, judgments: list[str], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability of each judgment as ``p_<judgment>``."""
    used = np.any([weights != 0 for weights, _ in chain], axis=0)
    shared = docs.sparkSession.sparkContext.broadcast((chain, used))

    def score(texts: list[bytes]) -> list[np.ndarray]:
        models, columns = shared.value
        x = _features(texts, columns)
        earlier = np.empty((len(texts), 0))
        for model in models:
            earlier = np.column_stack([earlier, sigmoid(linear_score(x, earlier, model))])
        return list(earlier.T)

    return add_columns(docs, ", ".join(f"p_{j} double" for j in judgments), score, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the probabilities of good quality and of toxicity, and whether
    it is toxic.  Quality comes first in the chain: noise is judged before abuse."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judgments = ["quality", "toxic"]
    chain = fit_chain(docs.select("doc_id", "text").join(labels.select("doc_id", *judgments), "doc_id"), judgments)
    found = predict_chain(docs, chain, judgments, ["doc_id"])
    return found.selectExpr("doc_id", "p_quality", "p_toxic", "p_toxic >= 0.5 AS toxic")

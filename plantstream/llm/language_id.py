"""Identify the language of texts word by word, backing off to character n-grams.

A word that the model knows counts with its log frequency in each language.  For an
unseen word, the longest character n-grams of which at least one is known decide, from
five characters down to one.  The sums over all words of a text give the posterior of
each language.

The model is fitted on a sample of at most ``MAX_TRAINING`` labelled texts and keeps at
most ``MAX_WORDS`` words and ``MAX_GRAMS`` n-grams of each length, the most frequent ones.
Prediction reads whole texts.  Defined cases: a text that is null or has no letter gets
``und`` and score 0, and so does every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.llm.letters import LetterRuns, per_text
from plantstream.llm.samples import bounded_sample, fold
from plantstream.llm.words import add_columns, text_groups

UNKNOWN = "und"
ORDERS = (5, 4, 3, 2, 1)
MAX_TRAINING = 20_000
MAX_WORDS = 100_000
MAX_GRAMS = 50_000
#: Added to every count, so that no language is ever ruled out by one word.
SMOOTHING = 0.5

Tables = dict[int, tuple[np.ndarray, np.ndarray]]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each language in a batch: order 0 for words, n for n-grams."""
    for batch, texts in text_groups(batches):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), texts, strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, own in by_lang.items():
            runs = LetterRuns(own)
            every = np.arange(len(runs.starts))
            for order in (0, *ORDERS):
                hashes = runs.grams(order, every)[0] if order else runs.words()
                feature, n = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(n), pa.string()),
                        "order": pa.array(np.full(len(n), order, np.int32)),
                        "feature": pa.array(feature),
                        "n": pa.array(n.astype(np.int64)),
                    }
                )


def fit_languages(labelled: DataFrame) -> tuple[list[str], Tables]:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``.  Returns the languages and, for
    words (0) and each n-gram length, sorted features with their log frequencies."""
    sample = bounded_sample(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), MAX_TRAINING)
    counts = (
        sample.select("text", "lang")
        .mapInArrow(_count_batches, "lang string, order int, feature long, n long")
        .groupBy("order", "feature", "lang")
        .agg(F.sum("n").alias("n"))
    )
    features = counts.groupBy("order", "feature").agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("by_lang")
    )
    by_total = Window.partitionBy("order").orderBy(F.desc("total"), "feature")
    most = F.when(F.col("order") == 0, MAX_WORDS).otherwise(MAX_GRAMS)
    kept = (
        features.withColumn("rank", F.row_number().over(by_total))
        .where((F.col("rank") <= MAX_WORDS) & (F.col("rank") <= most))
        .select("order", "feature", F.explode("by_lang").alias("x"))
        .select("order", "feature", "x.lang", "x.n")
        .toArrow()
    )
    langs = sorted(set(kept["lang"].to_pylist()))
    order, feature = kept["order"].to_numpy(), kept["feature"].to_numpy().view(np.uint64)
    lang = np.searchsorted(langs, kept["lang"].to_numpy().astype(str)) if langs else order
    tables = {}
    for k in (0, *ORDERS):
        own = order == k
        names, row = np.unique(feature[own], return_inverse=True)
        n = np.full((len(names), len(langs)), SMOOTHING)
        np.add.at(n, (row, lang[own]), kept["n"].to_numpy()[own])
        tables[k] = names, np.log(n / n.sum(axis=0)).astype(np.float32)
    return langs, tables


def _find(names: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each hash in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
    return at, names[at] == hashes


def word_scores(runs: LetterRuns, tables: Tables) -> np.ndarray:
    """Log frequency of every word in each language, by words or n-grams."""
    names, logs = tables[0]
    at, known = _find(names, runs.words())
    scores = logs[at]
    left = np.flatnonzero(~known)
    scores[left] = 0
    for order in ORDERS:
        names, logs = tables[order]
        if not len(left) or not len(names):
            continue
        hashes, owner = runs.grams(order, left)
        at, known = _find(names, hashes)
        at, owner = at[known], owner[known]
        hits = np.bincount(owner, minlength=len(left))
        for k in range(logs.shape[1]):
            total = np.bincount(owner, logs[at, k], minlength=len(left))
            scores[left, k] = total / np.maximum(hits, 1)
        left = left[hits == 0]
    return scores


def identify(texts: list[bytes], langs: list[str], tables: Tables) -> tuple[list[str], np.ndarray]:
    """Language of each text and its posterior."""
    runs = LetterRuns(texts)
    if not langs or not len(runs.starts):
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    total = per_text(word_scores(runs, tables), runs.bounds)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    empty = np.diff(runs.bounds) == 0
    best = total.argmax(axis=1)
    names = [UNKNOWN if e else langs[b] for e, b in zip(empty, best, strict=True)]
    return names, np.where(empty, 0.0, 1 / odds.sum(axis=1))


def predict_languages(
    docs: DataFrame, model: tuple[list[str], Tables], keep: list[str] | None = None
) -> DataFrame:
    """``docs`` (or its columns to ``keep``) with ``lang_pred`` and ``score``, which replace
    columns of those names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs, "lang_pred string, score double", lambda texts: identify(texts, *shared.value), keep
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    found = predict_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

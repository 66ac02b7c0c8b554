"""Score the quality of texts without labels, from heuristics that vote.

Each heuristic votes good or bad on a text, or abstains.  How often each one is right isn't
known; expectation-maximisation estimates it, with the share of good texts, from how the
votes of all documents coincide.  The posterior of each pattern of votes then labels a
sample of texts, on which a linear scorer over hashed words and word shapes is trained.
The scorer also judges texts on which the heuristics are silent.

Vote patterns are counted over all documents, and there are at most 3 ** 8 of them.  The
scorer is trained on at most ``MAX_TRAINING`` texts and reads whole texts.  Defined cases: a
text without words gets score 0; extra columns are kept.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.linear import (
    Features,
    count_features,
    fit_linear,
    linear_score,
    sigmoid,
    telling_columns,
)
from plantstream.llm.samples import bounded_sample
from plantstream.llm.words import add_columns, mix, range_hashes, split_words, word_hashes

MAX_TRAINING = 20_000
MAX_FEATURES = 5_000

#: Below so many words, shares say little.
SHORT = 30

BAD, GOOD, SILENT = 0, 1, 2
#: Each heuristic measures a text; at or below the first bound it votes for good, at or
#: above the second for bad, and between them it is silent.
HEURISTICS = {
    "symbols": (0.02, 0.08),
    "capitals": (0.10, 0.35),
    "repeated_words": (0.60, 0.85),
    "one_word_share": (0.12, 0.30),
    "repeated_lines": (0.05, 0.30),
    "unpunctuated_lines": (0.25, 0.75),
    "lone_marks": (0.01, 0.10),
    "marked_words": (0.02, 0.20),
}
_MARKS = bytes(set(range(33, 127)) - set(b".,;:!?'\"()-") - set(b"0123456789") - set(range(65, 91)) - set(range(97, 123)))
_CAPITALS = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_LONE_MARK = re.compile(rb"(?<!\S)[^\w\s](?!\S)", re.A)


def measure(text: bytes) -> tuple[float, ...]:
    """The heuristics' measures of a text with at least one word."""
    words = text.lower().split()
    letters_lost = lambda chars: len(text) - len(text.translate(None, chars))
    capitals, small = letters_lost(_CAPITALS), letters_lost(_LOWER)
    lines = [x for x in text.splitlines() if x.strip()]
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    n = len(words)
    # Long texts repeat words by nature, so repetition counts against the square root.
    fresh = len(seen) / min(n, 20 * n**0.5)
    return (
        letters_lost(_MARKS) / len(text),
        capitals / max(1, capitals + small),
        1 - min(1.0, fresh),
        max(seen.values()) / n if n >= SHORT else 0.15,
        1 - len(set(lines)) / len(lines),
        sum(x.rstrip()[-1:] not in b".!?:\"'" for x in lines) / len(lines),
        len(_LONE_MARK.findall(text)) / n,
        sum(word[-1] in _MARKS for word in words) / n,
    )


def _votes(texts: list[bytes]) -> list[list]:
    """One number per text: its votes as digits to base 3; null without words."""
    bounds = np.array(list(HEURISTICS.values()))
    patterns = []
    for text in texts:
        if not text.strip():
            patterns.append(None)
            continue
        x = np.array(measure(text))
        votes = np.where(x <= bounds[:, 0], GOOD, np.where(x >= bounds[:, 1], BAD, SILENT))
        patterns.append(int(votes @ 3 ** np.arange(len(votes))))
    return [patterns]


def estimate_votes(patterns: np.ndarray, counts: np.ndarray, passes: int = 200) -> np.ndarray:
    """Probability that a text is good, for each pattern of votes with its count.

    Starts from the majority and alternates between each heuristic's rates given the
    posteriors, and the posteriors given the rates."""
    votes = patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    given = np.eye(3)[votes]
    good = 0.1 + 0.8 * ((votes == GOOD).sum(1) + 0.5) / ((votes != SILENT).sum(1) + 1)
    for _ in range(passes):
        weights = np.stack([(1 - good) * counts, good * counts])
        # One more vote of each kind; more where it fits the class, so that classes keep their names.
        prior = np.array([[2.0, 1.0, 1.0], [1.0, 2.0, 1.0]])
        rates = np.einsum("cp,phv->chv", weights, given) + prior[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.einsum("phv,chv->pc", given, np.log(rates)) + np.log(share)
        good = sigmoid(logs[:, 1] - logs[:, 0])
    return good


def _features(texts: list[bytes]) -> Features:
    """Square roots of the shares of words, and of word shapes, in each text."""
    data, starts, ends, bounds = split_words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    kind = np.arange(256)
    for code, chars in ((1, _LOWER), (2, _CAPITALS), (3, b"0123456789"), (1, bytes(range(128, 256)))):
        kind[list(chars)] = code
    codes = mix(kind[data].astype(np.uint64) + np.uint64(300))
    shapes = [
        range_hashes(codes, np.maximum(starts, ends - 2), ends),
        range_hashes(codes, starts, np.minimum(ends, starts + 2)) + np.uint64(1),
    ]
    x = count_features(np.tile(row, 3), np.concatenate([word_hashes(texts)[0], *shapes]), len(texts))
    return x._replace(value=10 * np.sqrt(x.value / np.maximum(SHORT, np.diff(bounds))[x.row]))


def _feature_lists(texts: list[bytes]) -> list[list]:
    x = _features(texts)
    cuts = np.searchsorted(x.row, np.arange(1, len(texts)))
    return [np.split(x.column.astype(np.int32), cuts), np.split(x.value.astype(np.float32), cuts)]


def fit_quality(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Learn a scorer from rows with ``doc_id`` and ``text``."""
    voted = add_columns(docs, "pattern int", _votes, ["doc_id"]).where("pattern IS NOT NULL")
    counted = voted.groupBy("pattern").count().toArrow().to_pydict()
    patterns = np.array(counted["pattern"], np.int64)
    good = estimate_votes(patterns, np.array(counted["count"], float)) if len(patterns) else []
    posterior = dict(zip(patterns.tolist(), good, strict=True))

    sample = bounded_sample(docs.select("doc_id", "text"), MAX_TRAINING)
    sample = add_columns(sample, "pattern int", _votes).where("pattern IS NOT NULL")
    rows = add_columns(sample, "found array<int>, value array<float>", _feature_lists, ["pattern"])
    rows = rows.toArrow().combine_chunks()
    n = rows.num_rows
    if not n:
        return np.zeros(1 << 18), np.zeros(1)
    lists = rows["found"].combine_chunks()
    x = Features(
        np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())),
        lists.flatten().to_numpy().astype(np.int64),
        rows["value"].combine_chunks().flatten().to_numpy().astype(float),
        n,
    )
    y = np.array([posterior[p] for p in rows["pattern"].to_pylist()])
    return fit_linear(x, np.empty((n, 0)), y, telling_columns(x, y, MAX_FEATURES))


def score_quality(
    docs: DataFrame, model: tuple[np.ndarray, np.ndarray], keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``quality_score`` between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes]) -> list[np.ndarray]:
        worded = np.array([bool(t.strip()) for t in texts])
        found = linear_score(_features(texts), np.empty((len(texts), 0)), shared.value)
        return [np.where(worded, sigmoid(found), 0.0)]

    return add_columns(docs, "quality_score double", score, keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_quality(docs, fit_quality(docs), ["doc_id"])
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))

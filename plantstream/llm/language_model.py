"""Score texts with a log-bilinear language model and with smoothed word frequencies.

Tokens are lower-case words between white space and one end token per text.  Words are
counted over all training texts.  The model predicts the class of a token from that of the
token before it, and the word within its class by frequency.  The most frequent words are
classes of their own; the others share a class with words of the same ending, which tells
much about language and grammar.

The class model is log-bilinear: the vector of the previous class, times a matrix, times
the vector of the next class, plus a bias.  It is trained in numpy by noise-contrastive
estimation against the class frequencies.  Its data are the counts of all pairs of classes
in the training texts, which Spark adds up into a table of bounded size.  One matrix
product per model then gives all log-probabilities, normalised over the classes.

Counts of the ``MAX_FREQUENT`` most frequent words are sent to the tasks; rarer words are
joined with their counts.  Defined cases: a null or empty text has the end token alone; rows
that repeat are scored one by one; without training texts all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.linear import sigmoid
from plantstream.llm.samples import fold
from plantstream.llm.words import LOWER_CODES, add_columns, range_hashes, split_words, text_groups
from plantstream.session import materialize

MAX_FREQUENT = 500_000
OWN_CLASSES, ENDINGS = 1_000, 256
ENDING_BYTES = 3
#: The end token.  Its low bits name its ending, as those of all words do.
END = np.uint64(0x5EED_0F_E2D_0000)
SMOOTHING = 0.5

_LOW = np.uint64(ENDINGS - 1)


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, whose low bits are the class of their ending, and the bounds of
    each text among them."""
    data, starts, ends, bounds = split_words(texts)
    codes = LOWER_CODES[data]
    endings = range_hashes(codes, np.maximum(starts, ends - ENDING_BYTES), ends)
    words = range_hashes(codes, starts, ends) & ~_LOW | endings & _LOW
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


class Frequencies(NamedTuple):
    """Word counts of the training texts.  ``words`` are sorted and have ``counts`` and, from 0
    up, a class if it's their own (else -1); ``class_total`` is the smoothed count of each
    ending's words and one unseen word."""

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    class_total: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each token, its count, and whether it is among ``words``."""
        classes = (tokens & _LOW).astype(np.int64)
        if not len(self.words):
            return classes, np.zeros(len(tokens)), np.zeros(len(tokens), bool)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        own = np.where(known, self.own[at], -1)
        return np.where(own >= 0, ENDINGS + own, classes), np.where(known, self.counts[at], 0), known


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in text_groups(batches):
        words, n = np.unique(token_hashes(texts)[0].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words, "n": n.astype(np.int64)})


def count_words(texts: DataFrame) -> tuple[DataFrame, Frequencies]:
    """Counts of every word (word, n), and the bounded part that tasks hold in memory."""
    counted = texts.select("text").mapInArrow(_count_batches, "word long, n long")
    counts = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    size = F.floor(F.log2("n") * 8).cast("int")
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n"))
    sizes = sorted(sizes.collect(), reverse=True)
    least, held = 0, 0
    for row in sizes:
        held += row.words
        if held > MAX_FREQUENT:
            least = row["size"] + 1
            break
    frequent = counts.where(size >= least).toArrow()
    words, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    top = np.argsort(-n, kind="stable")[:OWN_CLASSES]
    own = np.full(len(words), -1)
    own[top] = np.arange(len(top))

    total = np.full(ENDINGS, SMOOTHING)
    ending = F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending")
    for row in counts.groupBy(ending).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        total[row.ending] += row.n + SMOOTHING * row.words
    np.subtract.at(total, (words[top] & _LOW).astype(int), n[top] + SMOOTHING)
    tokens, distinct = (sum(row[k] for row in sizes) for k in ("n", "words"))
    return counts, Frequencies(tokens, distinct, words, n, own, total)


def _class_pairs(tokens: np.ndarray, bounds: np.ndarray, found: Frequencies) -> tuple[np.ndarray, ...]:
    """Classes before and at each token; the end token's class also stands for a beginning."""
    classes, counts, known = found.find(tokens)
    before = np.roll(classes, 1)
    end = found.find(np.array([END]))[0][0]
    before[bounds[:-1]] = end
    return before, classes, counts, known


def count_pairs(texts: DataFrame, found: Frequencies) -> np.ndarray:
    """How often each class follows each other one in the training texts."""
    n = ENDINGS + OWN_CLASSES
    shared = texts.sparkSession.sparkContext.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, np.int64)
        for _, group in text_groups(batches):
            before, classes, *_ = _class_pairs(*token_hashes(group), shared.value)
            total += np.bincount(before * n + classes, minlength=n * n)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": total[pairs]})

    counted = texts.select("text").mapInArrow(count, "pair long, n long")
    rows = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(n * n)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(n, n)


def train_log_bilinear(pairs: np.ndarray, width: int = 32, noise: int = 20, steps: int = 250) -> np.ndarray:
    """Log10 probability of each class after each other one.

    Noise-contrastive estimation tells pairs of the data from pairs whose second class is
    drawn by frequency, ``noise`` of them for each real one.  The table holds all pairs, so
    each step uses the expected gradient rather than samples."""
    n = len(pairs)
    rng = np.random.default_rng(0)
    share = (pairs / max(1.0, pairs.sum())).astype(np.float32)
    context = share.sum(axis=1, keepdims=True)
    frequency = (pairs.sum(axis=0) + SMOOTHING) / (pairs.sum() + SMOOTHING * n)
    contrast = np.log(noise * frequency).astype(np.float32)
    weights = [
        rng.normal(0, 0.1, (n, width)), np.eye(width), rng.normal(0, 0.1, (n, width)), np.log(frequency)
    ]
    weights = [w.astype(np.float32) for w in weights]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        before, bilinear, after, bias = weights
        turned = before @ bilinear
        real = sigmoid(turned @ after.T + bias - contrast)
        slope = share * (1 - real) - context * np.exp(contrast) * real
        back = slope @ after
        slopes = [back @ bilinear.T, before.T @ back, slope.T @ turned, slope.sum(axis=0)]
        for i, g in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            rise = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-9)
            weights[i] = weights[i] + np.float32(0.03) * rise.astype(np.float32)
    before, bilinear, after, bias = weights
    logits = (before @ bilinear @ after.T + bias).astype(float)
    logits -= logits.max(axis=1, keepdims=True)
    return (logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / np.log(10)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, bounds[:-1])


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score, both
    scores being log10 probabilities of the text, learned from the rows in ``training``."""
    learned = docs.where(training)
    counts, found = count_words(learned)
    model = train_log_bilinear(count_pairs(learned, found))
    shared = docs.sparkSession.sparkContext.broadcast((found, model))

    def score(texts: list[bytes]) -> list:
        own, after = shared.value
        tokens, bounds = token_hashes(texts)
        before, classes, n, known = _class_pairs(tokens, bounds, own)
        word = np.where(known, np.log10(n + SMOOTHING), 0)
        within = np.where(
            classes >= ENDINGS, -word, -np.log10(own.class_total[np.minimum(classes, ENDINGS - 1)])
        )
        rare = np.flatnonzero(~known)
        return [
            np.diff(bounds),
            _sums(known.astype(np.int64), bounds),
            _sums(word, bounds),
            _sums(after[before, classes] + within, bounds),
            np.split(tokens[rare].view(np.int64), np.searchsorted(rare, bounds[1:-1])),
        ]

    fields = "n_tokens long, held long, words double, classes double, rare array<long>"
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = materialize(add_columns(rows, fields, score, ["doc_id", "row"]), "text-scores")
    rare = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("met"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rest"),
        )
    )
    words = F.col("words") + F.coalesce("rest", F.lit(0.0))
    whole = float(np.log10(found.tokens + SMOOTHING * (found.distinct + 1)))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("held") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(found.tokens).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * whole).alias("base_score"),
        (words + F.col("classes")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])

"""Find stretches of text that repeat themselves, and collapse each to its first period.

A run is a stretch of consecutive words with smallest period p (words p apart are identical)
that is at least four periods and six words long, and that no neighbouring word extends.

Each run repeats a Lyndon word, one that is smaller than all of its own endings, under an order
of the words or under its reverse.  The first phase of Baier's suffix sorting finds the longest
Lyndon word at every position: it settles groups of suffixes from the greatest down, and each
settled group lengthens the words that it follows.  A Lyndon word that occurs twice in a row is
then extended both ways as far as words one period apart are equal.

Every word of a run occurs in it four times or more.  So only stretches in which each word occurs
that often are searched; array operations on whole batches find them.

Defined cases: a null text is read as empty and has no runs; words are compared as they stand,
upper and lower case apart; texts of any length are read whole; repeated rows give equal rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from plantstream.llm.words import EXACT_CODES, add_columns, hash_spans, mix, split_words

MIN_WORDS, MIN_PERIODS = 6, 4

RUN_FIELDS = (
    "n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string"
)


def longest_lyndon_words(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position."""
    n = len(letters)
    # Positions sorted by group; a group is named after its first place in that order.
    order = sorted(range(n), key=letters.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * n
    first = 0
    for at, i in enumerate(order):
        if letters[i] != letters[order[first]]:
            first = at
        place[i], group[i], end[first] = at, first, at
    length = [1] * n
    # Nearest position to the left that isn't settled yet, found through those that are.
    left = list(range(-1, n - 1))
    settled = [False] * n

    top = n - 1
    while top >= 0:
        first = group[order[top]]
        members = order[first : top + 1]
        for i in members:
            settled[i] = True
        size = length[members[0]]
        follows: dict[int, int] = {}
        for i in members:
            j = left[i]
            while j >= 0 and settled[j]:
                j = left[j]
            k = i
            while k != j and left[k] != j:
                left[k], k = j, left[k]
            if j >= 0:
                follows[j] = follows.get(j, 0) + 1
        # Suffixes followed by more members are greater; each kind leaves its group upwards.
        kinds: dict[tuple[int, int], list[int]] = {}
        for j, times in follows.items():
            kinds.setdefault((-times, group[j]), []).append(j)
        for (times, old), moved in sorted(kinds.items()):
            last = end[old]
            new = last - len(moved) + 1
            for target, j in zip(range(last, new - 1, -1), moved, strict=True):
                other, at = order[target], place[j]
                order[at], order[target] = other, j
                place[other], place[j] = at, target
            for j in moved:
                group[j] = new
                length[j] -= times * size
            end[old] = new - 1
            end[new] = last
        top = first - 1
    return length


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two arrays have in common from their start."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def find_runs(letters: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbers as (start, length, period), sorted."""
    found = set()
    for ranks in (letters, letters.max(initial=0) - letters):
        length = np.array(longest_lyndon_words(ranks.tolist()), np.int64)
        after = np.arange(len(length)) + length
        twice = np.flatnonzero((after < len(length)) & (length[np.minimum(after, len(length) - 1)] == length))
        reached: dict[int, int] = {}
        for i, p in zip(twice.tolist(), length[twice].tolist(), strict=True):
            if i + p <= reached.get(p, 0):
                continue
            end = i + p + _equal_ahead(letters[i:], letters[i + p :])
            start = i - _equal_ahead(letters[:i][::-1], letters[: i + p][::-1])
            reached[p] = end
            if end - start >= max(MIN_WORDS, MIN_PERIODS * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive_stretches(hashes: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """Positions of the stretches, each within one text, in which every word occurs at least
    ``MIN_PERIODS`` times."""
    at, stretch = np.arange(len(hashes)), owner
    while len(at):
        keys = mix(hashes[at] + stretch.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, of, counts = np.unique(keys, return_inverse=True, return_counts=True)
        kept = counts[of] >= MIN_PERIODS
        begins = np.append(True, (np.diff(at) != 1) | (np.diff(stretch) != 0) | ~kept[:-1])
        number = np.cumsum(begins)
        sizes = np.bincount(number[kept], minlength=number[-1] + 1)
        kept &= sizes[number] >= MIN_WORDS
        if kept.all():
            return np.split(at, np.flatnonzero(begins)[1:])
        at, stretch = at[kept], number[kept]
    return []


def text_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text as (start, length, period) in words, by start and then period."""
    data, starts, ends, bounds = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    joined = data.tobytes()
    for stretch in _repetitive_stretches(hash_spans(data, starts, ends, EXACT_CODES), owner):
        words = [joined[starts[i] : ends[i]] for i in stretch.tolist()]
        rank = {word: i for i, word in enumerate(sorted(set(words)))}
        text = owner[stretch[0]]
        offset = int(stretch[0] - bounds[text])
        runs[text] += [(offset + s, n, p) for s, n, p in find_runs(np.array([rank[w] for w in words]))]
    return runs


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words joined by single spaces, each run cut to its first period."""
    words = text.split()
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        words = [word for word, drop in zip(words, dropped.tolist(), strict=True) if not drop]
    return b" ".join(words)


def _summary(runs: list[tuple[int, int, int]]) -> tuple:
    """Count of the runs, the one with the most periods, and a digest of all."""
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digest = hashlib.sha256(listed.encode()).hexdigest()
    if not runs:
        return 0, None, None, None, None, digest
    # Runs come by start and period, so the first of equals is the one to name.
    best = runs[0]
    for run in runs[1:]:
        if run[1] * best[2] > best[1] * run[2]:
            best = run
    return len(runs), *best, 1000 * best[1] // best[2], digest


def describe_runs(docs: DataFrame) -> DataFrame:
    """doc_id and ``RUN_FIELDS`` of each document: how many runs it has, the one with the most
    periods, and digests of all runs and of the collapsed text."""

    def compute(texts: list[bytes]) -> list:
        runs = text_runs(texts)
        digests = [hashlib.sha256(collapse(*pair)).hexdigest() for pair in zip(texts, runs, strict=True)]
        return [*([row[i] for row in map(_summary, runs)] for i in range(6)), digests]

    return add_columns(docs, RUN_FIELDS, compute, keep=["doc_id"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The documents with the runs in their texts collapsed; other columns stay."""

    def compute(texts: list[bytes]) -> list:
        found = text_runs(texts)
        return [[collapse(t, r).decode("utf-8", "replace") if r else t.decode("utf-8", "replace") for t, r in zip(texts, found, strict=True)]]

    return add_columns(docs, "text string", compute)

"""Runs against a search of all periods, and collapsed texts."""

import random

import numpy as np

from plantstream.llm.word_runs import collapse_runs, describe_runs, find_runs, longest_lyndon_words, text_runs


def all_runs(words):
    """Every maximal stretch of at least four periods and six words."""
    found, n = {}, len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            end = i
            while end + p < n and words[end] == words[end + p]:
                end += 1
            length = end + p - i
            if length >= max(6, 4 * p) and not any(s <= i and i + length <= s + m and p % q == 0 for (s, m), q in found.items()):
                found[i, length] = p
            i = max(end, i) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def random_words(rng):
    words = []
    while len(words) < rng.randrange(1, 90):
        part = [rng.choice("ab" if rng.random() < 0.6 else "abcd") for _ in range(rng.randrange(1, 8))]
        words += part * rng.choice([1, 1, 2, 3, 4, 5, 9]) + part[: rng.randrange(len(part))]
    return words


def test_lyndon_words():
    rng = random.Random(3)
    for _ in range(400):
        x = [rng.randrange(3) for _ in range(rng.randrange(1, 25))]
        want = []
        for i in range(len(x)):
            ends = range(i + 1, len(x) + 1)
            want.append(max(e - i for e in ends if all(x[i:e] < x[j:e] for j in range(i + 1, e))))
        assert longest_lyndon_words(x) == want


def test_runs_of_random_words():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(1500)]
    for words in texts[:500]:
        assert find_runs(np.array([ord(w) for w in words])) == all_runs(words)
    found = text_runs([" \n".join(words).encode() for words in texts])
    assert found == [all_runs(words) for words in texts]


def test_odd_documents(spark):
    rows = [
        (1, None, "x"), (2, "", "x"), (None, " \t\n", "x"), (3, "no no no no no no yes", None),
        (4, "No no " * 3, "x"), (5, "a b " * 50_000 + "end", "x"), (5, "a b " * 50_000 + "end", "x"),
        (6, "word", "x"), (7, "ä b c " * 4, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period string")
    found = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in describe_runs(docs).collect()}
    empty = {(i, 0, None, None, None, None) for i in (1, 2, None, 4, 6)}
    assert found == empty | {(3, 1, 0, 6, 1, 6000), (5, 1, 0, 100_000, 2, 50_000_000), (7, 1, 0, 8, 2, 4000)}
    texts = {(r.doc_id, r.text, r.period) for r in collapse_runs(docs).collect()}
    assert {(3, "no yes", None), (5, "a b end", "x"), (4, "No no " * 3, "x")} <= texts
    assert describe_runs(docs.limit(0)).count() == 0

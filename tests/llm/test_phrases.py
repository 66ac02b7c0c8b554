"""Phrases against plain counting in Python."""

import random
import re
from collections import Counter

import pyarrow as pa

from plantstream.llm import phrases
from plantstream.llm.phrases import best_phrases


def expected(rows, support, most):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + n])] += 1
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= support}
        kept = []
        for p, a in often.items():
            if len(p) == 1:
                continue
            inside = [b for q, b in often.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, _, left, right = min(
                (2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))
            )
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_slices_hold_every_word(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_WORDS", 50)
    texts = [f"w{i} " * i for i in range(60)]
    columns = {"text": texts, "lang": ["en", "de"] * 30, "text_hash": range(60), "shard": [2] * 60}
    batch = pa.RecordBatch.from_pydict(columns)
    slices = list(phrases._slices(batch.slice(i, 6) for i in range(0, 60, 6)))
    assert len(slices) > 10 and {shard for shard, _ in slices} == {2}
    found = Counter(x for _, words in slices for x in words.text.tolist())
    assert found == {i: i for i in range(1, 60)}


def test_best_phrases(spark):
    rng = random.Random(1)
    said = ["new york city", "New  York", "ice\tcream", "über uns", "a b c d", "b c", "x", "Y", "z,", "é;", "of the", "the\n"]
    rows = [(i, " ".join(rng.choices(said, k=rng.randrange(40))), rng.choice(["en", "de", None])) for i in range(300)]
    rows += [(1, None, "en"), (1, "", None), (None, "., ;", "fr"), (7, "long " * 30_000, "xx"), (7, "long " * 30_000, "xx")]
    docs = spark.createDataFrame(rows, "hash int, text string, lang string").repartition(5)
    for support, most in [(30, 2000), (3, 10)]:
        found = best_phrases(docs, support, most).collect()
        assert sorted(map(tuple, found)) == expected(rows, support, most)


def test_no_documents(spark):
    assert best_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0

"""Links between near copies against a comparison of all pairs."""

import random

import pytest

from plantstream.llm import jaccard_join
from plantstream.llm.components import components


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(docs):
    """doc_id -> (set size, smallest id reachable) by comparing all pairs."""
    sets = {i: shingles(t) for i, t in docs}
    lead = {i: i for i in sets}

    def root(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                lead[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def corpus(seed):
    """Texts of many sizes, with copies edited to either side of the threshold, chains
    of edits, and a passage that many texts quote."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "One two", "one TWO", "a b c d e", "A b c d e", "é", "  x"]
    for size in (3, 5, 6, 9, 15, 16, 20, 40, 63, 64, 80, 150, 260, 700):
        base = [word() for _ in range(size)]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, max(1, size // 50), max(1, size // 30), max(1, size // 20)):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy + [word() for _ in range(rng.randrange(3))]))
        for _ in range(6):
            base[rng.randrange(size)] = word()
            texts.append("\n".join(base))
        texts.append(" ".join(passage + base))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, seed):
    docs = corpus(seed)
    rows = spark.createDataFrame([(i, t, 0, "n") for i, t in docs], "doc_id long, text string, n int, a string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(rows).collect()}
    assert found == expected(docs)


def test_one_document_of_each_component_stays(spark):
    docs = corpus(3)
    rows = spark.createDataFrame([(i, t, 5) for i, t in docs] + [(None, "no id", 1)], "doc_id long, text string, n int")
    left = jaccard_join.drop_near_copies(rows)
    assert left.columns == rows.columns
    ids = sorted(r.doc_id for r in left.collect() if r.doc_id is not None)
    assert ids == sorted({c for _, c in expected(docs).values()})
    assert left.where("doc_id IS NULL").count() == 1


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert jaccard_join.link_documents(spark.createDataFrame([], schema)).count() == 0
    rows = jaccard_join.link_documents(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")], schema))
    assert sorted((r.doc_id is None, r.component_id) for r in rows.collect() if r.doc_id) == [(False, 3)]
    assert rows.where("doc_id IS NULL AND component_id IS NULL").count() == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 400: 400, 500: 400}


def test_variants_that_link_only_with_each_other(spark):
    """Groups of variants of one text with edits around the threshold: many don't link with
    the most central one, but some of those link with another that has the same edits."""
    rng = random.Random(5)
    texts = []
    for size in (30, 70, 150):
        base = [f"g{size}w{i}" for i in range(size)]
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randrange(1, 2 + size // 30)):
                copy[rng.choice([size // 5, size // 2, size * 4 // 5, rng.randrange(size)])] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy[rng.randrange(3) :]))
    docs = list(enumerate(texts))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(rows).collect()}
    assert found == expected(docs)


def test_pairs_across_components_lose_no_link(spark):
    """Every linked pair is found from the differences to a head that neither is linked through."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(90)]
    texts = [" ".join(base)]
    for _ in range(80):
        copy = list(base)
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(0, 90, 15)] = f"x{rng.randrange(4)}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    # Those that link with the head share its component; all others stand alone.
    place = [0 if linked(0, i) else i for i in range(len(texts))]
    wanted = {
        (a, b)
        for b in range(1, len(texts))
        for a in range(1, b)
        if place[a] != place[b] and sets[a] != sets[b] and linked(a, b)
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    apart = spark.createDataFrame([(1, 0, i, c) for i, c in enumerate(place)], "band int, head long, doc_id long, component long")
    found = {(r.a, r.b) for r in jaccard_join._pairs_across(docs, apart).collect()}
    assert wanted and wanted <= found

"""Exact deduplication against a plain grouping of the same rows."""

import hashlib
import random

from plantstream.llm import exact_dedup, membership

SCHEMA = "doc_id long, text string, sha string, hit long"


def rows():
    rng = random.Random(2)
    texts = [None, "", "a", "A", "a ", "é", "é", "x" * 200_000] + [f"text {i}" for i in range(300)]
    made = [(i, rng.choice(texts), "own", i) for i in range(500)]
    hot = [(1000 + i, "the same text", None, None) for i in range(400)]
    return made + hot + [(None, "no id", None, 1), (None, "no id", None, 1), (7, made[7][1], "b", 2)]


def test_groups_match_a_plain_grouping(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    groups = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(text or "", []).append(doc_id)
    found = exact_dedup.find_copies(docs).collect()
    assert len(found) == len(rows())
    digests = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = {}
    for r in found:
        ids = digests[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        kept[r.text_sha256] = kept.get(r.text_sha256, 0) + r.kept
    assert set(kept.values()) == {1}


def test_dropping_copies_keeps_one_row_of_each_text_with_all_columns(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "", r.doc_id) for r in left.collect()]
    largest = {}
    for doc_id, text, *_ in rows():
        largest[text or ""] = max(largest.get(text or "", -1), -1 if doc_id is None else doc_id)
    assert sorted((t, -1 if i is None else i) for t, i in texts) == sorted(largest.items())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0


def test_filter_holds_every_repeated_value_and_few_others(spark):
    keys = spark.range(5000).selectExpr("id % 4500 AS k")
    bitmap = membership.repeated_filter(keys, "k")
    hit = keys.where(membership.possibly_in(keys, keys.k, bitmap)).distinct()
    assert hit.where("k < 500").count() == 500
    assert hit.where("k >= 500").count() < 450

"""Packing: every token lands once, within the limits, with little padding."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plantstream.llm.packing import ROWS_AT_ONCE, Example, Limits, Packer, pack_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None,
    "",
    "  \n",
    "It's 10 o'clock 'tis DON'T 0 00 a0b",
    "Ünïcode é é ΣΑΣ <|endoftext|> 😀",
    "word " * 30_000,
    "x" * 5_000,
    "one<|endoftext|>two 0<|endoftext|><|startoftext|>",
    "a b c\x85d\x1ce",
] + [f"text number {i} with some words" * (i % 7 + 1) for i in range(200)]


def test_ids_match_the_tokenizer_and_fill_sequences(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = pack_texts(docs.repartition(3), FILE, end_token=2).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(FILE)
    sequences = {}
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == 4096 or n & (n - 1) == 0 for n in sequences.values())


@pytest.mark.parametrize("limits", [Limits(64, 4, 40), Limits(64, 64, 64), Limits(128, 2, 128)])
def test_all_limits_hold_and_nothing_is_lost(limits):
    rng = random.Random(3)
    packer = Packer(limits, pool=50)
    examples = [Example(i, np.arange(n := rng.choice([1, 5, 20, 63, 64, 300])), 0, rng.randrange(n)) for i in range(400)]
    sequences = [s for e in examples for s in packer.add(e)] + list(packer.finish())
    cover = {}
    for pieces in sequences:
        assert sum(length for _, _, length in pieces) <= limits.tokens
        assert 1 <= len(pieces) <= limits.segments
        lossy = [p for e, start, length in pieces for p in range(start, start + length) if p >= e.prompt]
        assert len(lossy) <= limits.loss_tokens
        for e, start, length in pieces:
            cover.setdefault(e.name, []).extend(range(start, start + length))
    assert all(sorted(cover[e.name]) == list(range(len(e.ids))) for e in examples)


def test_empty_table_and_prompts(spark):
    schema = "doc_id long, text string, lead int"
    assert pack_texts(spark.createDataFrame([], schema), FILE, 2).count() == 0
    docs = spark.createDataFrame([(None, "one two three", 2), (None, "one two three", None)], schema)
    rows = pack_texts(docs, FILE, 2, prompt="lead").collect()
    assert sum(r.length for r in rows) == 8 and sum(r.loss_tokens for r in rows) == 6


def test_workers_get_few_rows_at_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(3000).selectExpr("id AS doc_id", "'some text' AS text").coalesce(1)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
    try:
        for given, most in ((10_000, ROWS_AT_ONCE), (0, ROWS_AT_ONCE), (7, 7)):
            spark.conf.set(name, given)
            pack_texts(docs, FILE, end_token=2)
            assert max(r.n for r in docs.mapInArrow(sizes, "n long").collect()) == most
    finally:
        spark.conf.set(name, before)

"""Cutting texts into groups and hashing their words."""

import pyarrow as pa

from plantstream.llm import words


def test_groups_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(words, "GROUP_BYTES", 10)
    texts = ["é" * 9, None, "", "abc", "abcdefghij", "x", None]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    groups = list(words.text_groups(iter([batch.slice(0, 0), batch, batch.slice(3)])))
    ids = [i for group, _ in groups for i in group["id"].to_pylist()]
    found = [t for _, group in groups for t in group]
    assert ids == [*range(7), *range(3, 7)]
    assert found == [(texts[i] or "").encode() for i in ids]
    assert len(groups) > 3


def test_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = [b"One two  three", b"", b" \n", b"a" * 50 + b" TWO one", "é z".encode()]
    whole, bounds = words.word_hashes(texts)
    monkeypatch.setattr(words, "BLOCK_BYTES", 7)
    cut, same_bounds = words.word_hashes(texts)
    assert cut.tolist() == whole.tolist() and bounds.tolist() == same_bounds.tolist()
    assert bounds.tolist() == [0, 3, 3, 3, 6, 8]
    assert whole[0] == whole[5] and whole[1] == whole[4] and len(set(whole.tolist())) == 6

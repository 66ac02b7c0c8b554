"""Encoding and decoding against the sentencepiece library."""

import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from plantstream.llm import sentencepiece_codec as codec

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "",
    " ",
    "  a   b ",
    "\n\n x\t y  ",
    "😀é漢字 кошка naïve\x00",
    "<s> </s> <0x41> <unk>",
    "a" * 5000,
    "Internationalisation isn't understandable, 12345 67.",
    "word " * 20_000,
]


@pytest.fixture(scope="module")
def documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]


def test_merge_model_gives_the_library_s_ids(documents):
    with open(FILE, "rb") as f:
        pieces = codec.Pieces(f.read())
    texts = TEXTS + documents
    found = [x.tolist() for x in pieces.encode([t.encode() for t in texts])]
    assert found == sentencepiece.SentencePieceProcessor(model_file=FILE).encode(texts)


def test_unigram_model_reaches_the_library_s_best_score(documents):
    with open(FILE, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = 1
    for i, piece in enumerate(model.pieces):
        if piece.type in (1, 4):
            piece.score, piece.type = -8 - i / 4096, 1
    content = model.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = codec.Pieces(content)
    texts = documents[:100]
    total = lambda ids: sum(model.pieces[i].score for i in ids)
    for ids, own in zip(pieces.encode([t.encode() for t in texts]), library.encode(texts), strict=True):
        assert total(ids.tolist()) == pytest.approx(total(own), rel=1e-6)


def test_round_trip_in_tables(spark):
    rows = [(i, t, "old") for i, t in enumerate([*TEXTS, None])] + [(None, "no id", None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = codec.encode_texts(docs, FILE, ["doc_id"])
    assert encoded.where("restored").count() == len(rows)
    back = {r.doc_id: r.text for r in codec.decode_texts(encoded, FILE).collect()}
    assert all(back[i] == (t or "") for i, t, _ in rows)
    assert codec.encode_texts(docs.limit(0), FILE).count() == 0

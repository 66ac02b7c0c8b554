"""Encode and decode texts with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a word once.  At each position its output
links give every piece that ends there, and each of them relaxes the best score of that
position: the score up to the piece's start, plus its own.  The best path is the encoding.

The pieces of a unigram model may follow each other freely.  Those of a merge model (BPE)
have ranks for scores, and two of them may be neighbours only if merging their joined text
stops at just these two; with that condition the path is the one that merging the whole
word would give.  Characters without a piece become bytes.

Defined cases: a null or empty text has no ids; a literal U+2581 is decoded as a space, as
it stands for one in every SentencePiece model.  Other columns are kept.
"""

from __future__ import annotations

import os
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from plantstream.llm.tokens import WordMemory
from plantstream.llm.words import add_columns

SPACE = "▁"
_UNIGRAM = 1
_TEXT_KINDS, _BYTE = (1, 4), 6
#: Price of a character that has no piece.
MISSING = -1e6


class Pieces(WordMemory):
    """A SentencePiece model, given as the content of its file."""

    def __init__(self, content: bytes):
        super().__init__()
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.merges = model.trainer_spec.model_type != _UNIGRAM
        text = {p.piece: i for i, p in enumerate(model.pieces) if p.type in _TEXT_KINDS}
        self.names = [p.piece for p in model.pieces]
        self.scores = {name: model.pieces[i].score for name, i in text.items()}
        byte_ids = [i for i, p in enumerate(model.pieces) if p.type == _BYTE]
        self.byte_ids = np.array(byte_ids, np.uint32)
        self.content = [name.replace(SPACE, " ").encode() if name in text else b"" for name in self.names]
        for i in byte_ids:
            self.content[i] = bytes([int(self.names[i][3:5], 16)])
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for name, i in text.items():
            if not self.merges or self._merge(name) == [name]:
                # With merges one path fits, whatever its score.
                self.automaton.add_word(name, (len(name), i, 0.0 if self.merges else self.scores[name]))
        self.automaton.make_automaton()

    def _merge(self, text: str) -> list[str]:
        """Join neighbours into the piece with the best score until none can be joined."""
        parts = list(text)
        while True:
            joined = [
                (self.scores[a + b], -i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if a + b in self.scores
            ]
            if not joined:
                return parts
            i = -max(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether merging stops at these two pieces, when it starts from their text."""
        if a < 0:
            return True
        names = [self.names[a], self.names[b]]
        return self._merge("".join(names)) == names

    def best_path(self, word: str) -> list[int]:
        """Ids of the pieces of a word; -1 - n for its n-th character if that has none."""
        best = [0.0] + [-np.inf] * len(word)
        last, came = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        done, merges, known = 0, self.merges, self.neighbours
        for end, (size, piece, score) in self.automaton.iter(word):
            # Characters that no piece covers lie before this match.
            while done < end:
                done += 1
                if best[done] == -np.inf:
                    best[done], last[done], came[done] = best[done - 1] + MISSING, -done, done - 1
            stop = end + 1
            start = stop - size
            total = best[start] + score
            if total > best[stop]:
                if merges:
                    pair = last[start], piece
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = self._may_follow(*pair)
                    if not fits:
                        continue
                best[stop], last[stop], came[stop] = total, piece, start
        for at in range(done + 1, len(word) + 1):
            if best[at] == -np.inf:
                best[at], last[at], came[at] = best[at - 1] + MISSING, -at, at - 1
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at = came[at]
        return path[::-1]

    def split(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A word takes in the spaces before it; the first gets one more."""
        spaced = [b" " + t if t else t for t in texts]
        data = np.frombuffer(b"".join(spaced), np.uint8)
        at = np.cumsum([0] + [len(t) for t in spaced])
        space = data == 32
        begins = space & ~np.concatenate([[False], space[:-1]]) if len(data) else space
        begins[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(begins)
        return data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, at)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, ids = [], []
        for word in words:
            text = word.decode("utf-8", "replace").replace(" ", SPACE)
            before = len(ids)
            path = self.best_path(text)
            if min(path) >= 0:
                ids += path
                sizes.append(len(path))
                continue
            for piece in path:
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids += self.byte_ids[list(text[-piece - 1].encode())].tolist()
            sizes.append(len(ids) - before)
        return np.arange(len(words)), np.array(sizes, np.int64), np.array(ids, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids, in UTF-8."""
        return b"".join([self.content[i] for i in ids.tolist()])[1:]


_models: dict[int, Pieces] = {}


def _model(content: bytes) -> Pieces:
    """Worker processes outlive tasks, and with them the words they have met."""
    key = hash(content)
    return _models.get(key) or _models.setdefault(key, Pieces(content))


def encode_texts(docs: DataFrame, model: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ids of each ``text`` as ``ids``, and as ``restored`` whether they
    decode to that text.  ``model`` is the path of a model file, sent to the tasks."""
    content = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def encode(texts: list[bytes]) -> list[list]:
        pieces = _model(content.value)
        ids = pieces.encode(texts)
        return [
            [x.astype(np.int32) for x in ids],
            [pieces.decode(x) == t for x, t in zip(ids, texts, strict=True)],
        ]

    return add_columns(docs, "ids array<int>, restored boolean", encode, keep)


def decode_texts(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with the text of their ``ids`` as ``text``; null ids give a null text."""
    content = rows.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def decode(ids):
        pieces = _model(content.value)
        return ids.map(lambda x: None if x is None else pieces.decode(np.asarray(x)).decode("utf-8", "replace"))

    return rows.withColumn("text", decode("ids"))


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, with a check that they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model, ["doc_id"])

"""Pack tokenised texts into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments (pieces of texts) and so many tokens
that bear loss; the tokens of a prompt bear none.  Each sequence repeatedly takes the
example whose needs best match the room that is left, by the dot product of the two vectors
as shares of the limits.  When nothing fits any more, or one segment is left, a longer
example is cut to fill the gap; its rest waits for another sequence.

Every task packs the texts that it reads, from a pool of waiting ones, and ends with
sequences of falling powers of two, which need no padding.  Nothing is shuffled.  Sequence
ids hold the task's partition and a counter, so that a task that is run again gives the
same ones.

Defined cases: a null text is empty and consists of the end token alone; repeated rows and
ids are packed like any others; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.tokens import WordTokens
from plantstream.llm.words import release_memory, text_groups


@dataclass(frozen=True)
class Limits:
    """Of one sequence."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass
class Example:
    """What is left of a text: ``ids`` from position ``start``; loss begins at ``prompt``."""

    name: object
    ids: np.ndarray
    start: int = 0
    prompt: int = 0

    def loss(self, length: int) -> int:
        """Loss-bearing tokens among the next ``length`` ones."""
        return self.start + length - min(max(self.start, self.prompt), self.start + length)


Piece = tuple[Example, int, int]


class Packer:
    """A pool of waiting examples, turned into sequences of pieces (example, start, length)."""

    def __init__(self, limits: Limits, pool: int = 1024):
        self.limits, self.pool = limits, pool
        self.waiting: list[Example] = []
        self.needs = np.zeros((2 * pool, 3))
        self.tokens = 0
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)

    def add(self, example: Example) -> Iterator[list[Piece]]:
        """Take an example in; give the sequences that are full by then."""
        self._put(len(self.waiting), example)
        self.tokens += len(example.ids)
        while len(self.waiting) >= self.pool or self.tokens >= self.pool * self.limits.tokens:
            yield self._fill(self.limits.tokens)

    def finish(self) -> Iterator[list[Piece]]:
        while self.waiting:
            yield self._fill(min(self.limits.tokens, 1 << self.tokens.bit_length() - 1))

    def _put(self, i: int, example: Example) -> None:
        if i == len(self.waiting):
            self.waiting.append(example)
        self.waiting[i] = example
        left = len(example.ids) - example.start
        self.needs[i] = left, 1, example.loss(left)

    def _take(self, i: int, length: int) -> Piece:
        example = self.waiting[i]
        piece = example, example.start, length
        self.tokens -= length
        if example.start + length < len(example.ids):
            self._put(i, Example(example.name, example.ids, example.start + length, example.prompt))
        else:
            last = self.waiting.pop()
            if i < len(self.waiting):
                self._put(i, last)
        return piece

    def _fill(self, target: int) -> list[Piece]:
        room = np.minimum(self.most, [target, np.inf, np.inf])
        pieces: list[Piece] = []
        while room[0] > 0 and room[1] > 0 and self.waiting:
            needs = self.needs[: len(self.waiting)]
            match = needs @ (room / self.most**2)
            match[(needs > room).any(axis=1)] = -1
            if room[1] == 1:
                match[needs[:, 0] < room[0]] = -1
            i = int(match.argmax())
            length = int(needs[i, 0])
            if match[i] < 0:
                i = int(needs[:, 0].argmax())
                example = self.waiting[i]
                free = max(0, example.prompt - example.start)
                length = int(min(needs[i, 0], room[0], free + room[2]))
                if length == 0:
                    break
            loss = self.waiting[i].loss(length)
            pieces.append(self._take(i, length))
            room -= [length, 1, loss]
        return pieces


_PIECES = (
    "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, "
    "sequence_id long, offset long"
)
_encoders: dict[int, WordTokens] = {}
#: Rows that Spark hands to a worker at once.  They lie in the memory of both until all are packed.
ROWS_AT_ONCE = 500


def pack_texts(
    docs: DataFrame, tokenizer: str, end_token: int, limits: Limits = Limits(), prompt: str | None = None
) -> DataFrame:
    """Tokenise and pack the ``text`` of each row; one row per piece.

    ``tokenizer`` is the path of a tokenizer file, read here and sent to the tasks, and
    ``prompt`` a column with the number of leading tokens that bear no loss.  ``ids``
    holds a piece's token ids as little-endian unsigned 32-bit numbers.  The session hands
    fewer rows at once to Python from then on."""
    conf, rows_at_once = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(rows_at_once)) <= ROWS_AT_ONCE:
        conf.set(rows_at_once, ROWS_AT_ONCE)
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))
    names = [f.split()[0] for f in _PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Worker processes outlive tasks, so they keep the tokenizer but not the words.
        key = hash(content.value)
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordTokens(content.value))
        packer = Packer(limits)
        sequence = TaskContext.get().partitionId() << 33

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for example, start, length in pieces:
                    part = example.ids[start : start + length]
                    yield (
                        example.name, start, length, part.astype("<u4").tobytes(), example.loss(length),
                        len(example.ids), sequence, offset,
                    )
                    offset += length
                sequence += 1

        def batch(made: list[tuple]) -> pa.RecordBatch:
            columns = zip(*made, strict=True)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(c, pa.binary() if name == "ids" else pa.int64())
                    for name, c in zip(names, columns, strict=True)
                ],
                names,
            )

        for group, texts in text_groups(batches):
            made: list[tuple] = []
            prompts = group["prompt"].to_pylist()
            for doc_id, ids, own in zip(group["doc_id"].to_pylist(), encoder.encode(texts), prompts, strict=True):
                example = Example(doc_id, np.append(ids, np.uint32(end_token)), 0, own or 0)
                made += rows(packer.add(example))
            if made:
                yield batch(made)
        encoder.forget()
        release_memory()
        if made := list(rows(packer.finish())):
            yield batch(made)

    free = F.col(prompt) if prompt else F.lit(0)
    return docs.select("doc_id", "text", free.cast("long").alias("prompt")).mapInArrow(run, _PIECES)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(docs, tokenizer, end_token=2).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

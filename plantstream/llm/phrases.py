"""Mine phrases of two to four words that belong together, for each language.

SON partitioning finds the candidates.  The tasks are dealt to a few shards, and each shard is
mined completely, at the support divided by the number of shards: a phrase that is frequent
overall is at least that frequent in one of them.  The union of what the shards find is then
counted exactly over all texts.  Words and pairs come first; longer phrases are looked for only
where all pairs in them are frequent.

Phrases are counted as 64-bit hashes.  The candidates reach the tasks as a Bloom filter of at
most 128 MB; what it lets through by chance is counted exactly too.  Each frequent phrase is
spelled out only from texts of one hash, which was noted while counting.

Defined cases: a null text is empty, a null language is ``und``; repeated rows count as often as
they occur; a text without words adds nothing; equal scores are ranked by count, then by phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.llm.membership import collect_bitmap, filter_bits
from plantstream.llm.words import hash_spans, mix, text_groups
from plantstream.session import materialize

LONGEST = 4
#: Shards of the corpus.  More of them lower the support within a shard.
SHARDS = 6
#: Words that a task counts at once; each takes some 50 bytes.
SLICE_WORDS = 3_000_000
#: Phrase lengths that are mined together.
ROUNDS = [(1, 2), (3, LONGEST)]
#: Texts are told apart by so many hashes when phrases are spelled out.
TEXT_HASHES = 1 << 20
#: Parts in which a language is ranked before its best phrases meet.
RANK_PARTS = 64

_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP[[*b" \t", *np.flatnonzero(_BREAK)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


_BLOCK = 1 << 18


def _blocks(n: int) -> Iterator[slice]:
    """Slices of bounded size, which keep intermediate arrays small."""
    return (slice(i, min(i + _BLOCK, n)) for i in range(0, n, _BLOCK))


class Words:
    """Words of one language: their hashes, whether the next one follows in the same piece of
    text, and the hash of their text."""

    def __init__(self, hashes: np.ndarray, linked: np.ndarray, text: np.ndarray):
        self.hashes, self.linked, self.text = hashes, linked, text

    def phrases(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, the hashes of the phrases starting at each word; 0 where none can."""
        found = self.hashes.copy()
        yield 1, found
        for n in range(2, LONGEST + 1):
            last = len(found) - n + 1
            for i in _blocks(max(last, 0)):
                ends = slice(i.start + n - 1, i.stop + n - 1)
                fits = (found[i] != 0) & self.linked[i.start + n - 2 : i.stop + n - 2]
                found[i] = np.where(fits, mix(found[i] * _STEP + self.hashes[ends]), 0)
            found[max(last, 0) :] = 0
            yield n, found


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(["und" if x is None else x for x in batch["lang"].to_pylist()], object)


def _words(batch: pa.RecordBatch, texts: list[bytes]) -> Iterator[tuple[str, Words, np.ndarray, bytes]]:
    """The words of each language in a group of texts, their starts and ends, and the texts joined."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    edges = np.diff((~_GAP[data]).view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
    linked = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
    hashes = hash_spans(data, starts, ends)
    langs, of = np.unique(_languages(batch), return_inverse=True)
    sizes = np.diff(np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts])))
    owner, text = np.repeat(of, sizes), np.repeat(batch["text_hash"].to_numpy(), sizes)
    for i, lang in enumerate(langs):
        own = owner == i
        salt = mix(np.array([zlib.crc32(lang.encode("utf-8", "replace"))], np.uint64))
        yield lang, Words(mix(hashes[own] ^ salt), linked[own], text[own]), np.stack([starts[own], ends[own]]), joined


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Words]]:
    """A task's shard and its words by language, in slices of bounded size."""
    held: dict[str, list[Words]] = {}
    size = shard = 0

    def release() -> Iterator[tuple[int, Words]]:
        while held:
            parts = held.popitem()[1]
            columns = [np.concatenate([getattr(p, name) for p in parts]) for name in ("hashes", "linked", "text")]
            parts.clear()
            yield shard, Words(*columns)

    for batch, texts in text_groups(batches):
        shard = batch["shard"][0].as_py()
        for lang, words, _, _ in _words(batch, texts):
            held.setdefault(lang, []).append(words)
            size += len(words.hashes)
        if size >= SLICE_WORDS:
            yield from release()
            size = 0
    yield from release()


def _counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and how often each occurs.  Sorts them in place."""
    hashes.sort()
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    return hashes[first], np.diff(np.append(first, len(hashes)))


def _held(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which hashes a Bloom filter may hold."""
    held = hashes != 0
    for i in _blocks(len(hashes)):
        for shift in (0, 32):
            at = (hashes[i] >> np.uint64(shift)) & np.uint64(len(bitmap) * 8 - 1)
            held[i] &= (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return held


def _bloom(found: DataFrame) -> np.ndarray:
    """Bloom filter of the column ``hash``, whose halves name the bits."""
    bits = filter_bits(found.count())
    halves = F.array(F.col("hash"), F.shiftrightunsigned("hash", 32))
    slots = F.transform(halves, lambda half: half.bitwiseAND(F.lit(bits - 1)))
    return collect_bitmap(found.select(F.explode(slots).alias("slot")), bits)


def _per_task(docs: DataFrame, run: Callable, schema: str) -> DataFrame:
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(TEXT_HASHES - 1))
    shard = F.spark_partition_id() % SHARDS
    return docs.select("lang", "text", text_hash.alias("text_hash"), shard.alias("shard")).mapInArrow(run, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """lang and n, the number of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            for lang, words, _, _ in _words(batch, texts):
                yield pa.RecordBatch.from_pydict({"lang": [lang], "n": [len(words.hashes)]})

    return _per_task(docs, run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def _mine_shards(docs: DataFrame, support: int, lengths: tuple[int, int], pairs) -> DataFrame:
    """Hashes of the phrases that are frequent in some shard.  Long phrases count only where
    all pairs in them are among ``pairs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, words in _slices(batches):
            paired = None
            for n, hashes in words.phrases():
                if n == 2 and pairs is not None:
                    paired = _held(hashes, pairs.value)
                if lengths[0] <= n <= lengths[1]:
                    possible = hashes != 0
                    for i in range(n - 1 if paired is not None else 0):
                        possible[: len(possible) - i] &= paired[i:]
                    found, counts = _counted(hashes[possible])
                    yield pa.RecordBatch.from_pydict(
                        {"shard": np.full(len(found), shard, np.int32), "hash": found.view(np.int64), "a": counts}
                    )

    counts = _per_task(docs, run, "shard int, hash long, a long").groupBy("shard", "hash").agg(F.sum("a").alias("a"))
    return counts.where(F.col("a") * SHARDS >= support).select("hash").distinct()


def _count_candidates(docs: DataFrame, candidates, support: int, lengths: tuple[int, int]) -> DataFrame:
    """hash, a (the exact number of occurrences) and the hash of a text with it, for each
    candidate that reaches the support."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _slices(batches):
            for n, hashes in words.phrases():
                if lengths[0] <= n <= lengths[1]:
                    at = np.flatnonzero(_held(hashes, candidates.value))
                    found, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"hash": found.view(np.int64), "a": counts, "text_hash": words.text[at[first]]}
                    )

    counts = _per_task(docs, run, "hash long, a long, text_hash long").groupBy("hash")
    counts = counts.agg(F.sum("a").alias("a"), F.min("text_hash").alias("text_hash"))
    return counts.where(F.col("a") >= support)


def _spell(docs: DataFrame, frequent) -> DataFrame:
    """hash, lang and phrase of the phrases whose hash, with that of the text, is in a filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            for lang, words, (starts, ends), joined in _words(batch, texts):
                for n, hashes in words.phrases():
                    at = np.flatnonzero(_held(np.where(hashes != 0, hashes ^ _spread(words.text), 0), frequent.value))
                    new, first = np.unique(hashes[at], return_index=True)
                    spans = zip(starts[at[first]], ends[at[first] + n - 1], strict=True)
                    phrases = [b" ".join(joined[a:b].lower().split()).decode("utf-8", "replace") for a, b in spans]
                    yield pa.RecordBatch.from_pydict({
                        "hash": new.view(np.int64),
                        "lang": pa.array([lang] * len(new), pa.string()),
                        "phrase": pa.array(phrases, pa.string()),
                    })

    found = _per_task(docs, run, "hash long, lang string, phrase string")
    return found.groupBy("hash").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))


def _spread(text_hash: np.ndarray) -> np.ndarray:
    """A text's hash, moved to bits in both halves of a phrase's."""
    text_hash = text_hash.astype(np.uint64)
    return text_hash << np.uint64(32) | text_hash


def frequent_phrases(docs: DataFrame, support: int) -> DataFrame:
    """lang, phrase and a (occurrences) of all phrases of up to four words that occur at least
    ``support`` times in their language."""
    share = docs.sparkSession.sparkContext.broadcast
    pairs, rounds = None, []
    for lengths in ROUNDS:
        candidates = materialize(_mine_shards(docs, support, lengths, pairs), "phrase-candidates")
        counts = _count_candidates(docs, share(_bloom(candidates)), support, lengths)
        rounds.append(materialize(counts, "phrase-counts"))
        pairs = share(_bloom(rounds[-1]))
    counts = rounds[0].unionByName(rounds[1])
    spread = F.shiftleft("text_hash", 32).bitwiseOR(F.col("text_hash"))
    places = counts.select(F.col("hash").bitwiseXOR(spread).alias("hash"))
    return counts.join(_spell(docs, share(_bloom(places))), "hash").select("lang", "phrase", "a")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of phrases of two words and more.

    Cut in two, a phrase scores two million times its count over the sum of its parts' counts;
    the cut that scores lowest holds.  A phrase that mostly occurs inside one longer phrase is
    left out."""
    words = F.split("phrase", " ")
    phrases = frequent.select("lang", "phrase", "a", words.alias("words")).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"),
    )
    parts = frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    cuts = cuts.join(parts, ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) div CAST(l + r AS DECIMAL(19, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size("words") > 2)
    inner = longer.select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("n"))
    inner = inner.select("lang", "a", "words", "n", F.explode(F.expr("sequence(1, size(words) - n + 1)")).alias("i"))
    inner = inner.select("lang", "a", F.expr("array_join(slice(words, i, n), ' ')").alias("phrase"))
    inside = inner.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("inside IS NULL OR 5 * inside < 4 * a")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_phrases(docs: DataFrame, support: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: lang, rank, phrase, a (how often it
    occurs), l and r (how often its parts do), n (words of the language) and score."""
    scored = score_phrases(materialize(frequent_phrases(docs, support), "frequent-phrases"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.hash("phrase"), F.lit(RANK_PARTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    best = best.where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    best = best.where(F.col("rank") <= most).join(count_words(docs), "lang")
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in the documents of a folder."""
    return best_phrases(spark.read.parquet(f"{folder}/documents.parquet"))

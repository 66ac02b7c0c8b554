"""Link documents whose word shingles overlap, by parity sketches.

A document's set holds its distinct runs of five words.  Two documents link when the
Jaccard similarity of their sets is at least 0.8, and then the sets differ in at most a
quarter of the smaller one.  The join finds all links, without comparing all pairs:

1. A parity sketch has a number of cells that depends on the band of set sizes.  Each
   shingle's hash is XORed into one cell.  A shingle in only one of two sets changes one
   cell, so the number of differing cells never exceeds the number of differing shingles.
2. By the pigeonhole principle, two sets that differ in at most d shingles agree in a
   cell among the first d + 1, in any order that depends on the cells' content alone.
   Cells with many rare shingles come first: they hardly ever agree by chance, nor do
   they for documents that merely quote the same passage.  Which shingles are common is
   read from counts over all documents, kept in a table of fixed size; a mistake there
   costs time but no link.  Documents are joined on these cells.
3. Of all documents that share a cell, only links to the most central one are tried at
   first: the one whose cells most others share.  That keeps a group of n near copies at
   n pairs.  Where documents in a cell are still
   in different components afterwards, pairs across components are tried too, but only
   those that differ from the central document in the same shingles: see ``_pairs_across``.
4. A pair is compared by a bit sketch, whose Hamming distance again bounds the number of
   differing shingles from below, and then exactly by its shingles.

Defined cases: a text with fewer than five words has its whole sequence as one shingle; a
null, empty or blank text has none and links with nothing.  Rows without an id link with
nothing and have no component.  Rows that share an id count as one document, with
the links of all of its texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.llm.components import components
from plantstream.llm.membership import key_filter, possibly_in
from plantstream.llm.words import mix, text_groups, word_hashes
from plantstream.session import materialize

SHINGLE = 5
#: Link when 100 * intersection >= PERCENT * union.
PERCENT = 80

#: Shingles are counted in this many slots, whatever the number of documents.
COUNT_SLOTS = 1 << 22
#: Counts travel between tasks in pieces of this many slots.
COUNT_PIECE = 1 << 10

_U = np.uint64


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    words, bounds = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        rolled = mix(rolled * _U(31) + words[i : i + len(rolled)])
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= SHINGLE:
            own = np.sort(rolled[start : end - SHINGLE + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for word in words[start:end]:
                whole = mix(whole * _U(33) + word)
            yield whole
        else:
            yield np.empty(0, np.uint64)


def _band(size: int) -> int:
    """Bands of set sizes: 1-3, 4-15, 16-63, ..."""
    return (size.bit_length() - 1) // 2


@functools.cache
def _cell_names(n: int) -> np.ndarray:
    """A random-looking number for each cell, different in each band."""
    return mix(np.arange(n, dtype=np.uint64) + _U(n << 32))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_SLOTS, np.uint32)
    for _, texts in text_groups(batches):
        hashes = np.concatenate(list(shingle_sets(texts)))
        np.add.at(counts, hashes & _U(COUNT_SLOTS - 1), np.uint32(1))
    pieces = counts.reshape(-1, COUNT_PIECE)
    used = np.flatnonzero(pieces.any(axis=1))
    for part in np.array_split(used, len(used) // 1000 + 1):
        rows = [pieces[i].tobytes() for i in part]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(rows, pa.binary())], ["piece", "counts"])


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            total = totals.setdefault(piece, np.zeros(COUNT_PIECE, np.uint64))
            total += np.frombuffer(counts, np.uint32)
    rows = [total.tobytes() for total in totals.values()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int64()), pa.array(rows, pa.binary())], ["piece", "counts"]
    )


def common_slots(docs: DataFrame) -> np.ndarray:
    """For each slot, whether clearly more documents fall into it than into most others:
    some shingle there is common."""
    fields = "piece long, counts binary"
    summed = docs.select("text").mapInArrow(_count_batches, fields).repartition("piece").mapInArrow(_sum_batches, fields)
    counts = np.zeros((COUNT_SLOTS // COUNT_PIECE, COUNT_PIECE), np.uint64)
    for piece, total in summed.collect():
        counts[piece] = np.frombuffer(total, np.uint64)
    usual = float(np.median(counts))
    return counts.ravel() > usual + 8 * usual**0.5 + 8


def sketch(hashes: np.ndarray, common: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells to join on, and the bit sketch, of one set in one band.  ``common`` marks
    the shingles that many documents hold."""
    least = 4**band
    n_cells = max(2, least * 3 // 2)
    # Hashes are sorted, so those of a cell are next to each other.
    cell = ((hashes >> _U(32)) * _U(n_cells) >> _U(32)).astype(np.int64)
    counts = np.bincount(cell, minlength=n_cells)
    content = _cell_names(n_cells).copy()
    first = (np.cumsum(counts) - counts)[counts > 0]
    content[counts > 0] ^= np.bitwise_xor.reduceat(hashes, first)
    rare = np.bincount(cell[~common], minlength=n_cells)
    fullest_first = (_U(255) - np.minimum(rare, 255).astype(np.uint64)) << _U(56)
    fullest_first |= (_U(15) - np.minimum(counts, 15).astype(np.uint64)) << _U(52)
    order = fullest_first | mix(content) >> _U(12)
    most_different = len(hashes) * (100 - PERCENT) // PERCENT
    keys = np.partition(order, min(most_different, n_cells - 1))[: most_different + 1]
    width = max(64, 8 * least)
    bits = np.bincount((hashes & _U(width - 1)).astype(np.int64), minlength=width) & 1
    return keys.view(np.int64), np.packbits(bits.astype(np.uint8)).view(np.int64)


_SKETCHES = "doc_id long, own boolean, n int, low long, high long, band int, bits array<long>, cells array<long>"


def _sketch_batches(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_groups(batches):
        rows = []
        for doc_id, hashes in zip(batch["doc_id"].to_pylist(), shingle_sets(texts), strict=True):
            n = len(hashes)
            if not n:
                rows.append((doc_id, True, 0, 0, 0, None, None, None))
                continue
            low = int(np.bitwise_xor.reduce(hashes).view(np.int64))
            high = int(mix(hashes).sum(dtype=np.uint64).view(np.int64))
            own = _band(n)
            often = common[hashes & _U(COUNT_SLOTS - 1)]
            # Partners may be smaller: down to PERCENT of this set.
            for band in range(_band(-(-n * PERCENT // 100)), own + 1):
                cells, bits = sketch(hashes, often, band)
                rows.append((doc_id, band == own, n, low, high, band, bits, cells))
        names = [field.split()[0] for field in _SKETCHES.split(", ")]
        kinds = [
            pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.int64(), pa.int32(),
            pa.list_(pa.int64()),
            pa.list_(pa.int64()),
        ]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names
        )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_groups(batches):
        sets = [s.view(np.int64) for s in shingle_sets(texts)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
        )


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents with the given ids."""
    texts = docs.where(possibly_in(docs, F.col("doc_id"), key_filter(ids, "doc_id")))
    texts = texts.join(ids, "doc_id", "left_semi")
    return materialize(
        texts.mapInArrow(_set_batches, "doc_id long, shingles array<long>"), "shingle-sets"
    )


def _distance(a: str, b: str) -> F.Column:
    """Hamming distance of two bit sketches."""
    apart = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(apart, F.lit(0), lambda total, n: total + n)


def _linked(docs: DataFrame, sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (band, a, b) that link."""
    side = lambda x: sketches.select(
        "band", F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")
    )
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    near = (
        pairs.join(side("a"), ["band", "a"])
        .join(side("b"), ["band", "b"])
        .where(100 * smaller >= PERCENT * larger)
        .where(_distance("bits_a", "bits_b") * PERCENT <= smaller * (100 - PERCENT))
        .select("a", "b")
        .distinct()
    )
    near = materialize(near, "near-pairs")
    ids = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
    sets = _sets_of(docs, ids)
    of = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return (
        near.join(of("a"), "a")
        .join(of("b"), "b")
        .where(100 * common >= PERCENT * union)
        .select("a", "b")
        .distinct()
    )


def _pairs_across(docs: DataFrame, apart: DataFrame) -> DataFrame:
    """Pairs (band, a, b) across components that may link, given the documents that share a
    cell with the central document ``head``: ``apart`` (band, head, doc_id, component).

    Let X and Y be the shingles in which two sets differ from the head's.  The sets differ
    from each other in |X| + |Y| - 2 |X and Y| shingles, and linked ones in at most
    (100 - PERCENT) / (100 + PERCENT) of their summed sizes.  So X and Y must have a number
    of shingles in common, and that number is positive, as one of the two doesn't link with
    the head.  Variants of one text that were edited in different places have none.

    With the shingles of X ordered from rare to frequent, a pair that has k in common has one
    among the first |X| - k + 1 of X and |Y| - k + 1 of Y; pairs are joined on those.
    Shingles that occur in one component only can't be common and are left out of X."""
    per_size, per_change = 100 - PERCENT, 100 + PERCENT
    # An id may have several texts, so a head is told by its set as well.
    group = ["band", "head", "version"]
    sets = _sets_of(docs, apart.select("doc_id").distinct())
    heads = sets.select(
        F.col("doc_id").alias("head"), F.col("shingles").alias("middle"), F.xxhash64("shingles").alias("version")
    )
    homes = apart.where("doc_id = head").select("head", F.col("component").alias("home")).distinct()
    changes = F.concat(F.array_except("shingles", "middle"), F.array_except("middle", "shingles"))
    changed = materialize(
        apart.where("doc_id <> head")
        .join(homes, "head")
        .join(sets, "doc_id")
        .join(heads, "head")
        .select(
            *group, "doc_id", "component", (F.col("component") == F.col("home")).alias("inside"),
            F.size("shingles").alias("n"), changes.alias("changes"),
        )
        .withColumn("weight", per_change * F.size("changes") - per_size * F.col("n"))
        .withColumn("row", F.monotonically_increasing_id()),
        "changes",
    )
    # The least weight that a partner from another component can have.
    least = changed.groupBy(*group).agg(
        F.min("weight").alias("any"), F.min(F.when(~F.col("inside"), F.col("weight"))).alias("outside")
    )
    partner = F.when(F.col("inside"), F.col("outside")).otherwise(F.col("any"))
    rows = (
        changed.join(least.where("outside IS NOT NULL"), group)
        .withColumn("needed", F.ceil((F.col("weight") + partner) / (2 * per_change)).cast("int"))
        .select("row", "band", "doc_id", "component", "weight", "needed")
    )
    # One number tells a changed shingle and the head it is seen from, to move little data.
    change = F.explode(F.transform("changes", lambda x: F.xxhash64(*group, x))).alias("change")
    common = (
        changed.select("component", change)
        .groupBy("change")
        .agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("change", "times")
    )
    first = materialize(
        changed.select("row", change)
        .join(common, "change")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("times", "change"))).alias("changes"))
        .withColumn("n", F.size("changes"))
        .join(rows, "row")
        .where("n >= needed")
        .withColumn("change", F.explode(F.expr("slice(changes, 1, n - needed + 1).change")))
        .select("change", "band", "doc_id", "component", "weight", "n"),
        "rare-changes",
    )
    other = first.select(
        "change", F.col("doc_id").alias("b"), F.col("component").alias("other"),
        F.col("weight").alias("weight_b"), F.col("n").alias("n_b"),
    )
    return (
        first.withColumnRenamed("doc_id", "a")
        .join(other, "change")
        .where("a < b AND component <> other")
        .where(F.col("weight") + F.col("weight_b") <= 2 * per_change * F.least("n", "n_b"))
        .select("band", "a", "b")
        .distinct()
    )


def link_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the
    smallest id that links lead to."""
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(common_slots(docs))
    sketches = materialize(
        docs.mapInArrow(lambda batches: _sketch_batches(batches, common.value), _SKETCHES), "sketches"
    )
    sets = sketches.where("own OR n = 0").select("doc_id", "n", "low", "high")
    # Equal sets are one node, named by the smallest id.
    nodes = (
        sets.where("n > 0 AND doc_id IS NOT NULL")
        .groupBy("n", "low", "high")
        .agg(F.min("doc_id").alias("node"))
    )
    copies = (
        sets.join(nodes, ["n", "low", "high"])
        .where("doc_id <> node")
        .select("doc_id", "low", "high")
    )
    single = sketches.where("n > 0 AND doc_id IS NOT NULL").join(
        copies, ["doc_id", "low", "high"], "left_anti"
    )
    in_cell = Window.partitionBy("cell").orderBy("doc_id")
    shared = materialize(
        single.select("doc_id", "band", F.explode("cells").alias("cell"))
        .select("*", F.lag("doc_id").over(in_cell).alias("last"), F.lead("doc_id").over(in_cell).alias("next"))
        .where("last IS NOT NULL OR next IS NOT NULL")
        .drop("last", "next"),
        "shared-cells",
    )
    sizes = shared.groupBy("cell").agg(F.count("*").alias("size"))
    central = shared.join(sizes, "cell").groupBy("doc_id", "band").agg(F.sum("size").alias("weight"))
    heads = (
        shared.join(central, ["doc_id", "band"])
        .groupBy("cell")
        .agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("head"))
    )
    shared = materialize(shared.join(heads, "cell"), "shared-cells")
    pairs = shared.where("head <> doc_id").selectExpr("band", "head AS a", "doc_id AS b").distinct()
    links = materialize(_linked(docs, single, pairs), "links")
    found = components(links)

    # Pairs in a cell whose documents those links have not brought together.  Pairs with the
    # head have been tried, so it takes two others from different components.
    placed = shared.join(found, shared.doc_id == found.node, "left").select(
        "band", "cell", "head", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    split = (
        placed.where("doc_id <> head")
        .groupBy("cell")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most")
        .select("cell")
    )
    apart = placed.join(split, "cell", "left_semi").select("band", "head", "doc_id", "component")
    rest = _pairs_across(docs, materialize(apart.distinct(), "apart"))
    more = materialize(_linked(docs, single, materialize(rest, "other-pairs")), "links")
    if not more.isEmpty():
        found = components(links.union(more))
    return (
        sets.join(nodes, ["n", "low", "high"], "left")
        .join(found, "node", "left")
        .select(
            "doc_id",
            F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias(
                "component_id"
            ),
        )
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep of each component the document with the smallest id, with all its columns.
    Documents without an id stay."""
    gone = link_documents(docs).where("component_id <> doc_id").select("doc_id")
    gone = materialize(gone, "near-copies")
    hit = possibly_in(docs, F.col("doc_id"), key_filter(gone, "doc_id"))
    # The whole row travels as one column, so its names can't clash with those used here.
    tested = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce(hit, F.lit(False)).alias("hit"))
    rest = tested.where("hit").join(gone, "doc_id", "left_anti")
    return tested.where("NOT hit").unionByName(rest).select("row.*")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its set size and the component of near copies it belongs to."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"))

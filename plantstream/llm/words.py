"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z.  Hashing
whole batches with array operations costs a few nanoseconds a byte and makes no Python
object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts are hashed in groups of about this many bytes, to bound a task's memory.
GROUP_BYTES = 2_000_000
#: Words are hashed in blocks of about this many bytes, each byte taking some 40 there.
BLOCK_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = np.arange(256)
_LETTER[ord("A") : ord("Z") + 1] += 32
#: A random-looking number for each byte, the same for A-Z as for a-z.
LOWER_CODES = mix((_LETTER.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
#: The same, but telling A-Z and a-z apart.
EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_table(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each of many ranges; equal content, equal hash."""
    power, inverse = _power_table(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes, the words' starts and ends in them, and for each text the index
    of its first word; one more bound closes the last text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edges = np.diff(_SPACE[data].view(np.int8), prepend=np.int8(1))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    at = np.cumsum([0] + [len(t) + 1 for t in texts])
    return data, starts, ends, np.searchsorted(starts, at)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = LOWER_CODES
) -> np.ndarray:
    """Hashes of words given by their bounds, which rise.  ``codes`` holds a number for each byte."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES)))
        block = codes[data[begin : ends[last - 1]]]
        hashes[first:last] = range_hashes(block, starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return hashes


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the bounds of each text among them."""
    data, starts, ends, bounds = split_words(texts)
    return hash_spans(data, starts, ends), bounds


def release_memory() -> None:
    """Give memory that a worker no longer uses back to the system, for the tasks after it."""
    pa.default_memory_pool().release_unused()
    # Not every C library can do it.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_groups(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into slices of bounded text size, with their texts in UTF-8.
    A null text is read as empty.  Workers outlive tasks, so memory is given back after
    each batch."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(sizes):
            before = sizes[start - 1] if start else 0
            end = min(len(sizes), int(np.searchsorted(sizes, before + GROUP_BYTES)) + 1)
            group = batch.slice(start, end - start)
            yield group, [t or b"" for t in group[column].cast(pa.binary()).to_pylist()]
            start = end
            del group
        del batch
        release_memory()


def named(columns: Iterable[str]) -> list[Column]:
    """Columns by their exact names, which may hold dots."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in columns]


def add_columns(
    docs: DataFrame, fields: str, compute: Callable[[list[bytes]], list], keep: list[str] | None = None
) -> DataFrame:
    """Columns computed from the ``text`` of each row, beside the columns to ``keep`` (all
    by default).  They replace columns of the same names."""
    added = T.StructType.fromDDL(fields)
    names = [f.name for f in added]
    kept = [f for f in docs.schema if f.name in (keep or docs.columns) and f.name not in names]
    # Spark can't hand columns with dots in their names to Python, so they are numbered meanwhile.
    read = list(dict.fromkeys([*(f.name for f in kept), "text"]))
    short = {name: name if name == "text" else f"c{i}" for i, name in enumerate(read)}
    given = [short[f.name] for f in kept]
    fields_out = [*kept, *added]
    made = [f"c{i}" for i in range(len(fields_out))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            new = [pa.array(x, to_arrow_type(f.dataType)) for f, x in zip(added, compute(texts), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in given), *new], made)

    schema = T.StructType([T.StructField(name, f.dataType) for name, f in zip(made, fields_out, strict=True)])
    rows = docs.select(*named(read)).toDF(*short.values()).mapInArrow(run, schema)
    return rows.toDF(*(f.name for f in fields_out))

"""Lower-case runs of letters of many texts at once, as arrays of code points."""

from __future__ import annotations

import functools
import sys

import numpy as np

from plantstream.llm.words import mix, range_hashes

#: Stands for everything that isn't a letter.
GAP = 0


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


class LetterRuns:
    """The runs of letters of some UTF-8 texts: ``starts`` and ``ends`` in ``codes``, and
    for each text the index of its first run in ``bounds``, closed by one more bound."""

    def __init__(self, texts: list[bytes]):
        lower = [t.decode("utf-8", "replace").lower() for t in texts]
        points = np.frombuffer((" " + " ".join(lower) + " ").encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[points]
        edges = np.diff(letter.view(np.int8), prepend=np.int8(0))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.codes = mix(np.where(letter, points, GAP).astype(np.uint64) + np.uint64(1))
        at = np.cumsum([1] + [len(t) + 1 for t in lower])
        self.bounds = np.searchsorted(self.starts, at)

    def words(self) -> np.ndarray:
        return range_hashes(self.codes, self.starts, self.ends)

    def prefixes(self, n: int) -> np.ndarray:
        """Hashes of the runs' first n letters; of the whole run if it is shorter."""
        return range_hashes(self.codes, self.starts, np.minimum(self.ends, self.starts + n))

    def grams(self, n: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams of chosen runs, a gap on either side included, and for
        each the position of its run in ``runs``."""
        count = np.maximum(self.ends[runs] - self.starts[runs] + 3 - n, 0)
        owner = np.repeat(np.arange(len(runs)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        start = self.starts[runs][owner] - 1 + within
        return range_hashes(self.codes, start, start + n), owner


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of rows of ``values`` for each text."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]

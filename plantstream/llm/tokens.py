"""Token ids of many texts at once, for tokenizers whose tokens never span two words.

Words repeat, so each worker process keeps the ids of the words that it has met, in sorted
arrays, and runs the tokenizer on new words only.
"""

from __future__ import annotations

import os

import numpy as np

from plantstream.llm.words import EXACT_CODES, hash_spans, split_words

#: Bytes of words and ids that a worker remembers; beyond that it starts afresh.
MAX_BYTES = 64_000_000
#: New words are encoded in lines of so many, with this mark between them.
LINE, MARK = 64, b"0"


def _ranges(starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of ranges of the given sizes, one after the other."""
    total = np.cumsum(size)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - size), size)


class WordMemory:
    """Encodes texts word by word.  What a word is, and its ids, are up to the subclasses."""

    def __init__(self) -> None:
        self.forget()

    def split(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Joined bytes, starts and ends of the words, and bounds of each text among them."""
        return split_words(texts)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' positions in the order in which they were encoded, how many ids each
        one has, and all ids."""
        raise NotImplementedError

    def forget(self) -> None:
        self.pool = np.empty(1 << 16, np.uint32)
        self.used = 0
        # Large and small tables of sorted word hashes, with the place of their ids.
        self.tables = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))] * 2

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words and add them to the small table."""
        order, size, new = self.encode_words(words)
        while self.used + len(new) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        self.pool[self.used : self.used + len(new)] = new
        at = self.used + np.cumsum(size) - size
        self.used += len(new)
        self.tables[1] = self._merged(self.tables[1], (hashes[order], at, size))
        if len(self.tables[1][0]) > 50_000 + len(self.tables[0][0]) // 4:
            self.tables = [self._merged(*self.tables), tuple(x[:0] for x in self.tables[1])]

    @staticmethod
    def _merged(a: tuple, b: tuple) -> tuple:
        hashes = np.concatenate([a[0], b[0]])
        order = np.argsort(hashes, kind="stable")
        return hashes[order], *(np.concatenate([x, y])[order] for x, y in zip(a[1:], b[1:], strict=True))

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each word are, how many, and whether it is known."""
        at, size = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        known = np.zeros(len(hashes), bool)
        for names, places, sizes in self.tables:
            if len(names):
                i = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
                hit = names[i] == hashes
                at[hit], size[hit] = places[i[hit]], sizes[i[hit]]
                known |= hit
        return at, size, known

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        data, starts, ends, bounds = self.split(texts)
        hashes, first, of = np.unique(
            hash_spans(data, starts, ends, EXACT_CODES), return_index=True, return_inverse=True
        )
        held = sum(column.nbytes for table in self.tables for column in table)
        if held + self.pool.nbytes > MAX_BYTES:
            self.forget()
        at, size, known = self._find(hashes)
        if not known.all():
            new = first[~known]
            joined = data.tobytes()
            self._learn(hashes[~known], [joined[a:b] for a, b in zip(starts[new], ends[new], strict=True)])
            at, size, known = self._find(hashes)
        ids = self.pool[_ranges(at[of], size[of])]
        total = np.concatenate([[0], np.cumsum(size[of])])[bounds]
        return [ids[a:b] for a, b in zip(total[:-1], total[1:], strict=True)]


class WordTokens(WordMemory):
    """A word-level tokenizer, given as the content of its JSON file.  Its words end at white
    space, and every digit is a word of its own."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        (self.mark,) = self._ids([MARK])[0]

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [t.decode("utf-8", "replace") for t in texts]
        found = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marked = np.array([MARK in w for w in words])
        plain, alone = np.flatnonzero(~marked), np.flatnonzero(marked)
        lines = [plain[i : i + LINE] for i in range(0, len(plain), LINE)]
        sizes, ids = [], []
        for own in self._ids([(b" " + MARK + b" ").join([words[i] for i in line]) for line in lines]):
            ends = np.flatnonzero(np.append(own, self.mark) == self.mark)
            sizes.append(np.diff(ends, prepend=-1) - 1)
            ids.append(own[own != self.mark])
        single = self._ids([words[i] for i in alone])
        sizes.append(np.array([len(x) for x in single], np.int64))
        return np.concatenate([plain, alone]), np.concatenate(sizes), np.concatenate([*ids, *single])

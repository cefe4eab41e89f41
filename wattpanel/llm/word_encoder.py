"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from wattpanel.llm.words import SPACE, word_hashes

_U = np.uint64
_SLOTS = 1 << 20
_POOL = 1 << 22
# What a byte can be for the cuts between words: white space, an ASCII letter, or ASCII punctuation
# other than the apostrophe, which may belong to the letters after it. All else is never cut.
_KIND = np.full(256, 3, np.uint8)
_KIND[SPACE] = 0
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = 2


class WordEncoder:
    """Encode texts with a word-level BPE tokenizer that drops white space, such as word_bpe_49k.json.

    Such a tokenizer never merges across white space, nor between ASCII letters and punctuation, so a
    text's ids are its words' ids in a row. A word's ids stay in a table of fixed size under its
    64-bit hash; a word that lost its place there is encoded again. Strings of special tokens in a text
    count as ordinary text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._clear()

    def _clear(self) -> None:
        self._keys, self._first, self._size = np.zeros(_SLOTS, _U), np.zeros(_SLOTS, np.int64), np.zeros(_SLOTS, np.int64)
        self._pool, self._used = np.zeros(1 << 16, np.uint32), 0

    def _encode(self, words: list[str]) -> list[list[int]]:
        """A word of ASCII letters is one piece for the model; others go through the whole tokenizer."""
        model, plain = self._tokenizer.model, [w.isascii() and w.isalpha() for w in words]
        rest = iter(self._tokenizer.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w.lower())] if p else next(rest).ids for w, p in zip(words, plain, strict=True)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's offset among them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self._used > _POOL:
            self._clear()
        kind = _KIND[data]
        cut = np.ones(len(data) + 1, bool)
        a, b = kind[:-1], kind[1:]
        cut[1:-1] = (a == 0) | (b == 0) | (a + b == 3) & (a != 3) & (b != 3)
        cut[offsets] = True
        starts, ends = np.flatnonzero(cut[:-1] & (kind > 0)), np.flatnonzero(cut[1:] & (kind > 0)) + 1
        words, at, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        slot = (words & _U(_SLOTS - 1)).astype(np.int64)
        first, size = self._first[slot], self._size[slot]
        new = np.flatnonzero((self._keys[slot] != words) | (size == 0))
        if len(new):
            text = data.tobytes()
            ids = self._encode([text[i:j].decode() for i, j in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
            size[new] = [len(x) for x in ids]
            first[new] = self._used + np.cumsum(size[new]) - size[new]
            flat = np.array([i for x in ids for i in x], np.uint32)
            if self._used + len(flat) > len(self._pool):
                self._pool = np.concatenate([self._pool[: self._used], np.zeros(len(flat) + len(self._pool), np.uint32)])
            self._pool[self._used : self._used + len(flat)] = flat
            self._used += len(flat)
            self._keys[slot[new]], self._first[slot[new]], self._size[slot[new]] = words[new], first[new], size[new]
        sizes = size[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._pool[np.repeat(first[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per process, which keeps its words from task to task."""
    return WordEncoder(path)

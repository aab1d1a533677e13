"""Token ids of whole texts, encoding each distinct word of a task once.

A tokenizer that never lets a token reach across a gap between words gives a text the ids of its
words, one after the other. The texts here are cut where that holds, equal words are found by a
64-bit hash, and only words not met before go to the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from linkstats.llm.words import NON_SPACE, Block, byte_sums, span_hashes, split_words

#: Distinct words a task remembers before it starts afresh.
REMEMBERED = 500_000
#: First bytes of the characters outside ASCII that count as white space, and of many others.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class TokenizerFile:
    """A ``tokenizers`` JSON file with a memory of encoded words.

    ``keeps_space`` tells how the tokenizer treats white space: a byte-level one puts a single space
    into the token after it; one that drops white space ignores it.
    """

    def __init__(self, path: str, keeps_space: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_space = keeps_space
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of encoded pieces, ascending
        self.place = np.zeros(0, np.int32)  # their numbers in the order of encoding
        self.ids = np.zeros(1 << 16, np.uint32)
        self.end = np.zeros(1 << 16, np.int64)

    def _pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of the pieces to encode apart, and where each text's pieces begin."""
        data, bounds = block.data, block.bounds
        if not self.keeps_space:
            words = split_words(block, lower=False)
            return words.start, words.end, words.hashes, words.first
        solid, wide = NON_SPACE[data], _WIDE_SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[3:-1] = (data[3:-1] == 0x20) & solid[2:-2] & solid[4:] & ~(wide[4:] | wide[1:-3] | wide[:-4])
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        cut[inner - 1] = False  # a text's last byte stays with its word
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))[: len(start)]
        return start, end, span_hashes(byte_sums(data), start, end), np.searchsorted(start, bounds)

    def _look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The remembered place of each piece, after encoding the new ones."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != distinct[at < len(self.known)]
        if new.any():
            self._encode_new(data, start[first[new]], end[first[new]])
            numbers = np.arange(len(self.known), len(self.known) + np.count_nonzero(new), dtype=np.int32)
            self.known, self.place = np.insert(self.known, at[new], distinct[new]), np.insert(self.place, at[new], numbers)
            at = np.searchsorted(self.known, distinct)
        return self.place[at][which]

    def _encode_new(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Append the ids of new pieces to the remembered ones."""
        known = len(self.known)
        used = int(self.end[known - 1]) if known else 0
        for at in range(0, len(start), 10_000):
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start[at : at + 10_000], end[at : at + 10_000])]
            coded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = used + np.cumsum([len(x) for x in coded])
            while known + len(coded) > len(self.end):
                self.end = np.concatenate([self.end, np.zeros_like(self.end)])
            while sizes[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[used : sizes[-1]] = [i for x in coded for i in x]
            self.end[known : known + len(coded)] = sizes
            known, used = known + len(coded), int(sizes[-1])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's ids."""
        start, end, hashes, first = self._pieces(block)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(first), np.int64)
        place = self._look_up(block.data, start, end, hashes)
        to = self.end[place]
        size = to - np.where(place > 0, self.end[place - 1], 0)
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(to - total[1:], size) + np.arange(total[-1])]
        return ids, total[first]

    def count(self, block: Block) -> np.ndarray:
        """The number of ids of each text."""
        start, end, hashes, first = self._pieces(block)
        if not len(start):
            return np.zeros(len(first) - 1, np.int64)
        place = self._look_up(block.data, start, end, hashes)
        size = self.end[place] - np.where(place > 0, self.end[place - 1], 0)
        return np.diff(np.concatenate([[0], np.cumsum(size)])[first])


@lru_cache(maxsize=2)
def tokenizer(path: str, keeps_space: bool) -> TokenizerFile:
    """The tokenizer of a file, loaded once in each Python worker."""
    return TokenizerFile(path, keeps_space)

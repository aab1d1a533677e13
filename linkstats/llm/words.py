"""Words of whole texts as numpy arrays, for a block of documents at once.

The operators of this package read Arrow batches in Spark tasks. ``text_blocks`` cuts a batch into
blocks of half a megabyte of text, so a task's memory follows its longest document and not its
share of the table; ``split_words`` finds the words of a block and a 64-bit hash of each.

Null texts are empty texts. Both word rules work on UTF-8 bytes, where every byte of a character
outside ASCII is above 0x7F, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5

#: Bytes of a word: everything but ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of a word: ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Block(NamedTuple):
    """Some rows of a batch with their texts end to end; text i is data[bounds[i]:bounds[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in reading order; those of text i are first[i]:first[i + 1]. start and end are byte positions."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one, so equal results mean equal inputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The batches' rows in blocks of at most ``max_bytes`` of text, or one longer text alone."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        n = len(texts)
        if not n:
            continue
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
            at = to


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]), dtype=np.uint64) for b in (_BASE, inverse))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any stretch of the data."""
    up, _ = _powers(1 << max(19, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from start to end; equal bytes have equal hashes wherever they stand."""
    _, down = _powers(1 << max(19, (len(sums) - 1).bit_length()))
    return mix((sums[end] - sums[start]) * down[start])


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def split_words(block: Block, kind: np.ndarray = NON_SPACE, lower: bool = True) -> Words:
    """The words of each text: longest runs of bytes of the given kind, A-Z in lower case if asked."""
    data, bounds = block.data, block.bounds
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts + 1]  # a text's first byte never continues the text before
    closes[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = byte_sums(_LOWER[data] if lower else data)
    return Words(start, end, np.searchsorted(start, bounds), span_hashes(sums, start, end))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n neighbouring words; shorter input gives nothing."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mix(total)

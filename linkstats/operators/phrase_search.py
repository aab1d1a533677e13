"""Which phrases of a dictionary does each text contain? By substring, for dictionaries and texts of any size.

A text has few substrings that are phrases, but no equi-join can pick them out. So each phrase, with some of its
beginnings, sets bits in a bitmap of bounded size, and tasks look up the substrings of their texts there: a
beginning that no phrase has ends the search at its place. What passes is a phrase, or rarely some other
substring that falls on the same bit, so callers join it with the dictionary. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions.text import MAX_NGRAM

# Lengths in bytes of the beginnings that are looked up, and how much text is searched at a time.
BEGINNINGS = (4, 6, 8, 11, 16, 24, 32, 64)
WINDOW = 1 << 18
# Size of the bitmap: bits for each phrase, and powers of two it stays between (4 KB and 32 MB).
BITS_PER_PHRASE = 256
LEAST_BITS, MOST_BITS = 15, 28

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASKS = np.array([1 << i for i in range(8)], np.uint8)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Hashes:
    """Hashes of any substrings of ``data``, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        size = 1 << int(len(data)).bit_length()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(_BASE, size)[: len(data)], out=self.sums[1:])
        self.unshift = _powers(_INVERSE, size)

    def of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What :meth:`bits` needs of the places ``at``."""
        return at, self.sums[at], self.unshift[at]

    def bits(self, places: tuple, length: np.ndarray | int, whole: bool, n_bits: int) -> np.ndarray:
        """The bit of the substring at each place, as a whole phrase or as the beginning of one."""
        at, before, unshift = places
        h = self.sums[at + length]
        h -= before
        h *= unshift
        h ^= h >> np.uint64(32)
        h += np.asarray(2 * length + whole).astype(np.uint64)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h >>= np.uint64(64 - n_bits)
        return h.view(np.int64)


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins, with the end of the last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """Lists of the values of owners 0 to ``n`` - 1."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values.take(pa.array(np.argsort(owner, kind="stable"))))


def _phrase_bits(phrases: pa.Array, n_bits: int, beginnings: tuple[int, ...]) -> pa.Array:
    """The bits that each phrase and its ``beginnings`` set, counted from 1."""
    data, bounds = _utf8(phrases)
    hashes, size = _Hashes(data), np.diff(bounds)
    owners = [np.flatnonzero(size > 0)]
    bits = [hashes.bits(hashes.of(bounds[owners[0]]), size[owners[0]], True, n_bits)]
    for length in beginnings:
        owners.append(np.flatnonzero(size >= length))
        bits.append(hashes.bits(hashes.of(bounds[owners[-1]]), length, False, n_bits))
    return _lists(np.concatenate(owners), pa.array(np.concatenate(bits) + 1), len(phrases))


def _distinct(found: pa.Table) -> pa.Table:
    return found.group_by(["text", "phrase"], use_threads=False).aggregate([])


def _cut(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The substrings of ``data`` from ``start``, ``length`` bytes each."""
    offsets = np.concatenate([[0], np.cumsum(length)])
    taken = data[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)])


def _known(data: np.ndarray, starts: np.ndarray, bitmap: np.ndarray, lengths: list[int], n_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and length of the substrings that begin where ``starts`` is true and have a length in ``lengths`` and their bits in ``bitmap``."""
    longest = max(lengths, default=0)
    steps = sorted({(b, False) for b in BEGINNINGS if b <= longest} | {(n, True) for n in lengths})
    for begin in range(0, len(data) if longest else 0, WINDOW):
        part = data[begin : begin + WINDOW + longest]
        hashes = _Hashes(np.append(part, np.zeros(longest, np.uint8)))
        places = hashes.of(np.flatnonzero(starts[begin : min(begin + WINDOW, len(data))]))
        found, sizes = [], []
        for length, whole in steps:
            bit = hashes.bits(places, length, whole, n_bits)
            known = np.flatnonzero(bitmap[bit >> 3] & _MASKS[bit & 7])
            if whole:
                found.append(places[0][known] + begin)
                sizes.append(np.full(len(known), length))
            else:
                places = tuple(x[known] for x in places)
        yield np.concatenate(found), np.concatenate(sizes)


def _search(texts: pa.Array, bitmap: np.ndarray, lengths: list[int], n_bits: int) -> pa.Array:
    """The distinct substrings of each text that have a length in ``lengths`` and their bits in ``bitmap``."""
    data, bounds = _utf8(texts)
    found = [pa.table({"text": pa.array([], pa.int64()), "phrase": pa.array([], pa.string())})]
    first = np.append((data & 0xC0) != 0x80, True)  # a character begins here
    for start, size in _known(data, first, bitmap, lengths, n_bits):
        text = np.searchsorted(bounds, start, "right") - 1
        inside = np.flatnonzero(start + size <= bounds[text + 1])
        inside = inside[first[start[inside] + size[inside]]]
        found.append(_distinct(pa.table({"text": text[inside], "phrase": _cut(data, start[inside], size[inside])})))
    once = _distinct(pa.concat_tables(found))
    return _lists(once["text"].to_numpy(), once["phrase"].combine_chunks(), len(texts))


def _search_runs(texts: pa.Array, bitmap: np.ndarray, lengths: list[int], n_bits: int, most_words: int) -> pa.Array:
    """The runs of whole words, parted by single spaces, that have their bits in ``bitmap``, with their places."""
    data, bounds = _utf8(texts)
    space = data == ord(" ")
    starts, ends = np.append(True, space), np.append(space, True)
    starts[bounds] = ends[bounds] = True
    before = np.append(0, np.cumsum(space))  # spaces before each byte
    owners, parts = [np.zeros(0, np.int64)], []
    for start, size in _known(data, starts, bitmap, lengths, n_bits):
        text = np.searchsorted(bounds, start, "right") - 1
        inside = np.flatnonzero(start + size <= bounds[text + 1])
        inside = inside[ends[start[inside] + size[inside]]]
        start, size, text = start[inside], size[inside], text[inside]
        n_words = before[start + size] - before[start] + 1
        few = np.flatnonzero(n_words <= most_words)
        start, size, text = start[few], size[few], text[few]
        owners.append(text)
        parts.append((before[start] - before[bounds[text]] + 1, n_words[few], _cut(data, start, size)))
    at, n_words = (np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]).astype(np.int32) for i in (0, 1))
    mention = pa.concat_arrays([pa.array([], pa.string()), *(p[2] for p in parts)])
    return _lists(np.concatenate(owners), pa.StructArray.from_arrays([pa.array(at), pa.array(n_words), mention], ["start", "n_words", "mention"]), len(texts))


def _bitmap(phrases: DataFrame, beginnings: tuple[int, ...] = BEGINNINGS) -> tuple[Broadcast, list[int], int]:
    """The bitmap of ``phrases``, their distinct lengths in bytes, and the power of two that is the bitmap's size."""
    size = phrases.agg(F.count("mention").alias("n"), F.collect_set(F.octet_length("mention")).alias("lengths")).first()
    n_bits = min(max((size["n"] * BITS_PER_PHRASE).bit_length(), LEAST_BITS), MOST_BITS)
    set_bits = F.arrow_udf(lambda mention: _phrase_bits(mention, n_bits, beginnings), "array<bigint>")
    bit = phrases.select(F.explode(set_bits("mention")).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((1 << n_bits - LEAST_BITS, 1 << LEAST_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = phrases.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))
    lengths = sorted(n for n in size["lengths"] if n)
    return shared, lengths, n_bits


def _among(texts: pa.Array, bitmap: np.ndarray, n_bits: int) -> pa.Array:
    data, bounds = _utf8(texts)
    hashes, size = _Hashes(data), np.diff(bounds)
    bit = hashes.bits(hashes.of(bounds[:-1]), size, True, n_bits)
    return pa.array((bitmap[bit >> 3] & _MASKS[bit & 7] != 0) | (size == 0))


def may_be_among(text: Column, phrases: DataFrame) -> Column:
    """Whether ``text`` as a whole is in the column ``mention`` of ``phrases``; rarely true for others, and for empty text.

    It thins out a large table before its join with ``phrases``, which should be a stored table.
    """
    shared, _, n_bits = _bitmap(phrases, ())
    return F.arrow_udf(lambda texts: _among(texts, shared.value, n_bits), "boolean")(text)


def contained_phrases(text: Column, phrases: DataFrame) -> Column:
    """The distinct substrings of ``text`` that are in the column ``mention`` of ``phrases``, and rarely some others.

    ``phrases`` is read twice at once, so it should be a stored table. The driver holds the bitmap and the
    distinct lengths of the phrases, not the phrases.
    """
    shared, lengths, n_bits = _bitmap(phrases)
    return F.arrow_udf(lambda texts: _search(texts, shared.value, lengths, n_bits), "array<string>")(text)


def contained_runs(words: Column, phrases: DataFrame, most_words: int = MAX_NGRAM) -> Column:
    """The runs of up to ``most_words`` of ``words`` that, joined by spaces, are in ``phrases``, and rarely some others.

    An array of ``start`` (from 1), ``n_words`` and ``mention``. Words are not empty and have no spaces. As for
    :func:`contained_phrases`, ``phrases`` should be a stored table.
    """
    shared, lengths, n_bits = _bitmap(phrases)
    runs = lambda texts: _search_runs(texts, shared.value, lengths, n_bits, most_words)
    return F.arrow_udf(runs, "array<struct<start:int,n_words:int,mention:string>>")(F.array_join(words, " "))

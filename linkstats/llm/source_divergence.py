"""How the sources of a corpus differ in the words they use.

Texts are counted by white-space chunk first, since the same chunks return all the time. Each distinct
chunk of the corpus is then split into its terms once, and the terms are joined back to the counts. Term
frequencies with one added to every count are compared between the sources of a language, and between each
source and its language, in whole billionths, so results are exact and don't depend on the order of sums.

Counts travel as packed rows, many words to each, dealt by the hash of the word. What is equal was added up
before, so a frequent word sends one count per task and source and not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.llm.tables import grouped, numbers, planes, stored
from linkstats.llm.words import Block, lower_case, mix, split_words, text_blocks

#: Bytes of a term: ASCII letters and characters outside ASCII.
LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Documents of its language that a term must be in.
DOCUMENTS = 3
SCALE = 1_000_000_000
#: Term counts that are compared in one task.
COUNTS_PER_TASK = 200_000
BLOCK_BYTES = 4 << 20
#: Least number of buckets that words are dealt into; a task holds one at a time.
BUCKETS = 1024
PACKED = "bucket long, words binary, fresh binary, langs array<string>, sources array<string>, source binary, n binary, document binary"
COMPARED = "lang string, source string, part string, item string, value long"


class Counts(NamedTuple):
    """Words as stretches of ``data``, and how often each source has them.

    An entry names a word, a source, the occurrences and a document. A word has up to ``DOCUMENTS`` entries
    for one source, each with another document; only the first of them counts occurrences.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    sources: list[tuple[str, str]]
    word: np.ndarray
    source: np.ndarray
    n: np.ndarray
    document: np.ndarray


def _distinct(keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key and document, the places in it where a key begins, and each row's place among its key's distinct documents, -1 for repeats."""
    order = np.lexsort((document, keys))
    keys, document = keys[order], document[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    fresh = new | np.append(True, document[1:] != document[:-1])[: len(keys)]
    first, place = np.flatnonzero(new), np.cumsum(fresh)
    place -= np.repeat(place[first], np.diff(np.append(first, len(keys))))
    return order, first, np.where(fresh, place, -1)


def _added_up(counts: Counts) -> Counts:
    """The counts with one set of entries for each word and source."""
    if not len(counts.word):
        return counts
    order, first, place = _distinct(mix(counts.hashes[counts.word] + counts.source.astype(np.uint64)), counts.document)
    n = np.zeros(len(order), np.int64)
    n[first] = np.add.reduceat(counts.n[order], first)
    kept = (place >= 0) & (place < DOCUMENTS)
    order = order[kept]
    return counts._replace(word=counts.word[order], source=counts.source[order], n=n[kept], document=counts.document[order])


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of data one after the other, a space after each, and where each begins."""
    bounds = np.concatenate([[0], np.cumsum(end - start + 1)])
    at = np.repeat(start - bounds[:-1], end - start + 1) + np.arange(bounds[-1])
    out = data[np.minimum(at, len(data) - 1)] if len(at) else data[:0].copy()
    out[bounds[1:] - 1] = 0x20
    return out, bounds


def _pack(counts: Counts, buckets: int) -> Iterator[pa.RecordBatch]:
    """Added-up counts as one row for each bucket of words."""
    counts = _added_up(counts)
    if not len(counts.word):
        return
    hashes = counts.hashes[counts.word]
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((hashes, bucket))
    hashes, bucket, word = hashes[order], bucket[order], counts.word[order]
    source, n, document = counts.source[order], counts.n[order], counts.document[order]
    fresh = np.append(True, hashes[1:] != hashes[:-1])
    words, bounds = _joined(counts.data, counts.start[word[fresh]], counts.end[word[fresh]])
    cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
    known = np.concatenate([[0], np.cumsum(fresh)])
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        used, own = np.unique(source[a:b], return_inverse=True)
        names = [counts.sources[i] for i in used]
        text = words[bounds[known[a]] : bounds[known[b]]].tobytes()
        rows.append((int(bucket[a]), text, fresh[a:b].tobytes(), [x for x, _ in names], [x for _, x in names], planes(own), planes(n[a:b]), planes(document[a:b])))
    columns = zip(*rows)
    types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()), *[pa.binary()] * 3]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in PACKED.split(", ")])


def _unpack(rows: pa.Table) -> Counts:
    """The counts of one bucket from all tasks."""
    rows = rows.to_pylist()
    data = np.frombuffer(b"".join(r["words"] for r in rows), np.uint8)
    words = split_words(Block(None, data, np.array([0, len(data)])), lower=False)
    word = np.cumsum(np.concatenate([np.frombuffer(r["fresh"], bool) for r in rows])) - 1
    number, source = {}, []
    for r in rows:
        own = [number.setdefault(name, len(number)) for name in zip(r["langs"], r["sources"])]
        source.append(np.array(own)[numbers(r["source"])])
    n, document = (np.concatenate([numbers(r[c]) for r in rows]) for c in ("n", "document"))
    return Counts(data, words.start, words.end, words.hashes, list(number), word, np.concatenate(source), n, document)


def _count_chunks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """How often each source has each white-space chunk."""
    document = TaskContext.get().partitionId() << 40
    for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
        words, n = split_words(block, lower=False), len(block.rows)
        text = np.repeat(np.arange(n), np.diff(words.first))
        names = list(zip(block.rows.column("lang").to_pylist(), block.rows.column("source").to_pylist()))
        number = {name: i for i, name in enumerate(dict.fromkeys(names))}
        source = np.array([number[name] for name in names])[text]
        yield from _pack(Counts(block.data, words.start, words.end, words.hashes, list(number), np.arange(len(text)), source, np.ones(len(text), np.int64), document + text), buckets)
        document += n


def _split_chunks(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The counts of terms from those of chunks: each distinct chunk is split once, then joined to its counts."""
    for rows in grouped(batches, "bucket"):
        chunks = _unpack(rows)
        _, one, which = np.unique(chunks.hashes, return_index=True, return_inverse=True)
        data, bounds = _joined(chunks.data, chunks.start[one], chunks.end[one])
        data = lower_case(data)
        terms = split_words(Block(None, data, np.array([0, len(data)])), LETTERS, lower=False)
        first = np.searchsorted(terms.start, bounds)
        chunk = which[chunks.word]
        times = np.diff(first)[chunk]
        entry = np.repeat(np.arange(len(chunk)), times)
        term = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times) + first[chunk[entry]]
        yield from _pack(Counts(data, terms.start, terms.end, terms.hashes, chunks.sources, term, chunks.source[entry], chunks.n[entry], chunks.document[entry]), buckets)


def _kept_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of the terms that enough documents of a language have."""
    for rows in grouped(batches, "bucket"):
        counts = _added_up(_unpack(rows))
        langs = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in counts.sources))}
        lang = np.array([langs[name] for name, _ in counts.sources])[counts.source]
        order, first, place = _distinct(mix(counts.hashes[counts.word] + lang.astype(np.uint64)), counts.document)
        enough = np.repeat(np.maximum.reduceat(place, first) >= DOCUMENTS - 1, np.diff(np.append(first, len(order))))
        kept = order[enough]
        kept = kept[counts.n[kept] > 0]
        a, b = counts.start[counts.word[kept]].tolist(), counts.end[counts.word[kept]].tolist()
        data = counts.data.tobytes()
        names = [counts.sources[i] for i in counts.source[kept].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in names], pa.string()), pa.array([x for _, x in names], pa.string()), pa.array([data[i:j].decode() for i, j in zip(a, b)], pa.string()), pa.array(counts.n[kept])],
            ["lang", "source", "term", "n"],
        )


def source_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each kept term in each source of each language: ``lang, source, term, n``.

    A term is kept in a language where at least ``DOCUMENTS`` of its documents have it. That needs no more
    than so many different documents of each word, whatever number has it.
    """
    buckets = max(BUCKETS, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_word = lambda rows: rows.repartition("bucket").sortWithinPartitions("bucket")
    chunks = by_word(docs.mapInArrow(partial(_count_chunks, buckets=buckets), PACKED))
    terms = by_word(chunks.mapInArrow(partial(_split_chunks, buckets=buckets), PACKED))
    return terms.mapInArrow(_kept_terms, "lang string, source string, term string, n long")


def _share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Smoothed frequencies in whole billionths, exact for counts of any size."""
    if count.size and int(count.max()) >= 1 << 33:
        count = count.astype(object)
    return (1 + SCALE * (count + 1) // total).astype(np.int64)


def _compare(top: int):
    """Comparison of one part of a language's terms between all its sources."""

    def compare(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
        names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
        n_terms = sources["n_terms"][0].as_py()
        of = totals + n_terms
        coded = counts["term"].combine_chunks().dictionary_encode()
        term, n = coded.indices.to_numpy(), counts["n"].to_numpy()
        source = pc.index_in(counts["source"].combine_chunks(), value_set=names).to_numpy()
        order = np.argsort(term, kind="stable")
        term, n, source = term[order], n[order], source[order]
        pairs = np.zeros((len(names), len(names)), np.int64)
        found_source, found_term, found_value = [], [], []
        step = max(1, 1_000_000 // len(names))
        for at in range(0, len(coded.dictionary), step):
            a, b = np.searchsorted(term, [at, at + step])
            count = np.zeros((min(step, len(coded.dictionary) - at), len(names)), np.int64)
            count[term[a:b] - at, source[a:b]] = n[a:b]
            p = _share(count, of)
            for k in range(len(names)):
                pairs[k] += ((p[:, k : k + 1] - p) ** 2 // p).sum(axis=0)
            q = _share(count.sum(axis=1, keepdims=True), int(totals.sum()) + n_terms)
            t, s = np.nonzero((count > 0) & (p > q))
            found_source.append(s)
            found_term.append(t + at)
            found_value.append((p[t, s] - q[t, 0]) ** 2 // q[t, 0])
        rows = [(k, "pair", j, int(pairs[k, j])) for k in range(len(names)) for j in range(len(names)) if k != j]
        names = names.to_pylist()
        out = [(names[k], part, names[j], value) for k, part, j, value in rows]
        if found_source:
            s, t, value = map(np.concatenate, (found_source, found_term, found_value))
            item = np.array(coded.dictionary.to_pylist(), object)
            rank = np.empty(len(item), np.int64)
            rank[np.argsort(item)] = np.arange(len(item))
            order = np.lexsort((rank[t], -value, s))
            s, t, value = s[order], t[order], value[order]
            best = np.arange(len(s)) - np.searchsorted(s, s) < top
            out += zip([names[k] for k in s[best]], ["term"] * int(best.sum()), item[t[best]], value[best].tolist())
        columns = list(zip(*out)) or [[]] * 4
        lang = pa.array([key[0].as_py()] * len(out), pa.string())
        return pa.table([lang, *[pa.array(c, pa.string()) for c in columns[:3]], pa.array(columns[3], pa.int64())], names=["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(docs: DataFrame, top: int = 200) -> DataFrame:
    """How far each source's words are from those of the other sources and of its whole language.

    With p a term's share in the source and q that in what it is compared with, both in billionths after one
    was added to every count, a term's distance is ``(p - q)^2 / q``, rounded down. ``part`` is ``pair``
    for the sum of all kept terms' distances to another source of the language (``item``), or ``term`` for a
    single term that the source uses more than its language does; only the ``top`` terms of a source are
    given. ``value`` is the distance and ``rank`` its place, ties by item.

    Null texts, languages and sources are empty strings. Each row is a document of its own, repeated ones too.
    A source without terms is compared like any other; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(source_terms(docs), "source_terms")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), (1 + F.floor(F.count(F.lit(1)) / COUNTS_PER_TASK)).alias("tasks"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    sources = sources.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.explode(F.sequence(F.lit(1), F.coalesce("tasks", F.lit(1)))).alias("task"))
    counts = counts.join(sizes, "lang").select("lang", (1 + F.pmod(F.xxhash64("term"), "tasks")).alias("task"), "source", "term", "n")
    parts = counts.groupBy("lang", "task").cogroup(sources.groupBy("lang", "task")).applyInArrow(_compare(top), COMPARED)
    values = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where(f"part = 'pair' or rank <= {top}")

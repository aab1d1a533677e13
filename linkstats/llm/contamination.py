"""Benchmark passages in a corpus, found through a positional inverted index.

The index has one row per block of documents: the block's terms and, for each, the ascending
positions where it stands. It is stored once and can answer any number of test sets. A phrase is
looked up from its rarest term in the block: that term's positions, shifted to the phrase's start, are
intersected with the shifted lists of the next rarest term and so on, so most phrases end at a term
that the block lacks. Blocks are independent; nothing but the matches is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.tables import stored
from linkstats.llm.words import ALPHANUMERIC, split_words, text_blocks

#: Benchmark text that one pass over the index looks for; a larger benchmark takes several passes.
QUERY_BYTES = 8 << 20
CANDIDATES = 1 << 20
INDEX = "doc_ids array<long>, first array<long>, terms binary, counts binary, postings binary"
MATCH = "block long, row int, item_id string, start long, end long, exact boolean"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = split_words(block, ALPHANUMERIC)
        postings = np.argsort(words.hashes, kind="stable")
        terms, counts = np.unique(words.hashes, return_counts=True)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_ids": pa.array([block.rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "first": pa.array([words.first.tolist()], pa.list_(pa.int64())),
                "terms": [terms.tobytes()],
                "counts": [counts.astype(np.uint32).tobytes()],
                "postings": [postings.astype(np.uint32).tobytes()],
            }
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Store the positional index of ``docs`` (``doc_id, text``) and return it, with a number for each block."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.mapInArrow(_index, INDEX).withColumn("block", F.monotonically_increasing_id()), "index")


class Phrases:
    """The windows of some benchmark items: ``size`` consecutive words, or all words of a shorter item."""

    def __init__(self, items: list[tuple[str, str | None]], size: int) -> None:
        rows = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
        self.ids = [i for i, _ in items]
        terms, item, length = [], [], []
        at = 0
        for block in text_blocks([rows]):
            words = split_words(block, ALPHANUMERIC)
            for a, b in zip(words.first, words.first[1:]):
                n = min(size, b - a)
                for k in range(a, b - n + 1 if n else a):
                    terms.append(np.pad(words.hashes[k : k + n], (0, size - n)))
                    item.append(at)
                    length.append(n)
                at += 1
        self.terms = np.array(terms, np.uint64).reshape(-1, size)
        self.item, self.length = np.array(item, np.int64), np.array(length, np.int64)


def _candidates(starts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrase numbers with the places of their rarest term's postings, in parts of bounded size."""
    total = np.concatenate([[0], np.cumsum(counts)])
    for at in range(0, int(total[-1]), CANDIDATES):
        place = np.arange(at, min(at + CANDIDATES, total[-1]))
        phrase = np.searchsorted(total, place, "right") - 1
        yield phrase, starts[phrase] + place - total[phrase]


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            terms, counts, postings = (np.frombuffer(row[c], t) for c, t in (("terms", np.uint64), ("counts", np.uint32), ("postings", np.uint32)))
            if not len(terms) or not len(phrases.item):
                continue
            postings = postings.astype(np.int64)
            ends = np.cumsum(counts, dtype=np.int64)
            first = np.array(row["first"])
            width = phrases.terms.shape[1]
            used = np.arange(width) < phrases.length[:, None]
            place = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
            whole = ((terms[place] == phrases.terms) | ~used).all(1)
            item, length, place, used = phrases.item[whole], phrases.length[whole], place[whole], used[whole]
            if not len(item):
                continue
            order = np.argsort(np.where(used, counts[place].astype(np.int64), 1 << 40), 1, kind="stable")
            rare = place[np.arange(len(place)), order[:, 0]]
            # Postings of all terms in one ascending list: one search finds a term at or after a position.
            keys = (np.repeat(np.arange(len(terms)), counts) << 32) + postings
            found = []
            for phrase, at in _candidates(ends[rare] - counts[rare], counts[rare].astype(np.int64)):
                start = postings[at] - order[phrase, 0]
                document = np.searchsorted(first, postings[at], "right") - 1
                exact = (start >= first[document]) & (start + length[phrase] <= first[document + 1])
                for k in range(1, width):
                    own = used[phrase, order[phrase, k]]
                    wanted = (place[phrase, order[phrase, k]] << 32) + start + order[phrase, k]
                    hit = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
                    near = hit
                    if slack:
                        low = np.searchsorted(keys, np.maximum(wanted - slack, place[phrase, order[phrase, k]] << 32))
                        near = keys[np.minimum(low, len(keys) - 1)] - wanted
                        near = (low < len(keys)) & (near <= slack)
                    exact &= hit | ~own
                    keep = near | ~own
                    phrase, start, document, exact = phrase[keep], start[keep], document[keep], exact[keep]
                begin = np.maximum(start, first[document])
                end = np.minimum(start + length[phrase], first[document + 1])
                found.append(np.stack([document, item[phrase], exact, begin - first[document], end - first[document]], 1))
            rows = np.unique(np.concatenate(found), axis=0)
            if len(rows):
                yield _merged(rows, row["block"], phrases.ids)


def _merged(rows: np.ndarray, block: int, ids: list[str]) -> pa.RecordBatch:
    """Touching spans of one document, item and kind as one; rows are sorted by these and the start."""
    document, item, exact, start, end = rows.T
    new = np.ones(len(rows), bool)
    group = np.cumsum(np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(1)))
    reach = np.maximum.accumulate(end + group * (1 << 40)) - group * (1 << 40)
    new[1:] = (group[1:] != group[:-1]) | (start[1:] > reach[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(rows)) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(at), block)), pa.array(document[at], pa.int32()), pa.array([ids[i] for i in item[at]], pa.string()), pa.array(start[at]), pa.array(reach[last]), pa.array(exact[at] == 1)],
        ["block", "row", "item_id", "start", "end", "exact"],
    )


def find_phrases(index: DataFrame, items: DataFrame, size: int = 10, slack: int = 2) -> DataFrame:
    """Where windows of ``size`` item words stand in indexed documents, exactly or nearly.

    One row per document (``block``, ``row``), ``item_id``, span of words and kind: ``exact`` for a
    phrase match, false where all words of a window stand within ``slack`` of their places. Items are
    read in parts of ``QUERY_BYTES``; each part is one pass over the index, so neither the driver nor
    a task ever holds more of the benchmark.
    """
    found, part, held = None, [], 0
    wanted = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    rows = wanted.toLocalIterator()
    while True:
        row = next(rows, None)
        if row is not None:
            part.append((row.item_id, row.text))
            held += len(row.text)
        if row is None or held >= QUERY_BYTES:
            more = index.mapInArrow(partial(_search, phrases=Phrases(part, size), slack=slack), MATCH)
            if row is None and found is None:
                return more
            more = stored(more, "matches")
            found, part, held = more if found is None else found.union(more), [], 0
            if row is None:
                return found


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items: one row per row of ``docs``.

    Words are runs of letters, digits and characters outside ASCII, A-Z in lower case. ``n_hit`` counts
    the document's words inside any exact occurrence of an item's window of ``size`` words; ``n_items``
    and ``items_sha256`` (of their ids, sorted and comma-joined) tell which items these are;
    ``n_near_items`` counts the items with near matches only. ``contaminated``: any word is hit.

    A null or empty text, in either table, has no words; an item without an id matches but isn't
    counted in ``n_items``. Repeated documents are judged alike, repeated items count once.
    """
    index = build_index(docs)
    matches = stored(find_phrases(index, items, size), "matches")
    exact = matches.where("exact").groupBy("block", "row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.expr("aggregate(spans, named_struct('n', 0L, 'to', 0L), (x, s) -> named_struct('n', x.n + greatest(s.end - greatest(s.start, x.to), 0L), 'to', greatest(x.to, s.end)), x -> x.n)")
    exact = exact.select("block", "row", covered.alias("n_hit"), "items")
    near = matches.groupBy("block", "row", "item_id").agg(F.bool_or("exact").alias("exact")).where("not exact").groupBy("block", "row").agg(F.count("item_id").alias("n_near_items"))
    rows = index.select("block", F.posexplode(F.arrays_zip("doc_ids", F.expr("slice(first, 1, size(doc_ids))").alias("a"), F.expr("slice(first, 2, size(doc_ids))").alias("b"))).alias("row", "doc"))
    rows = rows.select("block", "row", F.col("doc.doc_ids").alias("doc_id"), (F.col("doc.b") - F.col("doc.a")).alias("n_words"))
    out = rows.join(exact, ["block", "row"], "left").join(near, ["block", "row"], "left")
    return out.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )

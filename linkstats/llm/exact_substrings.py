"""Bytes that repeat an earlier document, found with sorted suffixes and common-prefix intervals.

A suffix array of the whole corpus would sort every byte position. Here only anchors are sorted: in each
window of 50 bytes the 19-byte seed with the smallest hash. Equal windows have equal anchors, so a
repeat of 50 bytes or more always meets its other occurrences at an anchor.

1. Each anchor stands for the stretch of text whose windows chose it. Stretches are dealt by seed. One
   that is equal to a stretch of an earlier document repeats in full.
2. Of the different stretches around one seed, the text is fetched. Sorted from the anchor on, they
   form a small enhanced suffix array: a stack scan over the common prefixes of neighbours gives the tree
   of common-prefix intervals. In each interval the text before the anchor is scanned the same way,
   which leaves the strings that neither side can extend: the maximal repeats with all occurrences.
3. Of a repeat of 50 bytes or more, every occurrence outside its first document is removed.

Equal stretches met in one task are dealt as one, so a passage that fills the corpus doesn't fill a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.tables import grouped, stored
from linkstats.llm.words import Block, byte_sums, mix, span_hashes, text_blocks

SEED = 19
#: Anchors a task gathers before it deals them out.
HELD = 400_000
_FIELDS = (("seed", np.uint32), ("stretch", np.uint64), ("doc", np.int64), ("start", np.uint32), ("size", np.uint8), ("before", np.uint8))
FOUND = "doc_id long, start long, size long, before int, seed long"


def _planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, which compress far better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def anchors(block: Block, length: int) -> dict[str, np.ndarray]:
    """Each anchor of a block's texts: hash of its seed and of its stretch, and where the stretch stands."""
    data, bounds = block.data, block.bounds
    if len(data) < length:
        return {}
    sums, at = byte_sums(data), np.arange(len(data) - SEED + 1)
    seeds = span_hashes(sums, at, at + SEED)
    bits = np.uint64(max(1, len(data).bit_length()))
    least = (seeds >> bits << bits) | at.astype(np.uint64)
    width, span = length - SEED + 1, 1
    while span < width:  # the smallest seed of 2, 4, 8 ... neighbouring places
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    window = np.flatnonzero(np.arange(len(least)) + length <= bounds[document + 1])
    if not len(window):
        return {}
    anchor = (least[window] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (document[window[1:]] != document[window[:-1]])))
    start, end = window[first], window[np.append(first[1:], len(window)) - 1] + length
    anchor, document = anchor[first], document[window[first]]
    before = anchor - start
    stretch = mix(span_hashes(sums, start, end) + before.astype(np.uint64))
    return {"hash": seeds[anchor], "stretch": stretch, "row": document, "start": start - bounds[document], "size": end - start, "before": before}


def _deal(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchors in packed rows by bucket; stretches that repeat within the task go anywhere, as known repeats."""
    held: list[dict[str, np.ndarray]] = []

    def flush(turn: int) -> Iterator[pa.RecordBatch]:
        all_ = {c: np.concatenate([h[c] for h in held]) for c in held[0]}
        order = np.lexsort((all_["doc"], all_["stretch"]))
        stretch, doc = all_["stretch"][order], all_["doc"][order]
        first = np.maximum.accumulate(np.where(np.append(True, stretch[1:] != stretch[:-1]), np.arange(len(order)), 0))
        again = doc > doc[first]
        bucket = (all_["hash"][order] % np.uint64(buckets)).astype(np.int64)
        bucket[again] = (np.arange(again.sum()) // 4096 + turn) % buckets
        key = 2 * bucket + again
        place = np.argsort(key, kind="stable")
        key, order = key[place], order[place]
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        all_["seed"] = all_["hash"] >> np.uint64(32)
        columns = {c: all_[c].astype(t)[order] for c, t in _FIELDS}
        rows = {c: [_planes(v[a:b]) for a, b in zip(cuts, cuts[1:])] for c, v in columns.items()}
        yield pa.RecordBatch.from_pydict({"bucket": key[cuts[:-1]] // 2, "again": key[cuts[:-1]] % 2 == 1} | rows)

    size = turn = 0
    for block in text_blocks(batches):
        found = anchors(block, length)
        if found:
            found["doc"] = block.rows.column("doc_id").to_numpy()[found.pop("row")]
            held.append(found)
            size += len(found["doc"])
        if size >= HELD:
            yield from flush(turn)
            held, size, turn = [], 0, turn + 7
    if held:
        yield from flush(turn)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that repeat an earlier document's in full (without a seed), and those to compare (with it)."""
    for rows in grouped(batches, "bucket"):
        bucket = rows.column("bucket")[0].as_py()
        parts = {True: [], False: []}
        for row in rows.to_pylist():
            parts[row["again"]].append({c: _numbers(row[c], t) for c, t in _FIELDS})
        for again, part in parts.items():
            if not part:
                continue
            x = {c: np.concatenate([p[c] for p in part]) for c, _ in _FIELDS}
            if again:
                yield _found(x, np.full(len(x["doc"]), -1))
                continue
            order = np.lexsort((x["doc"], x["stretch"], x["seed"]))
            x = {c: v[order] for c, v in x.items()}
            new = np.append(True, (x["stretch"][1:] != x["stretch"][:-1]) | (x["seed"][1:] != x["seed"][:-1]))
            lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            repeats = x["doc"] > x["doc"][lead]
            yield _found({c: v[repeats] for c, v in x.items()}, np.full(repeats.sum(), -1))
            x = {c: v[~repeats] for c, v in x.items()}  # all places in the first document, as each must be judged
            start = np.flatnonzero(np.append(True, x["seed"][1:] != x["seed"][:-1]))
            apart = np.minimum.reduceat(x["doc"], start) < np.maximum.reduceat(x["doc"], start)
            chosen = np.repeat(apart, np.diff(np.append(start, len(x["doc"]))))
            x = {c: v[chosen] for c, v in x.items()}
            yield _found(x, (bucket << 32) + x["seed"].astype(np.int64))


def _found(x: dict[str, np.ndarray], seed: np.ndarray) -> pa.RecordBatch:
    kinds = {"doc_id": np.int64, "start": np.int64, "size": np.int64, "before": np.int32}
    return pa.RecordBatch.from_pydict({c: x["doc" if c == "doc_id" else c].astype(t) for c, t in kinds.items()} | {"seed": seed.astype(np.int64)})


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text before and from the anchor on, for each wanted stretch of a document."""
    for block in text_blocks(batches):
        wanted = block.rows.column("wanted")
        count = np.diff(wanted.offsets.to_numpy())
        values = wanted.flatten()
        start, size, before, seed = (values.field(c).to_numpy() for c in ("start", "size", "before", "seed"))
        doc = np.repeat(block.rows.column("doc_id").to_numpy(), count)
        at = start + np.repeat(block.bounds[:-1], count)
        data = block.data.tobytes()
        left = [data[a : a + b][::-1] for a, b in zip(at.tolist(), before.tolist())]
        right = [data[a + b : a + n] for a, b, n in zip(at.tolist(), before.tolist(), size.tolist())]
        yield pa.RecordBatch.from_pydict({"seed": seed, "doc_id": doc, "anchor": start + before, "left": pa.array(left, pa.binary()), "right": pa.array(right, pa.binary())})


def prefix_intervals(texts: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals of sorted texts: length of the prefix (at least ``least``), first and last + 1.

    One scan over the common prefixes of neighbours with a stack of the intervals still open.
    """
    open_: list[tuple[int, int]] = []
    for i in range(1, len(texts) + 1):
        shared = len(commonprefix((texts[i - 1], texts[i]))) if i < len(texts) else -1
        first = i - 1
        while open_ and open_[-1][0] > shared:
            depth, first = open_.pop()
            yield depth, first, i
        if shared >= least and (not open_ or open_[-1][0] < shared):
            open_.append((shared, first))


def maximal_repeats(left: list[bytes], right: list[bytes], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Strings of at least ``length`` bytes around a shared anchor that neither side can extend.

    ``left`` has the text before the anchor, last byte first; ``right`` that from the anchor on. Gives
    the bytes before and after the anchor and all members where the string stands.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    for after, a, b in prefix_intervals([right[i] for i in order], SEED):
        need = max(0, length - after)
        members = sorted((i for i in order[a:b] if len(left[i]) >= need), key=left.__getitem__)
        for before, c, d in prefix_intervals([left[i] for i in members], need):
            yield before, after, members[c:d]


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    docs, starts, sizes = [], [], []
    for rows in grouped(batches, "seed"):
        doc, anchor, left, right = (rows.column(c).to_pylist() for c in ("doc_id", "anchor", "left", "right"))
        for before, after, members in maximal_repeats(left, right, length):
            first = min(doc[i] for i in members)
            for i in members:
                if doc[i] > first:
                    docs.append(doc[i])
                    starts.append(anchor[i] - before)
                    sizes.append(before + after)
        if len(docs) > 50_000:
            yield pa.RecordBatch.from_pydict({"doc_id": docs, "start": starts, "size": sizes})
            docs, starts, sizes = [], [], []
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (docs, starts, sizes)], ["doc_id", "start", "size"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        spans, out = block.rows.column("spans"), []
        for i, doc_id in enumerate(block.rows.column("doc_id").to_pylist()):
            data = block.data[block.bounds[i] : block.bounds[i + 1]]
            own = spans[i].values
            edge = np.zeros(len(data) + 1, np.int64)
            if own is not None and len(own):
                start, size = own.field("start").to_numpy(), own.field("size").to_numpy()
                np.add.at(edge, np.minimum(start, len(data)), 1)
                np.add.at(edge, np.minimum(start + size, len(data)), -1)
            gone = np.cumsum(edge[:-1]) > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = data[~gone].tobytes()
            out.append((doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).cast(
            pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
        )


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Stretches ``doc_id, start, size`` (bytes) of strings that an earlier document holds too; they may overlap."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = ", ".join(f"{c} binary" for c, _ in _FIELDS)
    dealt = texts.mapInArrow(partial(_deal, length=length, buckets=buckets), f"bucket long, again boolean, {packed}")
    met = stored(dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_meet, FOUND), "stretches")

    wanted = met.where("seed >= 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "before", "seed")).alias("wanted"))
    pieces = texts.join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(_fetch, "seed long, doc_id long, anchor long, left binary, right binary")
    parts = pieces.repartition("seed").sortWithinPartitions("seed").mapInArrow(partial(_compare, length=length), "doc_id long, start long, size long")
    return met.where("seed < 0").select("doc_id", "start", "size").union(parts)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove from each text what an earlier document holds too: one row per row of ``docs``.

    A byte goes when a string of ``length`` bytes that covers it also starts in a document with a smaller
    ``doc_id``; texts are UTF-8 and judged as they came, not after other removals. ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and ``kept``, the bytes left, which may
    end inside a character.

    A null text is empty. A row without an id keeps its text and takes nothing from others. Repeated rows
    are treated alike; different texts under one id lose each other's removed places too.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Rows with an id are dealt just as in repeated_spans, so Spark shuffles the texts once for both.
    known = texts.where("doc_id is not null").join(spans.hint("shuffle_hash"), "doc_id", "left")
    joined = texts.where("doc_id is null").unionByName(known, allowMissingColumns=True)
    return joined.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

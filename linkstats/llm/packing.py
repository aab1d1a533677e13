"""Pack documents into training sequences of fixed length, online and in bounded space.

Every task reads its documents once and keeps a fixed number of open windows. What is left of a
document after full sequences are cut off goes into the window where it fits most closely. When it
fits nowhere, the fullest window leaves: a gap of at least ``MIN_CUT`` ids is filled with the head of
the document first, a smaller one becomes padding. The windows still open at a task's end are merged
by the same rule, many tasks' windows to one task, so no task ever gets more than a bounded share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.tables import stored
from linkstats.llm.tokens import tokenizer
from linkstats.llm.words import text_blocks

OPEN_WINDOWS = 32
MIN_CUT = 32
#: Tasks whose open windows are merged by one task.
MERGED_TASKS = 64

_PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("offset", pa.int64())])
SEQUENCE = "sequence_id long, closed boolean, n_tokens long, pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>, tokens binary"


class Window:
    """An open sequence: pieces as (doc_id, start, length, doc_tokens) and their ids."""

    def __init__(self) -> None:
        self.used, self.pieces, self.ids = 0, [], []

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> None:
        self.pieces.append((doc_id, start, len(ids), total, self.used))
        self.ids.append(ids)
        self.used += len(ids)


class Packer:
    """Best-fit packing into at most ``OPEN_WINDOWS`` windows; ``full`` collects the sequences that left."""

    def __init__(self, length: int) -> None:
        self.length, self.open, self.full = length, [], []

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.length:
            window = Window()
            window.add(doc_id, start, ids[: self.length], total)
            self.full.append(window)
            start, ids = start + self.length, ids[self.length :]
        if not len(ids):
            return
        fits = [w for w in self.open if w.used + len(ids) <= self.length]
        if fits:
            window = max(fits, key=lambda w: w.used)
        else:
            if len(self.open) == OPEN_WINDOWS:
                window = max(self.open, key=lambda w: w.used)
                self.open.remove(window)
                self.full.append(window)
                gap = self.length - window.used
                if gap >= MIN_CUT:
                    window.add(doc_id, start, ids[:gap], total)
                    start, ids = start + gap, ids[gap:]
            window = Window()
            self.open.append(window)
        window.add(doc_id, start, ids, total)
        if window.used == self.length:
            self.open.remove(window)
            self.full.append(window)


def _rows(windows: list[Window], closed: bool, first: int) -> pa.RecordBatch:
    keys = ("doc_id", "start", "length", "doc_tokens", "offset")
    return pa.RecordBatch.from_arrays(
        [
            pa.array(range(first, first + len(windows)), pa.int64()),
            pa.array([closed] * len(windows), pa.bool_()),
            pa.array([w.used for w in windows], pa.int64()),
            pa.array([[dict(zip(keys, p)) for p in w.pieces] for w in windows], pa.list_(_PIECE)),
            pa.array([np.concatenate(w.ids).astype("<u4").tobytes() for w in windows], pa.binary()),
        ],
        ["sequence_id", "closed", "n_tokens", "pieces", "tokens"],
    )


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, packer = tokenizer(path, True), Packer(length)
    number = TaskContext.get().partitionId() << 32
    for block in text_blocks(batches):
        ids, bounds = encoder.encode(block)
        for i, doc_id in enumerate(block.rows.column("doc_id").to_pylist()):
            own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id))
            packer.add(doc_id, 0, own, len(own))
        if packer.full:
            yield _rows(packer.full, True, number)
            number += len(packer.full)
            packer.full = []
    yield _rows(packer.open, False, number)


def _merge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    packer = Packer(length)
    number = (TaskContext.get().partitionId() << 32) + (1 << 62)
    for batch in batches:
        for pieces, tokens in zip(batch.column("pieces").to_pylist(), batch.column("tokens").to_pylist()):
            ids = np.frombuffer(tokens, "<u4")
            for p in pieces:
                packer.add(p["doc_id"], p["start"], ids[p["offset"] : p["offset"] + p["length"]], p["doc_tokens"])
        yield _rows(packer.full, True, number)
        number += len(packer.full)
        packer.full = []
    yield _rows(packer.open, True, number)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Training sequences of at most ``length`` ids holding every document once.

    One row per sequence: ``sequence_id``, ``n_tokens``, ``pieces`` (``doc_id``, ``start`` in the
    document's ids, ``length``, ``doc_tokens``, ``offset`` in the sequence; gapless from 0) and
    ``tokens``, the ids as little-endian unsigned 32-bit numbers. A document is its text's ids, without
    special tokens, followed by ``end_id``; so a null or empty text is that one id. Repeated rows are
    packed each on their own, a row without an id has pieces without one, and an empty table gives no
    sequence. The file must hold a byte-level tokenizer.

    All sequences are stored before the open windows are merged: both parts come from one reading.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = stored(texts.mapInArrow(partial(_pack, path=tokenizer_path, length=length, end_id=end_id), SEQUENCE), "sequences")
    left = packed.where("not closed").withColumn("task", F.shiftright("sequence_id", 32))
    tasks = left.agg(F.max("task")).first()[0]
    left = left.repartition(1 + (tasks or 0) // MERGED_TASKS, "task").drop("task")
    merged = left.mapInArrow(partial(_merge, length=length), SEQUENCE)
    return packed.where("closed").union(merged).drop("closed")


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document, with the CRC-32 of its ids, for checking a packing."""
    rows = sequences.select("sequence_id", "tokens", F.explode("pieces").alias("piece")).select("sequence_id", "tokens", "piece.*")
    return rows.select("doc_id", "start", "length", F.expr("crc32(substring(tokens, int(4 * offset + 1), int(4 * length)))").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

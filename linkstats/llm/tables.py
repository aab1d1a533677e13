"""Intermediate tables in the shared folder, and streaming over grouped rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share and read it back.

    Cuts the lineage: what follows can reread the table any number of times, and a lost executor
    costs one task and not the whole chain.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, values: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Join ``rows`` with ``values``, which has one row for each ``key``, without gathering a common key's rows.

    Keys with more than one in ``share`` of the rows number fewer than ``share``, so their values go to
    every task; only the rows of all other keys are shuffled. ``rows`` is read several times, so it should be a
    stored table.
    """
    least = rows.count() // share
    common = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > least + 1).select(key)
    common = F.broadcast(stored(values.join(common, key, "left_semi"), "common"))
    rest = rows.join(common.select(key), key, "left_anti").join(values, key)
    return rows.join(common, key).unionByName(rest)


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of rows with equal integer ``key`` in a partition sorted by it, one table per run."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and keys[0] != last:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.Table.from_batches(held)
                held = []
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def fixed_binary(column: pa.ChunkedArray | pa.Array, dtype: type, width: int) -> np.ndarray:
    """A binary column whose values all hold ``width`` numbers, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def planes(values: np.ndarray) -> bytes:
    """Numbers with all first bytes first, then all second bytes and so on, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges ``(a, b)``: ``node`` and ``component``, its smallest member.

    Nodes without an edge to another one are left out. Each round first hangs every node's larger
    neighbours, then all its smaller ones, on its smallest neighbour, so paths shorten by a factor and
    a handful of rounds is enough; it ends when a round changes nothing. All rounds are joins and
    minima over edge tables, stored in the shared folder.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or not sums[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before = sums
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = stored(small.where("a <> b").distinct(), "edges")

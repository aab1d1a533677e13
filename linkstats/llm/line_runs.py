"""Repeated lines across documents, found with levelled sorted runs of line hashes.

A run is a table of distinct line hashes, bucketed and sorted by hash. Each new batch of documents is
merge-joined with the runs: lines that no run has are new and make the batch's own run, the others are
repeats. Every few runs of a level are merged into one of the next, so a batch meets few of them. Runs
are never shuffled, only the batch is, after its equal lines were counted together.

Batches come with descending document ids, so the document that a line is first seen in is the last one
that has it. Everything is DataFrame code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.tables import stored
from linkstats.session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Runs of a level that are merged into one of the next.
FAN_OUT = 2
BATCHES = 4
#: A line is hot when it makes up this share of all lines; there can't be more than 1 / HOT of them.
HOT = 1e-4
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_ID = -(2**63)
KEY = ["line", "check"]


def line_key(line: Column) -> Column:
    """What lines are compared by: white space stripped at both ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _CAPITALS, _SMALL))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineRuns:
    """The hashes of all lines seen so far, with the document each was first seen in."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.levels, self.tables = spark, [[]], []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame) -> DataFrame:
        name = f"linkstats_lines_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
        writer.option("path", scratch_path(self.spark, "lines")).saveAsTable(name)
        self.tables.append(name)
        return self.spark.table(name)

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in a batch of ``line, check, id``, one row per document and line, and return its repeated lines.

        ``line, check, keeper, extra``: the document that keeps the line, which is the one it was first seen
        in or, if it is new, the largest id of the batch; and how many other documents of the batch have it.
        """
        lines = batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("id"))
        seen = F.lit(None).cast("long")
        for k, run in enumerate(run for level in self.levels for run in level):
            lines = lines.join(run.select(*KEY, F.col("keeper").alias(f"keeper{k}")), KEY, "left")
            seen = F.coalesce(seen, f"keeper{k}")
        new = seen.isNull()
        own = self._write(lines.select(*KEY, F.coalesce(seen, "id").alias("keeper"), F.when(new, F.col("n") - 1).otherwise(F.col("n")).alias("extra"), new.alias("new")))
        self._file(own.where("new").select(*KEY, "keeper"), 0)
        return own.where("extra > 0").select(*KEY, "keeper", "extra")

    def _file(self, run: DataFrame, level: int) -> None:
        """Put a run into its level; a level that is full becomes one run of the next."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_OUT:
            merged, *others = self.levels[level]
            for other in others:  # no line is in two runs, so a full merge join is their union
                both = merged.join(other.withColumnRenamed("keeper", "other"), KEY, "full")
                merged = both.select(*KEY, F.coalesce("keeper", "other").alias("keeper"))
            self.levels[level] = []
            self._file(self._write(merged), level + 1)

    def close(self) -> None:
        """Forget the names of the tables; their files stay in the shared folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")


def _document_lines(docs: DataFrame, least: int) -> DataFrame:
    """Each document's distinct lines of at least ``least`` characters: ``id, line, check``."""
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), line_key), lambda key: F.length(key) >= least))
    lines = docs.select("id", F.explode(keys).alias("key"))
    return lines.select("id", F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("check"))


def repeated_lines(lines: DataFrame, documents: int, batches: int = BATCHES) -> DataFrame:
    """Lines of ``id, line, check`` in at least ``documents`` documents: ``line, check, keeper, n``.

    ``keeper`` is the largest id that has the line and ``n`` the number of other documents with it.
    """
    low, high = lines.where(F.col("id") > _NO_ID).agg(F.min("id"), F.max("id")).first()
    runs, found = LineRuns(lines.sparkSession), []
    try:
        width = ((high or 0) - (low or 0)) // batches + 1
        for k in reversed(range(batches)):
            first = (low or 0) + k * width
            later = (F.col("id") >= first) if k else F.lit(True)
            found.append(runs.add(lines.where(later & (F.col("id") < first + width))))
        repeats = found[0]
        for other in found[1:]:
            repeats = repeats.union(other)
        repeats = repeats.groupBy(*KEY).agg(F.max("keeper").alias("keeper"), F.sum("extra").alias("n"))
        return stored(repeats.where(F.col("n") >= documents - 1), "repeated_lines")
    finally:
        runs.close()


def _lines_to_drop(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """The hashes of the lines that each document loses: ``id, dropped``.

    Lines that very many documents have are few, so they are sent to every task; all others are joined
    by hash, where none of them fills a task.
    """
    hot = F.col("n") > HOT * lines.count()
    common = F.broadcast(repeated.where(hot).select(*KEY, F.col("keeper").alias("common")))
    rest = lines.join(common, KEY, "left")
    rare = rest.where("common is null").join(repeated.where(~hot).select(*KEY, "keeper"), KEY)
    pairs = rest.where("id < common").select("id", "line").union(rare.where("id < keeper").select("id", "line"))
    return pairs.groupBy("id").agg(F.collect_set("line").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, documents: int = 3, least: int = 20) -> DataFrame:
    """Take lines that stand in at least ``documents`` documents out of all but the last of these.

    One row per row of ``docs``: ``doc_id``, ``n_lines`` before, ``n_dropped``, and ``kept``, the other lines
    joined by line feeds. Lines are compared without white space at their ends and without regard to the
    case of A-Z; those shorter than ``least`` characters then always stay. The last document is the one with
    the largest ``doc_id``; it keeps the line wherever it stands.

    A null or empty text is one empty line. Rows without an id come before all others, and rows that share
    an id are counted one by one but keep and lose the same lines. An empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.col("text").cast("string"))
    lines = stored(_document_lines(docs, least), "document_lines")
    dropped = _lines_to_drop(lines, repeated_lines(lines, documents))
    split = docs.join(dropped, "id", "left").withColumn("lines", _lines(F.col("text")))
    goes = lambda line: F.array_contains("dropped", F.xxhash64(line_key(line)))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: ~goes(line)))
    split = split.select("id", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept"))
    return split.select(
        F.when(F.col("id") > _NO_ID, F.col("id")).alias("doc_id"),
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept"),
    )

"""Text files as numbered lines: raw dumps, page-per-line exports and plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.session import spread


def read_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """The lines of the files under ``path`` as ``file_name, line_no, line``, numbered from 1 in each file.

    Only a line feed ends a line. Files are read in splits: a line's number is its place in its split
    plus the lines in the file's earlier splits, so no file has to pass through one task. ``partitions`` deals
    the lines over that many tasks, which helps with files that can't be split or are a single split.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file_name", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file_name", "start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.join(before, ["file_name", "start"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"
    )
    return spread(numbered, partitions) if partitions else numbered


def read_page_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """A page-per-line export as page records: ``file_name, line_no, xml``."""
    return read_lines(spark, path, partitions).withColumnRenamed("line", "xml")


def read_texts(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Plain-text files, one text per line, as ``text``."""
    texts = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("text"))
    return spread(texts, partitions) if partitions else texts

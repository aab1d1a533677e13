"""Text sinks: the line formats the jobs write, and a committed writer.

Lines are built with built-in string functions and written with the text
source, which neither quotes nor trims. Numbers use ``format_number``,
which rounds the exact binary value half to even (1/128 gives 0.007812).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAB = "\t"


def inlink_lines(inlinks: DataFrame) -> DataFrame:
    """``target TAB id id ...`` per target."""
    return inlinks.select(
        F.concat_ws(TAB, "target", F.array_join(F.col("page_ids").cast("array<string>"), " ")).alias("line")
    )


def score_lines(scored: DataFrame) -> DataFrame:
    """``mention TAB score`` with six decimals; the mention is written as is."""
    return scored.select(
        F.concat(F.col("mention"), F.lit(TAB), F.format_number("keyphraseness", 6)).alias("line")
    )


def histogram_lines(histogram: DataFrame) -> DataFrame:
    """``bin_start TAB count`` with six decimals."""
    return histogram.select(
        F.concat(
            F.format_number("bin_start", 6), F.lit(TAB), F.col("n_mentions").cast("string")
        ).alias("line")
    )


def candidate_lines(candidates: DataFrame) -> DataFrame:
    return candidates.select(F.col("mention").alias("line"))


def record_lines(records: DataFrame) -> DataFrame:
    return records.select(F.col("xml").alias("line"))


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Write one text line per row as UTF-8 files to the new folder ``path``, plain unless ``compression`` is named."""
    lines.select("line").write.text(path, compression=compression)

"""Cut raw multi-line dump files into one record per ``<page>`` element.

Input is the dump as lines: ``file_name``, ``line_no``, ``line``. A record
runs from a ``<page>`` to the first ``</page>`` before the next ``<page>`` of
the same file, both tags included; text outside records is ignored.

The plan never puts a whole file into one task:

1. each line is split into pieces that start at a tag (a per-row generator);
2. each ``<page>`` finds the next tag with a window over line ranges of a
   fixed size, plus a small fix-up for tags whose successor lies in a later
   range;
3. each record's lines are gathered with an equi-join on ``(file, line)``
   and concatenated per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.sources.text_files import read_lines

START, END = "<page>", "</page>"
# Trailing characters removed from each line when flattening: space, tab, CR, FF, VT.
LINE_END_SPACE = r"[ \t\r\f\x{0B}]+\z"
LINES_PER_RANGE = 1 << 16


def _pieces(lines: DataFrame, trim: bool) -> tuple[DataFrame, DataFrame]:
    line = F.regexp_replace("line", LINE_END_SPACE, "") if trim else F.col("line")
    prepared = lines.select("file_name", "line_no", line.alias("line"))
    return prepared, prepared.select(
        "file_name",
        "line_no",
        F.posexplode(F.split("line", r"(?=</?page>)")).alias("j", "piece"),
    )


def _tag_successors(events: DataFrame, lines_per_range: int) -> DataFrame:
    """For every tag, the kind and position of the next tag in its file (null at the end)."""
    ranged = events.withColumn("rng", F.floor(F.col("line_no") / lines_per_range))
    w = Window.partitionBy("file_name", "rng").orderBy("line_no", "j")
    local = ranged.select(
        "*",
        F.lead("kind").over(w).alias("nxt_kind"),
        F.lead("line_no").over(w).alias("nxt_line"),
        F.lead("j").over(w).alias("nxt_j"),
    )
    # First tag of each range, then the first tag of the next non-empty range.
    firsts = ranged.groupBy("file_name", "rng").agg(
        F.min(F.struct("line_no", "j", "kind")).alias("first")
    )
    wr = Window.partitionBy("file_name").orderBy("rng")
    following = firsts.select(
        "file_name", "rng", F.lead("first").over(wr).alias("carry")
    )
    return local.join(following, ["file_name", "rng"], "left").select(
        "file_name",
        "line_no",
        "j",
        "kind",
        F.coalesce("nxt_kind", F.col("carry.kind")).alias("nxt_kind"),
        F.coalesce("nxt_line", F.col("carry.line_no")).alias("nxt_line"),
        F.coalesce("nxt_j", F.col("carry.j")).alias("nxt_j"),
    )


def dump_records(
    lines: DataFrame,
    joiner: str = "",
    trim: bool = True,
    lines_per_range: int = LINES_PER_RANGE,
) -> DataFrame:
    """One row per page element: ``file_name, start_line, ordinal, xml``.

    ``trim`` right-trims every line (spaces, tabs, CR, FF, VT) and ``joiner``
    goes between the lines of a record: ``''`` fuses lines as the
    page-per-line export does, ``' '`` keeps words apart, and ``'\\n'`` with
    ``trim=False`` keeps the record exactly as written. ``ordinal`` numbers
    the records starting on one line from 1.
    """
    prepared, pieces = _pieces(lines, trim)
    events = pieces.filter(F.col("piece").startswith("<")).select(
        "file_name",
        "line_no",
        "j",
        F.when(F.col("piece").startswith(START), "start")
        .when(F.col("piece").startswith(END), "end")
        .alias("kind"),
        "piece",
    ).filter(F.col("kind").isNotNull())
    succ = _tag_successors(events.drop("piece"), lines_per_range)
    spans = (
        succ.filter((F.col("kind") == "start") & (F.col("nxt_kind") == "end"))
        .join(events.select("file_name", "line_no", "j", "piece"), ["file_name", "line_no", "j"])
        .select(
            "file_name",
            F.col("line_no").alias("start_line"),
            F.col("j").alias("start_j"),
            F.col("nxt_line").alias("end_line"),
            "piece",
        )
    )
    spans = spans.withColumn(
        "ordinal",
        F.row_number().over(Window.partitionBy("file_name", "start_line").orderBy("start_j")).cast("int"),
    )
    # A record on one line is its start piece plus the end tag.
    one_line = spans.filter(F.col("start_line") == F.col("end_line")).select(
        "file_name", "start_line", "ordinal", F.concat("piece", F.lit(END)).alias("xml")
    )
    multi = spans.filter(F.col("start_line") < F.col("end_line"))
    covered = multi.select(
        "file_name",
        "start_line",
        "ordinal",
        "end_line",
        "piece",
        F.explode(F.sequence(F.col("start_line") + 1, F.col("end_line"))).alias("line_no"),
    )
    parts = covered.join(prepared, ["file_name", "line_no"]).select(
        "file_name",
        "start_line",
        "ordinal",
        "piece",
        "line_no",
        F.when(
            F.col("line_no") == F.col("end_line"),
            F.concat(F.substring_index("line", END, 1), F.lit(END)),
        )
        .otherwise(F.col("line"))
        .alias("text"),
    )
    gathered = parts.groupBy("file_name", "start_line", "ordinal", "piece").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts")
    )
    multi_xml = gathered.select(
        "file_name",
        "start_line",
        "ordinal",
        F.concat_ws(joiner, F.col("piece"), F.array_join(F.col("parts.text"), joiner)).alias("xml"),
    )
    return one_line.unionByName(multi_xml).select(
        "file_name", F.col("start_line").cast("bigint").alias("start_line"), "ordinal", "xml"
    )


def read_dump_records(spark: SparkSession, path: str, joiner: str = "", trim: bool = True) -> DataFrame:
    """:func:`dump_records` of the raw XML dump files under ``path``."""
    return dump_records(read_lines(spark, path), joiner, trim)

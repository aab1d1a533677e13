"""Parse ``<page>`` records into the page table, and quarantine the rest.

Parsing uses Spark's built-in ``from_xml`` with a narrow schema. Records are dealt over the tasks
first, as a whole export can be one split. A broken record never fails the job: it lands in the
quarantine with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.session import spread

# The record is parsed inside an outer element, so that what follows its end tag is read as well.
# Arrays, because of repeated elements the first one counts.
RECORD_SCHEMA = (
    "page ARRAY<STRUCT<title: ARRAY<STRING>, id: ARRAY<STRING>, "
    "revision: ARRAY<STRUCT<id: ARRAY<STRING>, text: ARRAY<STRING>>>>>, _corrupt_record STRING"
)
# Keep text exactly as written (no trimming) and ignore attributes like xml:space.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true", "mode": "PERMISSIVE"}
# What may stand around the root element: white space, comments and processing instructions.
AROUND = r"(?:\s++|<!--(?:(?!-->).)*+-->|<\?(?:(?!\?>).)*+\?>)*+"
DECLARATION = r"^\s*<\?xml\s[^>]*\?>"

REASONS = ("malformed_xml", "missing_title", "missing_text", "bad_id")


def _is_page_element(xml: Column) -> Column:
    """True when ``xml`` starts with a ``<page>`` tag and ends with its end tag, but for comments and the like."""
    return xml.rlike(rf"(?s)^{AROUND}<page[\s/>]") & xml.rlike(rf"(?s)(?:</page\s*>|^{AROUND}<page[^<>]*/>){AROUND}\z")


def _page_id(raw_id: Column) -> Column:
    """A base-10 integer id, or null."""
    return F.when(raw_id.rlike(r"^[+-]?[0-9]+$"), raw_id.try_cast("bigint"))


def parse_records(records: DataFrame, xml: str = "xml") -> DataFrame:
    """Every record with its parsed fields and ``reason`` (null when the record is good).

    Returns the input columns plus ``page_id``, ``title``, ``text`` and ``reason``, with ``xml`` renamed
    to ``_xml``. The id is the page's own ``<id>``, or, when the page has none, its first revision's;
    text is the first revision's. A record that isn't exactly one ``<page>`` element is malformed.
    """
    keep = [c for c in records.columns if c != xml]
    wrapped = F.concat(F.lit("<record>"), F.regexp_replace(F.col(xml), DECLARATION, ""), F.lit("</record>"))
    p = spread(records).select(*keep, F.col(xml).alias("_xml"), F.from_xml(wrapped, RECORD_SCHEMA, XML_OPTIONS).alias("p"))
    page = F.get("p.page", F.lit(0))
    revision = F.get(page["revision"], F.lit(0))
    whole = F.col("p._corrupt_record").isNull() & (F.size("p.page") == 1) & _is_page_element(F.col("_xml"))
    fields = p.select(
        *keep,
        "_xml",
        F.coalesce(whole, F.lit(False)).alias("whole"),
        F.get(page["title"], F.lit(0)).alias("title"),
        F.coalesce(F.get(page["id"], F.lit(0)), F.get(revision["id"], F.lit(0))).alias("raw_id"),
        F.get(revision["text"], F.lit(0)).alias("text"),
    )
    reason = (
        F.when(~F.col("whole"), F.lit("malformed_xml"))
        .when(F.col("title").isNull(), F.lit("missing_title"))
        .when(F.col("text").isNull(), F.lit("missing_text"))
        .when(_page_id(F.col("raw_id")).isNull(), F.lit("bad_id"))
    )
    return fields.select(
        *keep,
        "_xml",
        _page_id(F.col("raw_id")).alias("page_id"),
        "title",
        "text",
        reason.alias("reason"),
    )


def quarantine(parsed: DataFrame, key: list[str]) -> DataFrame:
    """The rejected rows of :func:`parse_records` as ``key..., title, reason``; ``title`` is the raw text between the tags."""
    raw_title = F.regexp_extract(F.col("_xml"), r"(?s)<title>(.*?)</title>", 1)
    has_title = F.col("_xml").rlike(r"(?s)<title>.*?</title>")
    return parsed.filter(F.col("reason").isNotNull()).select(*key, F.when(has_title, raw_title).alias("title"), "reason")


def parse_pages(records: DataFrame, key: list[str] | None = None, xml: str = "xml") -> DataFrame:
    """Accepted records as ``key..., page_id, title, text`` (repeated records each give a row)."""
    key = key or ["rec_id"]
    return (
        parse_records(records, xml)
        .filter(F.col("reason").isNull())
        .select(*key, "page_id", "title", "text")
    )


def rejected_pages(records: DataFrame, key: list[str] | None = None, xml: str = "xml") -> DataFrame:
    """Rejected records as ``key..., title, reason``."""
    return quarantine(parse_records(records, xml), key or ["rec_id"])


def scoring_pages(records: DataFrame, key: list[str] | None = None, xml: str = "xml") -> DataFrame:
    """Records the scoring job reads: accepted ones and those rejected only for their id.

    Scoring never uses the page id, so a record with an unreadable id still
    counts as a page.
    """
    key = key or ["rec_id"]
    return (
        parse_records(records, xml)
        .filter(F.col("reason").isNull() | (F.col("reason") == "bad_id"))
        .select(*key, "page_id", "title", "text")
    )

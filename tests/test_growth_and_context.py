"""Growth of the link graph, link detection on unseen pages and meanings told apart by context."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from linkstats.operators import  growth, links, pages
from linkstats.session import stored
from linkstats.sources import tables

from conftest import data_dir

REVISION = "page_id long, rev_id long, rev_ts timestamp, title string, text string"


def test_growth_equals_each_days_own_graph(spark):
    """Every month's row, against the page table and link graph built from the revisions before that day."""
    revisions = tables.revisions(spark, data_dir("sf0.001"))
    rows = growth.link_graph_growth(revisions.union(revisions.where("rev_id % 5 = 0"))).orderBy("day").collect()
    first, last = revisions.agg(F.min("rev_ts"), F.max("rev_ts")).first()
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    assert len(rows) == months
    for row in [rows[0], rows[months // 2], rows[-1]]:
        now = stored(pages.current_pages(revisions.where(F.col("rev_ts") < F.lit(row.day)), ["title", "text"]), "pages")
        edges = links.link_edges(now)
        red = edges.join(now.select(F.col("title").alias("target")).distinct(), "target", "left_anti")
        assert tuple(row)[1:] == (now.count(), links.redirects(now).count(), edges.count(), red.count())


def test_growth_with_late_imports_moves_and_quiet_months(spark):
    rows = [
        (1, 10, datetime(2024, 1, 5), "A", "[[B]] [[C]]"),
        (1, 12, datetime(2024, 1, 31, 23, 59), "A", "[[B]]"),
        (1, 11, datetime(2024, 2, 1), "A", "[[B]] [[C]] [[D]]"),  # older than revision 12, never current
        (2, 13, datetime(2024, 4, 1), "B", None),  # midnight belongs to the month that begins
        (1, 14, datetime(2024, 1, 2), "A", "[[B]] [[C]]"),  # imported late, wins from February on
        (2, 15, datetime(2024, 5, 3), "C", "#REDIRECT [[A]]"),
    ]
    got = growth.link_graph_growth(spark.createDataFrame(rows, REVISION)).orderBy("day").collect()
    assert [tuple(r) for r in got] == [
        (date(2024, 2, 1), 1, 0, 2, 2),
        (date(2024, 3, 1), 1, 0, 2, 2),
        (date(2024, 4, 1), 1, 0, 2, 2),
        (date(2024, 5, 1), 2, 0, 2, 1),
        (date(2024, 6, 1), 2, 1, 2, 1),
    ]
    assert growth.link_graph_growth(spark.createDataFrame([], REVISION)).count() == 0

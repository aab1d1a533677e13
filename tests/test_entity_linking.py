"""Link history, relatedness, aliases, chosen phrases and held-out accuracy, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from linkstats.operators import graph, links
from linkstats.plans import queries
from linkstats.session import stored
from linkstats.sources import tables

from conftest import data_dir


@pytest.fixture(scope="module")
def pages(spark):
    return stored(queries.current_pages(spark, data_dir("sf0.001")), "pages")


@pytest.fixture(scope="module")
def entities(pages):
    return {r.page_id: r.title for r in pages.collect() if not (r.text or "").startswith("#REDIRECT [[")}


@pytest.mark.parametrize("block", [2, 1000])
def test_entity_relatedness(pages, block):
    edges = links.link_edges(pages)
    into, n = defaultdict(set), pages.count()
    for r in graph.page_links_to_pages(edges, pages).collect():
        into[r.dst].add(r.src)
    expected = {}
    for a in into:
        for b in into:
            shared = len(into[a] & into[b])
            if a < b and shared * n > len(into[a]) * len(into[b]):
                low, high = sorted((len(into[a]), len(into[b])))
                expected[a, b] = (shared, 1 - math.log(high / shared) / math.log(n / low))
    rows = graph.entity_relatedness(edges, pages, block).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        shared, value = expected[r.page_a, r.page_b]
        assert r.n_shared == shared and math.isclose(r.relatedness, value, rel_tol=1e-9) and 0 < r.relatedness <= 1

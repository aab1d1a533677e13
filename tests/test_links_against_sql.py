"""Link-graph queries against their DuckDB reference SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir
from linkstats.operators import links_sql as S
from linkstats.plans import queries as Q

CASES = [
    ("link_edges", S.LINK_EDGES_SQL),
    ("link_edges_distinct", S.LINK_EDGES_DISTINCT_SQL),
    ("inlinks", S.INLINKS_SQL),
    ("inlinks_distinct", S.INLINKS_DISTINCT_SQL),
    ("inlinks_articles_only", S.INLINKS_ARTICLES_ONLY_SQL),
    ("raw_links", S.RAW_LINKS_SQL),
    ("redirects", S.REDIRECTS_SQL),
    ("page_anchors", S.PAGE_ANCHORS_SQL),
    ("inlink_counts", S.INLINK_COUNTS_SQL),
    ("top_linked_targets", S.TOP_LINKED_TARGETS_SQL),
    ("outlink_counts", S.OUTLINK_COUNTS_SQL),
    ("orphan_pages", S.ORPHAN_PAGES_SQL),
    ("red_links", S.RED_LINKS_SQL),
    ("reciprocal_links", S.RECIPROCAL_LINKS_SQL),
    ("broken_redirects", S.BROKEN_REDIRECTS_SQL),
    ("category_members", S.CATEGORY_MEMBERS_SQL),
    ("anchor_target_counts", S.ANCHOR_TARGET_COUNTS_SQL),
    ("namespace_page_counts", S.NAMESPACE_PAGE_COUNTS_SQL),
    ("current_pages_snapshot", S.CURRENT_PAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, name, sql, folder):
    compare_with_sql(spark, getattr(Q, name), sql, data_dir(folder))

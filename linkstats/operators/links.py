"""The wiki's link graph: link bodies, edges, anchors and in-link statistics.

Every operator is a lazy DataFrame transformation over the current page
table (``page_id``, ``title``, ``text``). Link extraction is a per-row
generator (``explode`` of a regex match array), so it runs inside the scan
stage with no shuffle; only the aggregations shuffle, and all of them
combine map-side first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.wikitext import (
    NAMESPACES,
    is_redirect,
    keeps_link,
    keeps_title,
    keeps_title_articles_only,
    link_anchor,
    link_bodies,
    link_target,
    redirect_target,
)

TitleFilter = Callable[[Column], Column]


def page_links(pages: DataFrame, key: str = "page_id", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per page and distinct link body: ``key``, ``title``, ``raw``.

    Bodies are de-duplicated inside each page before labels and sections are
    cut, so ``[[A]]`` and ``[[A#s]]`` stay two links. Null text gives no rows.
    ``key`` names the page identity; parsed dump records may use another
    column than ``page_id``, since their page ids can repeat.
    """
    keys = list(dict.fromkeys(["page_id", key, *extra]))
    return pages.select(*keys, "title", F.explode(link_bodies(F.col("text"))).alias("raw"))


def raw_links(pages: DataFrame) -> DataFrame:
    """Every distinct link body of every page with its target, anchor and filter verdict."""
    return page_links(pages).select(
        "page_id",
        "raw",
        link_target(F.col("raw"), F.col("title")).alias("target"),
        link_anchor(F.col("raw"), F.col("title")).alias("anchor"),
        keeps_link(F.col("raw")).alias("kept"),
    )


def redirects(pages: DataFrame) -> DataFrame:
    """Each redirect page with the title it points to, section removed."""
    return pages.filter(is_redirect(F.col("text"))).select(
        "page_id", "title", redirect_target(F.col("text")).alias("target")
    )


def linking_pages(pages: DataFrame, title_filter: TitleFilter | None = keeps_title) -> DataFrame:
    """Pages whose links enter the graph: title filter passed, not a redirect, text present."""
    cond = F.col("text").isNotNull() & ~is_redirect(F.col("text"))
    if title_filter is not None:
        cond = title_filter(F.col("title")) & cond
    return pages.filter(cond)


def link_edges(
    pages: DataFrame,
    title_filter: TitleFilter | None = keeps_title,
    namespaces: list[str] = NAMESPACES,
    distinct: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The link graph as ``(target, page_id)`` rows, one per page and distinct body.

    Repeats and self-links are included; ``distinct=True`` keeps each
    ``(target, page_id)`` pair once. ``extra`` columns of the page ride along.
    """
    edges = (
        page_links(linking_pages(pages, title_filter), extra=extra)
        .filter(keeps_link(F.col("raw"), namespaces))
        .select(link_target(F.col("raw"), F.col("title")).alias("target"), "page_id", *extra)
    )
    return edges.dropDuplicates(["target", "page_id"]) if distinct else edges


def link_edges_articles_only(pages: DataFrame) -> DataFrame:
    """Link graph whose title filter drops user, file and talk pages only."""
    return link_edges(pages, title_filter=keeps_title_articles_only)


def inlinks(edges: DataFrame) -> DataFrame:
    """Reverse adjacency lists: per target, the ascending linking page ids, repeats kept.

    Lists are partially built on the map side and merged per target; the
    one row of a hub target necessarily holds all of its ids.
    """
    return edges.groupBy("target").agg(
        F.sort_array(F.collect_list("page_id")).alias("page_ids")
    )


def page_anchors(pages: DataFrame, pipe_trick: bool = False, key: str = "page_id") -> DataFrame:
    """Distinct anchor texts of each non-redirect page's kept links (no title filter)."""
    return (
        page_links(linking_pages(pages, title_filter=None), key)
        .filter(keeps_link(F.col("raw")))
        .select(key, link_anchor(F.col("raw"), F.col("title"), pipe_trick).alias("anchor"))
        .dropDuplicates([key, "anchor"])
    )


def inlink_counts(edges: DataFrame) -> DataFrame:
    """In-degree per target: number of links and of distinct linking pages."""
    per_page = edges.groupBy("target", "page_id").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("target").agg(
        F.sum("n").cast("bigint").alias("n_links"),
        F.count(F.lit(1)).cast("bigint").alias("n_pages"),
    )


def top_linked_targets(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` targets with most linking pages, then most links, then by code point.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition; ranks are numbered on those
    ``k`` rows only.
    """
    order = [F.col("n_pages").desc(), F.col("n_links").desc(), F.col("target").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "target",
        "n_pages",
        "n_links",
    )


def outlink_counts(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Out-degree of each page of the graph; pages without links get zeros."""
    per_page = edges.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("target").alias("n_targets")
    )
    return (
        linking_pages(pages)
        .select("page_id")
        .join(per_page, "page_id", "left")
        .select(
            "page_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("n_targets", F.lit(0)).cast("bigint").alias("n_targets"),
        )
    )


def category_members(edges: DataFrame, prefix: str = "Category:") -> DataFrame:
    """Distinct ``(category, page_id)`` from graph links whose target starts with ``prefix``."""
    return (
        edges.filter(F.col("target").startswith(prefix))
        .select(F.substring("target", len(prefix) + 1, 1 << 30).alias("category"), "page_id")
        .dropDuplicates(["category", "page_id"])
    )


def anchor_target_counts(pages: DataFrame) -> DataFrame:
    """How often each anchor text links to each target, and the target's share of the anchor.

    Counted over the kept links of non-redirect pages, each page and distinct
    body once. The share divides by the anchor's total over its (already
    aggregated) targets, summed per anchor with partial sums, so a very common anchor needs no task
    of its own.
    """
    links = (
        page_links(linking_pages(pages, title_filter=None))
        .filter(keeps_link(F.col("raw")))
        .select(
            link_anchor(F.col("raw"), F.col("title")).alias("anchor"),
            link_target(F.col("raw"), F.col("title")).alias("target"),
        )
    )
    counts = links.groupBy("anchor", "target").agg(F.count(F.lit(1)).alias("n_links"))
    totals = counts.groupBy("anchor").agg(F.sum("n_links").alias("total"))
    return counts.join(totals, "anchor").select(
        "anchor",
        "target",
        F.col("n_links").cast("bigint").alias("n_links"),
        (F.col("n_links").cast("double") / F.col("total").cast("double")).alias("share"),
    )

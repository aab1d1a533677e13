"""Topics of a wiki: groups of pages that link to each other more than chance would have it.

The groups maximise modularity (Newman and Girvan, 2004) by local moves and contraction (Blondel et
al., 2008): every page joins the neighbouring group that gains most, groups become the nodes of a
smaller graph, and the same is done there, until nothing is gained. Then single pages may move once
more, which mends what early moves got wrong.

All pages move at once. In even rounds they may only join groups with a smaller id, in odd rounds only
with a larger one, so two pages never just swap places, and a group at most about doubles. A round is a
few joins and sums over the stored links; a hub's links are summed by group before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.operators.graph import page_links_to_pages
from linkstats.session import stored

#: A step that adds less than this to the modularity is the last of its kind.
LEAST_GAIN = 0.002
MAX_ROUNDS = 24


def _move(links: DataFrame, nodes: DataFrame, both_ends: float) -> tuple[DataFrame, float]:
    """Let nodes ``(node, grp, k)`` join better groups until that gains little; also the modularity gained.

    ``links`` has each link ``(src, dst, w)`` in both directions, ``k`` is the weight of a node's links and
    ``both_ends`` the sum of all ``k``. The gain is measured up to the last round but one.
    """
    seen: list[float] = []
    while True:
        ends = links.join(nodes.select(F.col("node").alias("dst"), F.col("grp").alias("to")), "dst")
        staying = nodes.select("node", F.col("grp").alias("to"), F.lit(0.0).alias("w"))
        near = ends.select(F.col("src").alias("node"), "to", "w").unionByName(staying).groupBy("node", "to").agg(F.sum("w").alias("w"))
        totals = nodes.groupBy(F.col("grp").alias("to")).agg(F.sum("k").alias("total"))
        choice = near.join(nodes, "node").join(totals, "to").where(F.expr(f"to = grp or to {'>' if len(seen) % 2 else '<'} grp"))
        choice = choice.withColumn("score", F.expr(f"w - k * (total - if(to = grp, k, 0)) / {both_ends}"))
        best = choice.groupBy("node", "grp", "k").agg(F.max(F.struct("score", "to", "total")).alias("best"), F.max(F.expr("if(to = grp, score, null)")).alias("stay"))
        best = best.withColumn("moves", F.expr("best.score > stay + 1e-9"))
        best = stored(best.select("node", "grp", "k", "stay", "moves", "best.to", "best.total"), "groups")

        # More than doubling a group at once would spoil what each newcomer expects of it; the rest may come later.
        coming = best.where("moves").groupBy("to").agg(F.sum("k").alias("coming"))
        joins = F.expr(f"moves and pmod(xxhash64(node, {len(seen)}), 1000) / 1000D * coming <= total")
        nodes = best.join(coming, "to", "left").select("node", F.when(joins, F.col("to")).otherwise(F.col("grp")).alias("grp"), "k")
        seen.append(best.agg(F.sum(F.expr(f"stay - k * k / {both_ends}"))).first()[0] / both_ends)
        if len(seen) == MAX_ROUNDS or len(seen) > 2 and seen[-1] - seen[-3] < LEAST_GAIN:
            return stored(nodes, "groups"), seen[-1] - seen[0]


def _contract(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph whose nodes are the groups; links inside a group live on in its ``k`` only."""
    a = nodes.select(F.col("node").alias("src"), F.col("grp").alias("a"))
    b = nodes.select(F.col("node").alias("dst"), F.col("grp").alias("b"))
    between = links.join(a, "src").join(b, "dst").where("a <> b")
    between = between.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w"))
    groups = nodes.groupBy(F.col("grp").alias("node")).agg(F.sum("k").alias("k"))
    return stored(between, "links"), stored(groups.select("node", F.col("node").alias("grp"), "k"), "groups")


def _connected(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split groups that don't hang together; each part is named by its smallest node.

    Every node takes the smallest name among its neighbours of the same group, then the name which that
    node has itself, until no name changes.
    """
    a = nodes.select(F.col("node").alias("src"), F.col("grp").alias("a"))
    b = nodes.select(F.col("node").alias("dst"), F.col("grp").alias("b"))
    inside = stored(links.join(a, "src").join(b, "dst").where("a = b").select("src", "dst"), "inside")
    names = nodes.select("node", F.col("node").alias("name"))
    while True:
        seen = inside.join(names.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "name")
        least = stored(seen.unionByName(names).groupBy("node").agg(F.min("name").alias("name")), "names")
        further = least.select(F.col("node").alias("name"), F.col("name").alias("further"))
        new = stored(least.join(further, "name").select("node", F.col("further").alias("name")), "names")
        if not new.join(names.withColumnRenamed("name", "old"), "node").where("name <> old").limit(1).count():
            return new
        names = new


def page_communities(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Group pages by topic: ``page_id, community_id``, the smallest ``page_id`` of the page's group.

    Two pages are joined by one undirected link when either links to the other. Every group hangs together by
    its own links, and a page without links is alone. An empty table gives an empty result.
    """
    pairs = page_links_to_pages(edges, pages).select("src", "dst")
    pairs = pairs.union(pairs.select("dst", "src")).distinct()
    links = stored(pairs.withColumn("w", F.lit(1.0)), "links")
    degree = links.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k"))
    ids = stored(pages.select(F.col("page_id").alias("node")).distinct(), "pages")
    nodes = stored(degree.select("node", F.col("node").alias("grp"), "k"), "groups")
    both_ends = float(links.count())
    while both_ends:
        nodes, gained = _move(links, nodes, both_ends)
        between, groups = _contract(links, nodes)
        while True:
            moved, more = _move(between, groups, both_ends)
            target = moved.select(F.col("node").alias("grp"), F.col("grp").alias("to"))
            nodes = stored(nodes.join(target, "grp").select("node", F.col("to").alias("grp"), "k"), "groups")
            gained += more
            if more < LEAST_GAIN:
                break
            between, groups = _contract(between, moved)
        if gained < 5 * LEAST_GAIN:
            break
    named = _connected(links, nodes)
    return ids.join(named, "node", "left").select(F.col("node").alias("page_id"), F.coalesce("name", "node").alias("community_id"))

"""Page-level graph statistics: orphans, red links, mutual links, redirects, PageRank.

Joins between link targets and page titles are exact (case, spaces and
underscores matter). Iterative algorithms (redirect chains, PageRank) cut
their lineage in the shared checkpoint folder so that plans stay small and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions.wikitext import is_redirect
from linkstats.session import cut_lineage, scratch_path, stored


def orphan_pages(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Non-redirect pages whose title is the target of no link (self-links count)."""
    targets = edges.select(F.col("target").alias("title")).distinct()
    return (
        pages.filter(~is_redirect(F.col("text")))
        .select("page_id", "title")
        .join(targets, "title", "left_anti")
        .select("page_id", "title")
    )


def red_links(counts: DataFrame, pages: DataFrame) -> DataFrame:
    """Targets naming no current page (redirects count as pages), with their page counts."""
    titles = pages.select(F.col("title").alias("target"))
    return counts.join(titles, "target", "left_anti").select("target", "n_pages")


def broken_redirects(redirect_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Redirects whose target is the title of no current page."""
    titles = pages.select(F.col("title").alias("target"))
    return redirect_rows.join(titles, "target", "left_anti").select("page_id", "title", "target")


def page_links_to_pages(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct page-to-page pairs ``(src, dst)``: ``src`` links to a page titled like ``dst``.

    Edges are de-duplicated per ``(target, page_id)`` before the title join,
    which shrinks hub targets map-side; self-links are dropped.
    """
    distinct_edges = edges.select("target", "page_id").dropDuplicates(["target", "page_id"])
    titles = pages.select(F.col("title").alias("target"), F.col("page_id").alias("dst"))
    return (
        distinct_edges.join(titles, "target")
        .select(F.col("page_id").alias("src"), "dst")
        .filter(F.col("src") != F.col("dst"))
        .dropDuplicates(["src", "dst"])
    )


def reciprocal_links(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Unordered pairs of distinct pages that link to each other, ``page_a < page_b``.

    Each directed pair is keyed by its unordered form; a pair is mutual when
    both directions occur. One aggregation, no self-join of the graph.
    """
    pairs = page_links_to_pages(edges, pages)
    keyed = pairs.select(
        F.least("src", "dst").alias("page_a"),
        F.greatest("src", "dst").alias("page_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        keyed.groupBy("page_a", "page_b")
        .agg(F.count_distinct("forward").alias("directions"))
        .filter(F.col("directions") == 2)
        .select("page_a", "page_b")
    )


def entity_relatedness(edges: DataFrame, pages: DataFrame, block: int = 1000) -> DataFrame:
    """How closely two pages are related, judged by the pages that link to both.

    One row per pair that shares more linking pages than chance would give: ``page_a < page_b``,
    ``n_shared`` and ``relatedness`` (Milne and Witten, 2008), which is 1 when the same pages link to both.
    The links of a page with very many are paired in blocks of about ``block``, spread over tasks.
    """
    n_pages = pages.count()
    linked = stored(page_links_to_pages(edges, pages), "page_links")
    inlinks = linked.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    blocks = linked.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).join(linked, "src")
    one = blocks.select("src", F.pmod(F.xxhash64("dst"), "blocks").alias("block"), F.col("dst").alias("page_a"))
    other = blocks.select("src", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), F.col("dst").alias("page_b"))
    pairs = one.join(other, ["src", "block"]).where("page_a < page_b").groupBy("page_a", "page_b").agg(F.count(F.lit(1)).alias("n_shared"))
    pairs = pairs.join(inlinks.select(F.col("dst").alias("page_a"), F.col("n").alias("n_a")), "page_a")
    pairs = pairs.join(inlinks.select(F.col("dst").alias("page_b"), F.col("n").alias("n_b")), "page_b")
    distance = F.log(F.greatest("n_a", "n_b") / F.col("n_shared")) / F.log(F.lit(n_pages) / F.least("n_a", "n_b"))
    return pairs.where(F.col("n_shared") * n_pages > F.col("n_a") * F.col("n_b")).select(
        "page_a", "page_b", "n_shared", (1 - distance).alias("relatedness")
    )


# ---------------------------------------------------------------- redirect chains


def _jump_to_terminals(pointers: DataFrame, max_rounds: int) -> DataFrame:
    """Pointer doubling over a functional graph until each node reaches a terminal.

    ``pointers`` holds ``(node, nxt)`` with ``nxt`` null at terminals, and every
    non-null ``nxt`` is itself a node. Returns ``(node, to, dist, done)``:
    ``to`` is the terminal reached after ``dist`` steps when ``done``. Nodes
    still not done after ``max_rounds`` doublings lie on or lead into a cycle.
    Each round doubles the jump length, so chains of length L need log2(L)
    rounds.
    """
    state = pointers.select(
        "node",
        F.coalesce("nxt", "node").alias("to"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        F.col("nxt").isNull().alias("terminal"),
    )
    terminals = state.select(F.col("node").alias("to"), F.col("terminal").alias("done"))
    state = cut_lineage(state.join(terminals, "to").select("node", "to", "dist", "done"))
    for _ in range(max_rounds):
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
        step = state.select(
            F.col("node").alias("to"),
            F.col("to").alias("to2"),
            F.col("dist").alias("dist2"),
            F.col("done").alias("done2"),
        )
        state = cut_lineage(
            state.join(step, "to", "left").select(
                "node",
                F.when(F.col("done"), F.col("to")).otherwise(F.col("to2")).alias("to"),
                F.when(F.col("done"), F.col("dist"))
                .otherwise(F.col("dist") + F.col("dist2"))
                .alias("dist"),
                (F.col("done") | F.col("done2")).alias("done"),
            )
        )
    return state


def _cycle_labels(on_cycle: DataFrame, max_rounds: int) -> DataFrame:
    """For nodes on cycles ``(node, nxt)``, the smallest node id of each node's cycle.

    Doubling: after round k each node knows the minimum over the next 2^k
    nodes of its cycle, which covers the whole cycle once 2^k reaches its
    length.
    """
    state = cut_lineage(
        on_cycle.select(
            "node", F.col("nxt").alias("jump"), F.least("node", "nxt").alias("label")
        )
    )
    for _ in range(max_rounds):
        ahead = state.select(
            F.col("node").alias("jump"),
            F.col("jump").alias("jump2"),
            F.col("label").alias("label2"),
        )
        state = cut_lineage(
            state.join(ahead, "jump").select(
                "node", F.col("jump2").alias("jump"), F.least("label", "label2").alias("label")
            )
        )
    return state.select("node", "label")


def redirect_chains(redirect_rows: DataFrame) -> DataFrame:
    """Follow each redirect through redirect pages to its final target, detecting loops.

    A redirect points to the redirect page whose title equals its target
    (the largest ``page_id`` if several); the walk stops at a redirect whose
    target is no redirect title. ``hops`` counts the distinct redirect pages
    visited, the start included; on a loop ``is_cycle`` is true,
    ``final_target`` is null and ``hops`` counts the path into the loop plus
    the loop itself. Chains have no length limit: pointer doubling needs
    about log2(longest chain) rounds.
    """
    nodes = redirect_rows.select(F.col("page_id").alias("node"), "title", "target")
    owners = nodes.groupBy(F.col("title").alias("target")).agg(F.max("node").alias("nxt"))
    pointers = cut_lineage(nodes.join(owners, "target", "left").select("node", "nxt", "target"))
    n = pointers.count()
    rounds = max(1, n).bit_length() + 1

    walk = _jump_to_terminals(pointers.select("node", "nxt"), rounds)
    finals = walk.filter("done").join(
        pointers.select(F.col("node").alias("to"), F.col("target").alias("final_target")), "to"
    )
    chains = finals.select(
        F.col("node").alias("page_id"),
        "final_target",
        (F.col("dist") + 1).cast("int").alias("hops"),
        F.lit(False).alias("is_cycle"),
    )

    looping = walk.filter(~F.col("done")).select("node", "to")
    if looping.limit(1).count() == 0:
        return chains
    cycle_nodes = looping.select(F.col("to").alias("node")).distinct()
    ring = pointers.join(cycle_nodes, "node", "left_semi").select("node", "nxt")
    labels = _cycle_labels(ring, rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_len"))
    # Walk again with cycle nodes as terminals: the distance is the tail length.
    tails = _jump_to_terminals(
        pointers.join(looping.select("node"), "node", "left_semi")
        .join(cycle_nodes.withColumn("on_cycle", F.lit(True)), "node", "left")
        .select(
            "node",
            F.when(F.col("on_cycle"), F.lit(None).cast("bigint")).otherwise(F.col("nxt")).alias("nxt"),
        ),
        rounds,
    )
    loops = (
        tails.join(labels.withColumnRenamed("node", "to"), "to")
        .join(sizes, "label")
        .select(
            F.col("node").alias("page_id"),
            F.lit(None).cast("string").alias("final_target"),
            (F.col("dist") + F.col("cycle_len")).cast("int").alias("hops"),
            F.lit(True).alias("is_cycle"),
        )
    )
    return chains.unionByName(loops)


def resolve_redirect_targets(edges: DataFrame, redirect_rows: DataFrame, chains: DataFrame) -> DataFrame:
    """Replace targets that name a redirect page by the end of its chain.

    The redirect with the largest ``page_id`` among those sharing a title
    decides; a looping chain leaves the target as written. Other columns of
    ``edges`` are kept.
    """
    owners = redirect_rows.groupBy("title").agg(F.max("page_id").alias("page_id"))
    resolved = owners.join(chains.filter(~F.col("is_cycle")), "page_id").select(
        F.col("title").alias("target"), "final_target"
    )
    others = [c for c in edges.columns if c != "target"]
    return edges.join(resolved, "target", "left").select(
        F.coalesce("final_target", "target").alias("target"), *others
    )


# ---------------------------------------------------------------- PageRank


def pagerank_rounds(n_pages: int, damping: float, rel_tol: float) -> int:
    """Rounds after which every rank is within ``rel_tol`` (relative) of the fixed point.

    Each round multiplies the total error, at first below 1, by the damping factor, and no rank is
    smaller than ``(1 - damping) / n_pages``.
    """
    return math.ceil(math.log(n_pages / ((1 - damping) * rel_tol)) / -math.log(damping))


def link_pagerank(
    pages: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-7,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank over the page-to-page graph with uniform teleport and dangling mass.

    r(Y) = (1 - d)/N + d * (sum over X->Y of r(X)/k(X) + D/N), D being the rank
    held by pages without out-links. Because teleport and dangling mass are
    both spread uniformly, r is the L1-normalised solution x of
    x(Y) = (1 - d)/N + d * sum over X->Y of x(X)/k(X), with pages without
    out-links simply sending nothing (Langville and Meyer, 2006). Rounds of
    that iteration need no global sum, so they are chained lazily and evaluated
    ``checkpoint_every`` at a time in one job that also cuts the lineage.

    A round passes on only what the round before added. All later rounds together add at most
    d / (1 - d) times that, so the iteration ends at the first checkpoint where this can't change any
    rank by more than ``rel_tol``, and after :func:`pagerank_rounds` rounds at the latest.

    The edges are stored once, bucketed by source, with a weightless edge from each
    page to itself that keeps pages without in-links. Ranks come out of each
    round partitioned like the buckets, so a round shuffles only the
    per-target sums (combined map-side), never the edges.
    """
    spark = pages.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = pages.select(F.col("page_id").alias("node")).distinct()
    pairs = page_links_to_pages(edges, pages)
    out_deg = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("k"))
    links = pairs.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("k")).alias("w"))
    kept = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("w"))
    table = f"linkstats_edges_{uuid.uuid4().hex}"
    (
        links.unionByName(kept)
        .repartition(buckets, "src")
        .write.bucketBy(buckets, "src")
        .sortBy("src")
        .option("path", scratch_path(spark, "edges"))
        .saveAsTable(table)
    )
    try:
        graph = spark.table(table)
        x = cut_lineage(nodes)
        n = x.count()
        if n == 0:
            return spark.createDataFrame([], "page_id bigint, rank double")
        base = (1.0 - damping) / n
        x = x.select("node", F.lit(base).alias("x"), F.lit(base).alias("added"))
        rounds = pagerank_rounds(n, damping, rel_tol)
        for i in range(1, rounds + 1):
            so_far = F.sum(F.when(F.col("src") == F.col("dst"), F.col("x")))  # the edge of a page to itself
            x = (
                graph.join(x.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(so_far.alias("x"), (F.lit(damping) * F.sum(F.col("added") * F.col("w"))).alias("added"))
                .select("node", (F.col("x") + F.col("added")).alias("x"), "added")
            )
            if i % checkpoint_every == 0 or i == rounds:
                x = cut_lineage(x)
                if x.agg(F.sum("added")).first()[0] * damping / (1.0 - damping) <= rel_tol * base:
                    break
    finally:
        spark.sql(f"DROP TABLE {table}")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("page_id"), (F.col("x") / F.lit(total)).alias("rank"))

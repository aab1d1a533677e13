"""The current page table: one row per page holding its latest revision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions.wikitext import is_redirect

PAGE_COLUMNS = ["page_id", "rev_id", "ns", "title", "rev_ts", "contributor", "text"]


def latest_revision(revisions: DataFrame, key: str = "page_id") -> DataFrame:
    """Keep, per ``key``, the row with the largest ``rev_id`` (all input columns kept, in order).

    Written as a grouped ``max`` over a struct that leads with ``rev_id``, so
    every map task first reduces its rows to one per page (partial
    aggregation) before anything is shuffled: a page with a huge history
    costs one shuffled row per input split, not one per revision. Rows with
    equal ``rev_id`` are identical copies, so ties need no rule. The choice
    ignores ``rev_ts``; a late import with a larger ``rev_id`` wins.
    """
    value_cols = [c for c in revisions.columns if c != key]
    ordered = ["rev_id", *[c for c in value_cols if c != "rev_id"]]
    best = F.max(F.struct(*ordered)).alias("best")
    return revisions.groupBy(key).agg(best).select(
        key, *[F.col(f"best.{c}").alias(c) for c in value_cols]
    )


def current_pages(revisions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current page table of a revision history (null and empty texts stay).

    ``columns`` names the page columns to carry besides ``page_id`` and
    ``rev_id`` (default: all of ``PAGE_COLUMNS``). Naming only what a query
    needs lets the Parquet scan skip the rest, which the per-page maximum
    would otherwise have to read and shuffle.
    """
    keep = PAGE_COLUMNS if columns is None else [
        c for c in PAGE_COLUMNS if c in ("page_id", "rev_id") or c in columns
    ]
    return latest_revision(revisions.select(*keep))


def merge_revisions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of revisions into a current page table by ``page_id``.

    A batch row replaces the stored row only when its ``rev_id`` is larger,
    so late and repeated revisions change nothing and merging the same
    batch twice is harmless. Implemented as a union followed by the same
    per-page maximum, which Spark runs as one partially aggregated shuffle.
    """
    return latest_revision(current.select(*PAGE_COLUMNS).unionByName(batch.select(*PAGE_COLUMNS)))


def namespace_page_counts(pages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Current pages and redirects per namespace; every listed namespace gets a row.

    The page side is aggregated to one row per ``ns`` before the join, so
    the join input is tiny whatever the size of the wiki.
    """
    per_ns = pages.groupBy("ns").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(is_redirect(F.col("text"))).alias("n_redirects"),
    )
    return (
        namespaces.select("ns_id", "name")
        .join(per_ns, namespaces["ns_id"] == per_ns["ns"], "left")
        .select(
            "ns_id",
            "name",
            F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
            F.coalesce("n_redirects", F.lit(0)).cast("bigint").alias("n_redirects"),
        )
    )

"""Estimates for link graphs too large to count exactly in one shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_inlink_counts(edges: DataFrame, log_size: int = 14) -> DataFrame:
    """Per target, the estimated number of distinct linking pages (HyperLogLog).

    A sketch starts as a short list of hashes and never outgrows ``2 ** log_size`` registers, so rare
    targets cost little and a hub no more than a fixed size. With 14 the relative standard error is
    below 1%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("page_id", log_size))
    return edges.groupBy("target").agg(F.greatest(estimate, F.lit(1)).cast("bigint").alias("n_pages_est"))


def heavy_targets(edges: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Targets holding at least ``share`` of all links, with their estimated link counts.

    One pass: every task keeps a frequent-items sketch of at most ``tracked`` counters, merged beside
    the total. A count is overestimated by at most about 5 / ``tracked`` of all links, so no target
    above ``share`` is missed.
    """
    k = math.ceil(2 / share)  # no more than about 1 / share targets can qualify
    found = edges.agg(F.expr(f"approx_top_k(target, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select(F.explode("top").alias("t"), "total").filter(F.col("t.count") >= F.col("total") * share).select(
        F.col("t.item").alias("target"), F.col("t.count").cast("bigint").alias("n_links_est")
    )

"""How the wiki and its link graph grew, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.wikitext import is_redirect
from linkstats.operators.links import link_edges
from linkstats.session import stored


def monthly_pages(revisions: DataFrame) -> DataFrame:
    """Each page as it stood on first days of months: ``page_id, title, text, day, until``.

    A row is the page's current revision from ``day`` to before ``until`` (null: up to the end). On each
    day the largest ``rev_id`` saved before its midnight counts, so a revision imported late with an old
    time can replace a newer one from its own month on.

    Only the last revision of each month can be current on a first day. The rest of a page's history,
    however long, is left behind before the shuffle.
    """
    day = F.add_months(F.trunc("rev_ts", "month"), 1).alias("day")
    last = revisions.groupBy("page_id", day).agg(F.max(F.struct("rev_id", "title", "text")).alias("last"))
    later = Window.partitionBy("page_id").orderBy("last.rev_id").rowsBetween(1, Window.unboundedFollowing)
    states = last.withColumn("until", F.min("day").over(later)).where("until is null or until > day")
    return states.select("page_id", "last.title", "last.text", "day", "until")


def _changes(rows: DataFrame, target: str, **counted: Column) -> DataFrame:
    """What each row adds on its first day and takes away on the day it ends."""
    both = F.array(F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    plain = rows.select(F.col(target).alias("target"), F.explode(both).alias("change"), *[c.alias(n) for n, c in counted.items()])
    return plain.where("change.day is not null").select("target", "change.day", *[(F.col(n) * F.col("change.sign")).alias(n) for n in counted])


def link_graph_growth(revisions: DataFrame) -> DataFrame:
    """Pages, redirects, links and red links on the first day of each month.

    One row per month from the first day after the earliest revision to the first one after the latest:
    ``day, n_pages, n_redirects, n_links, n_red_links``. A link is red while no current page has its
    target as title. Months without revisions have rows too; an empty history has none.

    Only changes are summed, per target and month, so nothing grows with the number of months a link
    stays, and a hub page costs one row for each month.
    """
    states = stored(monthly_pages(revisions), "monthly_pages")
    none, one = F.lit(0), F.lit(1)
    titles = _changes(states, "title", pages=one, redirects=is_redirect(F.col("text")).cast("int"), links=none)
    edges = _changes(link_edges(states, extra=("day", "until")), "target", pages=none, redirects=none, links=one)
    kinds = ["pages", "redirects", "links"]
    changes = titles.union(edges).groupBy("target", "day").agg(*[F.sum(k).alias(k) for k in kinds])

    by_day = Window.partitionBy("target").orderBy("day")
    red = F.when(F.sum("pages").over(by_day) == 0, F.sum("links").over(by_day)).otherwise(0)
    changes = changes.withColumn("red", red).withColumn("red_links", F.col("red") - F.lag("red", 1, 0).over(by_day))
    kinds.append("red_links")
    per_day = changes.groupBy("day").agg(*[F.sum(k).alias(k) for k in kinds])

    span = revisions.agg(F.min("rev_ts").alias("a"), F.max("rev_ts").alias("b"))
    days = span.select(F.explode(F.expr("sequence(add_months(trunc(a, 'month'), 1), add_months(trunc(b, 'month'), 1), interval 1 month)")).alias("day"))
    so_far = Window.orderBy("day")  # one row per month
    total = [F.coalesce(F.sum(k).over(so_far), none).cast("bigint").alias(f"n_{k}") for k in kinds]
    return days.join(per_day, "day", "left").select("day", *total)

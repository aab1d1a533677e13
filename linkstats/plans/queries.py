"""Named queries over a folder of wiki tables: each takes ``(spark, data_dir)``.

These compose the operators into the statistics a data team asks for. They
read the tables lazily and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import approx, communities, graph, growth, keyphrases, links, pages
from linkstats.plans import jobs
from linkstats.session import job_path, resumes, scratch_path, stored
from linkstats.sources import page_records, sinks, tables
from linkstats.sources.dump import dump_records


# Page columns the link, mention and scoring queries read.
TEXT_COLUMNS = ["title", "text"]


def current_pages(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current pages with ``page_id``, ``rev_id`` and ``columns`` (default: title and text)."""
    return pages.current_pages(tables.revisions(spark, data_dir), columns or TEXT_COLUMNS)


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.link_edges(current_pages(spark, data_dir))


# ---------------------------------------------------------------- link graph


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir)


def link_edges_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.link_edges(current_pages(spark, data_dir), distinct=True)


def inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.inlinks(_edges(spark, data_dir))


def inlinks_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.inlinks(link_edges_distinct(spark, data_dir))


def inlinks_articles_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.inlinks(links.link_edges_articles_only(current_pages(spark, data_dir)))


def raw_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.raw_links(current_pages(spark, data_dir))


def redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.redirects(current_pages(spark, data_dir))


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.page_anchors(current_pages(spark, data_dir))


def page_anchors_pipe_trick(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.page_anchors(current_pages(spark, data_dir), pipe_trick=True)


def inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.inlink_counts(_edges(spark, data_dir))


def top_linked_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.top_linked_targets(inlink_counts(spark, data_dir))


def outlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_pages(spark, data_dir)
    return links.outlink_counts(cur, links.link_edges(cur))


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.category_members(_edges(spark, data_dir))


def anchor_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.anchor_target_counts(current_pages(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_pages(spark, data_dir)
    return graph.orphan_pages(cur, links.link_edges(cur))


def red_links(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_pages(spark, data_dir)
    return graph.red_links(links.inlink_counts(links.link_edges(cur)), cur)


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_pages(spark, data_dir)
    return graph.reciprocal_links(links.link_edges(cur), cur)


def broken_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_pages(spark, data_dir)
    return graph.broken_redirects(links.redirects(cur), cur)


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.redirect_chains(redirects(spark, data_dir))


def redirect_resolved_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_pages(spark, data_dir)
    redirect_rows = links.redirects(cur)
    chains = graph.redirect_chains(redirect_rows)
    resolved = graph.resolve_redirect_targets(links.link_edges(cur), redirect_rows, chains)
    return links.inlinks(resolved)


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_pages(spark, data_dir)
    return graph.link_pagerank(cur, links.link_edges(cur))


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = stored(current_pages(spark, data_dir), "current_pages")
    return communities.page_communities(cur, links.link_edges(cur))


def namespace_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.namespace_page_counts(
        current_pages(spark, data_dir, ["ns", "text"]), tables.site_namespaces(spark, data_dir)
    )


def labelled_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where page texts mention other pages, by their own links."""
    cur = stored(current_pages(spark, data_dir), "pages")
    return jobs.labelled_mentions(cur, job_path(spark, "labelled_mentions"))


def entity_aliases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = stored(current_pages(spark, data_dir), "pages")
    return jobs.entity_aliases(cur, job_path(spark, "entity_aliases"))


def entity_relatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_pages(spark, data_dir)
    return graph.entity_relatedness(links.link_edges(cur), cur)


def link_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, redirects, links and red links at the start of each month."""
    return growth.link_graph_growth(tables.revisions(spark, data_dir))


# ---------------------------------------------------------------- mentions


# ---------------------------------------------------------------- keyphraseness


def phrase_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.phrase_dictionary(tables.phrase_list(spark, data_dir))


def normalized_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.normalized_pages(current_pages(spark, data_dir))


def mention_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.mention_matches(
        normalized_pages(spark, data_dir), phrase_dictionary(spark, data_dir)
    )


def linked_mention_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.linked_mention_matches(
        current_pages(spark, data_dir), phrase_dictionary(spark, data_dir)
    )


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.mention_counts(linked_mention_matches(spark, data_dir))


def keyphraseness(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.keyphraseness(current_pages(spark, data_dir), phrase_dictionary(spark, data_dir))


def keyphraseness_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.keyphraseness(
        current_pages(spark, data_dir), phrase_dictionary(spark, data_dir), whole_words=True
    )


def keyphraseness_fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.keyphraseness(
        current_pages(spark, data_dir), phrase_dictionary(spark, data_dir), fold_case=True
    )


def keyphraseness_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.keyphraseness_page_counts(
        current_pages(spark, data_dir), phrase_dictionary(spark, data_dir)
    )


def keyphraseness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.keyphraseness_histogram(keyphraseness(spark, data_dir))


def top_keyphrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.top_keyphrases(keyphraseness(spark, data_dir))


def keyphraseness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyphrases.keyphraseness_quantiles(keyphraseness(spark, data_dir))


# ---------------------------------------------------------------- dumps and page records


def flatten_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.flatten_dump(tables.dump_lines(spark, data_dir), job_path(spark, "flatten_dump"))


def read_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_records(tables.dump_lines(spark, data_dir), joiner="\n", trim=False)


def flatten_dump_spaced(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_records(tables.dump_lines(spark, data_dir), joiner=" ")


def parse_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.parse_page_records(
        tables.page_records(spark, data_dir), job_path(spark, "parse_pages")
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_records.rejected_pages(tables.page_records(spark, data_dir))


def dump_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_path(spark, "dump_pages")
    records = jobs.flatten_dump(tables.dump_lines(spark, data_dir), out)
    return jobs.parse_page_records(records, out, key=jobs.RECORD_KEY)


def inlink_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.inlink_lists(tables.page_records(spark, data_dir), job_path(spark, "inlink_lists"))


def mention_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.mention_candidates(
        tables.text_lines(spark, data_dir), job_path(spark, "mention_candidates")
    )


def keyphraseness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.keyphraseness_over_records(
        tables.page_records(spark, data_dir),
        tables.phrase_list(spark, data_dir),
        job_path(spark, "keyphraseness"),
        resume=resumes(spark),
    )


def dump_link_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dump_link_statistics(
        tables.dump_lines(spark, data_dir),
        tables.phrase_list(spark, data_dir),
        job_path(spark, "dump_link_statistics"),
        resume=resumes(spark),
    )


def keyphraseness_from_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.keyphraseness_from_candidates(
        tables.text_lines(spark, data_dir),
        current_pages(spark, data_dir),
        job_path(spark, "keyphraseness_from_candidates"),
    )


def current_pages_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.current_pages_snapshot(
        tables.revisions(spark, data_dir), job_path(spark, "current_pages")
    )


# ---------------------------------------------------------------- text files as written


def keyphraseness_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "keyphraseness_lines")
    sinks.write_lines(sinks.score_lines(keyphraseness(spark, data_dir)), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def histogram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "histogram_lines")
    sinks.write_lines(sinks.histogram_lines(keyphraseness_histogram(spark, data_dir)), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


# ---------------------------------------------------------------- estimates


def approx_inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_inlink_counts(_edges(spark, data_dir))


def approx_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_targets(_edges(spark, data_dir))

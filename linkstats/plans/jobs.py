"""Batch jobs that write their results: the end-to-end workflows of the library.

Each job takes DataFrames and an output folder on shared storage, writes
every result with Spark's committed file output (a stopped job leaves no
partial result: readers only trust folders with a ``_SUCCESS`` marker),
and returns the stored result as a DataFrame. No job removes files. Run again
with the same folder, it writes a new version beside each old output (``scores.v2``
next to ``scores``), unless ``resume`` asks to keep those that a stopped run
finished; ``session.latest_output`` names the newest complete version.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import co_ranking, disambiguation, keyphrases, labelled_text, links, mentions, pages, text_links
from linkstats.session import latest_output, next_output
from linkstats.sources import page_records, sinks
from linkstats.sources.dump import dump_records
from linkstats.sources.text_files import read_lines, read_page_lines, read_texts

RECORD_KEY = ["file_name", "start_line", "ordinal"]


def _out(root: str, name: str) -> str:
    return os.path.join(root, name)


def _written(spark: SparkSession, path: str, resume: bool, write: Callable[[str], None]) -> str:
    """Write a new version of the output ``path`` and return where it is; with ``resume`` a finished one will do."""
    done = latest_output(spark, path) if resume else None
    if not done:
        done = next_output(spark, path)
        write(done)
    return done


def _stored(df: DataFrame, path: str, resume: bool = False) -> DataFrame:
    return df.sparkSession.read.parquet(_written(df.sparkSession, path, resume, df.write.parquet))


def _lines(lines: DataFrame, path: str, resume: bool = False, compression: str | None = None) -> str:
    return _written(lines.sparkSession, path, resume, lambda to: sinks.write_lines(lines, to, compression))


def current_pages_snapshot(revisions: DataFrame, out: str) -> DataFrame:
    """Write the current page table of a revision history to ``out``."""
    return _stored(pages.current_pages(revisions), out)


def merge_into_pages(current: DataFrame, batch: DataFrame, out: str, resume: bool = False) -> DataFrame:
    """Upsert a batch of revisions into a stored page table, writing the merged table to ``out``.

    Per page the row with the largest ``rev_id`` wins, so late and repeated
    revisions change nothing and re-applying a batch is harmless. The merged
    table goes to a new folder (a table is never overwritten while it is
    being read). With ``resume`` a committed ``out`` is kept as is: only for
    rerunning a stopped job on the same input.
    """
    return _stored(pages.merge_revisions(current, batch), out, resume)


def entity_aliases(current: DataFrame, out: str) -> DataFrame:
    """Write the alias dictionary of the current pages to ``out``."""
    return _stored(disambiguation.entity_aliases(current), out)


def linked_texts(lines: DataFrame, phrases: DataFrame, current: DataFrame, out: str) -> DataFrame:
    """Link the chosen phrases of each text to the pages that co-ranking finds, and write the texts to ``out``.

    ``phrases`` are the rows of ``text_keyphrases``. Every text is in the result, with or without links.
    """
    best = co_ranking.best_candidates(co_ranking.co_ranking(phrases, current))
    titled = best.join(current.select("page_id", "title"), "page_id")
    placed = phrases.select("line_id", "mention", "start", "n_words").join(titled, ["line_id", "mention"])
    return _stored(text_links.insert_links(lines, placed), out)


def labelled_mentions(current: DataFrame, out: str) -> DataFrame:
    """Write page texts as readers see them (``out/texts``) and their labelled mentions (``out/labels``); returns the labels."""
    shown = _stored(labelled_text.shown_pages(current), _out(out, "shown"))
    _stored(shown.select("page_id", "text"), _out(out, "texts"))
    return _stored(labelled_text.mention_labels(shown, current), _out(out, "labels"))


def flatten_dump(lines: DataFrame, out: str, joiner: str = "") -> DataFrame:
    """Cut dump lines into page records, store them keyed, and write one page per text line."""
    records = _stored(dump_records(lines, joiner=joiner), _out(out, "records"))
    _lines(sinks.record_lines(records), _out(out, "records_text"))
    return records


def parse_page_records(records: DataFrame, out: str, key: list[str] | None = None) -> DataFrame:
    """Parse records into ``out/pages`` and quarantine the rest in ``out/rejected``."""
    key = key or ["rec_id"]
    parsed = _stored(page_records.parse_records(records), _out(out, "parsed"))
    _stored(page_records.quarantine(parsed, key), _out(out, "rejected"))
    return _stored(
        parsed.filter("reason IS NULL").select(*key, "page_id", "title", "text"), _out(out, "pages")
    )


def inlink_lists(records: DataFrame, out: str) -> DataFrame:
    """The link job: in-link lists of parsed page records, written as ``target TAB ids``."""
    accepted = page_records.parse_pages(records, key=[c for c in records.columns if c != "xml"])
    result = _stored(links.inlinks(links.link_edges(accepted)), _out(out, "inlinks"))
    _lines(sinks.inlink_lines(result), _out(out, "inlinks_text"))
    return result


def mention_candidates(lines: DataFrame, out: str) -> DataFrame:
    """The candidate job: distinct phrases of a text corpus, one per line in ``out/candidates``.

    The phrases are many times the texts and repeat their words, so the files are compressed with gzip.
    """
    candidates = mentions.mention_candidates(lines)
    path = _lines(sinks.candidate_lines(candidates), _out(out, "candidates"), compression="gzip")
    return lines.sparkSession.read.text(path).select(F.col("value").alias("mention"))


def keyphraseness_from_candidates(lines: DataFrame, current: DataFrame, out: str) -> DataFrame:
    """Mine candidates, write them as the dictionary file, read it back and score pages."""
    candidates = mention_candidates(lines, out)
    dictionary = keyphrases.candidate_dictionary(candidates)
    return _stored(keyphrases.keyphraseness(current, dictionary), _out(out, "scores"))


def keyphraseness_over_records(
    records: DataFrame, phrases: DataFrame, out: str, key: list[str] | None = None, resume: bool = False
) -> DataFrame:
    """The scoring job over page records: scores and histogram, as tables and text lines.

    Each record is its own page (a repeated record counts twice); records
    rejected only for their id still count, since scoring never reads it.
    """
    key = key or ["rec_id"]
    scored_pages = page_records.scoring_pages(records, key=key).withColumn(
        "record", F.to_json(F.struct(*key))
    )
    dictionary = keyphrases.phrase_dictionary(phrases)
    scored = _stored(
        keyphrases.keyphraseness(scored_pages, dictionary, key="record"), _out(out, "scores"), resume
    )
    _lines(sinks.score_lines(scored), _out(out, "scores_text"), resume)
    histogram = _stored(keyphrases.keyphraseness_histogram(scored), _out(out, "histogram"), resume)
    _lines(sinks.histogram_lines(histogram), _out(out, "histogram_text"), resume)
    return scored


def dump_link_statistics(lines: DataFrame, phrases: DataFrame, out: str, resume: bool = False) -> DataFrame:
    """From raw dump lines to every link statistic in one restartable run.

    Writes records, page table, quarantine, in-link lists, scores and the
    score histogram under ``out``. With ``resume``, meant for rerunning a
    stopped job on the same input, every output whose write committed before
    is kept. Returns the in-link lists.
    """
    records = _stored(dump_records(lines), _out(out, "records"), resume)
    parsed = _stored(page_records.parse_records(records), _out(out, "parsed"), resume)
    accepted = _stored(
        parsed.filter("reason IS NULL").select(*RECORD_KEY, "page_id", "title", "text"),
        _out(out, "pages"),
        resume,
    )
    _stored(page_records.quarantine(parsed, RECORD_KEY), _out(out, "rejected"), resume)
    result = _stored(links.inlinks(links.link_edges(accepted)), _out(out, "inlinks"), resume)
    _lines(sinks.inlink_lines(result), _out(out, "inlinks_text"), resume)
    keyphraseness_over_records(records, phrases, _out(out, "keyphraseness"), RECORD_KEY, resume)
    return result


def score_dump_files(spark: SparkSession, dumps: str, texts: str, out: str) -> DataFrame:
    """From XML dump files and plain-text files to keyphraseness scores.

    Cuts the dumps under ``dumps`` into a page-per-line export, parses that into the page table and a
    quarantine, writes the in-link lists, mines the phrase dictionary from the files under ``texts``
    and scores it over the pages. Everything is written under ``out``; returns the scores.
    """
    flatten_dump(read_lines(spark, dumps), out)
    records = read_page_lines(spark, latest_output(spark, _out(out, "records_text")))
    key = ["file_name", "line_no"]
    parse_page_records(records, out, key)
    inlink_lists(records, out)
    phrases = mention_candidates(read_texts(spark, texts), out).withColumnRenamed("mention", "phrase")
    return keyphraseness_over_records(records, phrases, _out(out, "keyphraseness"), key)

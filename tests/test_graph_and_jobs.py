"""Graph algorithms, disambiguation, page merges, record parsing and streams, against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from linkstats.operators import graph, links, pages
from linkstats.plans import jobs
from linkstats.sources import page_records

PAGE_SCHEMA = "page_id bigint, title string, text string"


def _random_wiki(seed: int, n: int = 40):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        k = rnd.choice([0, 0, 1, 2, 3, 5])
        targets = [f"P{rnd.randint(1, n + 5)}" for _ in range(k)]  # some name no page
        rows.append((i, f"P{i}", " ".join(f"[[{t}]]" for t in targets)))
    return rows


def _pagerank_brute(rows, d=0.85):
    ids = [r[0] for r in rows]
    by_title = {r[1]: r[0] for r in rows}
    out = {}
    for pid, _, text in rows:
        dsts = {by_title[t] for t in links_in(text) if t in by_title} - {pid}
        out[pid] = dsts
    n = len(ids)
    r = {p: 1.0 / n for p in ids}
    for _ in range(3000):
        dangling = sum(r[p] for p in ids if not out[p])
        new = {p: (1 - d) / n + d * dangling / n for p in ids}
        for p in ids:
            for q in out[p]:
                new[q] += d * r[p] / len(out[p])
        if sum(abs(new[p] - r[p]) for p in ids) < 1e-15:
            return new
        r = new
    return r


def links_in(text):
    return [part.split("]]")[0] for part in text.split("[[")[1:]]


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_matches_power_iteration(spark, seed):
    rows = _random_wiki(seed)
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {r.page_id: r.rank for r in graph.link_pagerank(df, links.link_edges(df)).collect()}
    want = _pagerank_brute(rows)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p, v in want.items():
        assert abs(got[p] - v) <= 1e-6 * v


def test_redirect_chains_and_loops(spark):
    rows = [
        (1, "R1", "#REDIRECT [[R2]]"),
        (2, "R2", "#REDIRECT [[A#top]]"),
        (3, "A", "text"),
        (4, "L1", "#REDIRECT [[L2]]"),
        (5, "L2", "#REDIRECT [[L1]]"),
        (6, "T", "#REDIRECT [[L1]]"),
        (7, "S", "#REDIRECT [[S]]"),
        (8, "X", "#REDIRECT [[Nowhere]]"),
    ]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {r.page_id: (r.final_target, r.hops, r.is_cycle) for r in graph.redirect_chains(links.redirects(df)).collect()}
    assert got == {
        1: ("A", 2, False),
        2: ("A", 1, False),
        4: (None, 2, True),
        5: (None, 2, True),
        6: (None, 3, True),
        7: (None, 1, True),
        8: ("Nowhere", 1, False),
    }


def _revisions(spark, rows):
    schema = (
        "rev_id bigint, page_id bigint, ns int, title string, rev_ts timestamp, "
        "contributor string, minor boolean, comment string, text string"
    )
    return spark.createDataFrame(rows, schema)


def _rev(rev_id, page_id, day, text):
    return (rev_id, page_id, 0, f"P{page_id}", dt.datetime(2025, 1, day), None, False, None, text)


REVS = [
    _rev(1, 1, 1, "a"),
    _rev(2, 2, 2, "b"),
    _rev(5, 1, 3, "a2"),
    _rev(5, 1, 3, "a2"),  # an exact repeat
    _rev(4, 2, 9, "late import"),  # older revision saved later
    _rev(7, 3, 10, None),
    _rev(8, 2, 11, ""),
]


def test_merge_equals_snapshot_and_is_idempotent(spark, tmp_path):
    revs = _revisions(spark, REVS)
    full = sorted(tuple(r) for r in pages.current_pages(revs).collect())
    stored = jobs.current_pages_snapshot(revs.filter("rev_ts <= '2025-01-05'"), str(tmp_path / "v0"))
    batch = revs.filter("rev_ts > '2025-01-05'")
    merged = jobs.merge_into_pages(stored, batch, str(tmp_path / "v1"))
    assert sorted(tuple(r) for r in merged.collect()) == full
    again = jobs.merge_into_pages(merged, batch, str(tmp_path / "v2"))
    assert sorted(tuple(r) for r in again.collect()) == full
    # A rerun into a committed folder keeps it as it is.
    rerun = jobs.merge_into_pages(stored, batch, str(tmp_path / "v1"))
    assert sorted(tuple(r) for r in rerun.collect()) == full


RECORDS = [
    (1, "<page><title>A &amp; B</title><id>1</id><revision><id>9</id>"
        "<text xml:space=\"preserve\">first line\nsecond [[line]]</text></revision></page>"),
    (2, "<page><title>E</title><id>2</id><revision><id>3</id><text xml:space=\"preserve\" /></revision></page>"),
    (3, "<page><title>Two</title><id>3</id><revision><id>4</id><text>one</text></revision>"
        "<revision><id>5</id><text>two</text></revision></page>"),
    (4, "<page><title>NoId</title><revision><id>77</id><text>t</text></revision></page>"),
    (5, "<page><title>Amp</title><id>5</id><revision><id>6</id><text>a & b</text></revision></page>"),
    (6, "<page><id>6</id><revision><id>7</id><text>t</text></revision></page>"),
    (7, "<page><title>NoText</title><id>7</id><revision><id>8</id></revision></page>"),
    (8, "<page><title>BadId</title><id>x</id><revision><id>9</id><text>t</text></revision></page>"),
]


def test_page_records_parse_and_quarantine(spark):
    records = spark.createDataFrame(RECORDS, "rec_id bigint, xml string")
    good = {r.rec_id: (r.page_id, r.title, r.text) for r in page_records.parse_pages(records).collect()}
    assert good == {
        1: (1, "A & B", "first line\nsecond [[line]]"),
        2: (2, "E", ""),
        3: (3, "Two", "one"),
        4: (77, "NoId", "t"),
    }
    bad = {r.rec_id: (r.title, r.reason) for r in page_records.rejected_pages(records).collect()}
    assert bad == {
        5: ("Amp", "malformed_xml"),
        6: (None, "missing_title"),
        7: ("NoText", "missing_text"),
        8: ("BadId", "bad_id"),
    }
    assert len(good) + len(bad) == records.count()
    scored = {r.rec_id for r in page_records.scoring_pages(records).collect()}
    assert scored == {1, 2, 3, 4, 8}


def test_inlink_lists_property(spark):
    df = spark.createDataFrame(_random_wiki(7, 60), PAGE_SCHEMA)
    edges = links.link_edges(df)
    lists = links.inlinks(edges)
    assert lists.select(F.sum(F.size("page_ids"))).first()[0] == edges.count()


def test_dump_job_resumes_without_redoing_outputs(spark, tmp_path):
    from conftest import data_dir

    from linkstats.sources import tables

    folder = data_dir("sf0.001")
    out = str(tmp_path / "run")
    lines = tables.dump_lines(spark, folder)
    phrases = tables.phrase_list(spark, folder)
    first = sorted((r.target, tuple(r.page_ids)) for r in jobs.dump_link_statistics(lines, phrases, out).collect())
    marker = os.path.join(out, "inlinks", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = sorted((r.target, tuple(r.page_ids)) for r in jobs.dump_link_statistics(lines, phrases, out, resume=True).collect())
    assert again == first and first
    assert os.path.getmtime(marker) == stamp
    for part in ("records", "pages", "rejected", "inlinks_text", "keyphraseness/scores", "keyphraseness/histogram_text"):
        assert os.path.exists(os.path.join(out, part, "_SUCCESS"))


def test_candidate_files_are_compressed_and_read_back(spark, tmp_path):
    lines = spark.createDataFrame([(1, "the capital, city"), (2, "capital")], "line_id bigint, text string")
    got = {r.mention for r in jobs.mention_candidates(lines, str(tmp_path / "out")).collect()}
    assert got == {"the", "capital", "city", "the capital", "capital city", "the capital city"}
    parts = list((tmp_path / "out" / "candidates").glob("part-*"))
    assert parts and all(p.name.endswith(".txt.gz") for p in parts)

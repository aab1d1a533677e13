"""Hand-worked cases: a six-page corpus, link edge cases, words and n-grams, sink formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkstats.operators import keyphrases, links
from linkstats.sources import sinks

PAGES = [
    (1, "Paris", "[[France]] has a [[capital city]] and [[France|the republic]] loves [[art]] , "
     "see [[#History]] [[France]]"),
    (2, "France", "A party in [[Paris#Sights|paris]] , the capital city [[fr:France]] "
     "[[File:Flag.png|a [[flag]] here]] [[Category:Countries]]"),
    (3, "Lutetia", "#REDIRECT [[Paris#History]]"),
    (4, "User:Bob", "I like [[Paris]] and [[art]]"),
    (5, "Star Trek: Voyager", "No capital - city in [[Paris, Texas|]]"),
    (6, "Old", "#redirect [[France]]"),
]
PHRASES = ["Paris", "paris", "art", "capital city", "France", "the republic", "zebra"]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id bigint, title string, text string")


@pytest.fixture(scope="module")
def dictionary(spark):
    return keyphrases.phrase_dictionary(spark.createDataFrame([(p,) for p in PHRASES], "phrase string"))


def test_inlinks(pages):
    got = {r.target: list(r.page_ids) for r in links.inlinks(links.link_edges(pages)).collect()}
    assert got == {
        "France": [1, 1, 6],
        "Paris": [1, 2, 4],
        "art": [1, 4],
        "capital city": [1],
        "Category:Countries": [2],
    }


def test_redirects(pages):
    assert [tuple(r) for r in links.redirects(pages).collect()] == [(3, "Lutetia", "Paris")]


def test_keyphraseness_scores_and_bins(pages, dictionary):
    scored = keyphrases.keyphraseness(pages, dictionary)
    got = {r.mention: (r.n_linked, r.n_occurs) for r in scored.collect()}
    assert got == {"paris": (2, 6), "art": (2, 3), "capital city": (1, 2), "the republic": (1, 1)}
    bins = {r.bin: r.n_mentions for r in keyphrases.keyphraseness_histogram(scored).collect()}
    assert bins == {3333: 1, 6666: 1, 5000: 1, 10000: 1}


def test_substring_matches(pages, dictionary):
    norm = keyphrases.normalized_pages(pages)
    got = sorted(tuple(r) for r in keyphrases.mention_matches(norm, dictionary).collect())
    texts = {r.page_id: r.norm_text for r in norm.collect()}
    words = {r.mention: r.multiplicity for r in dictionary.collect()}
    brute = sorted((p, m, k) for p, t in texts.items() for m, k in words.items() if m in t)
    assert got == brute
    assert (1, "art", 1) in got and (2, "art", 1) in got  # 'art' inside 'party'


def test_sink_lines(spark, pages, dictionary):
    inl = {r.line for r in sinks.inlink_lines(links.inlinks(links.link_edges(pages))).collect()}
    assert "France\t1 1 6" in inl
    scored = keyphrases.keyphraseness(pages, dictionary)
    assert "art\t0.666667" in {r.line for r in sinks.score_lines(scored).collect()}
    hist = {r.line for r in sinks.histogram_lines(keyphrases.keyphraseness_histogram(scored)).collect()}
    assert "0.666600\t1" in hist
    # Ties round to even on the exact binary value: 1/128 = 0.0078125 is written 0.007812.
    tie = spark.createDataFrame([("x", 1 / 128)], "mention string, keyphraseness double")
    assert sinks.score_lines(tie).first().line == "x\t0.007812"


LINK_CASES = [
    ("[[A]]", "A", "A"),
    ("[[A|b|c]]", "A", "b"),
    ("[[A#s]]", "A", "A"),
    ("[[#s]]", "T", "T"),
    ("[[C Sharp|C#]]", "C Sharp", "C"),
    ("[[A|#1 hit]]", "A", "T"),
    ("[[|x]]", "", "x"),
    ("[[A (b)|]]", "A (b)", ""),
    ("[[ a_b ]]", " a_b ", " a_b "),
    ("[[[A]]]", "[A", "[A"),
    ("[[Talk]]", "Talk", "Talk"),
    ("[[Media:x]]", "Media:x", "Media:x"),
    ("[[:fr:P]]", ":fr:P", ":fr:P"),
    ("[[zh-yue:P]]", "zh-yue:P", "zh-yue:P"),
    ("[[Foo:Talk|t]]", "Foo:Talk", "t"),
]
NO_ROW = ["[[]]", "[[:File:x]]", "[[media:x]]", "[[Foo:Talk]]", "[[a\nb]]"]


def test_link_edge_cases(spark):
    rows = [(i, "T", body) for i, (body, _, _) in enumerate(LINK_CASES)]
    rows += [(100 + i, "T", body) for i, body in enumerate(NO_ROW)]
    df = spark.createDataFrame(rows, "page_id bigint, title string, text string")
    got = {r.page_id: (r.target, r.anchor) for r in links.raw_links(df).filter("kept").collect()}
    assert got == {i: (t, a) for i, (_, t, a) in enumerate(LINK_CASES)}


def test_pipe_trick(spark):
    df = spark.createDataFrame(
        [(1, "T", "[[Paris, Texas|]] [[Mercury (planet)|]] [[Help:Links|]]")],
        "page_id bigint, title string, text string",
    )
    got = {r.anchor for r in links.page_anchors(df, pipe_trick=True).collect()}
    assert got == {"Paris", "Mercury", "Links"}


def test_normalized_text_keeps_double_space(pages):
    got = {r.page_id: r.norm_text for r in keyphrases.normalized_pages(pages).collect()}
    assert got[5] == "no capital  city in paris texas"
    assert 3 not in got


def test_histogram_uses_binary_doubles(spark):
    scored = spark.createDataFrame([(s,) for s in (0.3, 0.6, 0.7, 1.0)], "keyphraseness double")
    bins = sorted(r.bin for r in keyphrases.keyphraseness_histogram(scored).collect())
    assert bins == [2999, 5999, 6999, 10000]


def test_distinct_option_and_counts(pages):
    edges = links.link_edges(pages, distinct=True)
    assert edges.filter(F.col("target") == "France").count() == 2
    counts = {r.target: (r.n_links, r.n_pages) for r in links.inlink_counts(links.link_edges(pages)).collect()}
    assert counts["France"] == (3, 2)


def test_fast_word_join_equals_word_pattern(spark):
    from linkstats.functions.text import joined_words, stripped_words

    texts = [
        " a  b ", "", "   ", "-", " - x -y- ", "(a) .b. !", "«a» 'b'", "x　y\u001fz\tw\r\n",
        "ΣΟΦΟΣ. İzmel straße", "[[A|b]] c,d ,e", "$x$ +y+", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(
        joined_words(F.col("text")).alias("fast"),
        F.array_join(stripped_words(F.col("text")), " ").alias("pattern"),
    ).collect()
    assert all(r.fast == r.pattern for r in rows)

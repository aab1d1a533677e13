"""Substring search, line trimming and link labels on unusual characters."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkstats.functions.wikitext import pipe_trick_label
from linkstats.operators.keyphrases import mention_matches
from linkstats.sources.dump import LINE_END_SPACE


def test_substrings_beside_an_emoji(spark):
    pages = spark.createDataFrame([(1, "an \U0001f600x here"), (2, "is it ?x")], "page_id long, norm_text string")
    phrases = spark.createDataFrame([("?", 1), ("?x", 1), ("\U0001f600x", 1), ("x here", 1)], "mention string, multiplicity long")
    found = sorted(map(tuple, mention_matches(pages, phrases).collect()))
    assert found == [(1, "x here", 1), (1, "\U0001f600x", 1), (2, "?", 1), (2, "?x", 1)]


def test_only_spaces_at_the_very_end_of_a_line_are_trimmed(spark):
    lines = spark.createDataFrame([("a \u0085",), ("b  ",), ("c \t\r",)], "line string")
    assert [r[0] for r in lines.select(F.regexp_replace("line", LINE_END_SPACE, "")).collect()] == ["a \u0085", "b  ", "c"]


def test_an_empty_label_loses_trailing_space_without_a_cut(spark):
    targets = spark.createDataFrame([("Foo ",), ("Foo (bar)",), ("Help:Foo ",)], "target string")
    assert [r[0] for r in targets.select(pipe_trick_label(F.col("target"))).collect()] == ["Foo", "Foo", "Foo"]

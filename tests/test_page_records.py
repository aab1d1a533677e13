"""Records that an XML parser would accept but that aren't one page element, and repeated elements."""

from __future__ import annotations

import pytest

from linkstats.sources.page_records import parse_pages, rejected_pages

BODY = "<title>A</title><id>1</id><revision><id>5</id><text>x</text></revision>"
PAGE = f"<page>{BODY}</page>"


@pytest.fixture(scope="module")
def parsed(spark):
    def parse(xmls):
        records = spark.createDataFrame(list(enumerate(xmls)), "rec_id long, xml string")
        good = {r.rec_id: (r.page_id, r.title, r.text) for r in parse_pages(records).collect()}
        return good, {r.rec_id: r.reason for r in rejected_pages(records).collect()}

    return parse


def test_anything_but_one_page_element_is_malformed(parsed):
    bad = [f"<doc>{BODY}</doc>", PAGE + " tail", "head " + PAGE, PAGE + PAGE, PAGE + "<doc/>", "<doc/>" + PAGE, "", None]
    good, rejected = parsed(bad)
    assert not good and rejected == dict.fromkeys(range(len(bad)), "malformed_xml")


def test_comments_and_a_declaration_may_surround_the_page(parsed):
    good, rejected = parsed(["<?xml version='1.0'?>\n<!-- a -->" + PAGE + "\n<!-- </page> --> ", "<page />"])
    assert good == {0: (1, "A", "x")} and rejected == {1: "missing_title"}


def test_the_first_of_repeated_elements_counts(parsed):
    twice = "<page><title>A</title><title>B</title><id>1</id><id>2</id><revision><text>x</text><text>y</text></revision></page>"
    empty_first = "<page><title/><id>3</id><revision><text/></revision><revision><text>z</text></revision></page>"
    none_first = "<page><title>T</title><id>3</id><revision/><revision><text>z</text></revision></page>"
    good, rejected = parsed([twice, empty_first, none_first])
    assert good == {0: (1, "A", "x"), 1: (3, "", "")} and rejected == {2: "missing_text"}

"""Sketch guarantees against exact counts, and streamed statistics against the batch ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from linkstats.operators import approx
from linkstats.plans import queries
from linkstats.sources import tables


@pytest.fixture(scope="module")
def edges(spark):
    return queries.link_edges(spark, data_dir("sf0.01")).cache()


def test_heavy_targets_meet_their_bounds(edges):
    m = edges.count()
    exact = {r.target: r.n for r in edges.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.target: r.n_links_est for r in approx.heavy_targets(edges).collect()}
    must = {t for t, c in exact.items() if c >= 0.01 * m}
    assert must <= set(got)
    for t, est in got.items():
        assert exact[t] >= 0.009 * m
        assert abs(est - exact[t]) <= 0.001 * m


def test_approx_inlink_counts_close(edges):
    exact = {
        r.target: r.n
        for r in edges.groupBy("target").agg(F.count_distinct("page_id").alias("n")).collect()
    }
    got = {r.target: r.n_pages_est for r in approx.approx_inlink_counts(edges).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= max(1, 0.05 * n)

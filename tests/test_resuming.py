"""Jobs and streams that are run again with the folder of an earlier run."""

from __future__ import annotations

import os

import pytest

from linkstats.plans import jobs, queries
from linkstats.session import JOBS_CONF, latest_output
from linkstats.streaming import queries as streams

from conftest import data_dir


@pytest.fixture
def jobs_dir(spark, tmp_path):
    spark.conf.set(JOBS_CONF, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(JOBS_CONF)


def rows(df):
    return sorted(map(repr, df.collect()))


def parts(folder):
    """All files below a folder with the time of their last change."""
    return {p: os.path.getmtime(p) for d, _, names in os.walk(folder) for p in (os.path.join(d, n) for n in names)}


def test_a_stopped_job_keeps_what_it_finished(spark, jobs_dir):
    folder = data_dir("sf0.001")
    first = rows(queries.dump_link_statistics_job(spark, folder))
    out = os.path.join(jobs_dir, "dump_link_statistics")
    # As if the run had stopped while it wrote the in-link lists.
    os.rename(os.path.join(out, "inlinks", "_SUCCESS"), os.path.join(out, "inlinks", "_unfinished"))
    before = parts(out)
    assert rows(queries.dump_link_statistics_job(spark, folder)) == first
    after = parts(out)
    assert before.items() <= after.items()
    assert {os.path.relpath(p, out).split(os.sep)[0] for p in after.keys() - before.keys()} == {"inlinks.v2"}


def test_a_second_run_replaces_the_table_and_removes_no_file(spark, tmp_path):
    out = str(tmp_path / "pages")
    os.mkdir(out)
    (tmp_path / "pages" / "notes.txt").write_text("not a table")
    cur = queries.current_pages(spark, data_dir("sf0.001"), ["title", "text"])
    aliases = rows(jobs.entity_aliases(cur, out))
    fewer = jobs.entity_aliases(cur.where("page_id < 20"), out)
    assert latest_output(spark, out) == f"{out}.v3"
    assert rows(fewer) == rows(spark.read.parquet(f"{out}.v3")) != aliases == rows(spark.read.parquet(f"{out}.v2"))
    assert os.listdir(out) == ["notes.txt"]

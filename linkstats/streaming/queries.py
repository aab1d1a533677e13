"""Streaming queries over a table folder: each runs its stream to the end and returns the result.

The table file is read as a stream source. State and progress live below the folder that the setting
``spark.linkstats.jobs.dir`` names, where a rerun resumes; without it every run starts afresh.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import keyphrases, links
from linkstats.session import job_path
from linkstats.sources import tables

RECORD_SCHEMA = "rec_id BIGINT, xml STRING"
LINE_SCHEMA = "line_id BIGINT, text STRING"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

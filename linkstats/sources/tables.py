"""Readers for the wiki's tables, stored as Parquet files named after the table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

TABLES = (
    "page_revisions",
    "page_xml",
    "dump_lines",
    "text_lines",
    "phrase_list",
    "site_namespaces",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revision history, with save times as ``TIMESTAMP``.

    Files that store ``rev_ts`` without a time zone are read as wall-clock
    times in the session time zone, so every reader (batch or stream) sees
    the same type.
    """
    df = read_table(spark, data_dir, "page_revisions")
    if isinstance(df.schema["rev_ts"].dataType, TimestampNTZType):
        df = df.withColumn("rev_ts", F.col("rev_ts").cast("timestamp"))
    return df


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_xml")


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def phrase_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phrase_list")


def site_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_namespaces")

"""The operators of this package over a folder of tables, each a function of ``(spark, folder)``.

The folder holds ``documents``, ``pages`` and ``benchmark`` as Parquet; the environment variable
TOKENIZER_DIR names the folder with the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm import contamination, exact_substrings, licenses, line_runs, near_duplicates, packing, quality_rules, secrets, source_divergence, token_counts, warc
from linkstats.session import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), n=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold after writing and reading them back."""
    return warc.archive_pages(read(spark, folder, "pages"), scratch_path(spark, "archives"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 ids."""
    sequences = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.packed_pieces(sequences)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return contamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Possible secrets in all documents with their score; the strings themselves only as digests."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    return found.select("doc_id", "word", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, from a cache that starts empty."""
    cache = scratch_path(spark, "token-counts")
    return token_counts.token_counts(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), cache, keeps_space=False)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents."""
    return licenses.license_report(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' verdict on each document, with the counts behind it."""
    return quality_rules.quality_counts(read(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one."""
    return exact_substrings.remove_repeats(read(spark, folder, "documents")).drop("kept")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of the other sources and of its language."""
    return source_divergence.source_divergence(read(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because later documents have them too."""
    dropped = line_runs.drop_repeated_lines(read(spark, folder, "documents"))
    return dropped.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

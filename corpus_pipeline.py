"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes it to the shared
folder before the next stage reads it, so a lost executor never costs an earlier stage. All stages but
the last return the columns of ``documents``. Tokenizer files lie in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm import contamination, near_duplicates, packing, quality_rules, secrets
from linkstats.llm.queries import read, tokenizer_file
from linkstats.llm.tables import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule; one with a null text does."""
    return quality_rules.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are near duplicates when they share 80 % of their five-word shingles. Rows without an id
    stay, and so do rows repeated under the id that is kept.
    """
    dropped = near_duplicates.near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Rows without an id can't be told apart: they all go when one of them holds such words.
    """
    judged = contamination.contamination(docs, read(spark, folder, "benchmark"))
    dropped = judged.where("contaminated").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped.hint("shuffle_hash"), docs.doc_id.eqNullSafe(dropped.dropped), "left_anti")


def no_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return secrets.mask_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 2,048 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", no_benchmark_text),
    ("secrets", no_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` of a table folder through all stages and return the stored sequences."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

"""Token counts of documents, kept in a cache by digest.

The cache is a Parquet folder with one row per tokenizer version and content digest. Contents that it
has are never encoded again; of the others each distinct one is encoded once and appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.llm.tables import looked_up, stored
from linkstats.llm.tokens import tokenizer
from linkstats.llm.words import text_blocks

CACHE = "version string, digest binary, n_tokens long"


def normalised(text: Column, keeps_space: bool) -> Column:
    """What decides the count: for a tokenizer that drops white space, runs of it are as good as one space."""
    return text if keeps_space else F.regexp_replace(text, r"[ \t\n\r]{2,}|[\t\n\r]", " ")


def _first_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[bytes] = set()
    for batch in batches:
        new = []
        for i, digest in enumerate(batch.column("digest").to_pylist()):
            if digest not in seen:
                seen.add(digest)
                new.append(i)
        for at in range(0, len(new), 500):
            yield batch.take(pa.array(new[at : at + 500]))


def _encode(batches: Iterator[pa.RecordBatch], path: str, keeps_space: bool) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer(path, keeps_space)
    for block in text_blocks(_first_seen(batches)):
        yield pa.RecordBatch.from_arrays([block.rows.column("digest"), pa.array(encoder.count(block), pa.int64())], ["digest", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer_path: str, cache: str, keeps_space: bool = True, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``n_tokens`` is what the tokenizer file gives for the whole text without added tokens;
    ``over_limit`` tells whether it is above ``limit``. A null text counts as empty. Repeated rows and
    rows without an id each give a row.

    ``cache`` is a folder on shared storage, made when missing. Several jobs may append at once: equal
    digests always have equal counts, so a doubled row does no harm. Set ``keeps_space`` to false only
    for a tokenizer that drops white space.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(normalised(F.col("text"), keeps_space), 256)))
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)

    # Copies go before the texts move, so a text that fills the corpus moves once per task.
    once = rows.select("digest", "text").mapInArrow(_first_seen, "digest binary, text string").repartition("digest")
    missing = once.join(known.hint("shuffle_hash"), "digest", "left_anti").select("digest", "text")
    new = missing.mapInArrow(partial(_encode, path=tokenizer_path, keeps_space=keeps_space), "digest binary, n_tokens long")
    new.select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = stored(rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "sizes")
    return looked_up(sizes, counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""Licence notices in texts, by diagonal voting.

Every three neighbouring words of a document are joined by hash with the places where the templates
have them. A copy of a template gives hits whose distance, document position minus template position,
is the same: a diagonal. Hits are counted by diagonal; diagonals that follow each other closely, as a
dropped or added word makes them, are merged; and a span is aligned with the template: a word of the template
is there if a hit on one of the merged diagonals covers it. The span counts when enough of the words are.
Notices of related licences differ in a single word. A template with such a word needs it in the span, a
span with the word is no notice of a licence without it, and of overlapping spans the best one counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkstats.llm.words import ALPHANUMERIC, gram_hashes, split_words, text_blocks

GRAM = 3
#: Word hashes in one row; a longer document takes several rows.
RUN = 16_384
#: Share of a notice's words that must stand in a span, the number that always must (all of a shorter
#: one), and the words a merge may skip.
LEAST_SHARE = 0.7
LEAST_WORDS = 6
SHIFT = 6
#: Words that tell related licences apart.
TELLING = {"lesser", "affero", "noncommercial"}
#: Spans that start further apart than this many words don't overlap.
REACH = 256

#: Phrases that name a licence; they count only when every word is there.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Wording of public licence notices; a changed word or two still counts.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("lgpl", "licensed under the gnu lesser general public license version"),
    ("agpl", "licensed under the gnu affero general public license version"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("apache-2", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose"),
]
#: Names of licences as people write them; every word must be there.
NAMES = [
    ("gpl", "gnu gpl version"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lgpl version"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu agpl version"),
    ("agpl", "gnu affero general public license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("mpl-2", "mozilla public license 2 0"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("mpl-2", "mozilla public license v 2 0"),
]
#: What follows "SPDX-License-Identifier:" for each label.
SPDX = {"mit": "mit", "apache-2": "apache 2 0", "bsd": "bsd", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl-2": "mpl 2 0", "isc": "isc", "unlicense": "unlicense", "cc-by-nc": "cc by nc"}


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = split_words(block, ALPHANUMERIC)
        rows, starts, lists = [], [], []
        for row, a, b in zip(block.rows.column("row").to_pylist(), words.first, words.first[1:]):
            grams = gram_hashes(words.hashes[a:b], GRAM).view(np.int64)
            for at in range(0, len(grams), RUN):
                rows.append(row)
                starts.append(at)
                lists.append(grams[at : at + RUN])
        if rows:
            bounds = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(starts, pa.int64()), pa.ListArray.from_arrays(bounds, np.concatenate(lists))], ["row", "start", "grams"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        counts = np.diff(split_words(block, ALPHANUMERIC).first)
        yield pa.RecordBatch.from_arrays([block.rows.column("row"), block.rows.column("doc_id"), pa.array(counts, pa.int64())], ["row", "doc_id", "n_words"])


def _templates() -> list[tuple[int, str, bool, bool, int, bool, int, int]]:
    """One row per three-word run.

    Template, label, whether it is a phrase, whether the template has a telling word, its number of runs;
    whether the run has a telling word, its place, its hash.
    """
    rows = []
    tags = [(label, f"spdx license identifier {name}") for label, name in SPDX.items()]
    for number, (label, text) in enumerate([*PHRASES, *NOTICES, *NAMES, *tags]):
        (block,) = text_blocks([pa.RecordBatch.from_pydict({"text": [text]})])
        grams = gram_hashes(split_words(block, ALPHANUMERIC).hashes, GRAM).view(np.int64).tolist()
        told = [word in TELLING for word in text.split()]
        rows += [(number, label, number < len(PHRASES), any(told), len(grams), any(told[place : place + GRAM]), place, gram) for place, gram in enumerate(grams)]
    return rows


def license_spans(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``row, text``): ``row, label, phrase, first_word, last_word, score``.

    Words are runs of letters, digits and characters outside ASCII, A-Z in lower case, numbered from 0.
    ``score`` is the share of the template's words found in the span; 1 for a phrase. ``last_word`` is the
    word after which the span ends.
    """
    spark = docs.sparkSession
    schema = "template int, label string, phrase boolean, special boolean, size int, telling boolean, place int, gram long"
    templates = F.broadcast(spark.createDataFrame(_templates(), schema))  # the lists above, some hundred rows
    grams = docs.mapInArrow(_grams, "row long, start long, grams array<long>")
    hits = grams.select("row", "start", F.posexplode("grams").alias("at", "gram")).join(templates, "gram")
    hits = hits.withColumn("word", F.col("start") + F.col("at")).withColumn("diagonal", F.col("word") - F.col("place"))
    votes = hits.groupBy("row", "template", "label", "phrase", "special", "size", "diagonal").agg(F.count("*").alias("votes"), F.count_if("telling").alias("told"), F.collect_set("place").alias("places"), F.min("word").alias("low"), F.max("word").alias("high"))
    whole = votes.where("phrase and votes = size").selectExpr("row", "label", "phrase", "low as first_word", f"high + {GRAM - 1} as last_word", "1.0D as score")

    by_place = Window.partitionBy("row", "template").orderBy("low", "diagonal")
    near = (F.col("low") - F.lag("high").over(by_place) <= SHIFT + GRAM) & (F.abs(F.col("diagonal") - F.lag("diagonal").over(by_place)) <= SHIFT)
    merged = votes.where("not phrase").withColumn("new", F.when(near, 0).otherwise(1)).withColumn("span", F.sum("new").over(by_place))
    merged = merged.groupBy("row", "template", "label", "phrase", "special", "size", "span").agg(F.flatten(F.collect_list("places")).alias("places"), (F.sum("told") > 0).alias("told"), F.min("low").alias("first_word"), (F.max("high") + GRAM - 1).alias("last_word"))
    present = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1)))))
    length = F.col("size") + GRAM - 1
    merged = merged.withColumn("score", present / length).withColumn("enough", (F.col("score") >= LEAST_SHARE) & (present >= F.least(length, F.lit(LEAST_WORDS))))
    merged = merged.where(F.col("told") | (~F.col("special") & F.col("enough")))

    around = Window.partitionBy("row").orderBy("first_word").rangeBetween(-REACH, REACH)
    merged = merged.withColumn("others", F.collect_list(F.struct("label", "told", "score", "size", "template", "first_word", "last_word")).over(around))
    better = """exists(others, o -> o.label <> label
        and 2 * (least(o.last_word, last_word) - greatest(o.first_word, first_word) + 1) > least(o.last_word - o.first_word, last_word - first_word) + 1
        and struct(o.told, o.score, o.size, o.template) > struct(told, score, size, template))"""
    return whole.union(merged.where("enough").where(f"not {better}").select("row", "label", "phrase", "first_word", "last_word", "score"))


def license_report(docs: DataFrame) -> DataFrame:
    """Licence labels of each document: one row per row of ``docs``.

    ``n_base``, ``first_word`` and ``last_word``: how often a licence phrase stands in the text, and
    the first and last word where one starts; ``base_labels``: their labels; ``labels``: with those of
    notices found by wording; ``score``: the best share of a template, 0 without any.

    A null or empty text has no words and no labels. Repeated rows and rows without an id each give a row.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spans = license_spans(texts.select("row", "text"))
    found = spans.groupBy("row").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first_word"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    out = texts.mapInArrow(_word_counts, "row long, doc_id long, n_words long").join(found, "row", "left")
    return out.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word", *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score"))

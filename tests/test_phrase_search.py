"""Phrases are found inside texts wherever they stand, without shuffling the texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linkstats.operators import keyphrases, phrase_search


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["a", "art", "party", "straße", "σοφος", "sʒn", "😀", "capital city", "long" * 20, " ", "'s"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    return [None, "", *texts, "x" * (phrase_search.WINDOW - 3) + "capital city" + "y" * 50]


def test_every_substring_of_any_length_is_found(spark):
    texts = _texts()
    whole = "".join(t or "" for t in texts[2:42])
    phrases = {whole[i : i + n] for i in range(0, 900, 7) for n in (1, 2, 3, 4, 5, 9, 17, 40, 90)} | {"capital city", "art", "absent"}
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id bigint, norm_text string")
    dictionary = spark.createDataFrame([(p, 2) for p in sorted(phrases)], "mention string, multiplicity bigint")
    got = sorted(tuple(r) for r in keyphrases.mention_matches(pages, dictionary).collect())
    assert got == sorted((i, p, 2) for i, t in enumerate(texts) for p in phrases if t and p in t)


def test_texts_are_searched_where_they_are(spark):
    pages = spark.createDataFrame([(1, "a party")], "page_id bigint, norm_text string")
    dictionary = spark.createDataFrame([("art", 1)], "mention string, multiplicity bigint")
    plan = keyphrases.mention_matches(pages, dictionary)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # with the dictionary; a second one would bring matches back to their texts


def test_empty_dictionary_gives_no_matches(spark):
    pages = spark.createDataFrame([(1, "a party")], "page_id bigint, norm_text string")
    assert keyphrases.mention_matches(pages, spark.createDataFrame([], "mention string, multiplicity bigint")).count() == 0


def test_runs_of_whole_words_are_found_with_their_places(spark):
    texts = [t and " ".join(t.split()) for t in _texts()]
    grams = lambda t: [(i + 1, n, " ".join(t.split(" ")[i : i + n])) for n in range(1, 9) for i in range(len(t.split(" ")) - n + 1)]
    phrases = {m for t in texts[2:20] for _, _, m in grams(t)[::5]} | {"art", "ar", "art ", " a", "absent"}
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, text string")
    dictionary = spark.createDataFrame([(p,) for p in sorted(phrases)], "mention string")
    words = lines.select("line_id", F.split("text", " ").alias("words"))
    found = words.select("line_id", F.inline(phrase_search.contained_runs(F.col("words"), dictionary))).join(dictionary, "mention")
    got = sorted(tuple(r) for r in found.select("line_id", "start", "n_words", "mention").collect())
    assert got == sorted((i, *g) for i, t in enumerate(texts) for g in grams(t or "") if g[2] in phrases)


def test_whole_word_scores_make_no_row_for_each_run_of_words(spark):
    pages = spark.createDataFrame([(1, "A", "a party in a capital city, a capital city")], "page_id bigint, title string, text string")
    dictionary = spark.createDataFrame([("capital city", 2), ("art", 1)], "mention string, multiplicity bigint")
    found = keyphrases.whole_word_matches(pages, dictionary)
    assert [tuple(r) for r in found.collect()] == [(1, "capital city", 2)]
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_large_tables_are_thinned_out_before_their_join(spark):
    phrases = [(t or "") + str(i) for i, t in enumerate(_texts() * 50)]
    known = spark.createDataFrame([(p,) for p in phrases[::20]], "mention string")
    rows = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    kept = {r.phrase for r in rows.where(phrase_search.may_be_among(F.col("phrase"), known)).collect()}
    assert kept >= set(phrases[::20]) and len(kept) < len(phrases) / 10

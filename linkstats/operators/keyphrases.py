"""Keyphraseness: how often a phrase is used as link text where it occurs.

For a phrase, ``n_occurs`` counts the pages whose normalised text contains
it and ``n_linked`` those of them that also use it exactly as the anchor of
a link; both are weighted by how many dictionary rows give the phrase.
The score is ``n_linked / n_occurs`` (Mihalcea and Csomai, CIKM 2007).

Occurrence is by substring. Tasks search their own pages (:mod:`~linkstats.operators.phrase_search`), so page
texts are never shuffled, and scores count a task's pages before phrases are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.text import is_blank, normalized_text, tokens
from linkstats.functions.wikitext import keeps_link, link_anchor, link_bodies
from linkstats.operators.links import linking_pages, page_anchors
from linkstats.operators.phrase_search import contained_phrases, contained_runs, may_be_among
from linkstats.session import spread, stored


def phrase_dictionary(phrases: DataFrame, column: str = "phrase") -> DataFrame:
    """Lower-cased phrases with the number of list rows behind each (``mention``, ``multiplicity``).

    Blank rows are dropped; every other space is kept. Case variants and
    repeats add up, so ``Capital city`` and ``capital city`` give 2.
    """
    return (
        phrases.filter(~is_blank(F.col(column)))
        .groupBy(F.lower(F.col(column)).alias("mention"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("multiplicity"))
    )


def candidate_dictionary(candidates: DataFrame, column: str = "mention") -> DataFrame:
    """Dictionary from mined candidates: lower-cased, multiplicity = case variants merged."""
    return phrase_dictionary(candidates, column)


def normalized_pages(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Searchable text of each non-redirect page with text: ``key``, ``norm_text``."""
    return linking_pages(pages, title_filter=None).select(
        key, normalized_text(F.col("text")).alias("norm_text")
    )


def anchored_pages(pages: DataFrame, key: str = "page_id", fold_case: bool = False) -> DataFrame:
    """:func:`normalized_pages` with each page's distinct anchor texts in the array ``anchors``."""
    kept = F.filter(link_bodies(F.col("text")), lambda body: keeps_link(body))
    shown = F.transform(kept, lambda body: link_anchor(body, F.col("title")))
    if fold_case:
        shown = F.transform(shown, lambda anchor: F.lower(anchor))
    return linking_pages(pages, title_filter=None).select(
        key, normalized_text(F.col("text")).alias("norm_text"), F.array_distinct(shown).alias("anchors")
    )


# ---------------------------------------------------------------- substring matching


def mention_matches(norm_pages: DataFrame, dictionary: DataFrame, key: str = "page_id") -> DataFrame:
    """Every page and dictionary phrase where the phrase is a substring of the page text.

    Exact for any dictionary. Repeated pages each give their own rows.
    """
    phrases = stored(dictionary.select("mention", "multiplicity"), "phrases")
    found = norm_pages.select(key, F.explode(contained_phrases(F.col("norm_text"), phrases)).alias("mention"))
    return found.join(phrases, "mention").select(key, "mention", "multiplicity")


def linked_mention_matches(
    pages: DataFrame, dictionary: DataFrame, key: str = "page_id", fold_case: bool = False
) -> DataFrame:
    """:func:`mention_matches` with ``is_linked``: 1 when the page has an anchor equal to the phrase, else 0.

    Anchors are compared code point for code point, or lower-cased when ``fold_case``.
    """
    phrases = stored(dictionary.select("mention", "multiplicity"), "phrases")
    found = _flagged_phrases(anchored_pages(pages, key, fold_case), phrases, key)
    return found.join(phrases, "mention").select(key, "mention", "multiplicity", "is_linked")


def _flagged_phrases(texts: DataFrame, phrases: DataFrame, key: str) -> DataFrame:
    """The phrases found in each of ``texts`` with ``is_linked``, and rarely another substring: join with ``phrases``."""
    found = texts.select(key, "anchors", contained_phrases(F.col("norm_text"), phrases).alias("found"))
    flag = lambda mentions, linked: F.transform(mentions, lambda m: F.struct(m.alias("mention"), F.lit(linked).alias("is_linked")))
    flagged = F.concat(flag(F.array_intersect("found", "anchors"), 1), flag(F.array_except("found", "anchors"), 0))
    return found.select(key, F.inline(flagged))


def _anchor_matches(texts: DataFrame, dictionary: DataFrame, part: Column) -> DataFrame:
    """Matches of the phrases that are an anchor of some page, added up by ``part`` of the pages before phrases are shuffled.

    A row stands for all pages of a part with the same ``is_linked``, and its ``multiplicity`` for all of them.
    A mined dictionary is far larger than the anchors, so tasks drop most of it before it is shuffled.
    """
    anchors = stored(texts.select(F.explode("anchors").alias("mention")).distinct(), "anchors")
    likely = dictionary.select("mention", "multiplicity").where(may_be_among(F.col("mention"), anchors))
    phrases = stored(likely.join(anchors, "mention", "left_semi"), "phrases")
    found = _flagged_phrases(texts.withColumn("part", part), phrases, "part")
    pages = found.groupBy("part", "mention", "is_linked").agg(F.count(F.lit(1)).alias("n"))
    return pages.join(phrases, "mention").select("part", "mention", (F.col("multiplicity") * F.col("n")).alias("multiplicity"), "is_linked")


def whole_word_matches(pages: DataFrame, dictionary: DataFrame, key: str = "page_id") -> DataFrame:
    """Pages and phrases where the phrase equals a run of 1 to 8 lower-cased words of the page.

    Tasks search their own pages; only the phrases found are joined with the dictionary.
    """
    phrases = stored(dictionary.select("mention", "multiplicity"), "phrases")
    words = spread(linking_pages(pages, title_filter=None).select(key, "text")).select(key, tokens(F.col("text"), lower=True).alias("tokens"))
    found = words.select(key, F.explode(F.array_distinct(contained_runs(F.col("tokens"), phrases)["mention"])).alias("mention"))
    return found.join(phrases, "mention").select(key, "mention", "multiplicity")


# ---------------------------------------------------------------- linking and counts


def distinct_anchor_phrases(anchors: DataFrame, fold_case: bool = False) -> DataFrame:
    """Distinct anchor texts (lower-cased when ``fold_case``) as ``mention``."""
    text = F.lower("anchor") if fold_case else F.col("anchor")
    return anchors.select(text.alias("mention")).distinct()


def flag_linked(
    matches: DataFrame, anchors: DataFrame, key: str = "page_id", fold_case: bool = False
) -> DataFrame:
    """Add ``is_linked``: 1 when the page has an anchor equal to the phrase, else 0.

    Anchors are compared code point for code point, or lower-cased when
    ``fold_case``. A left join to the page's distinct anchors.
    """
    text = F.lower("anchor") if fold_case else F.col("anchor")
    linked = (
        anchors.select(key, text.alias("mention"))
        .distinct()
        .withColumn("linked", F.lit(1))
    )
    return matches.join(linked, [key, "mention"], "left").select(
        key,
        "mention",
        "multiplicity",
        F.coalesce("linked", F.lit(0)).cast("int").alias("is_linked"),
    )


def mention_counts(flagged: DataFrame) -> DataFrame:
    """Per matched phrase: linking pages and containing pages, both times the multiplicity."""
    return flagged.groupBy("mention").agg(
        F.sum(F.col("is_linked") * F.col("multiplicity")).cast("bigint").alias("n_linked"),
        F.sum("multiplicity").cast("bigint").alias("n_occurs"),
    )


def scores(counts: DataFrame) -> DataFrame:
    """Keep phrases linked at least once and divide, in double precision."""
    return counts.filter(F.col("n_linked") > 0).select(
        "mention",
        "n_linked",
        "n_occurs",
        (F.col("n_linked").cast("double") / F.col("n_occurs").cast("double")).alias("keyphraseness"),
    )


def keyphraseness(
    pages: DataFrame,
    dictionary: DataFrame,
    key: str = "page_id",
    fold_case: bool = False,
    whole_words: bool = False,
) -> DataFrame:
    """Score dictionary phrases over pages: ``mention, n_linked, n_occurs, keyphraseness``.

    A positive score needs the phrase to be some page's anchor, so the
    dictionary is first reduced to anchor phrases with a semi-join; the
    expensive substring join then only sees phrases that can score. This
    changes no score. ``pages`` is read once.
    """
    if whole_words:
        pages = stored(linking_pages(pages, title_filter=None).select(key, "title", "text"), "pages")
        anchors = page_anchors(pages, key=key)
        pruned = dictionary.join(distinct_anchor_phrases(anchors, fold_case), "mention", "left_semi")
        flagged = flag_linked(whole_word_matches(pages, pruned, key), anchors, key, fold_case)
    else:
        texts = stored(anchored_pages(pages, key, fold_case), "page_texts")
        flagged = _anchor_matches(texts, dictionary, F.lit(0))
    return scores(mention_counts(flagged))


def held_out_keyphraseness(pages: DataFrame, dictionary: DataFrame, folds: int) -> DataFrame:
    """For each fold of pages, :func:`keyphraseness` over the pages of all other folds, with its ``fold``.

    A page's fold is ``page_id`` modulo ``folds``. Pages are searched once: counts are taken per fold and
    those of the other folds added up.
    """
    texts = stored(anchored_pages(pages), "page_texts")
    flagged = _anchor_matches(texts, dictionary, F.pmod("page_id", F.lit(folds)).cast("int"))
    counts = flagged.groupBy("mention", F.col("part").alias("own")).agg(
        F.sum(F.col("is_linked") * F.col("multiplicity")).alias("n_linked"), F.sum("multiplicity").alias("n_occurs")
    )
    others = F.explode(F.expr(f"filter(sequence(0, {folds - 1}), f -> f <> own)")).alias("fold")
    sums = counts.select("mention", others, "n_linked", "n_occurs").groupBy("fold", "mention").agg(
        F.sum("n_linked").alias("n_linked"), F.sum("n_occurs").alias("n_occurs")
    )
    return sums.where("n_linked > 0").withColumn("keyphraseness", F.col("n_linked").cast("double") / F.col("n_occurs").cast("double"))


def keyphraseness_page_counts(pages: DataFrame, dictionary: DataFrame, key: str = "page_id") -> DataFrame:
    """Keyphraseness with unweighted page counts (dictionary multiplicity divided out)."""
    scored = keyphraseness(pages, dictionary, key)
    return scored.join(dictionary.select("mention", "multiplicity"), "mention").select(
        "mention",
        (F.col("n_linked") / F.col("multiplicity")).cast("bigint").alias("n_linked_pages"),
        (F.col("n_occurs") / F.col("multiplicity")).cast("bigint").alias("n_occurs_pages"),
        "keyphraseness",
    )


def keyphraseness_histogram(scored: DataFrame, step: float = 0.0001) -> DataFrame:
    """Phrases per score bin ``floor(score / step)``, in binary doubles; empty bins absent."""
    binned = scored.select(F.floor(F.col("keyphraseness") / F.lit(step)).cast("bigint").alias("bin"))
    return binned.groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("n_mentions")).select(
        "bin", (F.col("bin").cast("double") * F.lit(step)).alias("bin_start"), "n_mentions"
    )


def top_keyphrases(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best phrases by score, then occurrences, then code point order."""
    order = [F.col("keyphraseness").desc(), F.col("n_occurs").desc(), F.col("mention").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "mention",
        "keyphraseness",
        "n_occurs",
    )


def keyphraseness_quantiles(
    scored: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate score quantiles; each value is a score that occurs (rank error 1/accuracy)."""
    approx = scored.agg(
        F.percentile_approx("keyphraseness", list(quantiles), accuracy).alias("values")
    )
    return approx.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("values"))
        ).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.values").cast("double").alias("value"))

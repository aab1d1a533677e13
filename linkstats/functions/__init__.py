"""Column expressions shared by the operators."""

from linkstats.functions.text import (
    MAX_NGRAM,
    is_blank,
    ngrams,
    normalized_text,
    stripped_words,
    tokens,
)
from linkstats.functions.wikitext import (
    NAMESPACES,
    is_redirect,
    keeps_link,
    keeps_title,
    keeps_title_articles_only,
    link_anchor,
    link_bodies,
    link_target,
    redirect_target,
)

__all__ = [
    "MAX_NGRAM",
    "NAMESPACES",
    "is_blank",
    "is_redirect",
    "keeps_link",
    "keeps_title",
    "keeps_title_articles_only",
    "link_anchor",
    "link_bodies",
    "link_target",
    "ngrams",
    "normalized_text",
    "redirect_target",
    "stripped_words",
    "tokens",
]

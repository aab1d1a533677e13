"""Column expressions for wiki markup: redirects, links, targets and anchors.

The rules are fixed, quirks included (documented on each function), so
that statistics stay comparable with link files already produced in this
format. Patterns use Java syntax; ``(?d)`` makes ``.``
stop at ``\\n`` only, as Python's ``re`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkstats.functions.text import lstrip_space, rstrip_space

# Namespace names that mark file, media, user and talk titles and links
# (exact case, as the link job lists them).
NAMESPACES = ["File", "media", "Image", "User_Talk", "User talk", "User", "Talk"]

# A redirect page starts with this, in upper case with exactly one space.
REDIRECT_PATTERN = r"(?d)^#REDIRECT \[\[(.*?)(?:#.*?)?\]\]"

# The body of a [[...]] link; links do not nest.
LINK_PATTERN = r"(?d)\[\[([^\]].*?)\]\]"

# An interlanguage link such as [[fr:Paris]].
LANGUAGE_PATTERN = r"^[a-z]{2,3}:"


def is_redirect(text: Column) -> Column:
    """True when ``text`` opens with a well-formed ``#REDIRECT [[...]]``; null text is false."""
    return F.coalesce(text.rlike(REDIRECT_PATTERN), F.lit(False))


def redirect_target(text: Column) -> Column:
    """Title a redirect points to, without its section; '' for other pages."""
    return F.regexp_extract(text, REDIRECT_PATTERN, 1)


def link_bodies(text: Column) -> Column:
    """Distinct ``[[...]]`` bodies in order of first appearance; null text gives null."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(LINK_PATTERN), 1))


def _in_namespaces(value: Column, namespaces: list[str]) -> Column:
    first = F.split_part(value, F.lit(":"), F.lit(1))
    second = F.split_part(value, F.lit(":"), F.lit(2))
    return first.isin(namespaces) | second.isin(namespaces)


def keeps_title(title: Column, namespaces: list[str] = NAMESPACES) -> Column:
    """The link job's title filter, which keeps the opposite of what its comment says.

    A page stays when its title has no colon, or when the first or second
    colon field is a listed namespace: ``User:Bob`` stays, ``Category:X`` goes.
    """
    return ~title.contains(":") | _in_namespaces(title, namespaces)


def keeps_title_articles_only(title: Column, namespaces: list[str] = NAMESPACES) -> Column:
    """Title filter that drops user, file and talk pages and keeps other titles."""
    return ~(title.contains(":") & _in_namespaces(title, namespaces))


def keeps_link(body: Column, namespaces: list[str] = NAMESPACES) -> Column:
    """Link filter: drops file, media, user and talk links and interlanguage links."""
    return ~(
        body.contains(":")
        & (_in_namespaces(body, namespaces) | body.rlike(LANGUAGE_PATTERN))
    )


def _section_rule(value: Column, title: Column) -> Column:
    """A value starting with '#' means the page itself; otherwise cut at the first '#'."""
    return F.when(value.startswith("#"), title).otherwise(
        F.split_part(value, F.lit("#"), F.lit(1))
    )


def link_target(body: Column, title: Column) -> Column:
    """The page a link points to: the part before the first '|', section removed.

    No trimming, re-casing or underscore handling; '' is a valid target.
    """
    return _section_rule(F.split_part(body, F.lit("|"), F.lit(1)), title)


def pipe_trick_label(target_part: Column) -> Column:
    """Display text the wiki derives for ``[[target|]]``.

    Cut at the first '(' and then at the first ',' (right-trimmed first and after each cut);
    if a ':' remains, keep the text between the first and second ':', left-trimmed.
    """
    label = rstrip_space(target_part)
    for delim in ("(", ","):
        label = F.when(
            label.contains(delim), rstrip_space(F.split_part(label, F.lit(delim), F.lit(1)))
        ).otherwise(label)
    return F.when(
        label.contains(":"), lstrip_space(F.split_part(label, F.lit(":"), F.lit(2)))
    ).otherwise(label)


def link_anchor(body: Column, title: Column, pipe_trick: bool = False) -> Column:
    """The text a link shows: the second '|' field, or the whole body without a pipe.

    The section rule of targets applies to the label as well, so ``C#`` shows
    ``C`` and ``#1 hit`` shows the page title. An empty label stays empty
    unless ``pipe_trick`` derives one from the target.
    """
    label = F.split_part(body, F.lit("|"), F.lit(2))
    if pipe_trick:
        label = F.when(
            label == "", pipe_trick_label(F.split_part(body, F.lit("|"), F.lit(1)))
        ).otherwise(label)
    shown = F.when(body.contains("|"), label).otherwise(body)
    return _section_rule(shown, title)

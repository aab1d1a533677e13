"""Column expressions for splitting, cleaning and joining words.

Everything here is a built-in Spark expression, evaluated in the JVM.
The word rules are those of the candidate generator: words are
maximal runs of characters that are not white space, and each word loses
ASCII punctuation at both of its ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: the Unicode White_Space property, the
# information separators U+001C to U+001F and the Mongolian vowel separator.
WHITE_SPACE = (
    "\\t\\n\\x{0B}\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{180E}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as
# four code point ranges.
ASCII_PUNCT = "!-/:-@\\[-`{-~"

# One match per word; group 1 is the word without leading and trailing ASCII
# punctuation (empty when the word is punctuation only).
WORD_PATTERN = (
    f"(?<![^{WHITE_SPACE}])(?=[^{WHITE_SPACE}])"
    f"[{ASCII_PUNCT}]*([^{WHITE_SPACE}]*?)[{ASCII_PUNCT}]*(?![^{WHITE_SPACE}])"
)

BLANK_PATTERN = f"^[{WHITE_SPACE}]*$"
LEADING_SPACE_PATTERN = f"^[{WHITE_SPACE}]+"
TRAILING_SPACE_PATTERN = f"[{WHITE_SPACE}]+$"

MAX_NGRAM = 8


def stripped_words(text: Column) -> Column:
    """Every word of ``text`` with its edge punctuation removed, empty ones kept."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 1)


def joined_words(text: Column) -> Column:
    """The stripped words of ``text`` (empty ones kept) joined by single spaces.

    Same result as joining :func:`stripped_words`, but built from four
    replacements without look-around, which scan each text a few times
    instead of testing the word pattern at every position: white-space
    runs become one space, the end spaces go, then punctuation is removed
    after each word start and before each word end.
    """
    spaced = F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")
    trimmed = F.regexp_replace(spaced, "^ | $", "")
    no_lead = F.regexp_replace(trimmed, f"(^| )[{ASCII_PUNCT}]+", "$1")
    return F.regexp_replace(no_lead, f"[{ASCII_PUNCT}]+( |$)", "$1")


def tokens(text: Column, lower: bool = False) -> Column:
    """The candidate generator's words: stripped, non-empty, case kept unless ``lower``.

    Null text gives null; text without words gives an empty array.
    """
    joined = joined_words(text)
    if lower:
        joined = F.lower(joined)
    return F.array_remove(F.split(joined, " "), "")


def normalized_text(text: Column) -> Column:
    """Lower-cased words, punctuation stripped at both ends, joined by single spaces.

    Words left empty by the stripping stay, so a punctuation-only word leaves
    two spaces in a row. Phrases are searched in this text.
    """
    return F.lower(joined_words(text))


def ngrams(words: Column, n_min: int = 1, n_max: int = MAX_NGRAM) -> Column:
    """All runs of ``n_min`` to ``n_max`` consecutive words joined by single spaces.

    Repeats inside one array are kept; callers apply ``array_distinct`` when
    they want each phrase once.
    """
    size = F.size(words)
    longest = F.least(F.lit(n_max), size)
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(n_min), longest),
            lambda n: F.transform(
                F.sequence(F.lit(1), size - n + 1),
                lambda p: F.array_join(F.slice(words, p, n), " "),
            ),
        )
    )
    return F.when(size >= n_min, grams).otherwise(F.array().cast("array<string>"))


def is_blank(text: Column) -> Column:
    """True for text that is empty or white space only."""
    return text.rlike(BLANK_PATTERN)


def rstrip_space(text: Column) -> Column:
    return F.regexp_replace(text, TRAILING_SPACE_PATTERN, "")


def lstrip_space(text: Column) -> Column:
    return F.regexp_replace(text, LEADING_SPACE_PATTERN, "")

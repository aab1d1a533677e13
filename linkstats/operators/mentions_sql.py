"""Reference SQL (DuckDB dialect) for mention candidates.

DuckDB's ``lower`` maps characters one by one, so the two context rules of
full Unicode lower-casing that occur in wiki text are written out: a
capital sigma ending a word becomes the final form, and a dotted capital I
becomes ``i`` followed by a combining dot above.
"""

WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
WORD_CLASS = WHITE_SPACE_CLASS.replace("[", "[^", 1)
PUNCT_CLASS = r"[!-/:-@\[-`{-~]"


def strip_punct_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{PUNCT_CLASS}+|{PUNCT_CLASS}+$', '', 'g')"


def lower_sql(expr: str) -> str:
    """Full lower-casing of ``expr`` for the characters the corpus holds."""
    ignorable = "[.''’:·]"
    return (
        f"regexp_replace(lower(replace({expr}, 'İ', 'i' || chr(775))), "
        f"'(\\p{{L}})σ({ignorable}*)($|[^\\p{{L}}.''’:·])', '\\1ς\\2\\3', 'g')"
    )


def words_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '{WORD_CLASS}+')"


def tokens_sql(text: str, lower: bool = False) -> str:
    word = lower_sql(strip_punct_sql("w")) if lower else strip_punct_sql("w")
    return f"list_filter(list_transform({words_sql(text)}, lambda w: {word}), lambda w: w <> '')"


def ngrams_sql(tokens_cte: str, keep: str) -> str:
    """Distinct 1- to 8-word runs of the token lists ``t`` of ``tokens_cte``."""
    sep = ", " if keep else ""
    return f"""pos AS (SELECT {keep}{sep}t, unnest(range(1, len(t) + 1)) AS p FROM {tokens_cte}),
grams AS (SELECT DISTINCT {keep}{sep}array_to_string(t[p:p + n - 1], ' ') AS mention
          FROM pos, range(1, 9) r(n) WHERE p + n - 1 <= len(t))"""


LINE_TOKENS_SQL = f"SELECT line_id, {tokens_sql('text')} AS tokens FROM text_lines"

LINE_NGRAMS_SQL = f"""WITH tok AS (SELECT line_id, {tokens_sql('text')} AS t FROM text_lines),
{ngrams_sql('tok', 'line_id')}
SELECT line_id, mention FROM grams"""

MENTION_CANDIDATES_SQL = f"""WITH tok AS (SELECT line_id, {tokens_sql('text')} AS t FROM text_lines),
{ngrams_sql('tok', 'line_id')}
SELECT DISTINCT mention FROM grams"""

MENTION_CANDIDATES_LOWER_SQL = f"""WITH tok AS (SELECT line_id, {tokens_sql('text', lower=True)} AS t FROM text_lines),
{ngrams_sql('tok', 'line_id')}
SELECT DISTINCT mention FROM grams"""

MENTION_LINE_COUNTS_SQL = f"""WITH tok AS (SELECT line_id, {tokens_sql('text')} AS t FROM text_lines),
{ngrams_sql('tok', 'line_id')}
SELECT mention, count(*)::BIGINT AS n_lines FROM grams GROUP BY mention"""

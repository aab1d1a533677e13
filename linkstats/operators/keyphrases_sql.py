"""Reference SQL (DuckDB dialect) for keyphraseness and its parts.

The substring test is written as the plain nested-loop ``contains`` join,
the simplest statement of what the Spark strategies compute.
"""

from linkstats.operators.links_sql import IS_REDIRECT, LINK_CTES
from linkstats.operators.mentions_sql import (
    WHITE_SPACE_CLASS,
    lower_sql,
    ngrams_sql,
    strip_punct_sql,
    tokens_sql,
    words_sql,
)

NORMALIZED_TEXT = (
    f"array_to_string(list_transform({words_sql('text')}, "
    f"lambda w: {lower_sql(strip_punct_sql('w'))}), ' ')"
)

DICTIONARY_CTE = f"""dict AS (
  SELECT {lower_sql('phrase')} AS mention, count(*)::BIGINT AS multiplicity
  FROM phrase_list WHERE NOT regexp_full_match(phrase, '{WHITE_SPACE_CLASS}*')
  GROUP BY 1
)"""

SCORING_CTES = LINK_CTES + f""",
norm AS (SELECT page_id, {NORMALIZED_TEXT} AS norm_text FROM cur
         WHERE text IS NOT NULL AND NOT {IS_REDIRECT}),
{DICTIONARY_CTE},
anchors AS (SELECT DISTINCT page_id, anchor FROM parsed WHERE NOT redirect AND kept),
matches AS (SELECT n.page_id, d.mention, d.multiplicity FROM norm n JOIN dict d
            ON contains(n.norm_text, d.mention)),
flagged AS (SELECT m.page_id, m.mention, m.multiplicity,
                   (EXISTS (SELECT 1 FROM anchors a WHERE a.page_id = m.page_id
                            AND a.anchor = m.mention))::INT AS is_linked
            FROM matches m),
counts AS (SELECT mention, sum(is_linked * multiplicity)::BIGINT AS n_linked,
                  sum(multiplicity)::BIGINT AS n_occurs FROM flagged GROUP BY mention),
scores AS (SELECT mention, n_linked, n_occurs, n_linked / n_occurs AS keyphraseness
           FROM counts WHERE n_linked > 0)"""

PHRASE_DICTIONARY_SQL = f"WITH {DICTIONARY_CTE} SELECT mention, multiplicity FROM dict"

NORMALIZED_PAGES_SQL = f"WITH {SCORING_CTES} SELECT page_id, norm_text FROM norm"

MENTION_MATCHES_SQL = f"WITH {SCORING_CTES} SELECT page_id, mention, multiplicity FROM matches"

LINKED_MENTION_MATCHES_SQL = (
    f"WITH {SCORING_CTES} SELECT page_id, mention, multiplicity, is_linked FROM flagged"
)

MENTION_COUNTS_SQL = f"WITH {SCORING_CTES} SELECT mention, n_linked, n_occurs FROM counts"

KEYPHRASENESS_SQL = f"WITH {SCORING_CTES} SELECT * FROM scores"

KEYPHRASENESS_HISTOGRAM_SQL = f"""WITH {SCORING_CTES},
b AS (SELECT floor(keyphraseness / 0.0001::DOUBLE)::BIGINT AS bin FROM scores)
SELECT bin, bin * 0.0001::DOUBLE AS bin_start, count(*)::BIGINT AS n_mentions FROM b GROUP BY bin"""

TOP_KEYPHRASES_SQL = f"""WITH {SCORING_CTES}
SELECT (row_number() OVER (ORDER BY keyphraseness DESC, n_occurs DESC, mention))::INT AS rank,
       mention, keyphraseness, n_occurs
FROM scores ORDER BY rank LIMIT 100"""

KEYPHRASENESS_FOLD_CASE_SQL = f"""WITH {SCORING_CTES},
lowered AS (SELECT DISTINCT page_id, {lower_sql('anchor')} AS anchor FROM anchors),
f AS (SELECT m.mention, m.multiplicity,
             (EXISTS (SELECT 1 FROM lowered a WHERE a.page_id = m.page_id
                      AND a.anchor = m.mention))::INT AS is_linked FROM matches m),
c AS (SELECT mention, sum(is_linked * multiplicity)::BIGINT AS n_linked,
             sum(multiplicity)::BIGINT AS n_occurs FROM f GROUP BY mention)
SELECT mention, n_linked, n_occurs, n_linked / n_occurs AS keyphraseness FROM c WHERE n_linked > 0"""

KEYPHRASENESS_PAGE_COUNTS_SQL = f"""WITH {SCORING_CTES}
SELECT s.mention, (s.n_linked // d.multiplicity)::BIGINT AS n_linked_pages,
       (s.n_occurs // d.multiplicity)::BIGINT AS n_occurs_pages, s.keyphraseness
FROM scores s JOIN dict d USING (mention)"""

KEYPHRASENESS_WHOLE_WORDS_SQL = f"""WITH {SCORING_CTES},
tok AS (SELECT page_id, {tokens_sql('text', lower=True)} AS t FROM cur
        WHERE text IS NOT NULL AND NOT {IS_REDIRECT}),
{ngrams_sql('tok', 'page_id')},
wm AS (SELECT g.page_id, d.mention, d.multiplicity FROM grams g JOIN dict d USING (mention)),
f AS (SELECT m.mention, m.multiplicity,
             (EXISTS (SELECT 1 FROM anchors a WHERE a.page_id = m.page_id
                      AND a.anchor = m.mention))::INT AS is_linked FROM wm m),
c AS (SELECT mention, sum(is_linked * multiplicity)::BIGINT AS n_linked,
             sum(multiplicity)::BIGINT AS n_occurs FROM f GROUP BY mention)
SELECT mention, n_linked, n_occurs, n_linked / n_occurs AS keyphraseness FROM c WHERE n_linked > 0"""

KEYPHRASENESS_LINES_SQL = f"""WITH {SCORING_CTES}
SELECT mention || chr(9) || printf('%.6f', keyphraseness) AS line FROM scores"""

HISTOGRAM_LINES_SQL = f"""WITH {SCORING_CTES},
b AS (SELECT floor(keyphraseness / 0.0001::DOUBLE)::BIGINT AS bin FROM scores),
h AS (SELECT bin * 0.0001::DOUBLE AS bin_start, count(*) AS n FROM b GROUP BY bin)
SELECT printf('%.6f', bin_start) || chr(9) || n::VARCHAR AS line FROM h"""

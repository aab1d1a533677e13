"""Reference SQL (DuckDB dialect) for the link-graph statistics.

Each constant states, over views named after the tables, what the matching
operator returns. Tests run them with DuckDB and compare with Spark.
"""

CURRENT_PAGES_CTE = r"""
cur AS (
  SELECT page_id, rev_id, ns, title, rev_ts, contributor, text
  FROM page_revisions
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY rev_id DESC) = 1
)"""

NAMESPACE_LIST = "('File', 'media', 'Image', 'User_Talk', 'User talk', 'User', 'Talk')"

IS_REDIRECT = r"coalesce(regexp_matches(text, '^#REDIRECT \[\[(.*?)(?:#.*?)?\]\]'), false)"

LINK_CTES = CURRENT_PAGES_CTE + rf""",
bodies AS (
  SELECT page_id, title, text,
         unnest(list_distinct(regexp_extract_all(text, '\[\[([^\]].*?)\]\]', 1))) AS raw
  FROM cur WHERE text IS NOT NULL
),
parsed AS (
  SELECT page_id, title, raw, {IS_REDIRECT} AS redirect,
         (NOT contains(title, ':') OR split_part(title, ':', 1) IN {NAMESPACE_LIST}
              OR split_part(title, ':', 2) IN {NAMESPACE_LIST}) AS title_kept,
         NOT (contains(raw, ':') AND (split_part(raw, ':', 1) IN {NAMESPACE_LIST}
              OR split_part(raw, ':', 2) IN {NAMESPACE_LIST}
              OR regexp_matches(raw, '^[a-z]{{2,3}}:'))) AS kept,
         CASE WHEN starts_with(split_part(raw, '|', 1), '#') THEN title
              ELSE split_part(split_part(raw, '|', 1), '#', 1) END AS target,
         CASE WHEN starts_with(CASE WHEN contains(raw, '|') THEN split_part(raw, '|', 2) ELSE raw END, '#')
              THEN title
              ELSE split_part(CASE WHEN contains(raw, '|') THEN split_part(raw, '|', 2) ELSE raw END, '#', 1)
         END AS anchor
  FROM bodies
),
edges AS (
  SELECT target, page_id FROM parsed WHERE title_kept AND NOT redirect AND kept
)"""

LINK_EDGES_SQL = f"WITH {LINK_CTES} SELECT target, page_id FROM edges"

LINK_EDGES_DISTINCT_SQL = f"WITH {LINK_CTES} SELECT DISTINCT target, page_id FROM edges"

INLINKS_SQL = f"""WITH {LINK_CTES}
SELECT target, list_sort(list(page_id)) AS page_ids FROM edges GROUP BY target"""

INLINKS_DISTINCT_SQL = f"""WITH {LINK_CTES}
SELECT target, list_sort(list(DISTINCT page_id)) AS page_ids FROM edges GROUP BY target"""

INLINKS_ARTICLES_ONLY_SQL = f"""WITH {LINK_CTES}
SELECT target, list_sort(list(page_id)) AS page_ids FROM parsed
WHERE NOT (contains(title, ':') AND (split_part(title, ':', 1) IN {NAMESPACE_LIST}
                                     OR split_part(title, ':', 2) IN {NAMESPACE_LIST}))
  AND NOT redirect AND kept
GROUP BY target"""

RAW_LINKS_SQL = f"WITH {LINK_CTES} SELECT page_id, raw, target, anchor, kept FROM parsed"

REDIRECTS_SQL = f"""WITH {CURRENT_PAGES_CTE}
SELECT page_id, title, regexp_extract(text, '^#REDIRECT \\[\\[(.*?)(?:#.*?)?\\]\\]', 1) AS target
FROM cur WHERE {IS_REDIRECT}"""

PAGE_ANCHORS_SQL = f"""WITH {LINK_CTES}
SELECT DISTINCT page_id, anchor FROM parsed WHERE NOT redirect AND kept"""

INLINK_COUNTS_SQL = f"""WITH {LINK_CTES}
SELECT target, count(*)::BIGINT AS n_links, count(DISTINCT page_id)::BIGINT AS n_pages
FROM edges GROUP BY target"""

TOP_LINKED_TARGETS_SQL = f"""WITH {LINK_CTES},
counts AS (SELECT target, count(*)::BIGINT AS n_links, count(DISTINCT page_id)::BIGINT AS n_pages
           FROM edges GROUP BY target)
SELECT (row_number() OVER (ORDER BY n_pages DESC, n_links DESC, target))::INT AS rank,
       target, n_pages, n_links
FROM counts ORDER BY rank LIMIT 100"""

OUTLINK_COUNTS_SQL = f"""WITH {LINK_CTES}
SELECT c.page_id, count(e.page_id)::BIGINT AS n_links, count(DISTINCT e.target)::BIGINT AS n_targets
FROM cur c LEFT JOIN edges e ON e.page_id = c.page_id
WHERE c.text IS NOT NULL AND NOT {IS_REDIRECT}
  AND (NOT contains(c.title, ':') OR split_part(c.title, ':', 1) IN {NAMESPACE_LIST}
       OR split_part(c.title, ':', 2) IN {NAMESPACE_LIST})
GROUP BY c.page_id"""

ORPHAN_PAGES_SQL = f"""WITH {LINK_CTES}
SELECT page_id, title FROM cur
WHERE NOT {IS_REDIRECT} AND title NOT IN (SELECT target FROM edges)"""

RED_LINKS_SQL = f"""WITH {LINK_CTES}
SELECT target, count(DISTINCT page_id)::BIGINT AS n_pages FROM edges
WHERE target NOT IN (SELECT title FROM cur) GROUP BY target"""

RECIPROCAL_LINKS_SQL = f"""WITH {LINK_CTES},
pl AS (SELECT DISTINCT e.page_id AS src, c.page_id AS dst
       FROM edges e JOIN cur c ON c.title = e.target WHERE e.page_id <> c.page_id)
SELECT a.src AS page_a, a.dst AS page_b FROM pl a JOIN pl b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""

BROKEN_REDIRECTS_SQL = f"""WITH {CURRENT_PAGES_CTE},
r AS (SELECT page_id, title, regexp_extract(text, '^#REDIRECT \\[\\[(.*?)(?:#.*?)?\\]\\]', 1) AS target
      FROM cur WHERE {IS_REDIRECT})
SELECT page_id, title, target FROM r WHERE target NOT IN (SELECT title FROM cur)"""

CATEGORY_MEMBERS_SQL = f"""WITH {LINK_CTES}
SELECT DISTINCT substr(target, 10) AS category, page_id FROM edges WHERE starts_with(target, 'Category:')"""

ANCHOR_TARGET_COUNTS_SQL = f"""WITH {LINK_CTES},
c AS (SELECT anchor, target, count(*)::BIGINT AS n_links FROM parsed
      WHERE NOT redirect AND kept GROUP BY anchor, target)
SELECT anchor, target, n_links, n_links / sum(n_links) OVER (PARTITION BY anchor) AS share FROM c"""

NAMESPACE_PAGE_COUNTS_SQL = f"""WITH {CURRENT_PAGES_CTE}
SELECT n.ns_id, n.name, count(c.page_id)::BIGINT AS n_pages,
       count(c.page_id) FILTER (WHERE {IS_REDIRECT.replace('text', 'c.text')})::BIGINT AS n_redirects
FROM site_namespaces n LEFT JOIN cur c ON c.ns = n.ns_id
GROUP BY n.ns_id, n.name"""

CURRENT_PAGES_SQL = f"WITH {CURRENT_PAGES_CTE} SELECT * FROM cur"

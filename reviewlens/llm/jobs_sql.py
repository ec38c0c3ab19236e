"""Brute-force DuckDB SQL reference implementations of selected corpus jobs, for small tables."""

_LOWER = (
    "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
).format

BENCHMARK_OVERLAP = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWER("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS n,
           unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc, unnest(range(1, len(words) - n + 2)) AS first,
           unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS item_ids
    FROM (SELECT doc, item_id, unnest(range(first, first + n)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
located AS (
    SELECT row_number() OVER () AS page, page_id,
           {_LOWER("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWER("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc, doc_id, list_distinct([
               array_to_string(words[i : i + 3], ' ')
               FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]) AS shingles
    FROM docs),
members AS (SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM members AS a JOIN members AS b ON a.shingle = b.shingle AND a.doc <> b.doc
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc, doc_id) AS (
    SELECT doc, doc_id FROM docs
    UNION SELECT other, doc_id FROM reached JOIN links USING (doc))
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.doc = sets.doc) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc = sets.doc) AS n_links
FROM sets
"""

"""Reference DuckDB queries for the audit jobs."""

from reviewlens.plans.inputs_sql import (
    REVIEWS_WITH_BANK,
    DISTINCT_REVIEWS,
    SEARCH_HITS,
    REVIEW_DEDUP_KEY,
    WHITESPACE_CHARS,
    STAGED_BRANCHES,
    clean,
    with_bank_name,
    with_json_document,
)
from reviewlens.plans.reading_sql import READ_PLACE_RATINGS
from reviewlens.plans.star_schema_sql import FACT_REVIEWS, FACT_REVIEWS_LITERAL

_SOURCE_KEYS = (
    ("branches", "place_id", "branches"),
    ("enriched_reviews", "id", "enriched_reviews"),
)

CHECK_NOT_NULL = "SELECT * FROM branches WHERE place_id IS NULL"

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS key_value,
           count(*) AS n_rows
    FROM {relation} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1
    """
    for name, column, relation in (
        *_SOURCE_KEYS,
        ("stage_branches", "place_id", STAGED_BRANCHES),
        ("fact_reviews_literal", "review_id", f"({FACT_REVIEWS_LITERAL})"),
    )
)

QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
           count(*) AS failures, count(*) = 0 AS passed
    FROM (SELECT {column} FROM {relation} {violation_clause})
    """
    for name, column, relation in (
        *_SOURCE_KEYS,
        ("fact_reviews", "review_id", f"({FACT_REVIEWS})"),
    )
    for check, violation_clause in (
        ("not_null", f"WHERE {column} IS NULL"),
        ("unique", f"GROUP BY {column} HAVING count({column}) > 1"),
    )
)

ORPHAN_PLACES = f"""
    SELECT banque_id,
           if(banque_id IN (SELECT place_id FROM branches), 'no_bank_name', 'not_listed') AS reason,
           n_reviews, last_review, nom AS registered_name
    FROM (SELECT banque_id, count(*) AS n_reviews, max(date_review) AS last_review
          FROM {REVIEWS_WITH_BANK} WHERE bank_name IS NULL GROUP BY banque_id)
    LEFT JOIN places ON id = banque_id
"""

STAGING_LOSSES = f"""
    SELECT bank_name, count(*) AS n_raw, count(*) FILTER (fate = 'repeat') AS n_repeats,
           count(*) FILTER (fate = 'uncommented') AS n_uncommented,
           count(*) FILTER (fate = 'staged') AS n_staged,
           avg(note) FILTER (fate = 'staged') AS avg_staged,
           avg(note) FILTER (fate = 'uncommented') AS avg_uncommented
    FROM (SELECT *, CASE WHEN id > min(id) OVER (PARTITION BY {REVIEW_DEDUP_KEY}) THEN 'repeat'
                         WHEN commentaire <> '' THEN 'staged' ELSE 'uncommented' END AS fate
          FROM {with_bank_name("enriched_reviews")})
    GROUP BY bank_name
"""

REPEATED_REVIEW_GROUPS = f"""
    SELECT min(id) AS first_id, max(id) AS last_id, banque_id, count(*) AS n_copies,
           first(note ORDER BY id) AS first_note, last(note ORDER BY id) AS last_note,
           count(DISTINCT note) > 1 AS note_changed
    FROM reviews GROUP BY {REVIEW_DEDUP_KEY} HAVING count(*) > 1
"""

NAME_JOIN_BIAS = f"""
    SELECT bank_name, count(*) AS n_reviews, count(*) FILTER (n_rows > 1) AS n_multiplied,
           sum(n_rows)::BIGINT AS n_literal_rows, avg(note) AS avg_rating,
           sum(note * n_rows) / sum(n_rows) FILTER (note IS NOT NULL) AS avg_literal
    FROM {REVIEWS_WITH_BANK}
    JOIN (SELECT review_id AS id, count(*) AS n_rows FROM ({FACT_REVIEWS_LITERAL}) GROUP BY ALL)
    USING (id) GROUP BY bank_name
"""

PUBLISHED_RATING_GAP = f"""
    SELECT place_id, rating AS published_rating, user_ratings_total AS n_votes,
           count(note) AS n_collected, avg(note) AS collected_rating, avg(note) - rating AS gap,
           count(note) / user_ratings_total AS coverage
    FROM ({READ_PLACE_RATINGS}) LEFT JOIN {DISTINCT_REVIEWS} ON banque_id = place_id
    WHERE is_rated GROUP BY place_id, rating, user_ratings_total
"""


def _normalize_name(name: str) -> str:
    return f"strip_accents(regexp_replace({name}, '[{WHITESPACE_CHARS}]', '', 'g'))"


SEARCH_HIT_OWNERSHIP = f"""
    SELECT bank, count(*) AS n_hits,
           count(*) FILTER ({_normalize_name("bank_name")} = {_normalize_name(clean("bank"))}) AS n_own,
           count(bank_name) - n_own AS n_other, count(*) - count(bank_name) AS n_unlisted,
           n_own / nullif(count(bank_name), 0) AS own_share
    FROM {with_bank_name(f"(SELECT bank, place_id AS banque_id FROM {SEARCH_HITS})")} GROUP BY bank
"""

BANK_NAME_VARIANTS = f"""
    SELECT bank_name, n_places, first(bank_name) OVER (
               PARTITION BY {_normalize_name("bank_name")}
               ORDER BY n_places DESC, bank_name
           ) AS usual_name
    FROM (SELECT bank_name, count(*) AS n_places
          FROM (SELECT min(bank_name) AS bank_name FROM {STAGED_BRANCHES} GROUP BY place_id)
          GROUP BY bank_name)
    QUALIFY bank_name <> usual_name
"""

DOUBTFUL_COORDINATES = f"""
    WITH located AS (
        SELECT DISTINCT place_id, latitude, longitude,
               abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe,
               [floor(abs(latitude)), floor(longitude)] AS cell
        FROM {STAGED_BRANCHES} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    )
    SELECT place_id, latitude, longitude,
           CASE WHEN NOT on_globe THEN 'off_globe'
                WHEN latitude = 0 AND longitude = 0 THEN 'origin'
                WHEN 4 * count(*) OVER (PARTITION BY on_globe, cell, latitude >= 0)
                     <= count(*) OVER (PARTITION BY on_globe, cell) THEN 'mirrored'
           END AS problem
    FROM located QUALIFY problem IS NOT NULL
"""

INPUT_HEALTH_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, {batch_expr} AS batch_id,
           CASE WHEN body IS NULL THEN 'missing' WHEN doc IS NULL THEN 'malformed'
                WHEN coalesce(json_type(doc, '{result_path}'), 'NULL') = 'NULL' THEN 'failed'
                WHEN n = 0 THEN 'empty' ELSE 'ok' END AS status,
           count(*) AS n_bodies, sum(n)::BIGINT AS n_elements
    FROM (SELECT *, coalesce(json_array_length(doc, '{elements_path}'), 0) AS n
          FROM {with_json_document(source, json_type)})
    GROUP BY 2, 3
    """
    for source, batch_expr, json_type, result_path, elements_path in (
        ("search_responses", "batch_id", "OBJECT", "$.results", "$.results"),
        ("detail_responses", "batch_id", "OBJECT", "$.result", "$.result.reviews"),
        ("history_files", "NULL::BIGINT", "ARRAY", "$", "$"),
    )
)

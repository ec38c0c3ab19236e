"""DuckDB reference queries for the overview jobs, including exact baselines for their estimates."""

from reviewlens.plans.inputs_sql import (
    LOOKUP_REVIEWS,
    STAGED_REVIEWS,
    USABLE_LOOKUPS,
    tokens,
    with_bank_name,
)

PREVIEW_REVIEWS = "SELECT * FROM reviews ORDER BY id LIMIT 5"

ONE_STAR_REVIEWS = """
    SELECT 'reviews' AS source, id AS review_id, banque_id AS place_id, date_review, commentaire,
           NULL::VARCHAR AS sentiment
    FROM reviews WHERE note = 1
    UNION ALL
    SELECT 'enriched_reviews', id, banque_id, date_review, commentaire, sentiment
    FROM enriched_reviews WHERE note = 1
"""

EXACT_REVIEWER_COUNTS = " UNION ALL ".join(f"""
    SELECT bank_name, '{scope}' AS scope, {year}::INT AS review_year, count(*) AS n_rows,
           count(DISTINCT auteur) AS n_reviewers
    FROM {with_bank_name("reviews")} GROUP BY ALL
    """ for scope, year in (("all", "NULL"), ("year", "year(date_review)")))

SORTED_COLLECTION_DELAYS = f"""
    SELECT batch_id, list_sort(list(floor(epoch(fetched_at))::BIGINT - seconds)) AS delays
    FROM {USABLE_LOOKUPS} JOIN {LOOKUP_REVIEWS} USING (detail_id)
    WHERE seconds IS NOT NULL GROUP BY batch_id
"""

EXACT_TERM_COUNTS = f"""
    SELECT langue, term, count(*) AS n, sum(count(*)) OVER (PARTITION BY langue)::BIGINT AS n_tokens
    FROM (SELECT langue, unnest({tokens("commentaire")}) AS term FROM {STAGED_REVIEWS})
    GROUP BY langue, term
"""

"""DuckDB reference queries for the ingest jobs."""

from reviewlens.plans.inputs_sql import (
    FETCHED_REVIEWS,
    HISTORY_REVIEWS,
    REVIEW_DEDUP_KEY,
    STAGED_BRANCHES,
    clean,
)
from reviewlens.plans.reading_sql import READ_REVIEW_CSV

_ARRIVAL_ORDER = "batch_id, search_id, hit_pos, review_pos"


def _assign_review_ids(fetched_reviews: str) -> str:
    return f"""
        SELECT (SELECT coalesce(max(id), 0) FROM reviews)
                   + row_number() OVER (ORDER BY {_ARRIVAL_ORDER}) AS id,
               banque_id, note, date_review, auteur, commentaire
        FROM {fetched_reviews}
    """


WEEKLY_INGEST = f"SELECT * FROM reviews UNION ALL {_assign_review_ids(FETCHED_REVIEWS)}"

DAILY_INGEST = f"""
    WITH added AS (
        SELECT banque_id AS id, count(*) AS n FROM {FETCHED_REVIEWS} GROUP BY banque_id
    ), kept AS (
        SELECT banque_id AS id, count(*) AS n FROM reviews GROUP BY banque_id
    ), registered AS (
        SELECT *, false AS is_new FROM places
        UNION ALL
        SELECT id, 'Banque inconnue', NULL, true FROM added ANTI JOIN places USING (id)
    )
    SELECT id, nom, location, is_new, coalesce(added.n, 0) AS n_added,
           n_added + coalesce(kept.n, 0) AS n_reviews
    FROM registered LEFT JOIN added USING (id) LEFT JOIN kept USING (id)
"""

BANK_KEYED_INGEST = f"""
    WITH wide AS (
        SELECT * FROM {FETCHED_REVIEWS} WHERE hit_pos < 5
    ), ids AS (
        SELECT nom AS bank, min(id) AS bank_id FROM banks GROUP BY nom
        UNION ALL
        SELECT bank, (SELECT coalesce(max(id), 0) FROM banks)
                         + row_number() OVER (ORDER BY min([batch_id, search_id]))
        FROM wide WHERE bank NOT IN (SELECT nom FROM banks) GROUP BY bank
    )
    SELECT bank_id, bank, nullif(name, '') AS branch, nullif(address, '') AS address,
           nullif(commentaire, '') AS review, note AS rating, date_review AS review_date
    FROM wide JOIN ids USING (bank)
"""

APPEND_HISTORY = f"""
    SELECT NULL::BIGINT AS batch_id, banque_id, note, date_review, auteur, commentaire
    FROM {HISTORY_REVIEWS}
    UNION ALL
    SELECT batch_id, banque_id, note, seconds, auteur, commentaire FROM {FETCHED_REVIEWS}
"""

MERGE_NEW_REVIEWS = f"""
    WITH unseen AS (
        SELECT * FROM {FETCHED_REVIEWS} fetched
        WHERE NOT EXISTS (
            SELECT 1 FROM reviews
            WHERE banque_id = fetched.banque_id AND auteur IS NOT DISTINCT FROM fetched.auteur
              AND commentaire IS NOT DISTINCT FROM fetched.commentaire
              AND date_review IS NOT DISTINCT FROM fetched.date_review
        )
        QUALIFY row_number() OVER (PARTITION BY {REVIEW_DEDUP_KEY} ORDER BY {_ARRIVAL_ORDER}) = 1
    )
    {_assign_review_ids("unseen")}
"""

CSV_REVIEW_INGEST = f"""
    WITH records AS MATERIALIZED ({READ_REVIEW_CSV}), fitting AS (
        SELECT record_id, count(DISTINCT place_id) AS n, min(place_id) AS place_id
        FROM records LEFT JOIN {STAGED_BRANCHES} listed
          ON bank_name = {clean("bank")} AND branch_name = {clean("branch")}
         AND lower(listed.address) = lower(records.address)
        GROUP BY record_id
    )
    SELECT record_id,
           CASE n WHEN 0 THEN 'unmatched' WHEN 1 THEN 'loaded' ELSE 'ambiguous' END AS status,
           if(n = 1, (SELECT coalesce(max(id), 0) FROM reviews)
                         + row_number() OVER (PARTITION BY n ORDER BY record_id), NULL) AS id,
           if(n = 1, place_id, NULL) AS banque_id, rating AS note, review_date AS date_review,
           review AS commentaire
    FROM records JOIN fitting USING (record_id)
"""

INGEST_COUNTS = f"""
    WITH batches AS (
        SELECT batch_id, count(review_pos) AS n_new
        FROM (SELECT DISTINCT batch_id FROM search_responses)
        LEFT JOIN {FETCHED_REVIEWS} USING (batch_id)
        GROUP BY batch_id
    )
    SELECT *, (SELECT count(*) FROM {HISTORY_REVIEWS})
                  + sum(n_new) OVER (ORDER BY batch_id)::BIGINT AS n_total
    FROM batches
"""

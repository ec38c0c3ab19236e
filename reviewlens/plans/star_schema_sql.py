"""DuckDB reference queries for the star schema jobs."""

from reviewlens.plans.inputs_sql import STAGED_BRANCHES, STAGED_REVIEWS, clean


def sentiment_dimension_sql(reviews: str) -> str:
    """Build SQL that assigns ids to the distinct sentiment labels in the given staged reviews."""
    return f"""
        SELECT row_number() OVER (ORDER BY sentiment_label) AS sentiment_id, sentiment_label
        FROM (SELECT DISTINCT lower(sentiment) AS sentiment_label FROM {reviews})
        WHERE sentiment_label IS NOT NULL
    """


def labelled_fact_sql(reviews: str, branches: str = "branches") -> str:
    """Build the fact table SQL for staged reviews, with ``sentiment_label`` as the last column."""
    branch_subquery = (
        f"SELECT 1 FROM {branches} WHERE place_id = banque_id AND bank_name IS NOT NULL"
    )
    return f"""
        SELECT id AS review_id, note, date_review,
               if(EXISTS ({branch_subquery}), banque_id, NULL) AS bank_id,
               if(EXISTS ({branch_subquery} AND branch_name IS NOT NULL), banque_id, NULL) AS branch_id,
               if(EXISTS ({branch_subquery} AND latitude IS NOT NULL AND longitude IS NOT NULL),
                  md5(banque_id), NULL) AS location_id,
               sentiment_id, sentiment_label
        FROM {reviews}
        LEFT JOIN ({sentiment_dimension_sql(reviews)}) ON lower(sentiment) = sentiment_label
    """


STAGE_BRANCHES = f"SELECT * FROM {STAGED_BRANCHES}"

STAGE_REVIEWS = f"""
    SELECT id, banque_id, auteur, {clean("commentaire")} AS commentaire_nettoye, note, date_review,
           langue, sentiment, topic
    FROM {STAGED_REVIEWS}
"""

DIM_BANK = f"SELECT place_id AS bank_id, bank_name, branch_name FROM {STAGED_BRANCHES}"

DIM_BRANCH = f"""
    SELECT place_id AS branch_id, place_id AS bank_id, branch_name
    FROM {STAGED_BRANCHES} WHERE branch_name IS NOT NULL
"""

DIM_LOCATION = f"""
    SELECT md5(place_id) AS location_id, place_id, lower(address) AS address, latitude, longitude
    FROM {STAGED_BRANCHES} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

DIM_SENTIMENT = sentiment_dimension_sql(STAGED_REVIEWS)

FACT_REVIEWS = (
    f"SELECT * EXCLUDE (sentiment_label) FROM ({labelled_fact_sql(STAGED_REVIEWS)})"
)

FACT_REVIEWS_LITERAL = f"""
    SELECT id AS review_id, note, date_review, bank.bank_id, branch_id, location_id, sentiment_id
    FROM {STAGED_REVIEWS}
    LEFT JOIN {STAGED_BRANCHES} listing ON listing.place_id = banque_id
    LEFT JOIN ({DIM_BANK}) bank ON bank.bank_id = banque_id
    LEFT JOIN ({DIM_BRANCH}) namesake ON namesake.branch_name = listing.branch_name
    LEFT JOIN ({DIM_LOCATION}) ON location_id = bank.bank_id
    LEFT JOIN ({DIM_SENTIMENT}) ON sentiment_label = lower(sentiment)
"""

REVIEW_MART = f"""
    WITH listing AS (
        SELECT * FROM {STAGED_BRANCHES}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY place_id
            ORDER BY bank_name, branch_name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST
        )
    )
    SELECT id AS review_id, banque_id, note, date_review,
           date_trunc('month', date_review)::DATE AS period, bank_name, branch_name, latitude,
           longitude, langue, lower(sentiment) AS sentiment_label, label AS topic_label
    FROM {STAGED_REVIEWS}
    LEFT JOIN listing ON place_id = banque_id
    LEFT JOIN topic_labels USING (topic)
"""

MODELS = (
    ("stg_banque", "place_id", STAGE_BRANCHES),
    ("stg_avis_clean", "id", STAGE_REVIEWS),
    ("dim_bank", "bank_id", DIM_BANK),
    ("dim_branch", "branch_id", DIM_BRANCH),
    ("dim_location", "location_id", DIM_LOCATION),
    ("dim_sentiment", "sentiment_id", DIM_SENTIMENT),
    ("fact_reviews", "review_id", FACT_REVIEWS),
)


def table_report_sql(*tables: tuple[str, str, str]) -> str:
    """Build SQL counting rows, distinct keys, nulls and characters per ``(name, key, query)``."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT key) AS n_keys,
               coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS n_nulls,
               coalesce(sum(list_sum([length(pair[1]) FOR pair IN list_zip(cells, kinds)
                                      IF pair[2] = 'VARCHAR'])), 0)::BIGINT AS n_chars
        FROM (SELECT {key} AS key, [unpack(COLUMNS(*)::VARCHAR)] AS cells,
                     [unpack(typeof(COLUMNS(*)))] AS kinds
              FROM ({query}))
        """ for name, key, query in tables)


BUILD_STAR_SCHEMA = f"""
    SELECT table_name AS model, n_rows, n_keys, n_nulls FROM ({table_report_sql(*MODELS)})
"""

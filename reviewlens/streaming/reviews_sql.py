"""DuckDB SQL queries for the final results of the incremental review jobs."""

from reviewlens.plans.dashboard_sql import bank_months
from reviewlens.plans.inputs_sql import (
    REVIEWS_WITH_BANK,
    REVIEW_DEDUP_KEY,
    STAGED_REVIEWS,
    deduplicate_reviews,
)
from reviewlens.plans.star_schema_sql import labelled_fact_sql
from reviewlens.plans.text_sql import with_sentiment

STREAM_REVIEW_SENTIMENT = f"""
    SELECT id, banque_id, date_review, score, sentiment FROM {with_sentiment("reviews")}
"""

STREAM_DISTINCT_REVIEWS = "SELECT * FROM " + deduplicate_reviews(
    f"(SELECT *, count(*) OVER (PARTITION BY {REVIEW_DEDUP_KEY}) AS n_copies FROM reviews)"
)

STREAM_FACT_UPSERT = (
    f"SELECT * EXCLUDE (sentiment_id) FROM ({labelled_fact_sql(STAGED_REVIEWS)})"
)

STREAM_BANK_INDICATORS = bank_months(REVIEWS_WITH_BANK)

"""DuckDB reference queries for enrichment outputs that do not depend on a trained model."""

from reviewlens.plans.dashboard_sql import bank_months
from reviewlens.plans.ingest_sql import WEEKLY_INGEST
from reviewlens.plans.inputs_sql import deduplicate_reviews, with_bank_name
from reviewlens.plans.registers_sql import UPSERT_BRANCH_DIRECTORY
from reviewlens.plans.star_schema_sql import labelled_fact_sql
from reviewlens.plans.storage_sql import csv_export_sql
from reviewlens.plans.text_sql import with_sentiment


def _stage_and_score(reviews: str) -> str:
    return with_sentiment(
        deduplicate_reviews(f"(SELECT * FROM {reviews} WHERE commentaire <> '')")
    )


FACT_OF_RAW_REVIEWS = labelled_fact_sql(_stage_and_score("reviews"))

_SCORED_REVIEWS = _stage_and_score(f"({WEEKLY_INGEST})")

REFRESH_FROM_RESPONSES = bank_months(with_bank_name(_SCORED_REVIEWS))

CHAINED_WAREHOUSE_EXPORT = csv_export_sql(f"""
    WITH loaded AS MATERIALIZED {_SCORED_REVIEWS}, merged AS MATERIALIZED ({UPSERT_BRANCH_DIRECTORY})
    SELECT * EXCLUDE (sentiment_label) FROM ({labelled_fact_sql("loaded", "merged")})
""")

"""DuckDB reference queries for the storage jobs."""

from reviewlens.plans.ingest_sql import WEEKLY_INGEST
from reviewlens.plans.inputs_sql import DISTINCT_REVIEWS
from reviewlens.plans.registers_sql import REGISTER_BRANCHES
from reviewlens.plans.star_schema_sql import FACT_REVIEWS, MODELS, table_report_sql


def csv_export_sql(fact_query: str) -> str:
    """Build SQL that serializes each fact row as a fully quoted CSV record."""
    return f"""
        SELECT review_id,
               array_to_string(['"' || replace(coalesce(field, ''), '"', '""') || '"'
                                FOR field IN fields], ',') AS line
        FROM (SELECT review_id, [unpack(COLUMNS(*)::VARCHAR)] AS fields
              FROM (SELECT * REPLACE (strftime(date_review, '%Y-%m-%d %H:%M:%S') AS date_review)
                    FROM ({fact_query})))
    """


EXPORT_FACT_CSV = csv_export_sql(FACT_REVIEWS)

REVIEW_CSV_SNAPSHOT = """
    SELECT id, nullif(banque_id, '') AS banque_id, note, date_review, nullif(auteur, '') AS auteur,
           nullif(commentaire, '') AS commentaire, nullif(langue, '') AS langue,
           nullif(sentiment, '') AS sentiment, nullif(topic, '') AS topic
    FROM enriched_reviews
"""

RELOAD_DISTINCT_REVIEWS = f"SELECT * FROM {DISTINCT_REVIEWS}"

DATABASE_REVIEW_COPY = "SELECT * FROM reviews"

DATABASE_WAREHOUSE_LOAD = table_report_sql(
    ("banque", "id", f"SELECT * EXCLUDE (is_new) FROM ({REGISTER_BRANCHES})"),
    ("avis", "id", WEEKLY_INGEST),
    *MODELS,
)

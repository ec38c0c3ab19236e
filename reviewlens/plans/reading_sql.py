"""DuckDB reference queries for the reading jobs."""

from reviewlens.plans.inputs_sql import (
    FETCHED_REVIEWS,
    HISTORY_REVIEWS,
    SEARCH_HITS,
    LATEST_LOOKUPS,
    epoch_to_timestamp,
)

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'


def _parse_records(layout: str, n_fields: int) -> str:
    """Build SQL that parses a layout's well-formed CSV records into unquoted ``fields`` lists."""
    return f"""(
        SELECT record_id,
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(raw_text || ',', '({_FIELD_PATTERN}),', 1)] AS fields
        FROM csv_records
        WHERE layout = '{layout}' AND record_no <> 1
          AND regexp_full_match(raw_text || ',', '(?:(?:{_FIELD_PATTERN}),){{{n_fields}}}')
    )"""


def _is_null_or_integer_in_range(
    field: str, min_value: int = -(2**31), max_value: int = 2**31 - 1
) -> str:
    return f"""({field} IS NULL OR regexp_full_match({field}, '[+-]?[0-9]+')
                AND try_cast({field} AS BIGINT) BETWEEN {min_value} AND {max_value})"""


READ_PLACE_SEARCH = f"SELECT * FROM {SEARCH_HITS}"

READ_PLACE_DETAILS = f"""
    SELECT batch_id, place_id, detail_id, name, address, len(reviews)::INT AS n_reviews
    FROM {LATEST_LOOKUPS}
"""

FLATTEN_REVIEWS = f"""
    SELECT search_id, hit_pos, review_pos, batch_id, banque_id, note, date_review, auteur,
           commentaire
    FROM {FETCHED_REVIEWS}
"""

READ_REVIEW_HISTORY = f"SELECT * FROM {HISTORY_REVIEWS}"

READ_BRANCH_DIRECTORY = f"""
    SELECT record_id, fields[3] AS place_id, fields[1] AS bank_name, fields[2] AS branch_name,
           fields[4] AS address, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
    FROM {_parse_records("directory", 4)}
"""

READ_PLACE_RATINGS = f"""
    WITH accepted AS (
        SELECT record_id, fields[3] AS place_id, fields[1] AS bank_name, fields[2] AS address,
               try_cast(fields[4] AS DOUBLE) AS stated, try_cast(fields[5] AS INT) AS votes
        FROM {_parse_records("ratings", 5)}
        WHERE place_id IS NOT NULL AND {_is_null_or_integer_in_range("fields[5]")}
          AND (fields[4] IS NULL OR regexp_full_match(fields[4], '[-+.0-9eE]+') AND stated NOTNULL)
    ), marked AS (
        SELECT *, stated IS NOT NULL AND coalesce(votes, 0) > 0 AS is_rated FROM accepted
    )
    SELECT place_id, bank_name, address, if(is_rated, stated, NULL) AS rating,
           votes AS user_ratings_total, is_rated
    FROM marked QUALIFY record_id = max(record_id) OVER (PARTITION BY place_id)
"""

READ_REVIEW_CSV = f"""
    SELECT record_id, fields[1] AS bank, fields[2] AS branch, fields[3] AS address,
           fields[4] AS review, fields[5]::INT AS rating,
           {epoch_to_timestamp("fields[6]::BIGINT")} AS review_date
    FROM {_parse_records("reviews", 6)}
    WHERE {_is_null_or_integer_in_range("fields[5]")} AND {_is_null_or_integer_in_range("fields[6]", -62_135_596_800, 253_402_300_799)}
"""

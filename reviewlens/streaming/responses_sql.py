"""DuckDB SQL queries for the final results of the incremental response jobs."""

from reviewlens.plans.inputs_sql import (
    SEARCH_HITS,
    LOOKUP_REVIEWS,
    USABLE_LOOKUPS,
    epoch_to_timestamp,
)
from reviewlens.plans.registers_sql import REGISTER_BRANCHES

APPENDED_REVIEWS_WITHOUT_IDS = f"""
    SELECT detail_id, review_pos, banque_id, note, {epoch_to_timestamp("seconds")} AS date_review, auteur,
           commentaire
    FROM {LOOKUP_REVIEWS}
"""

INCREMENTAL_BRANCHES = f"SELECT id, nom, location FROM ({REGISTER_BRANCHES})"

STREAM_MISSED_LOOKUPS = f"""
    SELECT batch_id, place_id, n_hits, count(detail_id) AS n_failed
    FROM (SELECT batch_id, place_id, count(*) AS n_hits FROM {SEARCH_HITS} GROUP BY ALL)
    ANTI JOIN {USABLE_LOOKUPS} USING (batch_id, place_id)
    LEFT JOIN detail_responses USING (batch_id, place_id)
    GROUP BY ALL
"""

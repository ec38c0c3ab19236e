"""DuckDB reference queries for the jobs that maintain searches, places and branches."""

from reviewlens.plans.inputs_sql import SEARCH_HITS
from reviewlens.plans.reading_sql import READ_BRANCH_DIRECTORY

_ARRIVAL_ORDER = "[batch_id, search_id, hit_pos]"

SEARCH_REQUESTS = """
    SELECT id AS bank_id, nom AS bank, nom || ' Maroc' AS query_text,
           (row_number() OVER (ORDER BY id) - 1)::INT AS query_pos
    FROM banks
"""

REGISTER_BRANCHES = f"""
    SELECT *, false AS is_new FROM places
    UNION ALL
    SELECT place_id, first(name ORDER BY {_ARRIVAL_ORDER}), first(address ORDER BY {_ARRIVAL_ORDER}), true
    FROM {SEARCH_HITS} WHERE place_id NOT IN (SELECT id FROM places) GROUP BY place_id
"""

LATEST_PLACE_NAMES = f"""
    SELECT place_id, last(name ORDER BY {_ARRIVAL_ORDER}) AS name,
           last(address ORDER BY {_ARRIVAL_ORDER}) AS address, count(*) AS n_hits,
           min(batch_id) AS first_batch, max(batch_id) AS last_batch
    FROM {SEARCH_HITS} GROUP BY place_id
"""

PLACE_NAME_HISTORY = f"""
    WITH named AS (
        SELECT place_id, batch_id, last(hit.name ORDER BY {_ARRIVAL_ORDER}) AS name
        FROM {SEARCH_HITS} hit WHERE hit.name IS NOT NULL GROUP BY place_id, batch_id
    ), changes AS (
        SELECT * FROM named
        QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY place_id ORDER BY batch_id)
    )
    SELECT place_id, (row_number() OVER by_batch)::INT AS version, name, batch_id AS from_batch,
           lead(batch_id) OVER by_batch AS to_batch
    FROM changes WINDOW by_batch AS (PARTITION BY place_id ORDER BY batch_id)
"""

UPSERT_BRANCH_DIRECTORY = f"""
    WITH updates AS (
        SELECT * FROM ({READ_BRANCH_DIRECTORY}) WHERE place_id IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY place_id)
    )
    SELECT b.place_id, coalesce(u.bank_name, b.bank_name) AS bank_name,
           coalesce(u.branch_name, b.branch_name) AS branch_name,
           coalesce(u.address, b.address) AS address, b.latitude, b.longitude,
           if(coalesce(u.bank_name, b.bank_name) IS DISTINCT FROM b.bank_name
                  OR coalesce(u.branch_name, b.branch_name) IS DISTINCT FROM b.branch_name
                  OR coalesce(u.address, b.address) IS DISTINCT FROM b.address,
              'updated', 'unchanged') AS action
    FROM branches b LEFT JOIN updates u USING (place_id)
    UNION ALL
    SELECT * EXCLUDE (record_id), 'inserted' FROM updates ANTI JOIN branches USING (place_id)
"""

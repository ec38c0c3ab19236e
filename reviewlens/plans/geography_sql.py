"""DuckDB reference queries for the geography jobs, using brute-force pairwise comparison."""

from reviewlens.plans.inputs_sql import (
    LOOKUP_REVIEWS,
    STAGED_BRANCHES,
    STAGED_REVIEWS,
    USABLE_LOOKUPS,
    tokens,
)

_HAS_VALID_COORDINATES = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)
_HAVERSINE_DISTANCE_M = """2 * 6371000 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * sin(radians(b.longitude - a.longitude) / 2) ** 2
)))"""
_BRANCH_COORDINATES = f"""(
    SELECT place_id, bank_name, pair[1] AS latitude, pair[2] AS longitude
    FROM (SELECT place_id, min(bank_name) AS bank_name,
                 min([latitude, longitude]) FILTER ({_HAS_VALID_COORDINATES}) AS pair
          FROM {STAGED_BRANCHES} GROUP BY place_id)
    WHERE pair IS NOT NULL
)"""

SEARCH_PLACES = f"""
    SELECT DISTINCT query_id, place_id
    FROM (SELECT query_id, {tokens("query_text")} AS asked FROM place_queries)
    JOIN (SELECT place_id,
                 {tokens("bank_name")} || {tokens("branch_name")} || {tokens("address")} AS words
          FROM branches) ON list_has_all(words, asked)
    WHERE len(asked) > 0 AND place_id IS NOT NULL
"""

PLACES_WITHIN_RADIUS = f"""
    SELECT query_id, place_id, min({_HAVERSINE_DISTANCE_M}) AS distance_m
    FROM (SELECT * FROM place_queries WHERE {_HAS_VALID_COORDINATES}) a
    JOIN (SELECT * FROM branches WHERE {_HAS_VALID_COORDINATES}) b ON {_HAVERSINE_DISTANCE_M} <= radius_m
    WHERE place_id IS NOT NULL GROUP BY ALL
"""

AREA_REVIEW_SEARCH = f"""
    WITH newest AS (
        SELECT * FROM {USABLE_LOOKUPS}
        QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY batch_id DESC, detail_id DESC) = 1
    )
    SELECT query_id, place_id, review_pos, name AS bank_name, auteur AS author, note AS rating,
           commentaire AS text, seconds AS time
    FROM ({SEARCH_PLACES})
    JOIN place_queries USING (query_id)
    LEFT JOIN ({PLACES_WITHIN_RADIUS}) USING (query_id, place_id)
    JOIN newest USING (place_id)
    JOIN {LOOKUP_REVIEWS} USING (detail_id)
    WHERE distance_m IS NOT NULL OR latitude IS NULL OR longitude IS NULL OR radius_m IS NULL
"""

RATING_MAP_GRID = f"""
    SELECT floor(latitude * 4)::INT AS cell_lat, floor(longitude * 4)::INT AS cell_lon,
           count(DISTINCT banque_id) AS n_places, count(*) AS n_reviews,
           count(*) FILTER (lower(sentiment) = 'negative') AS n_negative, avg(note) AS avg_rating
    FROM {STAGED_REVIEWS} JOIN {_BRANCH_COORDINATES} ON place_id = banque_id GROUP BY ALL
"""

NEARBY_COMPETITOR_RATING = f"""
    WITH rated AS (
        SELECT place_id, bank_name, latitude, longitude, count(note) AS n, sum(note) AS stars
        FROM {STAGED_REVIEWS} JOIN {_BRANCH_COORDINATES} ON place_id = banque_id GROUP BY ALL HAVING n > 0
    )
    SELECT a.place_id, a.bank_name, a.stars / a.n AS avg_rating, count(b.place_id) AS n_rivals,
           sum(b.stars) / sum(b.n) AS rival_rating
    FROM rated a LEFT JOIN rated b ON a.bank_name <> b.bank_name AND {_HAVERSINE_DISTANCE_M} <= 1000
    GROUP BY ALL
"""

DUPLICATE_BRANCH_LISTINGS = f"""
    WITH RECURSIVE links AS (
        SELECT a.place_id, b.place_id AS reached
        FROM {_BRANCH_COORDINATES} a
        JOIN {_BRANCH_COORDINATES} b ON a.bank_name = b.bank_name AND {_HAVERSINE_DISTANCE_M} <= 50
    ), chains AS (
        SELECT * FROM links
        UNION
        SELECT chains.place_id, links.reached
        FROM chains JOIN links ON links.place_id = chains.reached
    )
    SELECT place_id, bank_name, min(reached) AS group_id, count(*) AS group_size
    FROM chains JOIN {_BRANCH_COORDINATES} USING (place_id) GROUP BY ALL
"""

"""The prepared inputs in DuckDB SQL, as subqueries that the other ``*_sql`` modules build on.

These statements share no code with the jobs. They are written to be plainly right, not fast.
"""

# White space: the Unicode separators and the control characters that act as spaces.
WHITESPACE_CHARS = r"\p{Z}\t-\r\x{1c}-\x{1f}\x{85}"
_PUNCTUATION = rf"[^\p{{L}}\p{{N}}_{WHITESPACE_CHARS}]"

REVIEW_DEDUP_KEY = "auteur, commentaire, banque_id, date_review"


def clean(text: str) -> str:
    """SQL for a text without punctuation, in lower case."""
    return f"lower(regexp_replace({text}, '{_PUNCTUATION}', '', 'g'))"


def tokens(text: str) -> str:
    """SQL for the list of a text's tokens."""
    letters = f"regexp_replace(lower(coalesce({text}, '')), '{_PUNCTUATION}', '', 'g')"
    return f"regexp_extract_all({letters}, '[^{WHITESPACE_CHARS}]+')"


def epoch_to_timestamp(seconds: str) -> str:
    """SQL for the UTC timestamp of epoch seconds."""
    return f"make_timestamp({seconds} * 1000000)"


def deduplicate_reviews(reviews: str) -> str:
    """SQL for the copy with the lowest id of each review in a table or subquery."""
    return f"(SELECT * FROM {reviews} QUALIFY id = min(id) OVER (PARTITION BY {REVIEW_DEDUP_KEY}))"


def with_bank_name(reviews: str) -> str:
    """SQL for the reviews of a table or subquery with their ``bank_name``."""
    return f"""(
        SELECT * FROM {reviews} LEFT JOIN (
            SELECT place_id AS banque_id, min({clean("bank_name")}) AS bank_name
            FROM branches GROUP BY place_id
        ) USING (banque_id)
    )"""


def with_json_document(table: str, json_type: str) -> str:
    """SQL for a table with ``doc``: its body if that is complete JSON of the type, else null."""
    return f"""(
        SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = '{json_type}'
                       THEN try_cast(body AS JSON) END AS doc
        FROM {table}
    )"""


DISTINCT_REVIEWS = deduplicate_reviews("reviews")
STAGED_REVIEWS = deduplicate_reviews(
    "(SELECT * FROM enriched_reviews WHERE commentaire <> '')"
)
REVIEWS_WITH_BANK = with_bank_name(STAGED_REVIEWS)

STAGED_BRANCHES = f"""(
    SELECT DISTINCT place_id, {clean("bank_name")} AS bank_name,
           {clean("branch_name")} AS branch_name, address, latitude, longitude
    FROM branches WHERE place_id IS NOT NULL AND branches.bank_name IS NOT NULL
)"""

SEARCH_HITS = f"""(
    SELECT search_id, hit_pos::INT AS hit_pos, batch_id, bank, hit ->> 'place_id' AS place_id,
           hit ->> 'name' AS name, coalesce(hit ->> 'formatted_address', '') AS address
    FROM (SELECT *, unnest(found) AS hit, generate_subscripts(found, 1) - 1 AS hit_pos
          FROM (SELECT *, json_extract(doc, '$.results[*]') AS found
                FROM {with_json_document("search_responses", "OBJECT")}))
    WHERE (hit ->> 'place_id') IS NOT NULL
)"""

USABLE_LOOKUPS = f"""(
    SELECT detail_id, batch_id, place_id, fetched_at, doc ->> '$.result.name' AS name,
           doc ->> '$.result.formatted_address' AS address,
           json_extract(doc, '$.result.reviews[*]') AS reviews
    FROM {with_json_document("detail_responses", "OBJECT")}
    WHERE json_type(doc, '$.result') = 'OBJECT'
)"""

LATEST_LOOKUPS = f"""(
    SELECT * FROM {USABLE_LOOKUPS}
    QUALIFY detail_id = max(detail_id) OVER (PARTITION BY batch_id, place_id)
)"""

LOOKUP_REVIEWS = f"""(
    SELECT detail_id, review_pos::INT AS review_pos, place_id AS banque_id,
           (review ->> 'rating')::INT AS note, (review ->> 'time')::BIGINT AS seconds,
           review ->> 'author_name' AS auteur, review ->> 'text' AS commentaire
    FROM (SELECT detail_id, place_id, unnest(reviews) AS review,
                 generate_subscripts(reviews, 1) - 1 AS review_pos
          FROM {USABLE_LOOKUPS})
)"""

FETCHED_REVIEWS = f"""(
    SELECT search_id, hit_pos, review_pos, batch_id, bank, lookup.name, lookup.address, banque_id,
           note, seconds, {epoch_to_timestamp("seconds")} AS date_review, auteur, commentaire
    FROM {SEARCH_HITS} hit
    JOIN {LATEST_LOOKUPS} lookup USING (batch_id, place_id)
    JOIN {LOOKUP_REVIEWS} review USING (detail_id)
)"""

HISTORY_REVIEWS = f"""(
    SELECT file_id, review_pos::INT AS review_pos, review ->> 'banque_id' AS banque_id,
           (review ->> 'note')::INT AS note, (review ->> 'date_review')::BIGINT AS date_review,
           review ->> 'auteur' AS auteur, review ->> 'commentaire' AS commentaire
    FROM (SELECT file_id, unnest(found) AS review, generate_subscripts(found, 1) - 1 AS review_pos
          FROM (SELECT file_id, json_extract(doc, '$[*]') AS found
                FROM {with_json_document("history_files", "ARRAY")}))
)"""

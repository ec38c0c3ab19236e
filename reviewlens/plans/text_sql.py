"""DuckDB reference queries for the text jobs."""

from reviewlens.plans.inputs_sql import (
    REVIEWS_WITH_BANK,
    DISTINCT_REVIEWS,
    WHITESPACE_CHARS,
    STAGED_REVIEWS,
    tokens,
)

_RAW_TOKENS = f"""
    [regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
     FOR piece IN regexp_split_to_array(commentaire, '[{WHITESPACE_CHARS}]+')]
"""


def with_sentiment(reviews: str, language: str = "'en'") -> str:
    """Build SQL that adds ``score`` and ``sentiment`` using the lexicon for ``language``."""
    return f"""(
        WITH scored AS MATERIALIZED (
            SELECT * FROM {reviews}
        ), words AS (
            SELECT id, lang, unnest(list) AS word, generate_subscripts(list, 1) AS pos
            FROM (SELECT id, {language} AS lang, {_RAW_TOKENS} AS list FROM scored)
        ), in_context AS (
            SELECT id, kind, valence,
                   word = upper(word) AND word <> lower(word)
                       AND bool_or(word <> upper(word)) OVER whole AS shouted,
                   [lag(kind, 1) OVER so_far, lag(kind, 2) OVER so_far,
                    lag(kind, 3) OVER so_far] AS earlier,
                   [CASE k WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END
                    FOR k IN earlier] AS boosts,
                   sign(pos - min(pos) FILTER (kind = 'contrast') OVER whole) AS side
            FROM words LEFT JOIN lexicon ON term = lower(word) AND lexicon.lang = words.lang
            WHERE length(word) >= 2
            WINDOW whole AS (PARTITION BY id), so_far AS (PARTITION BY id ORDER BY pos)
        ), totals AS (
            SELECT id, sum(
                (valence + sign(valence) * (0.733 * shouted::INT + 0.293 * boosts[1]
                                            + 0.27835 * boosts[2] + 0.2637 * boosts[3]))
                * pow(-0.74, len([k FOR k IN earlier IF k = 'negation']))
                * (1 + coalesce(side, 0) / 2)
            ) AS total
            FROM in_context WHERE kind = 'word' GROUP BY id
        ), stressed AS (
            SELECT id, len(split(commentaire, '!')) - 1 AS exclamations,
                   len(split(commentaire, '?')) - 1 AS questions,
                   0.292 * least(exclamations, 4)
                       + if(questions > 3, 0.96, if(questions > 1, 0.18 * questions, 0)) AS stress,
                   if(abs(total) > 1e-9, total + sign(total) * stress, 0) AS s
            FROM scored LEFT JOIN totals USING (id)
        )
        SELECT scored.*, round(s / sqrt(s * s + 15), 4) AS score,
               if(score > 0.1, 'Positive', if(score < -0.1, 'Negative', 'Neutral')) AS sentiment
        FROM scored JOIN stressed USING (id)
    )"""


_TRIM_PATTERN = f"^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$"
_TOKENS = tokens("commentaire")
_WITH_LEXICON_LANG = """(
    SELECT id, commentaire, if(langue IN (SELECT lang FROM lexicon), langue, 'en') AS lexicon_lang
    FROM enriched_reviews
)"""

TOKENIZE_REVIEWS = f"""
    SELECT id, regexp_replace(coalesce(commentaire, ''), '{_TRIM_PATTERN}', '', 'g') AS stripped,
           stripped = '' AS is_blank, {_TOKENS} AS tokens
    FROM reviews
"""

VOCABULARY = f"""
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_id,
           count(*) AS n_occurrences, count(DISTINCT id) AS n_reviews
    FROM (SELECT id, unnest({_TOKENS}) AS term FROM {DISTINCT_REVIEWS}) GROUP BY term
"""

BAG_OF_WORDS = f"""
    SELECT id, term_id, count(*)::INT AS n
    FROM (SELECT id, unnest({_TOKENS}) AS term FROM reviews) JOIN ({VOCABULARY}) USING (term)
    GROUP BY ALL
"""

SENTIMENT_SCORE = f"SELECT id, score, sentiment FROM {with_sentiment('reviews')}"

SENTIMENT_BY_LANGUAGE = f"""
    SELECT id, lexicon_lang, score, sentiment
    FROM {with_sentiment(_WITH_LEXICON_LANG, "lexicon_lang")}
"""

LABEL_TOPICS = """
    SELECT id, topic, label AS topic_label
    FROM enriched_reviews LEFT JOIN topic_labels USING (topic)
"""

COMPLAINT_TERMS_BY_BANK = f"""
    SELECT bank_name, (row_number() OVER standing)::INT AS rank, term, n_low, n_high, ratio
    FROM (SELECT bank_name, term, count(DISTINCT id) FILTER (note < 3) AS n_low,
                 count(DISTINCT id) FILTER (note > 3) AS n_high, (n_low + 1) / (n_high + 1) AS ratio
          FROM (SELECT id, bank_name, note, unnest({_TOKENS}) AS term FROM {REVIEWS_WITH_BANK})
          GROUP BY bank_name, term)
    WHERE bank_name IS NOT NULL AND n_low > 0
    WINDOW standing AS (PARTITION BY bank_name ORDER BY ratio DESC, n_low DESC, term)
    QUALIFY rank <= 10
"""

LEXICON_CANDIDATES = f"""
    WITH rated AS (
        SELECT langue AS lang, note, commentaire, avg(note) OVER (PARTITION BY langue) AS baseline
        FROM {STAGED_REVIEWS} WHERE note IS NOT NULL AND langue IN (SELECT lang FROM lexicon)
    )
    SELECT lang, (row_number() OVER standing)::INT AS rank, term, n_reviews, avg_rating, lift
    FROM (SELECT lang, term, count(*) AS n_reviews, avg(note) AS avg_rating,
                 (avg_rating - baseline) * (n_reviews / (n_reviews + 20)) AS lift
          FROM (SELECT *, unnest(list_distinct(
                              [lower(word) FOR word IN {_RAW_TOKENS} IF length(word) > 1])) AS term
                FROM rated)
          ANTI JOIN lexicon USING (lang, term) GROUP BY lang, term, baseline)
    WINDOW standing AS (PARTITION BY lang ORDER BY abs(lift) DESC, term)
    QUALIFY rank <= 20
"""

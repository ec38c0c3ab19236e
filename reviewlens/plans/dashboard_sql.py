"""DuckDB reference queries for the dashboard jobs."""

from reviewlens.plans.inputs_sql import REVIEWS_WITH_BANK, STAGED_REVIEWS

_MONTH = "date_trunc('month', date_review)::DATE"
_SCOPED_REVIEWS = f"""(
    SELECT 'all' AS scope, * REPLACE (NULL::VARCHAR AS bank_name) FROM {REVIEWS_WITH_BANK}
    UNION ALL
    SELECT 'bank', * FROM {REVIEWS_WITH_BANK}
)"""


def bank_months(reviews_with_bank: str) -> str:
    """Return SQL for review volume, average rating and sentiment counts per bank and month."""
    return f"""
        SELECT bank_name, {_MONTH} AS period, count(*) AS n_reviews, avg(note) AS avg_rating,
               count(*) FILTER (lower(sentiment) = 'positive') AS n_positive,
               count(*) FILTER (lower(sentiment) = 'neutral') AS n_neutral,
               count(*) FILTER (lower(sentiment) = 'negative') AS n_negative
        FROM {reviews_with_bank} GROUP BY ALL
    """


AVG_RATING_BY_BANK = f"""
    SELECT bank_name, count(*) AS n_reviews, count(note) AS n_rated, avg(note) AS avg_rating
    FROM {REVIEWS_WITH_BANK} GROUP BY bank_name
"""

SATISFACTION_TREND = f"""
    SELECT *, avg_rating - lag(avg_rating) OVER series AS change
    FROM (SELECT scope, bank_name, {_MONTH} AS period, count(*) AS n_rated, avg(note) AS avg_rating
          FROM {_SCOPED_REVIEWS} WHERE note IS NOT NULL AND date_review IS NOT NULL GROUP BY ALL)
    WINDOW series AS (PARTITION BY scope, bank_name ORDER BY period)
"""

SENTIMENT_DISTRIBUTION = f"""
    SELECT *, n_reviews / sum(n_reviews) OVER (PARTITION BY scope, bank_name) AS share
    FROM (SELECT scope, bank_name, lower(sentiment) AS sentiment_label, count(*) AS n_reviews
          FROM {_SCOPED_REVIEWS} GROUP BY ALL)
"""

REVIEW_VOLUME = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', date_review)::DATE AS period,
           count(*) AS n_reviews
    FROM {STAGED_REVIEWS} GROUP BY period
    """ for grain in ("day", "week", "month", "quarter", "year"))

INDICATOR_CUBE = f"""
    SELECT grouping(bank_name, review_year, sentiment_label)::INT AS rolled_up, bank_name,
           review_year, sentiment_label, count(*) AS n_reviews,
           count(DISTINCT banque_id) AS n_places, avg(note) AS avg_rating
    FROM (SELECT *, year(date_review)::INT AS review_year, lower(sentiment) AS sentiment_label
          FROM {REVIEWS_WITH_BANK})
    GROUP BY CUBE (bank_name, review_year, sentiment_label) HAVING count(*) > 0
"""

ROLLING_BRANCH_SATISFACTION = f"""
    SELECT DISTINCT banque_id, review_day,
           count(*) OVER (PARTITION BY banque_id, review_day) AS n_day,
           count(*) OVER recent AS n_90d, avg(note) OVER recent AS avg_90d,
           avg(note) OVER (PARTITION BY banque_id ORDER BY review_day) AS avg_to_date
    FROM (SELECT *, date_review::DATE AS review_day FROM {STAGED_REVIEWS})
    WHERE note IS NOT NULL AND date_review IS NOT NULL
    WINDOW recent AS (PARTITION BY banque_id ORDER BY review_day RANGE INTERVAL 89 DAYS PRECEDING)
"""

RECENT_RATING_SHIFTS = f"""
    SELECT banque_id, count(note) FILTER (age >= 180) AS n_before,
           avg(note) FILTER (age >= 180) AS avg_before, count(note) FILTER (age < 180) AS n_recent,
           avg(note) FILTER (age < 180) AS avg_recent,
           (avg_recent - avg_before)
               / nullif(stddev(note), 0) / sqrt(1 / n_before + 1 / n_recent) AS z_score
    FROM (SELECT *, (max(date_review) OVER ())::DATE - date_review::DATE AS age
          FROM {STAGED_REVIEWS} WHERE date_review IS NOT NULL AND note IS NOT NULL)
    GROUP BY banque_id HAVING n_before >= 5 AND n_recent >= 5
"""

BRANCH_RANKING = " UNION ALL ".join(f"""
    SELECT bank_name, '{side}' AS side, (row_number() OVER standing)::INT AS rank, banque_id,
           n_rated, avg_rating
    FROM (SELECT bank_name, banque_id, count(note) AS n_rated, avg(note) AS avg_rating
          FROM {REVIEWS_WITH_BANK} WHERE bank_name IS NOT NULL GROUP BY ALL HAVING n_rated >= 5)
    WINDOW standing AS (PARTITION BY bank_name ORDER BY avg_rating {order}, n_rated DESC, banque_id)
    QUALIFY rank <= 10
    """ for side, order in (("best", "DESC"), ("worst", "ASC")))

TOPIC_SENTIMENT_BY_BANK = f"""
    SELECT bank_name, label AS topic_label, count(*) AS n_reviews,
           count(*) / sum(count(*)) OVER (PARTITION BY bank_name) AS topic_share,
           count(*) FILTER (lower(sentiment) = 'negative') / count(*) AS negative_share,
           avg(note) AS avg_rating
    FROM {REVIEWS_WITH_BANK} LEFT JOIN topic_labels USING (topic) GROUP BY bank_name, label
"""

RATING_SENTIMENT_BY_LANGUAGE = f"""
    SELECT langue, count(*) AS n_reviews, count(*) / sum(count(*)) OVER () AS share,
           count(stated || implied) AS n_compared, count(*) FILTER (stated = implied) AS n_agree,
           count(*) FILTER (list_sort([stated, implied]) = ['negative', 'positive']) AS n_opposite,
           n_agree / nullif(n_compared, 0) AS agreement
    FROM (SELECT langue, lower(sentiment) AS stated,
                 ['negative', 'neutral', 'positive'][sign(note - 3) + 2] AS implied
          FROM {STAGED_REVIEWS})
    GROUP BY langue
"""

"""Jobs that compute dashboard metrics from deduplicated reviews with non-empty comments."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, isnotnull, lit, to_date

from reviewlens.execution import materialize
from reviewlens.operators import indicators
from reviewlens.plans import inputs
from reviewlens.session import run_concurrently
from reviewlens.sources.inputs import read_input
from reviewlens.sources.warehouse import Warehouse

# Maps each published indicator table to a function that builds it from staged reviews and branches.
INDICATORS = {
    "avg_rating_by_bank": indicators.bank_ratings,
    "satisfaction_trend": indicators.rating_trend,
    "sentiment_distribution": indicators.sentiment_shares,
    "review_volume": lambda reviews, _: indicators.count_reviews_by_period(reviews),
    "bank_months": indicators.bank_months,
}


def avg_rating_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and average rating per bank.

    Reviews with no match in the branch table are aggregated into one row with a null bank.
    """
    reviews = inputs.read_staged_reviews(spark, data_dir, "banque_id", "note")
    return indicators.bank_ratings(
        reviews, inputs.read_staged_branches(spark, data_dir)
    )


def satisfaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly average rating and its change, overall and per bank.

    ``change`` is relative to the most recent earlier month with rated reviews.
    """
    reviews = inputs.read_staged_reviews(
        spark, data_dir, "banque_id", "note", "date_review"
    )
    return indicators.rating_trend(
        reviews, inputs.read_staged_branches(spark, data_dir)
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and share of each sentiment, overall and per bank.

    ``scope`` (``all`` or ``bank``) distinguishes overall rows from per-bank rows with a null bank.
    """
    reviews = inputs.read_staged_reviews(spark, data_dir, "banque_id", "sentiment")
    return indicators.sentiment_shares(
        reviews, inputs.read_staged_branches(spark, data_dir)
    )


def review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per day, week, month, quarter and year.

    ``period`` is the start date, or null for undated reviews. Weeks start on Monday.
    """
    return indicators.count_reviews_by_period(
        inputs.read_staged_reviews(spark, data_dir, "date_review")
    )


def indicator_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of counts and average ratings by bank, year and sentiment.

    Dimensions can be null, so the ``rolled_up`` bitmask identifies subtotals: 4 when bank is
    rolled up, 2 for year and 1 for sentiment.
    """
    columns = ("banque_id", "note", "date_review", "sentiment")
    reviews = inputs.read_staged_reviews(spark, data_dir, *columns)
    return indicators.build_review_cube(
        reviews, inputs.read_staged_branches(spark, data_dir)
    )


def rolling_branch_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day rolling and cumulative average rating per branch.

    Returns one row per place and day with rated reviews. Averages are weighted by review count.
    """
    reviews = inputs.read_staged_reviews(
        spark, data_dir, "banque_id", "note", "date_review"
    )
    return indicators.compute_rolling_ratings(reviews)


def recent_rating_shifts(
    spark: SparkSession, data_dir: str, days: int = 180, as_of: date | None = None
) -> DataFrame:
    """Compare each branch's ratings in the last ``days`` days with its earlier ratings.

    The window ends on ``as_of`` (inclusive), and later reviews are ignored. ``as_of`` defaults to
    the date of the latest review with a comment and a rating. A branch needs at least five ratings
    in each period. An absolute ``z_score`` above 2 is worth investigating.
    """
    reviews = inputs.read_staged_reviews(
        spark, data_dir, "banque_id", "note", "date_review"
    )
    rated_reviews = materialize(reviews.filter(isnotnull("note")))
    review_date = to_date("date_review")
    end_date = (
        lit(as_of) if as_of else rated_reviews.select(F.max(review_date)).scalar()
    )
    return indicators.compute_rating_shifts(
        rated_reviews.filter(review_date <= end_date), date_sub(end_date, days - 1)
    )


def branch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top ten and bottom ten branches among those with at least five ratings.

    Ties are broken by descending rating count. For small banks, a branch can be in both rankings.
    """
    reviews = inputs.read_staged_reviews(spark, data_dir, "banque_id", "note")
    return indicators.rank_best_and_worst_places(
        reviews, inputs.read_staged_branches(spark, data_dir)
    )


def topic_sentiment_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's topic distribution and share of negative reviews per topic.

    Reviews whose topic has no name are grouped under a null label.
    """
    return indicators.summarize_topic_sentiment(
        inputs.read_staged_reviews(
            spark, data_dir, "banque_id", "note", "sentiment", "topic"
        ),
        inputs.read_staged_branches(spark, data_dir),
        read_input(spark, data_dir, "topic_labels"),
    )


def rating_sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share of reviews and agreement rate between sentiment and rating.

    Ratings below three count as negative and above three as positive. Low agreement indicates
    unreliable sentiment labels.
    """
    reviews = inputs.read_staged_reviews(spark, data_dir, "langue", "note", "sentiment")
    return indicators.compute_agreement_by_language(reviews)


def publish_indicators(
    warehouse: Warehouse, reviews: DataFrame, branches: DataFrame
) -> None:
    """Publish the four key indicators and the monthly metrics from the staging models."""
    tables = {
        name: build_indicator(reviews, branches)
        for name, build_indicator in INDICATORS.items()
    }
    write_tasks = (partial(warehouse.replace, name, df) for name, df in tables.items())
    run_concurrently(warehouse.spark, *write_tasks)

"""Data exploration jobs: samples, feeds and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewlens.operators import sketches
from reviewlens.plans import inputs
from reviewlens.sources.inputs import read_input

PREVIEW_ROWS = 5


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five reviews, ordered by id."""
    return read_input(spark, data_dir, "reviews").orderBy("id").limit(PREVIEW_ROWS)


def one_star_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all one-star rows from the raw and enriched tables, for complaint handling."""
    raw, enriched = (
        read_input(spark, data_dir, name).withColumn("source", lit(name))
        for name in ("reviews", "enriched_reviews")
    )
    complaints = raw.unionByName(enriched, allowMissingColumns=True).filter(
        col("note") == 1
    )
    return complaints.withColumnsRenamed(
        {"id": "review_id", "banque_id": "place_id"}
    ).select(
        "source", "review_id", "place_id", "date_review", "commentaire", "sentiment"
    )


def approx_reviewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers for each bank, per year and overall.

    Reviewers are identified by name. Duplicate reviews do not affect the estimate, so the raw table
    is read without staging.
    """
    reviews = read_input(spark, data_dir, "reviews")
    return sketches.estimate_distinct_authors(
        reviews, inputs.read_staged_branches(spark, data_dir)
    )


def approx_collection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between review date and fetch time for each batch.

    The percentiles and the maximum are in seconds. They show how late data can arrive.
    """
    return sketches.estimate_fetch_delay_percentiles(inputs.lookups(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per language, as stop word candidates.

    Every term that accounts for at least 0.5% of its language's tokens is reported.
    """
    return sketches.estimate_frequent_terms(
        inputs.read_staged_reviews(spark, data_dir, "langue", "commentaire")
    )

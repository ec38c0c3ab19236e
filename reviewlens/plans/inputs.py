"""Shared readers that parse and stage the input tables."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import fetching, staging
from reviewlens.sources import responses
from reviewlens.sources.inputs import read_input, read_optional_input


def distinct_reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and deduplicate raw reviews, keeping the first occurrence."""
    return staging.distinct_reviews(read_input(spark, data_dir, "reviews"), *columns)


def read_staged_reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and deduplicate enriched reviews that have a comment, keeping the first occurrence."""
    return staging.stage_reviews(
        read_input(spark, data_dir, "enriched_reviews"), *columns
    )


def read_staged_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the branch table."""
    return staging.staged_branches(read_input(spark, data_dir, "branches"))


def read_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the search responses."""
    return responses.parse_searches(read_input(spark, data_dir, "search_responses"))


def lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the place lookup responses."""
    return responses.parse_lookups(read_input(spark, data_dir, "detail_responses"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the history files, returning an empty DataFrame if there are none."""
    return responses.parse_history(
        read_optional_input(spark, data_dir, "history_files")
    )


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places found by each search."""
    return fetching.extract_search_hits(read_search_responses(spark, data_dir))

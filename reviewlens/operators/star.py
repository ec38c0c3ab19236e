"""The star schema: four dimensions and the review fact table, built from the staging models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lower, when

from reviewlens.functions.dates import period_start
from reviewlens.functions.keys import surrogate_key
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import first_per_key
from reviewlens.operators.staging import stage_reviews

# The fact table's input columns (from staged reviews) and output columns.
FACT_SOURCE_COLUMNS = ("id", "banque_id", "note", "date_review", "sentiment")
PLACE_KEYS = ("bank_id", "branch_id", "location_id")
FACT_COLUMNS = ("review_id", "note", "date_review", *PLACE_KEYS, "sentiment_id")


def build_bank_dimension(branches: DataFrame) -> DataFrame:
    """Return one row per staged branch. ``bank_id`` is a place id; group by name to get a bank."""
    return branches.select(col("place_id").alias("bank_id"), "bank_name", "branch_name")


def build_branch_dimension(branches: DataFrame) -> DataFrame:
    """Return one row per staged branch that has a name."""
    place_id = col("place_id")
    named_branches = branches.filter(isnotnull("branch_name"))
    return named_branches.select(
        place_id.alias("branch_id"), place_id.alias("bank_id"), "branch_name"
    )


def build_location_dimension(branches: DataFrame) -> DataFrame:
    """Return one row per staged branch that has both coordinates."""
    return branches.filter(isnotnull("latitude") & isnotnull("longitude")).select(
        surrogate_key("place_id").alias("location_id"),
        "place_id",
        lower("address").alias("address"),
        "latitude",
        "longitude",
    )


def build_sentiment_dimension(reviews: DataFrame) -> DataFrame:
    """Return the staged reviews' distinct lower-cased labels, numbered alphabetically from 1.

    The ids shift when a label is absent, so build the fact table from the same reviews. The
    unpartitioned window is safe because there are only a few distinct labels.
    """
    labels = (
        reviews.select(lower("sentiment").alias("sentiment_label")).dropna().distinct()
    )
    row_number = F.row_number().over(Window.orderBy("sentiment_label"))
    return labels.select(
        row_number.cast("bigint").alias("sentiment_id"), "sentiment_label"
    )


def resolve_place_keys(branches: DataFrame) -> DataFrame:
    """Map each ``banque_id`` to its dimension keys, null where a dimension has no matching row."""
    has_coordinates = isnotnull("latitude") & isnotnull("longitude")
    place_id = col("place_id")
    return (
        branches.groupBy("place_id")
        .agg(
            F.max(isnotnull("branch_name")).alias("named"),
            F.max(has_coordinates).alias("located"),
        )
        .select(
            place_id.alias("banque_id"),
            place_id.alias("bank_id"),
            when(col("named"), place_id).alias("branch_id"),
            when(col("located"), surrogate_key("place_id")).alias("location_id"),
        )
    )


def with_sentiment_id(reviews: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Select the fact source columns from staged reviews and look up ``sentiment_id``."""
    projected_reviews = reviews.select(
        col("id").alias("review_id"),
        "note",
        "date_review",
        "banque_id",
        lower("sentiment").alias("sentiment_label"),
    )
    return join_lookup(projected_reviews, sentiments, "sentiment_label").drop(
        "sentiment_label"
    )


def review_fact(
    reviews: DataFrame, branches: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Build the fact table: exactly one row per staged review, with its four dimension keys.

    The three place keys are resolved per place first, so reviews are shuffled at most once.
    """
    with_sentiment = with_sentiment_id(reviews, sentiments)
    with_place_keys = join_lookup(
        with_sentiment, resolve_place_keys(branches), "banque_id", profile=reviews
    )
    return with_place_keys.select(*FACT_COLUMNS)


def with_topic_label(df: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Add ``topic_label``, the business name of ``topic``; null for a topic without one."""
    return join_lookup(
        df, topic_labels.withColumnRenamed("label", "topic_label"), "topic"
    )


def build_wide_reviews(
    enriched_reviews: DataFrame, branches: DataFrame, topic_labels: DataFrame
) -> DataFrame:
    """Build a denormalized table with one row per staged review, so dashboards need no joins."""
    place_columns = ("bank_name", "branch_name", "latitude", "longitude")
    nulls_last = [
        sort_key for name in place_columns for sort_key in (isnull(name), name)
    ]
    branch_attributes = branches.select(
        col("place_id").alias("banque_id"), *place_columns
    )
    places = first_per_key(branch_attributes, ["banque_id"], nulls_last)

    reviews = stage_reviews(enriched_reviews, *FACT_SOURCE_COLUMNS, "langue", "topic")
    reviews_with_place = join_lookup(
        reviews, places, "banque_id", profile=enriched_reviews
    )
    return with_topic_label(reviews_with_place, topic_labels).select(
        col("id").alias("review_id"),
        "banque_id",
        "note",
        "date_review",
        period_start("date_review", "month").alias("period"),
        *place_columns,
        "langue",
        lower("sentiment").alias("sentiment_label"),
        "topic_label",
    )

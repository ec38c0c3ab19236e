"""Dimension key lookups of the legacy fact table, kept for comparison during a migration.

The legacy logic joins branches by name, so a review fans out to every branch with the same name.
It also compares a place id with a hashed location key, so in practice no location matches.

These functions read the staged ``branches`` several times, so callers should materialize them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
)

from reviewlens.execution import materialize
from reviewlens.operators import star
from reviewlens.operators.joins import join_lookup, join_many_to_many
from reviewlens.operators.staging import stage_reviews


def build_review_fact(
    reviews: DataFrame, branches: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Build the legacy fact table from staged reviews. Rows fan out only after the last shuffle."""
    branch_dim = star.build_branch_dimension(branches).select(
        "branch_name", "branch_id"
    )
    with_sentiment = star.with_sentiment_id(reviews, sentiments)
    with_fanout = join_lookup(
        with_sentiment, _branch_name_fanout(branches), "banque_id", profile=reviews
    )
    copy_numbers = sequence(lit(1), coalesce("n_copies", lit(1)))
    return (
        join_many_to_many(materialize(with_fanout), branch_dim, "branch_name")
        .withColumn("copy", explode(copy_numbers))
        .select(*star.FACT_COLUMNS)
    )


def compute_join_fanout(branches: DataFrame) -> DataFrame:
    """Compute the number of fact rows per review for each ``banque_id`` without building them."""
    named_branches = branches.filter(isnotnull("branch_name"))
    name_counts = named_branches.groupBy("branch_name").agg(
        count("*").alias("n_namesakes")
    )
    n_rows = F.sum(col("n_copies") * coalesce("n_namesakes", lit(1)))
    return (
        join_lookup(
            _branch_name_fanout(branches), name_counts, "branch_name", profile=branches
        )
        .groupBy("banque_id")
        .agg(n_rows.alias("n_rows"))
    )


def count_fact_rows(enriched: DataFrame, branches: DataFrame) -> DataFrame:
    """Count the fact rows produced by each staged review."""
    reviews = stage_reviews(enriched, "id", "banque_id")
    with_fanout = join_lookup(
        reviews, compute_join_fanout(branches), "banque_id", profile=enriched
    )
    n_rows = coalesce("n_rows", lit(1))
    return with_fanout.select(col("id").alias("review_id"), n_rows.alias("n_rows"))


def _branch_name_fanout(branches: DataFrame) -> DataFrame:
    """Compute the fan-out per place and branch name caused by the place id joins alone."""
    name_counts = branches.groupBy("place_id", "branch_name").agg(
        count("*").alias("n_staged")
    )
    bank_counts = branches.groupBy("place_id").agg(count("*").alias("n_banks"))
    location_counts = (
        star.build_location_dimension(branches)
        .groupBy("location_id")
        .agg(count("*").alias("n_locations"))
    )
    places = bank_counts.join(
        location_counts, col("place_id") == col("location_id"), "left"
    )
    n_copies = col("n_staged") * col("n_banks") * coalesce("n_locations", lit(1))
    return join_lookup(name_counts, places, "place_id").select(
        col("place_id").alias("banque_id"),
        col("place_id").alias("bank_id"),
        "branch_name",
        "location_id",
        n_copies.alias("n_copies"),
    )

"""Staging models: deduplicated reviews and cleaned branches.

Every fetch stores a place's reviews again under new ids. Two rows are duplicates if their place,
timestamp, author and raw comment match under null-safe equality. The rating is not compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, struct, when

from reviewlens.functions import geo, text
from reviewlens.functions.keys import digest, fingerprint

REVIEW_DEDUP_KEY = ("date_review", "banque_id", "auteur", "commentaire")


def review_key() -> Column:
    """Return a compact fingerprint of the review's deduplication key."""
    return fingerprint(*REVIEW_DEDUP_KEY)


def has_comment() -> Column:
    """Check that the raw comment is neither null nor empty; whitespace or ``?!`` still counts."""
    return isnotnull("commentaire") & (col("commentaire") != "")


def hash_comments(reviews: DataFrame) -> DataFrame:
    """Replace each comment with its SHA-256 digest, which is sufficient for deduplication."""
    return reviews.withColumn("commentaire", digest("commentaire"))


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reviews, keeping the row with the lowest id, and select ``columns`` (default all).

    Partial aggregation means each task shuffles one row per review. Unless the comment is
    selected, only its digest is shuffled.
    """
    output_columns = columns or reviews.columns
    if "commentaire" not in output_columns:
        reviews = hash_comments(reviews)
    value_columns = [
        name for name in output_columns if name not in ("id", *REVIEW_DEDUP_KEY)
    ]
    first_values = (min_by(name, "id").alias(name) for name in value_columns)
    return (
        reviews.groupBy(*REVIEW_DEDUP_KEY)
        .agg(F.min("id").alias("id"), *first_values)
        .select(*output_columns)
    )


def merge_copies(reviews: DataFrame) -> DataFrame:
    """Deduplicate pre-aggregated rows like `distinct_reviews`, summing their ``n_copies``."""
    merged = reviews.groupBy(*REVIEW_DEDUP_KEY).agg(
        F.min("id").alias("id"),
        min_by("note", "id").alias("note"),
        F.sum("n_copies").alias("n_copies"),
    )
    return merged.select(*reviews.columns)


def stage_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated reviews that have a comment. The warehouse counts only these."""
    return distinct_reviews(reviews.filter(has_comment()), *columns)


def stage_cleaned_reviews(enriched_reviews: DataFrame) -> DataFrame:
    """Build the review staging model, replacing the raw comment with cleaned text."""
    return stage_reviews(enriched_reviews).select(
        "id",
        "banque_id",
        "auteur",
        text.clean("commentaire").alias("commentaire_nettoye"),
        "note",
        "date_review",
        "langue",
        "sentiment",
        "topic",
    )


def staged_branches(branches: DataFrame) -> DataFrame:
    """Build the branch staging model: require a place and a bank, clean names and deduplicate.

    Only identical rows are dropped, so ``place_id`` is not unique.
    """
    valid_branches = branches.filter(isnotnull("place_id") & isnotnull("bank_name"))
    cleaned_names = {name: text.clean(name) for name in ("bank_name", "branch_name")}
    return valid_branches.withColumns(cleaned_names).distinct()


def get_place_banks(branches: DataFrame) -> DataFrame:
    """Map each ``banque_id`` to the minimum ``bank_name`` among the place's staged branches."""
    by_place = branches.groupBy(col("place_id").alias("banque_id"))
    return by_place.agg(F.min("bank_name").alias("bank_name"))


def get_place_coordinates(branches: DataFrame) -> DataFrame:
    """Return each place's bank and minimum valid coordinate pair, dropping places without one."""
    position = when(geo.on_globe(), struct("latitude", "longitude"))
    return (
        branches.groupBy("place_id")
        .agg(F.min("bank_name").alias("bank_name"), F.min(position).alias("position"))
        .filter(isnotnull("position"))
        .select("place_id", "bank_name", "position.*")
    )

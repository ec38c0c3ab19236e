"""Jobs that model enriched reviews and the branch list as a star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewlens.execution import materialize
from reviewlens.operators import legacy, quality, staging, star
from reviewlens.plans import inputs, stored
from reviewlens.session import run_concurrently
from reviewlens.sources.inputs import read_input, find_input_override
from reviewlens.sources.warehouse import Warehouse

# The published models and their key columns.
MODEL_KEYS = {
    "stg_banque": "place_id",
    "stg_avis_clean": "id",
    "dim_bank": "bank_id",
    "dim_branch": "branch_id",
    "dim_location": "location_id",
    "dim_sentiment": "sentiment_id",
    "fact_reviews": "review_id",
}


def stage_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw branch list, dropping rows with missing identifiers.

    Names are lowercased and stripped of punctuation. Conflicting rows for a place are all kept.
    """
    return inputs.read_staged_branches(spark, data_dir)


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews that have a comment, keeping the first occurrence, and clean their text.

    Duplicates are matched on raw text. Cleaning only removes punctuation and lowercases the text.
    """
    return staging.stage_cleaned_reviews(
        read_input(spark, data_dir, "enriched_reviews")
    )


def dim_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bank dimension.

    It has one row per staged branch, and ``bank_id`` is that branch's place id.
    """
    return star.build_bank_dimension(inputs.read_staged_branches(spark, data_dir))


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the branch dimension from branches that have a name."""
    return star.build_branch_dimension(inputs.read_staged_branches(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from geocoded branches.

    ``location_id`` is the MD5 of the place id. Coordinates must be non-null but are not validated.
    """
    return star.build_location_dimension(inputs.read_staged_branches(spark, data_dir))


def dim_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment dimension.

    The distinct labels in staged reviews are lowercased and numbered alphabetically from 1.
    """
    return star.build_sentiment_dimension(
        inputs.read_staged_reviews(spark, data_dir, "sentiment")
    )


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table: exactly one row per staged review, with four dimension keys.

    A key is null where the branch list lacks the place, its name or its coordinates.
    """
    return star.review_fact(*_load_fact_sources(spark, data_dir))


def fact_reviews_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy fact table, which duplicates a review for every branch with the same name.

    Intended for comparison with old dashboards during a migration; use `fact_reviews` otherwise.
    """
    reviews, branches, sentiments = _load_fact_sources(spark, data_dir)
    return legacy.build_review_fact(reviews, materialize(branches), sentiments)


def review_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish ``review_mart``, a denormalized table for dashboards.

    It has one row per staged review and includes language and topic, which the fact table omits.
    """
    warehouse = Warehouse(spark, out_dir, database)
    data_dir = stored.latest(warehouse, data_dir)
    mart = star.build_wide_reviews(
        read_input(spark, data_dir, "enriched_reviews"),
        inputs.read_staged_branches(spark, data_dir),
        read_input(spark, data_dir, "topic_labels"),
    )
    return warehouse.replace("review_mart", mart)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the staging, dimension and fact tables; return their row, key and null counts.

    If ``n_keys`` is less than ``n_rows``, the branch list has conflicting rows for some place.
    """
    warehouse = Warehouse(spark, out_dir, database)
    data_dir = stored.latest(warehouse, data_dir)
    models = publish_star_schema(
        warehouse,
        read_input(spark, data_dir, "enriched_reviews"),
        read_input(spark, data_dir, "branches"),
    )
    keys = (quality.Key(name, models[name], key) for name, key in MODEL_KEYS.items())
    return quality.model_report(keys)


def publish_star_schema(
    warehouse: Warehouse, enriched_reviews: DataFrame, branches: DataFrame
) -> dict[str, DataFrame]:
    """Write the seven models, each from its persisted upstream models, and return them by name.

    The catalog is updated only after all seven are written, so a failed build never exposes a new
    dimension alongside a stale fact table to SQL readers.
    """
    models: dict[str, DataFrame] = {}

    def write_models(**tables: DataFrame) -> None:
        tasks = (
            partial(warehouse.table(name).replace, df) for name, df in tables.items()
        )
        models.update(zip(tables, run_concurrently(warehouse.spark, *tasks)))

    write_models(
        stg_banque=staging.staged_branches(branches),
        stg_avis_clean=staging.stage_cleaned_reviews(enriched_reviews),
    )
    stg_branches = models["stg_banque"]
    stg_reviews = models["stg_avis_clean"]
    write_models(
        dim_bank=star.build_bank_dimension(stg_branches),
        dim_branch=star.build_branch_dimension(stg_branches),
        dim_location=star.build_location_dimension(stg_branches),
        dim_sentiment=star.build_sentiment_dimension(stg_reviews),
    )
    write_models(
        fact_reviews=star.review_fact(
            stg_reviews, stg_branches, models["dim_sentiment"]
        )
    )
    for name, df in models.items():
        warehouse.publish(name, df.schema)
    return models


def read_or_build_fact(data_dir: str, spark: SparkSession) -> DataFrame:
    """Read the persisted fact table if it exists; otherwise build it."""
    fact_table = find_input_override(data_dir, "fact_reviews")
    return fact_table.read() if fact_table else fact_reviews(spark, data_dir)


def _load_fact_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return staged reviews, staged branches and the sentiment dimension, staging reviews once."""
    reviews = materialize(
        inputs.read_staged_reviews(spark, data_dir, *star.FACT_SOURCE_COLUMNS)
    )
    return (
        reviews,
        inputs.read_staged_branches(spark, data_dir),
        star.build_sentiment_dimension(reviews),
    )

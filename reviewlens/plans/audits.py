"""Audit jobs that check data quality and identify potentially misleading metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewlens.execution import materialize
from reviewlens.operators import audits, legacy, places, quality
from reviewlens.plans import inputs, stored
from reviewlens.plans.star_schema import read_or_build_fact
from reviewlens.sources import csv_records
from reviewlens.sources.inputs import read_input
from reviewlens.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw branch rows with a null place id so that they can be fixed."""
    return quality.null_rows(_load_source_key(spark, data_dir, "branches", "place_id"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the sources, the staged branches and the legacy fact table.

    Duplicates in the legacy fact table are counted without building it.
    """
    branches = materialize(inputs.read_staged_branches(spark, data_dir))
    keys = [
        *_load_source_keys(spark, data_dir),
        quality.Key("stage_branches", branches, "place_id"),
    ]
    fact_row_counts = legacy.count_fact_rows(
        read_input(spark, data_dir, "enriched_reviews"), branches
    )
    legacy_duplicates = quality.repeats(
        "fact_reviews_literal", "review_id", fact_row_counts
    )
    return quality.repeated_values(keys).unionByName(legacy_duplicates)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Check the keys of both sources and of the fact table for nulls and duplicates.

    Every check produces a row, even if others fail. `quality.all_passed` gives the overall result,
    which sets the CLI exit status. If ``out_dir`` is given, the tables written there are checked
    and the report is published alongside them.
    """
    warehouse = Warehouse(spark, out_dir, database) if out_dir else None
    data_dir = stored.latest(warehouse, data_dir) if warehouse else data_dir
    fact_key = quality.Key(
        "fact_reviews", read_or_build_fact(data_dir, spark), "review_id"
    )
    report = quality.key_report([*_load_source_keys(spark, data_dir), fact_key])
    return warehouse.replace("quality_report", report) if warehouse else report


def orphan_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed places that cannot be mapped to a bank through the branch table.

    ``reason`` distinguishes places missing from the table from those listed without a bank name.
    """
    return audits.find_unresolved_places(
        inputs.read_staged_reviews(spark, data_dir, "banque_id", "date_review"),
        read_input(spark, data_dir, "branches"),
        read_input(spark, data_dir, "places"),
    )


def staging_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped in staging per bank, and compare their ratings with retained rows.

    Reviews without a comment are excluded from the KPIs, which introduces bias if those reviews
    are rated differently.
    """
    enriched_reviews = read_input(spark, data_dir, "enriched_reviews")
    return audits.summarize_staging_drops(
        enriched_reviews, inputs.read_staged_branches(spark, data_dir)
    )


def repeated_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate reviews and flag rating changes that deduplication would discard."""
    return audits.find_duplicate_reviews(read_input(spark, data_dir, "reviews"))


def name_join_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the legacy fact table inflates counts and biases mean ratings per bank.

    Its rows are counted without building the table, since the join fan-out can be very large.
    """
    reviews = inputs.read_staged_reviews(spark, data_dir, "banque_id", "note")
    return audits.measure_legacy_bias(
        reviews, materialize(inputs.read_staged_branches(spark, data_dir))
    )


def published_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's collected reviews with its published rating and vote count.

    A lookup returns only a few reviews, so ``coverage`` and ``gap`` show how representative the
    collected sample is of all votes.
    """
    ratings = csv_records.parse_ratings(read_input(spark, data_dir, "csv_records"))
    return audits.compare_published_ratings(
        inputs.distinct_reviews(spark, data_dir, "banque_id", "note"),
        places.get_latest_published_ratings(csv_records.get_accepted_records(ratings)),
    )


def search_hit_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the search for a bank returns other banks' branches instead of its own.

    `bank_keyed_ingest` attributes every hit to the bank searched for; ``own_share`` shows how
    often that is correct.
    """
    hits = inputs.hits(spark, data_dir)
    return audits.summarize_hit_ownership(
        hits, inputs.read_staged_branches(spark, data_dir)
    )


def bank_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that split one bank across several KPI rows.

    Staging preserves accents and spaces. Each variant is paired with the spelling most places use.
    """
    return audits.find_name_variants(inputs.read_staged_branches(spark, data_dir))


def doubtful_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List branch coordinates that are out of range, (0, 0), or on the wrong side of the equator.

    These branches are missed by radius searches or misplaced on the map.
    """
    return audits.find_suspect_coordinates(inputs.read_staged_branches(spark, data_dir))


def input_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, empty, failed and malformed JSON bodies to detect silent data loss.

    There is one row per source, batch and status; see `reviewlens.sources.responses`.
    """
    history = inputs.history(spark, data_dir).withColumn(
        "batch_id", lit(None).cast("bigint")
    )
    return (
        audits.summarize_parse_status(
            "search_responses", inputs.read_search_responses(spark, data_dir)
        )
        .unionByName(
            audits.summarize_parse_status(
                "detail_responses", inputs.lookups(spark, data_dir)
            )
        )
        .unionByName(audits.summarize_parse_status("history_files", history))
    )


def _load_source_key(
    spark: SparkSession, data_dir: str, name: str, column: str
) -> quality.Key:
    return quality.Key(name, read_input(spark, data_dir, name), column)


def _load_source_keys(spark: SparkSession, data_dir: str) -> list[quality.Key]:
    return [
        _load_source_key(spark, data_dir, "branches", "place_id"),
        _load_source_key(spark, data_dir, "enriched_reviews", "id"),
    ]

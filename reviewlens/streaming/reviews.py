"""Incremental jobs over incoming reviews.

Deduplication keeps the record with the lowest id even if it arrives last, so the results do not
depend on how the files are split, ordered, or spread over runs. Reviews are bucketed by calendar
quarter, and each batch reads and rewrites only the affected quarters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    quarter,
    struct,
    year,
    zeroifnull,
)

from reviewlens.execution import repartition_small_input
from reviewlens.operators import indicators, sentiment, staging, star
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import first_per_key
from reviewlens.plans import inputs
from reviewlens.schemas import (
    BIGINT,
    BINARY,
    DATE,
    DOUBLE,
    INT,
    REVIEWS_SCHEMA,
    STRING,
    TIMESTAMP,
    layout,
)
from reviewlens.sources.inputs import read_input, stream_input
from reviewlens.sources.warehouse import Warehouse
from reviewlens.streaming.merging import Change, MergedTable
from reviewlens.streaming.runner import process_available_batches

_SCORED = layout(
    id=BIGINT, banque_id=STRING, date_review=TIMESTAMP, score=DOUBLE, sentiment=STRING
)
_KEYED = layout(review_key=BINARY, id=BIGINT, note=INT, date_review=TIMESTAMP)
_FACT = layout(
    _KEYED, bank_id=STRING, branch_id=STRING, location_id=STRING, sentiment=STRING
)
_FACT_NAMES = {"id": "review_id", "sentiment": "sentiment_label"}
_SHOWN_FACT = layout(layout(review_id=BIGINT), _FACT[2:-1], sentiment_label=STRING)
_COUNTED = layout(_KEYED, bank_name=STRING, sentiment=STRING)
_TOTALS = ("n_reviews", "n_rated", "stars", "n_positive", "n_neutral", "n_negative")
_BANK_MONTHS = layout(
    bank_name=STRING, period=DATE, **dict.fromkeys(_TOTALS, BIGINT), avg_rating=DOUBLE
)


def stream_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Score incoming reviews with the English lexicon and return all reviews scored so far.

    Scores match those of the batch job but are available before the weekly enrichment.
    """
    sentiment_table = Warehouse(spark, out_dir, database).published(
        "streamed/review_sentiment", _SCORED
    )
    lexicon_df = read_input(spark, data_dir, "lexicon")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        sentiment_table.append(
            sentiment.with_sentiment(repartition_small_input(batch_df), lexicon_df), tag
        )

    process_available_batches(
        stream_input(spark, data_dir, "reviews"), sentiment_table, write_batch
    )
    return sentiment_table.read()


def stream_distinct_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Maintain a table of deduplicated reviews with an occurrence count for each."""
    schema = layout(REVIEWS_SCHEMA, n_copies=BIGINT)
    table = Warehouse(spark, out_dir, database).published(
        "streamed/distinct_reviews", schema
    )
    merge_target = MergedTable(table, staging.merge_copies, _review_quarter())
    reviews_df = stream_input(spark, data_dir, "reviews").withColumn("n_copies", lit(1))
    process_available_batches(reviews_df, table, merge_target.merge)
    return table.read()


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert incoming enriched reviews into the review fact table.

    The table stores the sentiment label instead of its id, which could change as new labels arrive.
    """
    warehouse = Warehouse(spark, out_dir, database)
    fact_table = warehouse.published("streamed/fact_reviews", _SHOWN_FACT)
    merge_target = MergedTable(
        warehouse.table("streamed/keyed_facts", _FACT),
        _deduplicate_reviews,
        _review_quarter(),
    )
    place_keys_df = star.resolve_place_keys(
        inputs.read_staged_branches(spark, data_dir)
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        joined_df = join_lookup(batch_df, place_keys_df, "banque_id").drop("banque_id")
        merge_target.merge_and_show(
            joined_df, tag, fact_table, lambda df: df.withColumnsRenamed(_FACT_NAMES)
        )

    process_available_batches(
        _stream_commented_reviews(spark, data_dir), merge_target.table, write_batch
    )
    return fact_table.read()


def stream_bank_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Maintain monthly volume, rating and sentiment metrics per bank.

    Each batch applies deltas to the totals: superseded records are subtracted, and new or
    replacement records are added.
    """
    warehouse = Warehouse(spark, out_dir, database)
    totals_table = warehouse.table("streamed/bank_month_totals", _BANK_MONTHS)
    metrics_schema = indicators.compute_monthly_metrics(totals_table.read([])).schema
    metrics_table = warehouse.published("streamed/bank_months", metrics_schema)
    state_table = warehouse.table("streamed/counted_reviews", _COUNTED)
    merge_target = MergedTable(state_table, _deduplicate_reviews, _review_quarter())
    place_banks_df = staging.get_place_banks(
        inputs.read_staged_branches(spark, data_dir)
    )

    def update_metrics(change: Change, tag: str) -> None:
        if not totals_table.has(tag):
            deltas_df = _compute_deltas(change.arrived, change.stored)
            totals_table.replace(_apply_deltas(totals_table.read(), deltas_df), tag)
        metrics_table.replace(totals_table.read(), tag)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        merge_target.merge(
            join_lookup(batch_df, place_banks_df, "banque_id").drop("banque_id"),
            tag,
            update_metrics,
        )

    process_available_batches(
        _stream_commented_reviews(spark, data_dir), state_table, write_batch
    )
    return metrics_table.read()


def _review_quarter() -> Column:
    """Return the review's year and quarter, such as 20253, or 0 if the date is null."""
    return zeroifnull(10 * year("date_review") + quarter("date_review"))


def _stream_commented_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream enriched reviews that have a comment, replacing the text with a deduplication key."""
    reviews_df = stream_input(spark, data_dir, "enriched_reviews").filter(
        staging.has_comment()
    )
    normalized_df = reviews_df.withColumn("sentiment", lower("sentiment"))
    return normalized_df.select(
        staging.review_key().alias("review_key"), *star.FACT_SOURCE_COLUMNS
    )


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    return first_per_key(reviews, ["review_key"], ["id"])


def _compute_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new or replacement records with ``sign`` 1 and superseded records with ``sign`` -1."""

    def to_signed_struct(df: DataFrame, alias: str, sign: int) -> DataFrame:
        record = struct(*_COUNTED.names, lit(sign).alias("sign"))
        return df.select("review_key", record.alias(alias))

    joined_df = to_signed_struct(incoming_df, "new", 1).join(
        to_signed_struct(existing_df, "old", -1), "review_key", "left"
    )
    changed_df = joined_df.filter(isnull("old") | (col("new.id") < col("old.id")))
    return changed_df.select(inline(array("new", "old"))).filter(isnotnull("sign"))


def _apply_deltas(current_totals_df: DataFrame, changes: DataFrame) -> DataFrame:
    signed_totals = {name: col("sign") * col(name) for name in _TOTALS}
    monthly_deltas_df = indicators.compute_monthly_totals(
        changes, "bank_name", "sign"
    ).withColumns(signed_totals)
    combined_df = current_totals_df.drop("avg_rating").unionByName(
        monthly_deltas_df.drop("sign")
    )
    totals_df = indicators.sum_by_key(combined_df, "bank_name", "period")
    return totals_df.filter(col("n_reviews") > 0).select("*", indicators.avg_rating())

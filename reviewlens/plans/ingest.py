"""Jobs that ingest fetched reviews into warehouse tables.

On a job's first run, its tables are seeded from the corresponding input tables. All jobs are
idempotent: they can be rerun or restarted after an interruption without loading data twice.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from reviewlens.execution import materialize
from reviewlens.operators import fetching, places
from reviewlens.plans import inputs, stored
from reviewlens.plans.loads import LoadLedger, Load
from reviewlens.plans.reading import flatten_reviews
from reviewlens.schemas import BIGINT, REVIEWS_SCHEMA, STRING, layout
from reviewlens.session import run_concurrently
from reviewlens.sources import csv_records
from reviewlens.sources.csv_records import WIDE_REVIEWS_SCHEMA
from reviewlens.sources.formats import CSV, JSON_LINES
from reviewlens.sources.inputs import read_input
from reviewlens.sources.tables import Table
from reviewlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HITS_PER_SEARCH = 5

_CSV_OUTCOMES = layout(
    layout(record_id=BIGINT, status=STRING), REVIEWS_SCHEMA[:4], commentaire=STRING
)


def weekly_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Insert new places, append to the JSON history and review table, and return all reviews.

    Deduplication is left to staging. New ids continue from the current maximum, ordered by batch,
    search, hit and review. Places are written before their reviews.
    """
    warehouse = Warehouse(spark, out_dir, database)
    places_table, history, reviews = stored.open_tables(
        warehouse, data_dir, stored.places, stored.history, stored.reviews
    )
    for load in LoadLedger(warehouse, data_dir).pending(places_table, history, reviews):
        _load_weekly(load, warehouse, places_table, history, reviews)
    return reviews.read()


def daily_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load reviews through a JSON snapshot and return a load summary per place.

    The snapshot has no place names, so unknown places are inserted with a placeholder name.
    ``n_added`` is the number of reviews loaded for a place and ``n_reviews`` is its total.
    """
    warehouse = Warehouse(spark, out_dir, database)
    places_table, reviews = stored.open_tables(
        warehouse, data_dir, stored.places, stored.reviews
    )
    for load in LoadLedger(warehouse, data_dir).pending(reviews):
        _load_daily(load, warehouse, places_table, reviews)
    return places.summarize_load(
        stored.with_is_new(places_table), stored.with_is_new(reviews)
    )


def bank_keyed_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the reviews of each search's first five hits as wide rows keyed by bank.

    Reviews are attributed to the bank that was searched for. Names missing from the bank table
    are assigned the next available id. The wide rows are also exported as CSV.
    """
    warehouse = Warehouse(spark, out_dir, database)
    banks = stored.banks(warehouse, data_dir)
    reviews = warehouse.table(
        "avis_par_banque", layout(layout(bank_id=BIGINT), WIDE_REVIEWS_SCHEMA)
    )
    for load in LoadLedger(warehouse, data_dir).pending(reviews):
        _load_by_bank(load, warehouse, banks, reviews)
    return reviews.read()


def append_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append fetched reviews, including duplicates, to the JSON history and return the history.

    ``batch_id`` is null for reviews from the legacy history files.
    """
    warehouse = Warehouse(spark, out_dir)
    history = stored.history(warehouse, data_dir)
    for load in LoadLedger(warehouse, data_dir).pending(history):
        history.append_once(load.reviews(), load.tag)
    return history.read()


def merge_new_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Insert fetched reviews that are not yet in the review table and return the inserted rows.

    Unlike `weekly_ingest`, this does not duplicate refetched reviews. Existing rows are never
    updated, so a review keeps its originally stored rating.
    """
    reviews = stored.reviews(Warehouse(spark, out_dir, database), data_dir)
    new_reviews = materialize(
        fetching.filter_new_reviews(flatten_reviews(spark, data_dir), reviews.read())
    )
    return reviews.append(
        fetching.assign_review_ids(new_reviews, stored.get_next_id(reviews))
    )


def csv_review_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load landed CSV reviews, matching each to a place by bank, branch and address.

    Returns every well-formed record with its ``status``. Records matching exactly one place are
    ``loaded`` with a new id. ``unmatched``, ``ambiguous`` and malformed records are quarantined.
    """
    warehouse = Warehouse(spark, out_dir, database)
    reviews = stored.reviews(warehouse, data_dir)
    # Checkpoint the records with their resolved places first, so a restart loads identical data.
    checkpoint = warehouse.table("csv_loads")
    outcomes = warehouse.table("csv_reviews", _CSV_OUTCOMES)
    records = read_input(spark, data_dir, "csv_records")
    if checkpoint.exists():
        records = records.join(checkpoint.read(), "record_id", "left_anti")
    if not (parsed := csv_records.parse_wide_reviews(records)).isEmpty():
        branches = inputs.read_staged_branches(
            spark, stored.latest(warehouse, data_dir)
        )
        checkpoint.append(
            places.resolve_place_by_name(parsed, branches),
            f"csv{len(checkpoint.parts()) + 1}",
        )
    for part in checkpoint.parts():
        if not outcomes.has(part.tag):
            _load_csv(checkpoint.read([part]), part.tag, warehouse, reviews, outcomes)
    return outcomes.read()


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched review count and cumulative history size for each batch.

    Batches with no parseable responses are included with zero new reviews.
    """
    return fetching.count_reviews_per_batch(
        inputs.read_search_responses(spark, data_dir),
        inputs.lookups(spark, data_dir),
        inputs.history(spark, data_dir),
    )


def _load_weekly(
    load: Load,
    warehouse: Warehouse,
    places_table: Table,
    history: Table,
    reviews: Table,
) -> None:
    new_places = places.find_new_places(load.hits, places_table.read())
    fetched_reviews, _, _ = run_concurrently(
        warehouse.spark,
        lambda: fetching.get_fetched_reviews_with_ids(
            load.hits, load.lookups, stored.get_next_id(reviews)
        ),
        lambda: warehouse.set_aside("loaded_responses", load.unusable, load.tag),
        lambda: places_table.append_once(new_places, load.tag),
    )
    run_concurrently(
        warehouse.spark,
        lambda: history.append_once(fetched_reviews, load.tag),
        lambda: reviews.append_once(
            fetching.convert_epoch_column(fetched_reviews), load.tag
        ),
    )
    log.info(
        "%s: %d new reviews", load.tag, reviews.read(reviews.tagged(load.tag)).count()
    )


def _load_daily(
    load: Load, warehouse: Warehouse, places_table: Table, reviews: Table
) -> None:
    snapshot = warehouse.table("avis_snapshot", file_format=JSON_LINES).replace(
        load.reviews()
    )
    placeholders = places.build_placeholder_places(snapshot, places_table.read())
    reviews_with_ids, _ = run_concurrently(
        warehouse.spark,
        lambda: fetching.assign_review_ids(snapshot, stored.get_next_id(reviews)),
        lambda: places_table.append_once(placeholders, f"{load.tag}_placeholders"),
    )
    reviews.append_once(fetching.convert_epoch_column(reviews_with_ids), load.tag)


def _load_by_bank(
    load: Load, warehouse: Warehouse, banks: Table, reviews: Table
) -> None:
    top_hits = load.hits.filter(col("hit_pos") < HITS_PER_SEARCH)
    wide_reviews = materialize(fetching.build_wide_reviews(top_hits, load.lookups))
    export = warehouse.table("avis_par_banque_csv", file_format=CSV)
    run_concurrently(
        warehouse.spark,
        lambda: export.append_once(
            wide_reviews.select(*WIDE_REVIEWS_SCHEMA.names), load.tag
        ),
        lambda: banks.append_once(
            places.find_new_banks(wide_reviews, banks.read()), load.tag
        ),
    )
    timestamped_reviews = fetching.convert_epoch_column(wide_reviews, "review_date")
    reviews.append_once(
        places.with_bank_id(timestamped_reviews, banks.read()), load.tag
    )


def _load_csv(
    records: DataFrame, tag: str, warehouse: Warehouse, reviews: Table, outcomes: Table
) -> None:
    reason = coalesce("rejection", nullif("status", lit("loaded")))
    rejected = csv_records.get_rejected_records(records.withColumn("rejection", reason))
    warehouse.set_aside("unloaded_review_records", rejected, tag)

    column_mapping = {
        "rating": "note",
        "review_date": "date_review",
        "review": "commentaire",
    }
    accepted = csv_records.get_accepted_records(records).withColumnsRenamed(
        column_mapping
    )
    resolved = accepted.filter("status = 'loaded'").withColumn(
        "auteur", lit(None).cast("string")
    )
    reviews_with_ids = stored.append_with_ids(
        reviews, resolved, ["record_id"], tag, outcomes
    )
    unresolved = accepted.filter("status <> 'loaded'")
    outcomes.append(
        reviews_with_ids.unionByName(unresolved, allowMissingColumns=True), tag
    )

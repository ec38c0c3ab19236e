"""Jobs that parse raw JSON and CSV into typed rows.

Unparseable records never fail a job. They are quarantined unchanged in a table under
``set_aside`` in the output location.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewlens.execution import materialize
from reviewlens.operators import fetching, places
from reviewlens.plans import inputs
from reviewlens.sources import csv_records, responses
from reviewlens.sources.inputs import read_input
from reviewlens.sources.warehouse import Warehouse


def read_place_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read saved place searches into one row per hit.

    Places are not deduplicated across searches. Hits without a place id are skipped, and a
    missing address becomes ``''``.
    """
    searches = materialize(inputs.read_search_responses(spark, data_dir))
    Warehouse(spark, out_dir).set_aside(
        "search_responses", responses.unusable(searches)
    )
    return fetching.extract_search_hits(searches)


def read_place_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read saved place lookups, keeping the latest usable one per batch and place.

    A later failure never overrides an earlier success. ``n_reviews`` counts the lookup's reviews.
    """
    lookups = materialize(inputs.lookups(spark, data_dir))
    Warehouse(spark, out_dir).set_aside("detail_responses", responses.unusable(lookups))
    return fetching.summarize_lookups(lookups)


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join search hits to their place lookups and return one row per hit and review.

    Each hit is matched to the latest usable lookup in the same batch. The output matches what the
    load jobs store, so a place with two hits has its reviews duplicated.
    """
    hits = inputs.hits(spark, data_dir)
    lookups = inputs.lookups(spark, data_dir)
    return fetching.convert_epoch_column(fetching.get_fetched_reviews(hits, lookups))


def read_review_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read JSON history files, treating missing and corrupt files as empty.

    Returns one row per review in each file, including duplicates, with dates as epoch seconds.
    """
    history = materialize(inputs.history(spark, data_dir))
    Warehouse(spark, out_dir).set_aside("history_files", responses.unusable(history))
    return fetching.extract_history_reviews(history)


def read_branch_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read branch directory CSV files into the branch table's schema.

    Accepted records are not deduplicated by place. The files have no coordinates.
    """
    records = _read_csv(
        spark, data_dir, out_dir, csv_records.parse_directory, "directory_records"
    )
    return places.directory_to_branches(records)


def read_place_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read CSV files of published ratings, keeping the latest record for each place.

    The files encode an unrated place as 0.0 with no votes. This is converted to a null ``rating``
    so that it does not lower averages.
    """
    records = _read_csv(
        spark, data_dir, out_dir, csv_records.parse_ratings, "rating_records"
    )
    return places.get_latest_published_ratings(records)


def read_review_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read wide review CSV files, which may contain multiline quoted fields.

    Only empty fields are parsed as null; the literals ``None`` and ``NA`` remain strings.
    """
    return _read_csv(
        spark, data_dir, out_dir, csv_records.parse_wide_reviews, "review_records"
    )


def _read_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    parse: Callable[[DataFrame], DataFrame],
    name: str,
) -> DataFrame:
    parsed = materialize(parse(read_input(spark, data_dir, "csv_records")))
    Warehouse(spark, out_dir).set_aside(name, csv_records.get_rejected_records(parsed))
    return csv_records.get_accepted_records(parsed)

"""Incremental jobs over newly landed search and lookup responses.

Their results do not depend on how the files are split, ordered, or spread over runs, except for
the values of new review ids.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from reviewlens.execution import materialize, release
from reviewlens.operators import fetching, places
from reviewlens.operators.indicators import sum_by_key
from reviewlens.plans import stored
from reviewlens.schemas import (
    BIGINT,
    INT,
    PLACES_SCHEMA,
    REVIEWS_SCHEMA,
    STRING,
    layout,
)
from reviewlens.sources import responses
from reviewlens.sources.inputs import read_input, stream_input
from reviewlens.sources.warehouse import Warehouse
from reviewlens.streaming.merging import MergedTable
from reviewlens.streaming.runner import process_available_batches

_PLACE_BUCKETS = 16
_RETRY_LIST = layout(batch_id=BIGINT, place_id=STRING, n_hits=BIGINT, n_failed=BIGINT)


def incremental_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Append each new lookup's reviews exactly once and return all reviews appended so far.

    There is no age cutoff and no matching search hit is required. Unusable lookups are quarantined.
    """
    warehouse = Warehouse(spark, out_dir, database)
    schema = layout(layout(detail_id=BIGINT, review_pos=INT), REVIEWS_SCHEMA)
    appended_table = warehouse.table("streamed/appended_reviews", schema)
    reviews_table = stored.reviews(warehouse, data_dir)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        lookups_df = materialize(responses.parse_lookups(batch_df))
        warehouse.set_aside("streamed_lookups", responses.unusable(lookups_df), tag)
        fetched_df = fetching.convert_epoch_column(
            fetching.extract_lookup_reviews(lookups_df)
        )
        with_ids_df = stored.append_with_ids(
            reviews_table, fetched_df, schema.names[:2], tag, appended_table
        )
        appended_table.append(with_ids_df, tag)
        release(lookups_df)

    process_available_batches(
        stream_input(spark, data_dir, "detail_responses"), appended_table, write_batch
    )
    return appended_table.read()


def incremental_branches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the places first seen in new searches, and return the place table.

    Each row stores its ordering columns, so an earlier hit takes precedence even if it arrives
    late. Pre-existing places have null ordering columns and are never overwritten.
    """
    warehouse = Warehouse(spark, out_dir, database)
    schema = layout(PLACES_SCHEMA, batch_id=BIGINT, search_id=BIGINT, hit_pos=INT)
    state_table = warehouse.table("streamed/first_sightings", schema)
    places_table = warehouse.published("streamed/banque", PLACES_SCHEMA)
    merge_target = MergedTable(
        state_table, places.first_sightings, pmod(F.hash("id"), _PLACE_BUCKETS)
    )
    upsert_places = partial(
        merge_target.merge_and_show, shown=places_table, view=lambda df: df
    )
    if not state_table.exists():
        upsert_places(read_input(spark, data_dir, "places").to(schema), "initial")

    searches_df = responses.parse_searches(
        stream_input(spark, data_dir, "search_responses")
    )
    process_available_batches(
        places.hits_to_places(fetching.extract_search_hits(searches_df)),
        state_table,
        upsert_places,
    )
    return places_table.read()


def stream_missed_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Maintain a retry list of the places that a batch found but never looked up successfully.

    Both streams update the same counts per batch and place, so arrival order does not matter.
    """
    warehouse = Warehouse(spark, out_dir, database)
    retry_table = warehouse.published("streamed/missed_lookups", _RETRY_LIST)
    state_table = warehouse.table(
        "streamed/lookup_tallies", layout(_RETRY_LIST, n_usable=BIGINT)
    )
    merge_target = MergedTable(
        state_table, lambda df: sum_by_key(df, "batch_id", "place_id"), col("batch_id")
    )

    def filter_missed_lookups(counts_df: DataFrame) -> DataFrame:
        return counts_df.filter("n_hits > 0 AND n_usable = 0")

    write_batch = partial(
        merge_target.merge_and_show, shown=retry_table, view=filter_missed_lookups
    )
    searches_df = responses.parse_searches(
        stream_input(spark, data_dir, "search_responses")
    )
    lookups_df = responses.parse_lookups(
        stream_input(spark, data_dir, "detail_responses")
    )
    process_available_batches(
        fetching.build_lookup_events(
            fetching.extract_search_hits(searches_df), lookups_df
        ),
        state_table,
        write_batch,
    )
    return retry_table.read()

"""Transform parsed responses into review rows.

A search returns matching places (*hits*). A *lookup* of a place returns its current reviews.
Arrival order is stored in columns, so results do not depend on how responses are partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    zeroifnull,
)

from reviewlens.execution import materialize
from reviewlens.functions.dates import from_epoch_seconds
from reviewlens.functions.text import empty_to_null, null_to_empty
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import first_per_key, last_per_key, add_row_numbers
from reviewlens.operators.staging import review_key
from reviewlens.sources.responses import is_usable

HIT_ORDER = ("batch_id", "search_id", "hit_pos")
FETCH_ORDER = (*HIT_ORDER, "review_pos")

_LOOKUP_KEY = ("batch_id", "place_id")


def extract_search_hits(searches: DataFrame) -> DataFrame:
    """Return one row per hit with a place id; ``hit_pos`` is assigned before filtering."""
    hits = searches.select("*", posexplode("elements").alias("hit_pos", "hit"))
    return hits.filter(isnotnull("hit.place_id")).select(
        "search_id",
        "hit_pos",
        "batch_id",
        "bank",
        "hit.place_id",
        "hit.name",
        null_to_empty("hit.formatted_address").alias("address"),
    )


def get_latest_lookups(
    lookups: DataFrame, per: Sequence[str] = _LOOKUP_KEY
) -> DataFrame:
    """Return the latest usable lookup per key, so a later failure never replaces a success."""
    usable = lookups.filter(is_usable())
    details = usable.select(
        "batch_id", "place_id", "detail_id", "name", "address", "elements"
    )
    return last_per_key(details, per, ["batch_id", "detail_id"])


def summarize_lookups(lookups: DataFrame) -> DataFrame:
    """Return the latest usable lookup per batch and place, replacing its reviews with a count."""
    with_counts = lookups.withColumn("elements", zeroifnull(array_size("elements")))
    return get_latest_lookups(with_counts).withColumnRenamed("elements", "n_reviews")


def find_hits_without_lookup(hits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the hits that have no usable lookup for the same batch and place."""
    counts = (
        lookups.filter(is_usable())
        .groupBy(*_LOOKUP_KEY)
        .agg(count("*").alias("n_usable"))
    )
    return (
        join_lookup(hits, counts, _LOOKUP_KEY)
        .filter(isnull("n_usable"))
        .drop("n_usable")
    )


def explode_reviews(df: DataFrame) -> DataFrame:
    """Explode the elements of each lookup or history file into ``review_pos`` and ``review``."""
    return df.select("*", posexplode("elements").alias("review_pos", "review")).drop(
        "elements"
    )


def extract_history_reviews(history: DataFrame) -> DataFrame:
    """Extract the reviews from parsed history files, with dates as epoch seconds."""
    return explode_reviews(history).select("file_id", "review_pos", "review.*")


def extract_lookup_reviews(lookups: DataFrame) -> DataFrame:
    """Extract the reviews from every usable lookup, with dates as epoch seconds."""
    return explode_reviews(lookups).select(
        "detail_id", "review_pos", *_review_columns()
    )


def get_fetched_reviews(hits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each hit's reviews, with dates as epoch seconds. Repeat hits are not deduplicated."""
    return _join_hits_to_reviews(hits.select(*HIT_ORDER, "place_id"), lookups).select(
        "search_id", "hit_pos", "review_pos", "batch_id", *_review_columns()
    )


def get_fetched_reviews_with_ids(
    hits: DataFrame, lookups: DataFrame, first_id: int
) -> DataFrame:
    """Return the same reviews as `get_fetched_reviews`, with consecutive ids in arrival order.

    Only the hits and review positions are sorted; the review text is joined afterwards.
    """
    n_reviews = array_size("elements")
    latest = materialize(get_latest_lookups(lookups).withColumn("n_reviews", n_reviews))
    positions = explode(sequence(lit(0), col("n_reviews") - 1)).alias("review_pos")
    reviewed_hits = join_lookup(hits, latest, _LOOKUP_KEY, "inner").filter(
        "n_reviews > 0"
    )
    numbered = assign_review_ids(
        reviewed_hits.select(*HIT_ORDER, "place_id", positions), first_id
    )
    start_ids = numbered.filter("review_pos = 0").drop("review_pos")
    review_id = (col("id") + col("review_pos")).alias("id")
    reviews = explode_reviews(join_lookup(start_ids, latest, _LOOKUP_KEY, "inner"))
    return reviews.select(*FETCH_ORDER, *_review_columns(), review_id)


def build_wide_reviews(hits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Denormalize fetched reviews with the searched bank and the branch name and address."""
    return _join_hits_to_reviews(
        hits.select(*HIT_ORDER, "place_id", "bank"), lookups
    ).select(
        *FETCH_ORDER,
        "bank",
        empty_to_null("name").alias("branch"),
        empty_to_null("address").alias("address"),
        empty_to_null("review.text").alias("review"),
        "review.rating",
        col("review.time").alias("review_date"),
    )


def get_current_reviews(places: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join ``places`` to the reviews from the latest usable lookup of each ``place_id``."""
    latest = get_latest_lookups(lookups, per=["place_id"]).select(
        "place_id", "name", "elements"
    )
    return explode_reviews(
        join_lookup(places, materialize(latest), "place_id", "inner")
    ).select(
        *places.columns,
        "review_pos",
        col("name").alias("bank_name"),
        col("review.author_name").alias("author"),
        "review.rating",
        "review.text",
        "review.time",
    )


def convert_epoch_column(reviews: DataFrame, column: str = "date_review") -> DataFrame:
    """Convert a column of epoch seconds to UTC timestamps."""
    return reviews.withColumn(column, from_epoch_seconds(col(column)))


def assign_review_ids(fetched: DataFrame, first_id: int) -> DataFrame:
    """Assign consecutive ids to fetched reviews in arrival order."""
    return add_row_numbers(fetched, FETCH_ORDER, "id", first_id)


def filter_new_reviews(fetched: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate fetched reviews, keeping the first, and drop those already in ``existing``.

    Only the review keys of the existing table are shuffled.
    """
    deduplicated = first_per_key(
        fetched.withColumn("key", review_key()), ["key"], FETCH_ORDER
    )
    existing_keys = existing.select(review_key().alias("key")).distinct()
    return deduplicated.join(existing_keys, "key", "left_anti").drop("key")


def count_reviews_per_batch(
    searches: DataFrame, lookups: DataFrame, history: DataFrame
) -> DataFrame:
    """Count the reviews fetched per batch, with a running total that includes the history."""
    review_counts = summarize_lookups(lookups).select(
        "batch_id", "place_id", "n_reviews"
    )
    place_id = explode_outer("elements.place_id").alias("place_id")
    hits = searches.select("batch_id", "search_id", place_id)
    # History rows have a null batch_id, so they sort before all batches in the running total.
    history_counts = history.select(array_size("elements").alias("n_reviews"))
    batch_counts = (
        join_lookup(hits, materialize(review_counts), _LOOKUP_KEY)
        .unionByName(history_counts, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(zeroifnull(F.sum("n_reviews")).alias("n_new"))
    )
    running_total = F.sum("n_new").over(Window.orderBy("batch_id"))
    return batch_counts.withColumn("n_total", running_total).filter(
        isnotnull("batch_id")
    )


def build_lookup_events(hits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return a row per hit or lookup, with 0/1 flags ``n_hits``, ``n_failed`` and ``n_usable``."""
    usable = is_usable().cast("int")
    hit_events = hits.select("batch_id", "place_id", lit(1).alias("n_hits"))
    lookup_events = lookups.select(
        "batch_id", "place_id", (1 - usable).alias("n_failed"), usable.alias("n_usable")
    )
    return hit_events.unionByName(lookup_events, allowMissingColumns=True).fillna(0)


def _join_hits_to_reviews(hits: DataFrame, lookups: DataFrame) -> DataFrame:
    # Materialize the lookups so that measuring their size does not re-parse the response bodies.
    latest = materialize(get_latest_lookups(lookups))
    return explode_reviews(join_lookup(hits, latest, _LOOKUP_KEY, "inner"))


def _review_columns() -> list[Column]:
    return [
        col("place_id").alias("banque_id"),
        col("review.rating").alias("note"),
        col("review.time").alias("date_review"),
        col("review.author_name").alias("auteur"),
        col("review.text").alias("commentaire"),
    ]

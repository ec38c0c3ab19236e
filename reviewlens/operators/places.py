"""Maintain the bank, place and branch tables from search results and input files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from reviewlens.functions import text
from reviewlens.operators.fetching import HIT_ORDER
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import (
    first_per_key,
    last_per_key,
    get_next_id,
    add_row_numbers,
)
from reviewlens.schemas import BRANCHES_SCHEMA

# The country appended to each bank search query, and the placeholder name for unknown places.
COUNTRY = "Maroc"
PLACEHOLDER_NAME = "Banque inconnue"


def build_bank_searches(banks: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Build one place search query per bank, numbered from 0 in bank id order."""
    return add_row_numbers(banks, ["id"], "query_pos").select(
        col("id").alias("bank_id"),
        col("nom").alias("bank"),
        concat("nom", lit(f" {country}")).alias("query_text"),
        col("query_pos").cast("int"),
    )


def hits_to_places(hits: DataFrame) -> DataFrame:
    """Map hits to the place table schema, keeping the arrival order columns."""
    renamed = hits.withColumnsRenamed(
        {"place_id": "id", "name": "nom", "address": "location"}
    )
    return renamed.select("id", "nom", "location", *HIT_ORDER)


def first_sightings(places: DataFrame) -> DataFrame:
    """Keep the earliest `hits_to_places` row per place; a null arrival order sorts first."""
    return first_per_key(places, ["id"], HIT_ORDER)


def find_new_places(hits: DataFrame, places: DataFrame) -> DataFrame:
    """Return a row for each place missing from the place table, taken from its first hit."""
    return (
        first_sightings(hits_to_places(hits))
        .drop(*HIT_ORDER)
        .join(places, "id", "left_anti")
    )


def build_placeholder_places(reviews: DataFrame, places: DataFrame) -> DataFrame:
    """Build a placeholder row for each reviewed place missing from the place table."""
    reviewed_ids = reviews.select(col("banque_id").alias("id")).distinct()
    return reviewed_ids.join(places, "id", "left_anti").withColumns(
        {"nom": lit(PLACEHOLDER_NAME), "location": lit(None).cast("string")}
    )


def summarize_load(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each place's total review count and its count of ``is_new`` reviews."""
    counts = reviews.groupBy(col("banque_id").alias("id")).agg(
        count_if("is_new").alias("n_added"), count("*").alias("n_reviews")
    )
    return places.join(counts, "id", "left").fillna({"n_added": 0, "n_reviews": 0})


def get_latest_names(hits: DataFrame) -> DataFrame:
    """Return each place's latest name and address, hit count, and first and last batch."""
    per_place = hits.groupBy("place_id").agg(
        max_by(struct("name", "address"), struct(*HIT_ORDER)).alias("latest"),
        count("*").alias("n_hits"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    return per_place.select(
        "place_id", "latest.*", "n_hits", "first_batch", "last_batch"
    )


def build_name_history(hits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of place names, each valid for ``[from_batch, to_batch)``.

    Hits are deduplicated first, so the windows process one row per place and batch.
    """
    named_hits = hits.filter(isnotnull("name")).select("place_id", "name", *HIT_ORDER)
    place_window = Window.partitionBy("place_id").orderBy("batch_id")
    changes = (
        last_per_key(named_hits, ["place_id", "batch_id"], HIT_ORDER)
        .withColumn("previous", lag("name").over(place_window))
        .filter(~equal_null("name", "previous"))
    )
    return changes.select(
        "place_id",
        row_number().over(place_window).alias("version"),
        "name",
        col("batch_id").alias("from_batch"),
        lead("batch_id").over(place_window).alias("to_batch"),
    )


def find_new_banks(wide_reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the banks missing from the bank table, assigning the next ids in first-seen order."""
    bank_names = wide_reviews.select(col("bank").alias("nom"), *HIT_ORDER)
    new_banks = first_per_key(bank_names, ["nom"], HIT_ORDER).join(
        banks, "nom", "left_anti"
    )
    return add_row_numbers(new_banks, HIT_ORDER, "id", get_next_id(banks)).select(
        "id", "nom"
    )


def with_bank_id(wide_reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Add ``bank_id``, the lowest id in the bank table whose name matches ``bank``."""
    bank_ids = banks.groupBy(col("nom").alias("bank")).agg(F.min("id").alias("bank_id"))
    return join_lookup(wide_reviews, bank_ids, "bank")


def resolve_place_by_name(wide_reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Add a match ``status`` and, if exactly one staged place matches, its ``banque_id``.

    A unique match has status ``loaded``. The join keys are the cleaned bank and branch names and
    the lowercased address. Null keys never match.
    """
    keys = ["bank_name", "branch_name", "lower_address"]
    is_unique = F.min("place_id") == F.max("place_id")
    candidates = (
        branches.withColumn("lower_address", lower("address"))
        .groupBy(keys)
        .agg(
            when(is_unique, "loaded").otherwise("ambiguous").alias("status"),
            when(is_unique, F.min("place_id")).alias("banque_id"),
        )
    )
    normalized_keys = dict(
        zip(keys, [text.clean("bank"), text.clean("branch"), lower("address")])
    )
    resolved = join_lookup(wide_reviews.withColumns(normalized_keys), candidates, keys)
    return resolved.fillna({"status": "unmatched"}).drop(*keys)


def directory_to_branches(directory: DataFrame) -> DataFrame:
    """Map accepted directory records to the branch table schema, with null coordinates."""
    null_coordinate = lit(None).cast("double")
    branches = directory.withColumns(
        {"latitude": null_coordinate, "longitude": null_coordinate}
    )
    return branches.select("record_id", *BRANCHES_SCHEMA.names)


def upsert_directory(branches: DataFrame, directory: DataFrame) -> DataFrame:
    """Upsert each place's latest directory record into ``branches``, adding an ``action`` column.

    Null fields never overwrite existing values, and coordinates are preserved.
    """
    fields = ("bank_name", "branch_name", "address")
    records = directory.filter(isnotnull("place_id"))
    updates = last_per_key(records, ["place_id"], ["record_id"]).drop("record_id")

    merged_columns = {name: coalesce(f"update.{name}", name) for name in fields}
    is_unchanged = equal_null(array(*merged_columns.values()), array(*fields))
    changes = updates.select("place_id", struct(*fields).alias("update"))
    existing = join_lookup(branches, changes, "place_id").withColumns(
        {
            **merged_columns,
            "action": when(is_unchanged, "unchanged").otherwise("updated"),
        }
    )
    new_records = updates.join(
        branches.select("place_id").distinct(), "place_id", "left_anti"
    )
    inserts = new_records.withColumn("action", lit("inserted"))
    return existing.unionByName(inserts, allowMissingColumns=True).select(
        *BRANCHES_SCHEMA.names, "action"
    )


def get_latest_published_ratings(ratings: DataFrame) -> DataFrame:
    """Return each place's latest accepted rating; one with no votes (e.g. 0.0) becomes null."""
    is_rated = isnotnull("rating") & (zeroifnull("user_ratings_total") > 0)
    return last_per_key(ratings, ["place_id"], ["record_id"]).select(
        "place_id",
        "bank_name",
        "address",
        when(is_rated, col("rating")).alias("rating"),
        "user_ratings_total",
        is_rated.alias("is_rated"),
    )

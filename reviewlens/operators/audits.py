"""Data quality audits of how collection, staging and the branch list affect reported metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
    size,
    try_divide,
    when,
    zeroifnull,
)

from reviewlens.functions import geo, text
from reviewlens.operators import legacy
from reviewlens.operators.indicators import (
    sum_by_key,
    sum_by_bank,
    avg_rating,
    rating_totals,
)
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.staging import (
    REVIEW_DEDUP_KEY,
    has_comment,
    get_place_banks,
    hash_comments,
)


def find_unresolved_places(
    reviews: DataFrame, raw_branches: DataFrame, places: DataFrame
) -> DataFrame:
    """Return places with staged reviews but no bank in the raw branch list, with the reason."""
    review_stats = reviews.groupBy("banque_id").agg(
        count("*").alias("n_reviews"), F.max("date_review").alias("last_review")
    )
    by_place = raw_branches.groupBy(col("place_id").alias("banque_id"))
    bank_counts = by_place.agg(count("bank_name").alias("n_banks"))
    names = places.select(
        col("id").alias("banque_id"), col("nom").alias("registered_name")
    )
    reason = when(isnull("n_banks"), "not_listed").otherwise("no_bank_name")
    return (
        review_stats.join(bank_counts, "banque_id", "left")
        .filter(zeroifnull("n_banks") == 0)
        .join(names, "banque_id", "left")
        .select(
            "banque_id",
            reason.alias("reason"),
            "n_reviews",
            "last_review",
            "registered_name",
        )
    )


def summarize_staging_drops(raw_reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Count duplicate, uncommented and staged rows per bank, with mean ratings for the last two."""
    hashed = hash_comments(raw_reviews.withColumn("staged", has_comment()))
    deduplicated = hashed.groupBy(*REVIEW_DEDUP_KEY, "staged").agg(
        count("*").alias("n_copies"), min_by("note", "id").alias("note")
    )
    categories = {"uncommented": ~col("staged"), "staged": col("staged")}
    aggs = [
        F.sum("n_copies").alias("n_raw"),
        F.sum(col("n_copies") - 1).alias("n_repeats"),
    ]
    for name, condition in categories.items():
        rating = when(condition, col("note"))
        aggs += [
            count_if(condition).alias(f"n_{name}"),
            count(rating).alias(f"rated_{name}"),
            F.sum(rating).alias(f"stars_{name}"),
        ]
    return sum_by_bank(deduplicated.groupBy("banque_id").agg(*aggs), branches).select(
        "bank_name",
        "n_raw",
        "n_repeats",
        "n_uncommented",
        "n_staged",
        try_divide("stars_staged", "rated_staged").alias("avg_staged"),
        try_divide("stars_uncommented", "rated_uncommented").alias("avg_uncommented"),
    )


def find_duplicate_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return one row per duplicated review, flagging whether its rating changed."""
    groups = (
        hash_comments(raw_reviews)
        .groupBy(*REVIEW_DEDUP_KEY)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("n_copies"),
            min_by("note", "id").alias("first_note"),
            max_by("note", "id").alias("last_note"),
            (~F.min("note").eqNullSafe(F.max("note"))).alias("note_changed"),
        )
    )
    return groups.filter(col("n_copies") > 1).select(
        "first_id",
        "last_id",
        "banque_id",
        "n_copies",
        "first_note",
        "last_note",
        "note_changed",
    )


def measure_legacy_bias(reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Compare each bank's staged review count and mean rating with the legacy fact table."""
    fanout = coalesce("n_rows", lit(1))
    fanout_columns = {
        "n_multiplied": when(fanout > 1, col("n_reviews")).otherwise(0),
        "n_literal_rows": fanout * col("n_reviews"),
        "literal_rated": fanout * col("n_rated"),
        "literal_stars": fanout * col("stars"),
    }
    per_place = (
        reviews.groupBy("banque_id")
        .agg(*rating_totals())
        .join(legacy.compute_join_fanout(branches), "banque_id", "left")
        .withColumns(fanout_columns)
    )
    return sum_by_bank(per_place, branches).select(
        "bank_name",
        "n_reviews",
        "n_multiplied",
        "n_literal_rows",
        avg_rating(),
        try_divide("literal_stars", "literal_rated").alias("avg_literal"),
    )


def compare_published_ratings(reviews: DataFrame, published: DataFrame) -> DataFrame:
    """Compare each rated place's published metrics with those of its deduplicated reviews."""
    review_stats = reviews.groupBy(col("banque_id").alias("place_id")).agg(
        count("note").alias("n_collected"), avg("note").alias("collected_rating")
    )
    n_collected = zeroifnull("n_collected")
    rated_places = published.filter("is_rated")
    return rated_places.join(review_stats, "place_id", "left").select(
        "place_id",
        col("rating").alias("published_rating"),
        col("user_ratings_total").alias("n_votes"),
        n_collected.alias("n_collected"),
        "collected_rating",
        (col("collected_rating") - col("rating")).alias("gap"),
        (n_collected / col("user_ratings_total")).alias("coverage"),
    )


def summarize_hit_ownership(hits: DataFrame, branches: DataFrame) -> DataFrame:
    """Count each bank's search hits as its own, another bank's or missing from staged branches.

    Bank names are compared ignoring punctuation, case, accents and whitespace.
    """
    is_own = _normalize_name(text.clean("bank")) == _normalize_name(col("bank_name"))
    categories = {
        "n_own": is_own,
        "n_other": ~is_own,
        "n_unlisted": isnull("bank_name"),
    }
    counts = {
        name: when(condition, col("n_hits")).otherwise(0)
        for name, condition in categories.items()
    }
    per_place = (
        hits.groupBy("bank", col("place_id").alias("banque_id"))
        .agg(count("*").alias("n_hits"))
        .join(get_place_banks(branches), "banque_id", "left")
        .withColumns(counts)
    )
    totals = sum_by_key(per_place.select("bank", "n_hits", *counts), "bank")
    return totals.withColumn(
        "own_share", try_divide("n_own", col("n_own") + col("n_other"))
    )


def find_name_variants(branches: DataFrame) -> DataFrame:
    """Return staged bank names that differ from a more common one only in accents or whitespace."""
    name_window = Window.partitionBy(_normalize_name(col("bank_name")))
    canonical_name = first("bank_name").over(
        name_window.orderBy(desc("n_places"), "bank_name")
    )
    return (
        get_place_banks(branches)
        .groupBy("bank_name")
        .agg(count("*").alias("n_places"))
        .withColumn("usual_name", canonical_name)
        .filter(col("bank_name") != col("usual_name"))
    )


def find_suspect_coordinates(branches: DataFrame, min_ratio: int = 3) -> DataFrame:
    """Return staged coordinates that are ``off_globe``, at the ``origin`` or likely ``mirrored``.

    A latitude is flagged as mirrored if the one-degree grid cell across the equator contains at
    least ``min_ratio`` times as many positions as its own cell.
    """
    positions = branches.select("place_id", "latitude", "longitude").distinct()
    geocoded = positions.filter(isnotnull("latitude") & isnotnull("longitude"))
    is_north = col("latitude") >= 0
    abs_latitude = F.abs("latitude")
    cell = when(geo.on_globe(), array(floor(abs_latitude), floor("longitude")))
    with_cell = geocoded.withColumn("cell", cell)
    hemisphere_counts = with_cell.groupBy("cell").agg(
        count_if(is_north).alias("n_north"), count_if(~is_north).alias("n_south")
    )
    mirror_ratio = when(is_north, try_divide("n_south", "n_north"))
    problem = (
        when(~geo.on_globe(), "off_globe")
        .when((abs_latitude == 0) & (col("longitude") == 0), "origin")
        .when(
            mirror_ratio.otherwise(try_divide("n_north", "n_south")) >= min_ratio,
            "mirrored",
        )
    )
    flagged = join_lookup(with_cell, hemisphere_counts, "cell").select(
        *positions.columns, problem.alias("problem")
    )
    return flagged.filter(isnotnull("problem"))


def summarize_parse_status(source: str, parsed: DataFrame) -> DataFrame:
    """Count JSON bodies and their elements by batch and parse status for one source."""
    n_elements = when(col("status") == "ok", size("elements")).otherwise(0)
    return parsed.groupBy(lit(source).alias("source"), "batch_id", "status").agg(
        count("*").alias("n_bodies"), F.sum(n_elements).alias("n_elements")
    )


def _normalize_name(name: Column) -> Column:
    """Remove whitespace and apply a case- and accent-insensitive collation."""
    return collate(
        regexp_replace(name, f"[{text.WHITESPACE_CHARS}]+", ""), "UNICODE_CI_AI"
    )

"""Jobs for place search and geospatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.execution import materialize
from reviewlens.operators import fetching, geography, search
from reviewlens.operators.joins import join_lookup
from reviewlens.plans import inputs
from reviewlens.sources.inputs import read_input
from reviewlens.sources.responses import parse_lookups


def search_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places whose names and address contain every token in a query.

    Matches whole tokens, ignoring case, punctuation and order. Matching is accent-sensitive.
    """
    queries = read_input(spark, data_dir, "place_queries")
    return search.search_by_text(queries, read_input(spark, data_dir, "branches"))


def places_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places within each query's radius, with their distances.

    Uses great-circle distance in metres. The query text is ignored.
    """
    queries = read_input(spark, data_dir, "place_queries")
    return search.search_by_radius(queries, read_input(spark, data_dir, "branches"))


def area_review_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current reviews of places matching each query's text and optional radius.

    Current reviews come from each place's latest valid lookup.
    """
    queries = read_input(spark, data_dir, "place_queries")
    branches = read_input(spark, data_dir, "branches")
    matches = materialize(search.search_by_text_and_radius(queries, branches))
    lookups = read_input(spark, data_dir, "detail_responses")
    matched_lookups = join_lookup(
        lookups, matches.select("place_id").distinct(), "place_id", "inner"
    )
    return fetching.get_current_reviews(matches, parse_lookups(matched_lookups))


def rating_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews into 0.25-degree grid cells.

    Cells are keyed by ``floor(latitude * 4)`` and ``floor(longitude * 4)``. Reviews of places
    without valid coordinates are excluded.
    """
    reviews = inputs.read_staged_reviews(
        spark, data_dir, "banque_id", "note", "sentiment"
    )
    return geography.aggregate_by_grid_cell(
        reviews, inputs.read_staged_branches(spark, data_dir)
    )


def nearby_competitor_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's rating with that of competitor branches within 1 km.

    Includes only rated branches with coordinates. ``rival_rating`` is weighted by review count.
    """
    reviews = inputs.read_staged_reviews(spark, data_dir, "banque_id", "note")
    return geography.compare_competitor_ratings(
        reviews, inputs.read_staged_branches(spark, data_dir)
    )


def duplicate_branch_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate listings by transitively linking same-bank places within 50 m.

    Returns one row per place with coordinates. The group id is the cluster's minimum place id.
    """
    return geography.cluster_nearby_listings(
        inputs.read_staged_branches(spark, data_dir)
    )

"""Geospatial aggregation, proximity analysis and clustering of places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from reviewlens.execution import materialize
from reviewlens.functions import geo
from reviewlens.operators.components import connected_components
from reviewlens.operators.indicators import (
    sum_by_key,
    avg_rating,
    rating_totals,
    sentiment_totals,
)
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.neighbourhoods import (
    SITE_KEY,
    block_edge_m,
    find_blocks_in_radius,
)
from reviewlens.operators.staging import get_place_coordinates

# Sentinel layer for the places of all banks. Cleaned bank names never contain punctuation.
_ALL_BANKS = "*"


def aggregate_by_grid_cell(
    reviews: DataFrame, branches: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Compute place, review and negative review counts and mean rating per lat/lon grid cell."""
    per_place = reviews.groupBy(col("banque_id").alias("place_id")).agg(
        lit(1).alias("n_places"), *rating_totals(), *sentiment_totals()
    )
    cell_columns = {
        "cell_lat": floor(col("latitude") * cells_per_degree).cast("int"),
        "cell_lon": floor(col("longitude") * cells_per_degree).cast("int"),
    }
    cells = (
        get_place_coordinates(branches)
        .withColumns(cell_columns)
        .select("place_id", *cell_columns)
    )
    totals = sum_by_key(
        per_place.join(cells, "place_id").drop("place_id"), *cell_columns
    )
    return totals.select(
        *cell_columns, "n_places", "n_reviews", "n_negative", avg_rating()
    )


def compare_competitor_ratings(
    reviews: DataFrame, branches: DataFrame, radius_m: float = 1_000
) -> DataFrame:
    """Compare each rated place's mean rating with other banks' rated places within the radius.

    Competitor totals are the nearby totals for all banks minus those for the place's own bank,
    so both sums can use pre-aggregated blocks.
    """
    total_columns = ("n_places", "n_rated", "stars")
    rated = (
        reviews.filter(isnotnull("note"))
        .groupBy(col("banque_id").alias("place_id"))
        .agg(lit(1).alias("n_places"), *rating_totals())
    )
    places = materialize(rated.join(get_place_coordinates(branches), "place_id"))
    points = places.withColumn("layer", explode(array(lit(_ALL_BANKS), "bank_name")))
    nearby = sum_by_key(
        find_blocks_in_radius(points, radius_m, dict.fromkeys(total_columns, F.sum)),
        *SITE_KEY,
    )

    sign = when(col("layer") == _ALL_BANKS, 1).otherwise(-1)
    n_places, n_rated, stars = (F.sum(sign * col(name)) for name in total_columns)
    return (
        join_lookup(
            points.select("place_id", "bank_name", avg_rating(), *SITE_KEY),
            nearby,
            SITE_KEY,
        )
        .groupBy("place_id", "bank_name", "avg_rating")
        .agg(
            n_places.alias("n_rivals"), try_divide(stars, n_rated).alias("rival_rating")
        )
    )


def cluster_nearby_listings(branches: DataFrame, radius_m: float = 50) -> DataFrame:
    """Cluster each bank's places that are within the radius, directly or transitively.

    A bank's places in one small cell are all connected, so they collapse into one graph node.
    Node degree is bounded regardless of density, and the search for an edge between two nodes
    stops at the first match.
    """
    node = concat(geo.cell(block_edge_m(radius_m)).cast("string"), "layer")
    positions = get_place_coordinates(branches).withColumn("layer", col("bank_name"))
    places = materialize(
        positions.withColumns(geo.cartesian_columns()).withColumn("node", node)
    )

    def prune_connected_blocks(
        overlapping: DataFrame, contained: DataFrame
    ) -> DataFrame:
        known_edges = contained.groupBy(node.alias("own_node"), "node").agg(
            count("*").alias("n_links")
        )
        joined = join_lookup(
            overlapping.withColumn("own_node", node), known_edges, ["own_node", "node"]
        )
        return joined.filter(isnull("n_links"))

    blocks = find_blocks_in_radius(
        places, radius_m, {"node": F.min}, worth_opening=prune_connected_blocks
    )
    edges = blocks.withColumns(geo.cartesian_columns()).select(
        node.alias("a"), col("node").alias("b")
    )

    members = places.select("place_id", "bank_name", "node")
    with_components = join_lookup(members, connected_components(edges), "node")
    clustered = with_components.withColumn("component", coalesce("component", "node"))
    cluster_stats = clustered.groupBy("component").agg(
        F.min("place_id").alias("group_id"), count("*").alias("group_size")
    )
    with_stats = join_lookup(clustered, cluster_stats, "component")
    return with_stats.select("place_id", "bank_name", "group_id", "group_size")

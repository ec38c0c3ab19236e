"""Text and radius search over places. Both are equi-joins: on a token, or on a grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    ceil,
    col,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log,
    size,
    struct,
)

from reviewlens.execution import repartition_small_input
from reviewlens.functions import geo, text
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.neighbourhoods import explode_cells_in_range
from reviewlens.operators.ordering import first_per_key

# Cell sizes are powers of this number, in metres, so 14 grids cover every radius on Earth.
_GRID_STEP = 4.0


def search_by_text(queries: DataFrame, branches: DataFrame) -> DataFrame:
    """Return places with a branch row whose names and address contain every query token.

    Each query is joined on its rarest token to limit the number of candidate rows.
    """
    search_text = concat_ws(" ", "bank_name", "branch_name", "address")
    valid_branches = repartition_small_input(branches.filter(isnotnull("place_id")))
    branch_tokens = valid_branches.select(
        "place_id", array_distinct(text.tokens(search_text)).alias("words")
    )
    branch_tokens = branch_tokens.withColumn("word", explode_outer("words")).dropna()
    query_tokens = queries.select(
        "query_id", array_distinct(text.tokens("query_text")).alias("asked")
    )
    query_tokens = query_tokens.withColumn("word", explode("asked"))

    matched_tokens = join_lookup(
        branch_tokens, query_tokens.select("word").distinct(), "word", "inner"
    )
    token_counts = join_lookup(
        query_tokens, matched_tokens.groupBy("word").count(), "word"
    )
    rarest_tokens = first_per_key(token_counts, ["query_id"], ["count", "word"])
    return (
        join_lookup(branch_tokens, rarest_tokens, "word", "inner")
        .filter(size(array_except("asked", "words")) == 0)
        .select("query_id", "place_id")
        .distinct()
    )


def search_by_radius(queries: DataFrame, branches: DataFrame) -> DataFrame:
    """Return places within each query's radius, with the minimum distance over their branch rows.

    Each query probes only the few cells around its centre, on a grid sized for its radius.
    """
    chord_length = geo.chord_m(col("radius_m"))
    cell_size = F.pow(
        lit(_GRID_STEP), ceil(log(_GRID_STEP, greatest(chord_length * 2, lit(1.0))))
    )
    valid_queries = queries.filter(geo.on_globe() & (col("radius_m") >= 0)).withColumn(
        "edge", cell_size
    )
    cell_sizes = [row.edge for row in valid_queries.select("edge").distinct().collect()]
    query_cells = explode_cells_in_range(
        valid_queries.withColumns(geo.cartesian_columns()), chord_length, col("edge")
    ).select(
        "query_id",
        "radius_m",
        struct("latitude", "longitude").alias("centre"),
        "edge",
        "cell",
    )
    place_cells = (
        branches.filter(isnotnull("place_id") & geo.on_globe())
        .withColumns(geo.cartesian_columns())
        .withColumn("edge", explode(lit(cell_sizes).cast("array<double>")))
        .select(
            "place_id",
            "latitude",
            "longitude",
            "edge",
            geo.cell(col("edge")).alias("cell"),
        )
    )
    distance = geo.distance_m(
        "centre.latitude", "centre.longitude", "latitude", "longitude"
    )
    return (
        join_lookup(place_cells, query_cells, ["edge", "cell"], "inner")
        .filter(distance <= col("radius_m"))
        .groupBy("query_id", "place_id")
        .agg(F.min(distance).alias("distance_m"))
    )


def search_by_text_and_radius(queries: DataFrame, branches: DataFrame) -> DataFrame:
    """Return text matches, filtered by distance for queries that have a centre and a radius."""
    has_area = isnotnull("latitude") & isnotnull("longitude") & isnotnull("radius_m")
    query_flags = queries.select("query_id", has_area.alias("has_area"))
    radius_matches = search_by_radius(queries, branches)
    matches = search_by_text(queries, branches).join(
        radius_matches, ["query_id", "place_id"], "left"
    )
    return (
        join_lookup(matches, query_flags, "query_id")
        .filter(~col("has_area") | isnotnull("distance_m"))
        .select("query_id", "place_id")
    )

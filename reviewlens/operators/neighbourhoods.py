"""Exact geospatial radius search that avoids enumerating every pair of neighbours.

In dense areas the number of pairs within a radius is quadratic in the number of places. Dense
grid cells are therefore subdivided recursively, and each cell is pre-aggregated into a *block*
with a bounding box. A block fully inside a site's radius yields one row, a block fully outside is
pruned, and only partially overlapping blocks are expanded. The cost per site then grows with the
square root of its neighbour count.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    struct,
)

from reviewlens.execution import materialize, repartition_small_input
from reviewlens.functions import geo
from reviewlens.operators.joins import join_lookup, union_all

SITE_KEY = ("layer", "latitude", "longitude")

# A cell with more sites than this is subdivided into cells with a quarter of its edge length.
SITES_PER_CELL = 128
_SPLIT_FACTOR = 4

Aggregations = Mapping[str, Callable[[str], Column]]


def explode_cells_in_range(
    points: DataFrame, range_m: Column, edge_m: Column | float
) -> DataFrame:
    """Explode each ``x, y, z`` point into a row per ``cell`` that may contain a point in range."""
    for axis in geo.AXES:
        indexes = geo.cell_indexes_in_range(axis, range_m, edge_m)
        points = points.withColumn(f"cell_{axis}", explode(indexes))
    index_columns = [f"cell_{axis}" for axis in geo.AXES]
    return points.withColumn("cell", array(*index_columns)).drop(*index_columns)


def block_edge_m(radius_m: float) -> float:
    """Return the maximum block edge length. Any two sites in a block are within the radius."""
    return 2 * radius_m / _SPLIT_FACTOR


def find_blocks_in_radius(
    points: DataFrame,
    radius_m: float,
    aggregations: Aggregations,
    sites_per_cell: int = SITES_PER_CELL,
    worth_opening: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda overlapping, contained: overlapping,
) -> DataFrame:
    """Pair each site with blocks that cover every point within its radius exactly once.

    ``points`` has the `SITE_KEY` columns and those in ``aggregations``, which maps each column to
    an aggregate function such as ``F.sum``. A site is a distinct position in a layer and matches
    only sites in that layer, including itself. The result has the same columns as ``points``.

    Callers that do not need every point can prune the search with ``worth_opening``. It takes the
    current level's partially overlapping and fully contained blocks, and returns the overlapping
    blocks to expand.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    sites = materialize(
        points.groupBy(*SITE_KEY).agg(*agg_exprs).withColumns(geo.cartesian_columns())
    )
    range_m = geo.chord_m(lit(float(radius_m)))
    min_dist, max_dist = _distances_to_box()

    edge_m = 2.0 * radius_m
    frontier = explode_cells_in_range(
        repartition_small_input(sites).select(*SITE_KEY, *geo.AXES), range_m, edge_m
    )
    matches = []
    while True:
        blocks, sites = _subdivide_cells(sites, edge_m, aggregations, sites_per_cell)
        candidates = join_lookup(frontier, blocks, ["layer", "cell"], "inner")
        contained = candidates.filter(max_dist <= range_m)
        matches.append(contained.select(*SITE_KEY, *aggregations))
        if sites is None:
            break
        overlapping = candidates.filter(
            isnotnull("inner_cell") & (min_dist <= range_m) & (max_dist > range_m)
        )
        to_expand = worth_opening(overlapping, contained)
        frontier = materialize(
            to_expand.select(*SITE_KEY, *geo.AXES, col("inner_cell").alias("cell"))
        )
        if frontier.isEmpty():
            break
        edge_m /= _SPLIT_FACTOR
    return union_all(matches)


def _subdivide_cells(
    sites: DataFrame, edge_m: float, aggregations: Aggregations, sites_per_cell: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return each cell's blocks, and the sites in dense cells (None if no cell is dense).

    A dense cell has one block per child cell. Any other cell has one block per site.
    """
    with_cell = sites.withColumn("cell", geo.cell(edge_m))
    dense_cells = (
        with_cell.groupBy("layer", "cell").count().filter(col("count") > sites_per_cell)
    )
    point = struct(*geo.AXES)
    site_block_columns = [
        "layer",
        "cell",
        point.alias("low"),
        point.alias("high"),
        *aggregations,
    ]
    if dense_cells.isEmpty():
        return with_cell.select(*site_block_columns), None

    with_counts = materialize(join_lookup(with_cell, dense_cells, ["layer", "cell"]))
    dense_sites = with_counts.filter(isnotnull("count")).drop("count")
    child_blocks = dense_sites.groupBy(
        "layer", "cell", geo.cell(edge_m / _SPLIT_FACTOR).alias("inner_cell")
    ).agg(
        struct(*(F.min(axis).alias(axis) for axis in geo.AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in geo.AXES)).alias("high"),
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
    )
    site_blocks = with_counts.filter(isnull("count")).select(*site_block_columns)
    return child_blocks.unionByName(site_blocks, allowMissingColumns=True), dense_sites


def _distances_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum distance from ``x, y, z`` to a block's bounding box."""
    near_deltas, far_deltas = [], []
    for axis in geo.AXES:
        below = col(f"low.{axis}") - col(axis)
        above = col(axis) - col(f"high.{axis}")
        near_deltas.append(greatest(below, above, lit(0.0)))
        far_deltas.append(least(below, above))
    return sqrt(sum(d * d for d in near_deltas)), sqrt(sum(d * d for d in far_deltas))

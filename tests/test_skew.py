"""Data skew: hot keys and dense areas produce exact results without overloading a single task."""

import itertools
import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from reviewlens.execution import measure_size_bytes, estimate_size_bytes, materialize
from reviewlens.functions.geo import EARTH_RADIUS_M
from reviewlens.operators import geography, terms
from reviewlens.operators.components import connected_components
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.neighbourhoods import find_blocks_in_radius
from reviewlens.operators.ordering import add_row_numbers
from reviewlens.plans import star_schema, text, text_sql
from reviewlens.sources.inputs import read_input
from tests.support.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import make_dataframe, settings

FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def compute_pairwise_distances_m(positions: list[tuple[float, float]]) -> np.ndarray:
    lat, lon = np.radians(positions).T
    lat_term, lon_term = (
        np.sin((angle - angle[:, None]) / 2) ** 2 for angle in (lat, lon)
    )
    haversine = lat_term + np.outer(np.cos(lat), np.cos(lat)) * lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("hot_key", [7, None])
def test_join_lookup_splits_hot_key_across_partitions(spark, hot_key):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    skewed_df = spark.range(48_000).withColumn("key", join_key)
    lookup_df = spark.range(40_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = join_lookup(skewed_df, lookup_df, "key")
        assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", "left")))
        by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        partition_counts = collect_rows(by_partition.agg(count("*"), count("value")))
    assert max(n_rows for _, n_rows, _ in partition_counts) < 2 * 48_000 / 16


def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(spark):
    reviews_col = array(struct(repeat(lit("again "), 2_000).alias("text")))
    lookup_df = materialize(spark.range(2_000).withColumn("reviews", reviews_col))
    assert (
        estimate_size_bytes(lookup_df)
        < 10**6
        < 24 * 10**6
        < measure_size_bytes(lookup_df)
    )
    plan = (
        join_lookup(spark.range(10), lookup_df, "id")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "SortMergeJoin" in plan.toString()


@pytest.mark.usefixtures("without_broadcasts")
def test_join_lookup_salts_mildly_skewed_key_with_many_partitions(spark):
    skewed_df = spark.range(200_000).withColumn("key", greatest("id", lit(99)))
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        joined_df = join_lookup(skewed_df, spark.range(1).toDF("key"), "key")
        assert "salt" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_join_fan_out_on_hot_branch_name_is_balanced_across_partitions(spark, inputs):
    data_dir = inputs.land(
        branches=[
            (f"P{n}", "Lune", "Agence" if n < 50 else f"Agence {n}") for n in range(500)
        ],
        enriched_reviews=[
            (n, f"P{n % 500}", 5, None, str(n), "bien") for n in range(10_000)
        ],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        fact_df = star_schema.fact_reviews_literal(spark, data_dir)
        sizes = Counter(collect_rows(fact_df.select(spark_partition_id())))
    assert (
        sizes.total() == 1_000 * 50 + 9_000
        and max(sizes.values()) < 2 * sizes.total() / 16
    )


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.range(5_000).repartition(5)
    with settings(spark, FIXED_PARTITIONS_CONF):
        numbered_df = add_row_numbers(df, [desc("id")], "number", start=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(numbered_df, [(4_999 - n, 2**40 + n) for n in range(5_000)])


@pytest.mark.usefixtures("without_broadcasts")
def test_bags_of_words_are_complete_when_most_terms_are_rare(spark, awkward_dir):
    reviews_df = read_input(spark, awkward_dir, "reviews")
    bags_df = terms.build_bags_of_words(
        reviews_df, text.vocabulary(spark, awkward_dir), common_terms=4
    )
    assert_matches_sql(bags_df, text_sql.BAG_OF_WORDS, awkward_dir)


def test_dense_area_across_antimeridian_is_aggregated_without_enumerating_pairs(spark):
    rng = Random(2)
    positions = [
        (rng.gauss(-16, 0.004), math.remainder(rng.gauss(180, 0.004), 360))
        for _ in range(3_000)
    ]
    points_df = make_dataframe(
        spark, "latitude DOUBLE, longitude DOUBLE", positions + positions[:1] * 999
    )
    points_df = points_df.withColumns({"layer": lit("all"), "n": lit(1)})
    blocks_df = find_blocks_in_radius(points_df, 1_000, {"n": F.sum}, sites_per_cell=16)

    within_radius = compute_pairwise_distances_m(positions) <= 1_000
    counts = within_radius.sum(axis=1) + 999 * within_radius[:, 0]
    expected = [(*position, int(n)) for position, n in zip(positions, counts)]
    assert_rows(blocks_df.groupBy("latitude", "longitude").sum("n"), expected)
    assert blocks_df.count() < within_radius.sum() / 5


def test_clustering_dense_listings_matches_brute_force(spark):
    rng = Random(3)
    # Space the groups about 50 m apart so that individual pairs determine which ones merge.
    latitudes = itertools.accumulate(rng.uniform(0.00055, 0.00075) for _ in range(10))
    positions = [
        (latitude + rng.uniform(0, 0.0002), rng.uniform(0, 0.0002))
        for latitude in latitudes
        for _ in range(200)
    ]
    listings = [(f"{n:04}", "lune", *position) for n, position in enumerate(positions)]
    schema = "place_id STRING, bank_name STRING, latitude DOUBLE, longitude DOUBLE"

    adjacency, labels = compute_pairwise_distances_m(positions) <= 50, np.arange(
        len(positions)
    )
    for _ in range(30):
        labels = np.where(adjacency, labels, len(labels)).min(axis=1)
    sizes = Counter(labels.tolist())
    assert 1 < len(sizes) < 10
    expected = [
        (f"{n:04}", "lune", f"{label:04}", sizes[label])
        for n, label in enumerate(labels)
    ]
    assert_rows(
        geography.cluster_nearby_listings(make_dataframe(spark, schema, listings)),
        expected,
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star = [(f"s{n}", "s0") for n in range(300)]
    with settings(spark, FIXED_PARTITIONS_CONF):
        result = collect_rows(
            connected_components(
                make_dataframe(spark, "a STRING, b STRING", chain + star)
            )
        )
    assert len(result) == 601
    assert len({component for _, component in result}) == 2
    assert all(node[0] == component[0] for node, component in result)

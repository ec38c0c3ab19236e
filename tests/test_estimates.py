"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from reviewlens.operators import sketches
from reviewlens.plans import overview, overview_sql
from tests.support.comparing import collect_rows, fetch_sql_rows
from tests.support.tables import make_dataframe


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_reviewer_counts_within_error_bounds(spark, data_dir):
    exact_counts = {
        row[:4]: row[4]
        for row in fetch_sql_rows(overview_sql.EXACT_REVIEWER_COUNTS, data_dir)
    }
    rows = collect_rows(overview.approx_reviewer_counts(spark, data_dir))
    assert {row[:4]: row[4] for row in rows} == pytest.approx(
        exact_counts, rel=0.05, abs=3
    )


def test_approx_collection_delay_within_error_bounds(spark, data_dir):
    delays_by_batch = dict(
        fetch_sql_rows(overview_sql.SORTED_COLLECTION_DELAYS, data_dir)
    )
    rows = collect_rows(overview.approx_collection_delay(spark, data_dir))
    assert len(rows) == len(delays_by_batch)
    for batch_id, n_reviews, *estimates, max_delay in rows:
        delays = delays_by_batch[batch_id]
        assert (n_reviews, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.005) * n_reviews
            assert bisect_right(delays, estimate) >= (quantile - 0.005) * n_reviews


def test_approx_frequent_terms_within_error_bounds(spark, data_dir):
    rows = collect_rows(overview.approx_frequent_terms(spark, data_dir))
    estimates = {(language, term): counts for language, term, *counts in rows}
    for language, term, n, n_tokens in fetch_sql_rows(
        overview_sql.EXACT_TERM_COUNTS, data_dir
    ):
        if (language, term) in estimates:
            estimate, total = estimates.pop((language, term))
            assert (
                total == n_tokens
                and n >= 0.004 * total
                and abs(estimate - n) <= 0.001 * total
            )
        else:
            assert n < 0.005 * n_tokens
    assert not estimates


def test_high_cardinality_author_estimate_is_accurate_and_ignores_duplicates(spark):
    reviews_df = spark.range(150_000).selectExpr(
        "id",
        "'P1' AS banque_id",
        "string(id) AS auteur",
        "make_date(2024, 1, 1) AS date_review",
    )
    branches_df = make_dataframe(
        spark, "place_id STRING, bank_name STRING", [("P1", "lune")]
    )
    estimate, estimate_with_duplicates = (
        sketches.estimate_distinct_authors(df, branches_df)
        .filter("scope = 'all'")
        .first()
        .n_reviewers
        for df in (reviews_df, reviews_df.unionByName(reviews_df).repartition(7))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(150_000, rel=0.03)


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    id_col = col("id")
    word = when(id_col % 200 == 0, "edge").when(id_col % 260 == 1, "below")
    reviews_df = spark.range(200_000).withColumns(
        {"langue": lit("en"), "commentaire": word.otherwise(id_col.cast("string"))}
    )
    ((_, term, estimate, n_tokens),) = collect_rows(
        sketches.estimate_frequent_terms(reviews_df)
    )
    assert (term, n_tokens) == ("edge", 200_000) and abs(estimate - 1_000) <= 200

"""Warehouse tests on a small synthetic dataset with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from reviewlens.plans import audits, dashboard, star_schema
from reviewlens.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows
from tests.support.tables import stopped_while_writing

BRANCHES = [
    ("P1", "Crédit Lune", "Agence Centre", "1 Av. Nord", 34.0, -6.75),
    ("P1", "CRÉDIT LUNE!", "Agence Centre", "1 Av. Nord", 34.0, -6.75),
    ("P2", "Banque Orme", "Agence Centre.", "Le Port", 35.75, -5.75),
    ("P3", "Banque Orme", "وكالة", "La Gare", None, -5.5),
    ("P4", "Banque Orme", None, "Le Pont", 34.0, -6.5),
    ("P5", None, "Agence Sud", "La Plage", 30.5, -9.5),
    (None, "Banque Orme", "Agence Est", "Le Parc", 34.5, -2.0),
]
REVIEWS = [
    (1, "P1", 5, datetime(2025, 1, 5), "a", "Très bien!", "fr", "Positive"),
    (2, "P1", 1, datetime(2025, 1, 5), "a", "Très bien!", "fr", "Positive"),
    (3, "P2", 1, datetime(2025, 1, 20), "b", "Bad, slow.", "en", "Negative"),
    (4, "P3", 3, datetime(2025, 2, 1), None, "?!", "fr", "Neutral"),
    (5, "P3", 3, datetime(2025, 2, 1), None, "?!", "fr", "Neutral"),
    (6, "P4", 4, datetime(2025, 2, 10), "c", "", "unknown", "Neutral"),
    (7, "P4", 2, datetime(2025, 2, 11), "d", None, "unknown", "Neutral"),
    (8, "P4", None, datetime(2025, 4, 1), "e", "  ", "unknown", None),
    (9, "P9", 4, datetime(2025, 4, 2), "f", "Good", "en", "POSITIVE"),
    (10, "P1", 4, datetime(2025, 1, 5), "a", "très bien", "fr", "Positive"),
]


@pytest.fixture
def data_dir(inputs) -> str:
    return inputs.land(branches=BRANCHES, enriched_reviews=REVIEWS)


def test_fact_table_has_one_row_per_review_with_comment(spark, data_dir):
    fact_df = star_schema.fact_reviews(spark, data_dir)
    key_exprs = (
        "review_id",
        "bank_id",
        "branch_id",
        "location_id = md5(bank_id)",
        "sentiment_id",
    )
    expected = [
        (1, "P1", "P1", True, 3),
        (3, "P2", "P2", True, 1),
        (4, "P3", "P3", None, 2),
        (8, "P4", None, True, None),
        (9, None, None, None, 3),
        (10, "P1", "P1", True, 3),
    ]
    assert_rows(fact_df.selectExpr(*key_exprs), expected)


def test_join_on_name_duplicates_reviews_and_biases_mean(spark, data_dir):
    legacy_df = star_schema.fact_reviews_literal(spark, data_dir).select(
        "review_id", "location_id"
    )
    assert_rows(
        legacy_df, [(review_id, None) for review_id in (1, 1, 3, 3, 4, 8, 9, 10, 10)]
    )
    expected = [
        ("crédit lune", 2, 2, 4, 4.5, 4.5),
        ("banque orme", 3, 1, 4, 2.0, 5 / 3),
        (None, 1, 0, 1, 4.0, 4.0),
    ]
    assert_rows(audits.name_join_bias(spark, data_dir), expected)


def test_dashboard_kpis_match_expected_values(spark, data_dir):
    expected_by_bank = [
        ("crédit lune", 2, 2, 4.5),
        ("banque orme", 3, 2, 2.0),
        (None, 1, 1, 4.0),
    ]
    assert_rows(dashboard.avg_rating_by_bank(spark, data_dir), expected_by_bank)

    months = [date(2025, 1, 1), date(2025, 2, 1), date(2025, 4, 1)]
    trend_df = dashboard.satisfaction_trend(spark, data_dir).filter("scope = 'all'")
    assert_rows(trend_df.select("period", "change"), zip(months, [None, -1 / 3, 1.0]))
    volume_df = dashboard.review_volume(spark, data_dir).filter("grain = 'month'")
    assert_rows(volume_df.drop("grain"), zip(months, [3, 1, 2]))

    shares_df = dashboard.sentiment_distribution(spark, data_dir).filter(
        "scope = 'all'"
    )
    expected = [
        ("positive", 1 / 2),
        ("negative", 1 / 6),
        ("neutral", 1 / 6),
        (None, 1 / 6),
    ]
    assert_rows(shares_df.select("sentiment_label", "share"), expected)


def test_fact_and_dimension_tables_stay_consistent_after_interrupted_build(
    spark, inputs, data_dir, out_dir
):
    sql_name = Warehouse(spark, out_dir).sql_name
    query = f"""
        SELECT sentiment_id, sentiment_label FROM {sql_name("fact_reviews")}
        JOIN {sql_name("dim_sentiment")} USING (sentiment_id) WHERE review_id = 3
    """
    star_schema.build_star_schema(spark, data_dir, out_dir)
    inputs.land(enriched_reviews=[(11, "P1", 1, None, "g", "Grr", "en", "Angry")])
    with stopped_while_writing("fact_reviews"):
        star_schema.build_star_schema(spark, data_dir, out_dir)
    assert_rows(spark.sql(query), [(1, "negative")])

    star_schema.build_star_schema(spark, data_dir, out_dir)
    assert_rows(spark.sql(query), [(2, "negative")])

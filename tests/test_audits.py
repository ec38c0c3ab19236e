"""Tests for the audit jobs, using small handwritten cases."""

import math
from datetime import date, datetime

from reviewlens.plans import audits, dashboard, text
from tests.support.comparing import assert_rows
from tests.support.tables import make_search_body


def test_branch_ownership_matches_bank_name_variants(spark, inputs):
    names = ["Crédit Lune", "credit lune", "CRÉDIT  LUNE ", "Banque Orme"]
    data_dir = inputs.land(
        branches=[(f"P{n}", name) for n, name in enumerate(names)],
        search_responses=[
            (1, 1, "Crédit Lune", None, make_search_body("P0", "P1", "P2", "P3", "P4"))
        ],
    )
    assert_rows(
        audits.search_hit_ownership(spark, data_dir),
        [("Crédit Lune", 5, 3, 1, 1, 0.75)],
    )


def test_bank_name_variants_map_to_most_common_spelling(spark, inputs):
    names = ["Crédit Lune", "Crédit Lune!", "Credit Lune", "Crédit Lunes"]
    data_dir = inputs.land(branches=[(f"P{n}", name) for n, name in enumerate(names)])
    assert_rows(
        audits.bank_name_variants(spark, data_dir), [("credit lune", 1, "crédit lune")]
    )


def test_flags_only_invalid_and_mirrored_coordinates(spark, inputs):
    flagged = [
        (-33.5, -7.5, "mirrored"),
        (0.0, 0.0, "origin"),
        (95.0, 1.0, "off_globe"),
    ]
    positions = [row[:2] for row in flagged] + [(33.5, -7.5)] * 3 + [(-20.5, 57.5)]
    data_dir = inputs.land(
        branches=[
            (f"P{n}", "Lune", None, None, *coords) for n, coords in enumerate(positions)
        ]
    )
    expected = [(f"P{n}", *row) for n, row in enumerate(flagged)]
    assert_rows(audits.doubtful_coordinates(spark, data_dir), expected)


def test_lexicon_candidates_are_scoring_tokens_missing_from_lexicon(spark, inputs):
    reviews = [(5, "شكرًا!"), (5, "Top-notch."), (2, "meh")]
    data_dir = inputs.land(
        lexicon=[("شكرًا", "ar", "word", 2.0)],
        enriched_reviews=[
            (n, "P1", rating, None, "a", comment, "ar")
            for n, (rating, comment) in enumerate(reviews)
        ],
    )
    expected = [
        ("ar", 1, "meh", 1, 2.0, -2 / 21),
        ("ar", 2, "top-notch", 1, 5.0, 1 / 21),
    ]
    assert_rows(text.lexicon_candidates(spark, data_dir), expected)


def test_outlier_date_does_not_shift_recent_window(spark, inputs):
    ratings = [(1, datetime(2024, 1, 1))] * 5 + [(5, datetime(2025, 1, 1))] * 5
    reviews = [(n, "P1", *rating, f"a{n}", "text") for n, rating in enumerate(ratings)]
    future_date = datetime(2030, 1, 1)
    data_dir = inputs.land(
        enriched_reviews=[*reviews, (20, "P1", 3, future_date, "b", None)]
    )
    expected = [("P1", 5, 1.0, 5, 5.0, 4 / math.sqrt(40 / 9 * 2 / 5))]
    assert_rows(dashboard.recent_rating_shifts(spark, data_dir), expected)

    inputs.land(enriched_reviews=[(21, "P1", 3, future_date, "c", "text")])
    assert_rows(
        dashboard.recent_rating_shifts(spark, data_dir, as_of=date(2025, 2, 1)),
        expected,
    )

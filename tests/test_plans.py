"""Tests that physical plans keep the properties needed to scale to large tables."""

import re

import pytest

from reviewlens.operators import fetching
from reviewlens.plans import dashboard, geography, overview, reading, text
from reviewlens.plans import inputs as prepared
from reviewlens.sources import csv_records
from reviewlens.sources.inputs import read_input
from tests.support.awkward import LEXICON


@pytest.fixture
def plan_of(spark, inputs, capsys):
    data_dir = inputs.land(lexicon=LEXICON, place_queries=[(1, "lune", 0.0, 0.0, 500)])

    def explain(job) -> str:
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [text.tokenize_reviews, text.sentiment_score, text.label_topics]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search(r"\bExchange|Python|Arrow", plan_of(job))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job",
    [
        geography.search_places,
        geography.places_within_radius,
        reading.flatten_reviews,
        dashboard.indicator_cube,
        text.label_topics,
    ],
)
def test_jobs_use_equi_joins_and_respect_broadcast_threshold(plan_of, job):
    assert not re.search("Cartesian|Broadcast|SinglePartition", plan_of(job))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert plan_of(overview.one_star_reviews).count("EqualTo(note,1)") == 2
    ratings_plan = plan_of(
        lambda *args: csv_records.parse_ratings(read_input(*args, "csv_records"))
    )
    assert "EqualTo(layout,ratings)" in ratings_plan
    assert not re.search("ReadSchema.*(note|topic)", plan_of(dashboard.review_volume))


def test_each_body_is_parsed_once(plan_of):
    assert plan_of(prepared.hits).count("from_json") == 1
    assert (
        plan_of(
            lambda *args: fetching.get_latest_lookups(prepared.lookups(*args))
        ).count("from_json")
        == 1
    )
    assert "from_json" not in plan_of(reading.read_place_search)


def test_ranking_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(dashboard.branch_ranking))

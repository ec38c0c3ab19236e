"""Jobs sharing an output directory build on each other's writes, which are queryable via SQL."""

import pytest
from reviewlens.plans import ingest
from reviewlens.sources.warehouse import Warehouse
from reviewlens.streaming.responses import incremental_reviews
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparing import assert_rows
from tests.support.tables import (
    make_lookup_body,
    make_search_body,
    stopped_while_writing,
)


@pytest.fixture
def data_dir(inputs) -> str:
    """One existing review, plus a search returning one place with two reviews and one with none."""
    return inputs.land(
        reviews=[(7, "P0", 5, None, None, "old")],
        search_responses=[(1, 1, "Lune", None, make_search_body("P1", "P2"))],
        detail_responses=[(1, 1, "P1", None, make_lookup_body("a", "b"))],
    )


@pytest.fixture
def by_name(spark, out_dir):
    return lambda table_name: spark.table(
        Warehouse(spark, out_dir).sql_name(table_name)
    )


def test_weekly_ingest_registers_branches_skipped_by_daily_ingest(
    spark, data_dir, out_dir, by_name
):
    ingest.daily_ingest(spark, data_dir, out_dir)
    ingest.append_history(spark, data_dir, out_dir)
    assert ingest.weekly_ingest(spark, data_dir, out_dir).count() == 3
    assert_rows(
        by_name("banque").select("id", "nom"),
        [("P1", "Banque inconnue"), ("P2", "Agence")],
    )


def test_ingest_jobs_share_id_sequence_across_restarts(
    spark, inputs, data_dir, out_dir, by_name
):
    records = [
        "LUNE!,Gare,1 RUE,c,4,0",
        "Lune,Port,2 rue,d,4,0",
        "Lune,Gare,,e,4,0",
        "cut off",
    ]
    inputs.land(
        branches=[("P1", "Lune", "Gare", "1 rue")] * 2
        + [(place_id, "Lune", "Port", "2 rue") for place_id in ("P2", "P3")],
        csv_records=[
            (n, "f.csv", "reviews", n, text) for n, text in enumerate(records, start=2)
        ],
    )
    with stopped_while_writing("appended_reviews"):
        incremental_reviews(spark, data_dir, out_dir)
    with stopped_while_writing("csv_reviews"):
        ingest.csv_review_ingest(spark, data_dir, out_dir)
    ingest.weekly_ingest(spark, data_dir, out_dir)

    streamed_df = incremental_reviews(spark, data_dir, out_dir)
    assert_rows(streamed_df.select("id", "commentaire"), [(8, "a"), (9, "b")])
    outcomes_df = ingest.csv_review_ingest(spark, data_dir, out_dir)
    expected_outcomes = [
        ("loaded", 10, "P1"),
        ("ambiguous", None, None),
        ("unmatched", None, None),
    ]
    assert_rows(outcomes_df.select("status", "id", "banque_id"), expected_outcomes)
    expected_reviews = [(7, "old"), (8, "a"), (9, "b"), (10, "c"), (11, "a"), (12, "b")]
    assert_rows(by_name("avis").select("id", "commentaire"), expected_reviews)
    rejected_df = (
        Warehouse(spark, out_dir).table("set_aside/unloaded_review_records").read()
    )
    reasons = ["ambiguous", "unmatched", "not 6 well-formed fields"]
    assert_rows(
        rejected_df.select("raw_text", "rejection"), list(zip(records[1:], reasons))
    )

"""Incremental jobs produce the same rows regardless of input batching, ordering or replays."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from reviewlens.sources.warehouse import Warehouse
from reviewlens.streaming import responses, responses_sql, reviews, reviews_sql
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import (
    make_lookup_body,
    make_search_body,
    stopped_while_writing,
)

STREAMING_INPUTS = (
    "reviews",
    "enriched_reviews",
    "search_responses",
    "detail_responses",
)


def run_with_restarts(job, spark, inputs, out_dir, table):
    """Interrupt the job once just after and once just before its write, then run to completion."""
    tables = generate_edge_case_tables()
    inputs.land(
        **{name: rows for name, rows in tables.items() if name not in STREAMING_INPUTS}
    )
    for batch_index, write_finished in enumerate((True, False)):
        inputs.land(**{name: tables[name][batch_index::3] for name in STREAMING_INPUTS})
        with stopped_while_writing(table, write_finished):
            job(spark, inputs.path, out_dir)
    inputs.land(**{name: tables[name][2::3] for name in STREAMING_INPUTS})
    return job(spark, inputs.path, out_dir)


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (responses.incremental_branches, responses_sql.INCREMENTAL_BRANCHES, "banque"),
        (
            responses.stream_missed_lookups,
            responses_sql.STREAM_MISSED_LOOKUPS,
            "missed_lookups",
        ),
        (
            reviews.stream_review_sentiment,
            reviews_sql.STREAM_REVIEW_SENTIMENT,
            "review_sentiment",
        ),
        (
            reviews.stream_distinct_reviews,
            reviews_sql.STREAM_DISTINCT_REVIEWS,
            "distinct_reviews",
        ),
        (reviews.stream_fact_upsert, reviews_sql.STREAM_FACT_UPSERT, "fact_reviews"),
        (
            reviews.stream_bank_indicators,
            reviews_sql.STREAM_BANK_INDICATORS,
            "bank_months",
        ),
    ],
    ids=[
        "places",
        "missed_lookups",
        "sentiment",
        "distinct_reviews",
        "fact",
        "indicators",
    ],
)
def test_restarted_stream_matches_batch_result(spark, inputs, out_dir, job, sql, table):
    result_df = run_with_restarts(job, spark, inputs, out_dir, table)
    assert_matches_sql(result_df, sql, inputs.path)
    warehouse = Warehouse(spark, out_dir)
    table_name = f"streamed/{table}"
    assert_matches_sql(
        spark.read.parquet(*warehouse.table(table_name).folders()), sql, inputs.path
    )
    assert_matches_sql(spark.table(warehouse.sql_name(table_name)), sql, inputs.path)
    assert_matches_sql(job(spark, inputs.path, out_dir), sql, inputs.path)


def test_streamed_reviews_get_unique_ids_above_existing_max(spark, inputs, out_dir):
    inputs.land(reviews=[(10**6, "P1")])
    result_df = run_with_restarts(
        responses.incremental_reviews, spark, inputs, out_dir, "avis"
    )
    assert_matches_sql(
        result_df.drop("id"), responses_sql.APPENDED_REVIEWS_WITHOUT_IDS, inputs.path
    )

    rows = collect_rows(result_df.select("detail_id", "review_pos", "id"))
    ids = [review_id for _, _, review_id in rows]
    assert len(set(ids)) == len(ids) and min(ids) > 10**6
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[2]))
    rejected_df = Warehouse(spark, out_dir).table("set_aside/streamed_lookups").read()
    assert rejected_df.count() == rejected_df.select("detail_id").distinct().count() > 0


def test_late_file_with_old_mtime_is_not_skipped(spark, inputs, out_dir):
    reviews.stream_distinct_reviews(spark, inputs.land(reviews=[(1, "P1")]), out_dir)
    late_file = max(Path(inputs.land(reviews=[(2, "P2")]), "reviews.parquet").iterdir())
    os.utime(late_file, (86_400, 86_400))
    result_df = reviews.stream_distinct_reviews(spark, inputs.path, out_dir)
    assert_rows(result_df.select("id"), [(1,), (2,)])


def test_micro_batch_does_not_read_or_rewrite_unaffected_buckets(
    spark, inputs, out_dir
):
    q2_date = datetime(2024, 4, 1)
    q4_date = datetime(2024, 10, 1)
    table = Warehouse(spark, out_dir).table("streamed/distinct_reviews")
    inputs.land(reviews=[(5, "P1", 1, q2_date), (6, "P1", 2, q4_date)])
    reviews.stream_distinct_reviews(spark, inputs.path, out_dir)
    old_folders = set(table.folders())

    (unaffected_file,) = Path(out_dir).glob(
        "streamed/distinct_reviews/*/bucket=20244/part-*"
    )
    content = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"made unreadable on purpose")
    reviews.stream_distinct_reviews(
        spark, inputs.land(reviews=[(3, "P1", 4, q2_date)]), out_dir
    )
    unaffected_file.write_bytes(content)

    assert [
        folder.rpartition("/")[2] for folder in old_folders - set(table.folders())
    ] == ["bucket=20242"]
    assert len(table.obsolete_files()) == 1
    assert_rows(table.read().select("id", "note", "n_copies"), [(3, 4, 2), (6, 2, 1)])


def test_late_lookup_clears_missed_lookups_table(spark, inputs, out_dir):
    table_name = Warehouse(spark, out_dir).sql_name("streamed/missed_lookups")
    inputs.land(search_responses=[(1, 1, "Lune", None, make_search_body("P1"))])
    responses.stream_missed_lookups(spark, inputs.path, out_dir)
    assert_rows(spark.table(table_name), [(1, "P1", 1, 0)])
    inputs.land(detail_responses=[(1, 1, "P1", None, make_lookup_body())])
    responses.stream_missed_lookups(spark, inputs.path, out_dir)
    assert spark.table(table_name).isEmpty()

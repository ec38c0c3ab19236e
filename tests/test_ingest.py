"""Tests that ingestion jobs are idempotent and resume after a failure without adding duplicates."""

import csv
import io
import itertools

import pytest

from reviewlens.plans import ingest, ingest_sql, reading, registers, registers_sql
from reviewlens.sources.responses import parse_searches
from reviewlens.sources.warehouse import Warehouse
from tests.support.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import (
    make_dataframe,
    make_lookup_body,
    make_search_body,
    stopped_while_writing,
)

SHORT_TEXTS = [
    "".join(characters) for characters in itertools.product('a", \n\r\0\\#', repeat=3)
]


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (ingest.daily_ingest, ingest_sql.DAILY_INGEST, "avis_snapshot"),
        (ingest.bank_keyed_ingest, ingest_sql.BANK_KEYED_INGEST, "avis_par_banque"),
        (ingest.append_history, ingest_sql.APPEND_HISTORY, "loads"),
        (registers.register_branches, registers_sql.REGISTER_BRANCHES, "banque"),
    ],
    ids=["daily", "by_bank", "history", "places"],
)
def test_reruns_after_write_failure_are_idempotent(
    spark, awkward_dir, out_dir, job, sql, table
):
    with stopped_while_writing(table):
        job(spark, awkward_dir, out_dir)
    for _ in range(2):
        assert_matches_sql(job(spark, awkward_dir, out_dir), sql, awkward_dir)


def test_weekly_ingest_resumes_after_failure_and_loads_late_responses(
    spark, inputs, out_dir
):
    get_table = Warehouse(spark, out_dir).table
    data_dir = inputs.land(
        reviews=[(40, "P0")], history_files=[(1, '[{"note": 2}]'), (2, "[{")]
    )
    ingest.weekly_ingest(spark, data_dir, out_dir)

    inputs.land(
        search_responses=[
            (1, 2, "Lune", None, make_search_body("P1")),
            (2, 2, "Lune", None, "{"),
        ],
        detail_responses=[(1, 2, "P1", None, make_lookup_body("a", "b"))],
    )
    with stopped_while_writing("avis"):
        ingest.weekly_ingest(spark, data_dir, out_dir)
    assert_rows(get_table("avis").read().select("id"), [(40,)])
    assert_rows(get_table("banque").read().select("id"), [("P1",)])

    inputs.land(
        search_responses=[
            (3, 1, "Lune", None, make_search_body("P2", "P1", name="Late"))
        ],
        detail_responses=[(2, 1, "P2", None, make_lookup_body("c"))],
    )
    for _ in range(2):
        reviews_df = ingest.weekly_ingest(spark, data_dir, out_dir).select(
            "id", "commentaire"
        )
        assert_rows(reviews_df, [(40, None), (41, "a"), (42, "b"), (43, "c")])
    assert_rows(
        get_table("banque").read().select("id", "nom"),
        [("P1", "Agence"), ("P2", "Late")],
    )
    history_df = ingest.append_history(spark, data_dir, out_dir).select(
        "batch_id", "commentaire"
    )
    assert_rows(history_df, [(None, None), (2, "a"), (2, "b"), (1, "c")])
    assert_rows(get_table("set_aside/history_files").read(), [(2, "[{", "malformed")])
    quarantined_df = get_table("set_aside/loaded_responses").read()
    assert_rows(
        quarantined_df.select("search_id", "body", "status"), [(2, "{", "malformed")]
    )


def test_late_lookup_applies_only_to_unmatched_hits(spark, inputs, out_dir):
    data_dir = inputs.land(
        search_responses=[(1, 1, "Lune", None, make_search_body("P1", "P2"))]
    )
    deliveries = [
        [(1, 1, "P1", None, make_lookup_body("on time")), (2, 1, "P2", None, "{}")],
        [
            (3, 1, "P1", None, make_lookup_body("not needed")),
            (4, 1, "P2", None, make_lookup_body("late")),
        ],
        [(5, 1, "P2", None, make_lookup_body("not needed"))],
    ]
    for lookups in deliveries:
        inputs.land(detail_responses=lookups)
        reviews_df = ingest.weekly_ingest(spark, data_dir, out_dir)
    assert_rows(reviews_df.select("id", "commentaire"), [(1, "on time"), (2, "late")])
    quarantined_df = (
        Warehouse(spark, out_dir).table("set_aside/loaded_responses").read()
    )
    assert_rows(quarantined_df.select("detail_id", "status"), [(2, "failed")])


def test_merge_new_reviews_is_idempotent(spark, awkward_dir, out_dir):
    assert not ingest.merge_new_reviews(spark, awkward_dir, out_dir).isEmpty()
    assert ingest.merge_new_reviews(spark, awkward_dir, out_dir).isEmpty()


def test_upsert_branch_directory_is_idempotent(spark, awkward_dir, out_dir):
    initial_rows = collect_rows(
        registers.upsert_branch_directory(spark, awkward_dir, out_dir)
    )
    with stopped_while_writing("banquees"):
        registers.upsert_branch_directory(spark, awkward_dir, out_dir)
    rerun_df = registers.upsert_branch_directory(spark, awkward_dir, out_dir)
    assert_rows(rerun_df, [(*row[:-1], "unchanged") for row in initial_rows])


def test_rejected_records_are_quarantined_with_raw_text_and_reason(
    spark, inputs, out_dir
):
    # Synthetic records, intentionally malformed.
    reasons = {
        "b,n,a,text,4": "not 6 well-formed fields",
        'b,n,a,say "hi",4,0': "not 6 well-formed fields",
        "b,n,a,text, 4,0": "invalid rating",
        "b,n,a,text,4,253402300800": "invalid review_date",
    }
    records = enumerate(["header", 'b,,"",NA,,-1', *reasons], start=1)
    data_dir = inputs.land(
        csv_records=[(n, "f.csv", "reviews", n, text) for n, text in records]
    )
    valid_df = reading.read_review_csv(spark, data_dir, out_dir)
    assert_rows(valid_df.drop("review_date"), [(2, "b", None, None, "NA", None)])
    rejected_df = Warehouse(spark, out_dir).table("set_aside/review_records").read()
    assert_rows(rejected_df.select("raw_text", "rejection"), reasons.items())


def test_short_fields_round_trip_from_python_csv_writer(spark, inputs):
    records = []
    for record_id, value in enumerate(SHORT_TEXTS):
        csv.writer(buffer := io.StringIO()).writerow([value] * 4)
        records.append(
            (record_id, "f.csv", "directory", 2, buffer.getvalue().removesuffix("\r\n"))
        )
    result_df = reading.read_branch_directory(spark, inputs.land(csv_records=records))
    assert_rows(
        result_df,
        [(n, *[value] * 4, None, None) for n, value in enumerate(SHORT_TEXTS)],
    )


def test_rejects_trailing_content_after_json_body(spark):
    valid_body = make_search_body("a")
    # Synthetic bodies, crafted to close and reopen the enclosing JSON wrapper.
    suffixes = [
        '],"x":[1',
        "]}",
        f",{valid_body}",
        f",{valid_body}]}}",
        f'],"values":[{{}},{valid_body}',
        ",",
        " x",
    ]
    bodies = [f" {valid_body}\n", *(valid_body + suffix for suffix in suffixes)]
    parsed_df = parse_searches(
        make_dataframe(spark, "body STRING", [(body,) for body in bodies])
    )
    assert_rows(
        parsed_df.select("status"), [("ok",)] + [("malformed",)] * len(suffixes)
    )


def test_missing_history_is_read_as_empty(spark, tmp_path):
    assert reading.read_review_history(spark, str(tmp_path)).isEmpty()

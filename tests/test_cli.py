"""End-to-end CLI tests, from importing files to reading a job's output."""

import json

import pytest

from reviewlens import cli
from reviewlens.jobs import JOBS
from reviewlens.plans import reading
from reviewlens.schemas import layout
from reviewlens.sources.inputs import read_input
from tests.support.catalogue import read_documented_columns
from tests.support.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def command(*args: object) -> int:
    return cli.main([str(arg) for arg in args])


def test_every_job_is_listed_with_summary_and_documented(capsys):
    command("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS) == list(read_documented_columns())


def test_describe_prints_job_docstring(capsys):
    command("describe", "review_volume")
    assert "weeks start on Monday" in capsys.readouterr().out


def test_locate_prints_job_output_path(spark, inputs, out_dir, capsys):
    data_dir = inputs.land(banks=[(4, "Lune")])
    assert (
        command("run", "search_requests", "--input", data_dir, "--output", out_dir) == 0
    )
    assert "Lune Maroc" in capsys.readouterr().out
    command("locate", "search_requests", "--output", out_dir)
    output_df = spark.read.parquet(*capsys.readouterr().out.split())
    assert_rows(output_df, [(4, "Lune", "Lune Maroc", 0)])


def test_run_publishes_to_given_database(spark, inputs, out_dir):
    data_dir = inputs.land(enriched_reviews=[(1, "P1", 5, None, "a", "bien")])
    command(
        "run",
        "review_mart",
        "--input",
        data_dir,
        "--output",
        out_dir,
        "--database",
        "bi",
    )
    assert spark.table("bi.review_mart").count() == 1


def test_exit_code_reflects_data_quality_results(inputs):
    for exit_code in (cli.EXIT_OK, cli.EXIT_FAILED_TESTS):
        data_dir = inputs.land(branches=[("P1", "Lune")])
        assert command("run", "quality_report", "--input", data_dir) == exit_code


def test_import_loads_csv_and_refuses_to_overwrite_table(spark, tmp_path):
    csv_path = tmp_path / "labels.csv"
    csv_path.write_bytes(
        b'topic,label\r\nTopic 0,"Queues, ""long"""\r\nTopic 1,Staff\r\n'
    )
    command("import", "topic_labels", csv_path, "--input", tmp_path)
    with pytest.raises(Exception, match="already exists"):
        command("import", "topic_labels", csv_path, "--input", tmp_path)
    labels_df = read_input(spark, str(tmp_path), "topic_labels")
    assert_rows(labels_df, [("Topic 0", 'Queues, "long"'), ("Topic 1", "Staff")])


def test_history_files_are_imported_verbatim(spark, tmp_path, out_dir):
    (tmp_path / "a.json").write_text(json.dumps([{"commentaire": "été"}], indent=4))
    (tmp_path / "b.json").write_text('[{"commentaire": "cut off on purpose"}, ')
    command("import", "history_files", tmp_path / "*.json", "--input", out_dir)
    assert read_input(spark, out_dir, "history_files").count() == 2
    assert_rows(
        reading.read_review_history(spark, out_dir).select("commentaire"), [("été",)]
    )


def test_missing_history_directory_is_imported_as_empty(spark, tmp_path, out_dir):
    command("import", "history_files", tmp_path / "nowhere", "--input", out_dir)
    assert read_input(spark, out_dir, "history_files").isEmpty()


def test_csv_files_are_landed_once_and_later_files_take_precedence(
    spark, tmp_path, out_dir
):
    header = "bank_name,address,place_id,rating,user_ratings_total"
    files = {
        "b.csv": f'{header}\nLune,"Le\nPort",P1,4.5,2\nstray\nOrme,Gare,P2,1.0,1\n',
        "a.csv": f'{header}\r\nOrme,Gare,P2,2.0,"3"\r\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
        command("land", "ratings", tmp_path / "*.csv", "--input", out_dir)
    assert read_input(spark, out_dir, "csv_records").count() == 6
    ratings_df = reading.read_place_ratings(spark, out_dir).select(
        "place_id", "address", "rating"
    )
    assert_rows(ratings_df, [("P1", "Le\nPort", 4.5), ("P2", "Gare", 2.0)])

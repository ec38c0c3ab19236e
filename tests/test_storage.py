"""Table writes, catalog registration, scratch storage and file fingerprints."""

import csv
import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, count_distinct, lit

from reviewlens import files
from reviewlens.execution import materialize, release
from reviewlens.schemas import BIGINT, layout
from reviewlens.sources.tables import Table
from reviewlens.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows
from tests.support.tables import stopped_while_writing


def list_csv_files(table: Table) -> list[Path]:
    (part,) = table.parts()
    return list(Path(part.path.removeprefix("file:")).glob("*.csv"))


def test_read_ignores_uncommitted_writes(spark, out_dir):
    table = Table(spark, f"{out_dir}/numbers")
    table.append(spark.range(2))
    for write in (table.append, table.replace):
        with stopped_while_writing("numbers"):
            write(spark.range(5, 9))
    assert_rows(table.read(), [(0,), (1,)])


def test_table_can_be_replaced_with_rows_derived_from_itself(spark, out_dir):
    table = Table(spark, out_dir)
    table.append_once(spark.range(2), "first")
    original_df = table.read()
    table.replace(original_df.select((col("id") + 10).alias("id")))
    table.append_once(spark.range(2), "first")
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(original_df, [(0,), (1,)])
    assert len(table.obsolete_files()) == len(original_df.inputFiles())


def test_reload_preserves_schema_and_replace_overwrites_it(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "l'entrepôt des avis"))
    warehouse.reload("numbers", spark.range(1))
    table = warehouse.sql_name("numbers")
    view = warehouse.sql_name("doubled")
    spark.sql(f"CREATE VIEW {view} AS SELECT id * 2 AS twice FROM {table}")

    extra_column_df = spark.range(3, 4).withColumn("extra", lit("x"))
    warehouse.reload("numbers", extra_column_df)
    assert_rows(spark.table(view), [(6,)])
    assert_rows(spark.table(table), [(3,)])
    warehouse.replace("numbers", extra_column_df)
    assert_rows(spark.table(table), [(3, "x")])


def test_replace_refuses_to_overwrite_managed_table(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.replace("ours", spark.range(1))
    spark.range(7, 8).write.saveAsTable(warehouse.sql_name("theirs"))
    with pytest.raises(ValueError, match="left alone"):
        warehouse.replace("theirs", spark.range(1))
    assert_rows(spark.table(warehouse.sql_name("theirs")), [(7,)])


def test_scratch_directory_is_under_checkpoint_directory(spark):
    assert files.ScratchDirectory(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_release_deletes_only_materialized_intermediates(spark, out_dir):
    materialized_df = materialize(spark.range(1))
    table_df = Table(spark, out_dir).append(spark.range(1))
    paths = [df.inputFiles()[0] for df in (materialized_df, table_df)]
    release(materialized_df, table_df)
    assert [bool(files.glob_paths(spark, path)) for path in paths] == [False, True]


def test_same_size_edit_changes_directory_fingerprint(spark, tmp_path):
    fingerprints = set()
    for mtime, content in enumerate([b"+1.5", b"-1.5"]):
        (tmp_path / "part").write_bytes(content)
        os.utime(tmp_path / "part", (mtime, mtime))
        fingerprints |= {
            files.fingerprint_files(spark, str(tmp_path)) for _ in range(2)
        }
    assert len(fingerprints) == 2


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_task_retries_write_rows_exactly_once(spark, out_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")

    df = spark.range(50_000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id BIGINT"
    )
    written_df = Table(spark, out_dir).append(df)
    assert_rows(written_df.agg(count("*"), count_distinct("id")), [(50_000, 50_000)])

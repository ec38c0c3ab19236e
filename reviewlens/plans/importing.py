"""Import input tables from a database, CSV files and JSON history files.

Existing input tables are never overwritten. Only ``csv_records`` supports appends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from reviewlens.execution import materialize
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import get_next_id, add_row_numbers
from reviewlens.schemas import INPUT_SCHEMAS
from reviewlens.sources.database import Database
from reviewlens.sources.formats import EXTERNAL_CSV, read_csv_records, read_whole_files
from reviewlens.sources.inputs import input_path, read_optional_input


def import_database_table(
    spark: SparkSession, data_dir: str, name: str, connection: Database, table: str
) -> None:
    """Create the input table ``name`` from a database table with the required columns."""
    _write(connection.scan(spark, table, INPUT_SCHEMAS[name]), data_dir, name)


def import_csv_table(spark: SparkSession, data_dir: str, name: str, path: str) -> None:
    """Create the input table ``name`` from CSVs with matching headers; fail on malformed rows."""
    reader = spark.read.options(
        **EXTERNAL_CSV.options, enforceSchema=False, mode="FAILFAST"
    )
    _write(reader.csv(path, INPUT_SCHEMAS[name]), data_dir, name)


def import_history_files(spark: SparkSession, data_dir: str, path: str) -> None:
    """Import JSON files, even corrupt ones, as ``history_files``. A missing path yields no rows."""
    raw_files = read_whole_files(spark, path)
    _write(
        add_row_numbers(raw_files, ["file_name"], "file_id", start=1),
        data_dir,
        "history_files",
    )


def land_csv_files(spark: SparkSession, data_dir: str, layout: str, path: str) -> None:
    """Append raw CSV records to ``csv_records``, skipping files that have already been landed."""
    existing_records = read_optional_input(spark, data_dir, "csv_records")
    # Each file is read sequentially by a single task, so these ids preserve its record order.
    records = read_csv_records(spark, path, EXTERNAL_CSV, header=False)
    records = materialize(records.withColumn("position", monotonically_increasing_id()))
    new_files = (
        records.groupBy("file_name")
        .agg(F.min("position").alias("first"))
        .join(existing_records.select("file_name").distinct(), "file_name", "left_anti")
    )
    new_records = join_lookup(records, new_files, "file_name", "inner").select(
        "file_name",
        lit(layout).alias("layout"),
        (col("position") - col("first") + 1).alias("record_no"),
        col("line").alias("raw_text"),
    )
    first_id = get_next_id(existing_records, "record_id")
    records_with_ids = add_row_numbers(
        new_records, ["file_name", "record_no"], "record_id", first_id
    )
    _write(records_with_ids, data_dir, "csv_records", mode="append")


def _write(df: DataFrame, data_dir: str, name: str, mode: str = "error") -> None:
    typed_df = df.select(*INPUT_SCHEMAS[name].names).to(INPUT_SCHEMAS[name])
    typed_df.write.parquet(input_path(data_dir, name), mode)

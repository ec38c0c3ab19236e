"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewlens import files
from reviewlens.schemas import INPUT_SCHEMAS
from reviewlens.sources.formats import PARQUET
from reviewlens.sources.tables import Table

_STREAM_OPTIONS = {
    # Limits how much data a restarted stream has to reprocess.
    "maxFilesPerTrigger": 10_000,
    # By default, a new file is skipped if its timestamp is over a week older than the latest one.
    "maxFileAge": "36500d",
}


class UpdatedInputs(str):
    """An input directory whose tables are overridden by those in ``written`` once they exist."""

    written: Mapping[str, Table]

    def __new__(cls, data_dir: str, written: Mapping[str, Table]) -> "UpdatedInputs":
        instance = super().__new__(cls, data_dir)
        instance.written = written
        return instance


def find_input_override(data_dir: str, name: str) -> Table | None:
    """Return the output table that overrides an input table, or None if there is none."""
    table = data_dir.written.get(name) if isinstance(data_dir, UpdatedInputs) else None
    return table if table and table.exists() else None


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if override_table := find_input_override(data_dir, name):
        return PARQUET.read(spark, INPUT_SCHEMAS[name], *override_table.folders())
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, returning an empty DataFrame if its path does not exist."""
    paths = files.glob_paths(spark, input_path(data_dir, name))
    return PARQUET.read(spark, INPUT_SCHEMAS[name], *paths)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # A file stream accepts a plain path only for a directory; a glob also matches a single file.
    pattern = input_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**_STREAM_OPTIONS)
        .parquet(pattern)
    )

"""Jobs that maintain reference data for searches, places and branches."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.execution import materialize
from reviewlens.operators import places
from reviewlens.plans import inputs, stored
from reviewlens.sources import csv_records
from reviewlens.sources.inputs import read_input
from reviewlens.sources.warehouse import Warehouse


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the place searches for a collection run, one per known bank."""
    return places.build_bank_searches(read_input(spark, data_dir, "banks"))


def register_branches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Insert new places from search responses into the place table, and return the table.

    A new place gets its name and address from its first hit. Existing rows are never updated.
    """
    table = stored.places(Warehouse(spark, out_dir, database), data_dir)
    table.append(places.find_new_places(inputs.hits(spark, data_dir), table.read()))
    return stored.with_is_new(table)


def latest_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name and address for each place.

    Recency is determined by batch, so a late-arriving response cannot restore a stale name.
    """
    return places.get_latest_names(inputs.hits(spark, data_dir))


def place_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track place name changes across batches, which the insert-only place table does not capture.

    Returns one row per name version (SCD Type 2); ``to_batch`` is null for the current version.
    """
    return places.build_name_history(inputs.hits(spark, data_dir))


def upsert_branch_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert raw directory files into the branch table; ``action`` holds each row's merge outcome.

    The latest record for each place updates names and address, but never coordinates. Empty fields
    do not overwrite existing values.
    """
    warehouse = Warehouse(spark, out_dir, database)
    records = materialize(
        csv_records.parse_directory(read_input(spark, data_dir, "csv_records"))
    )
    warehouse.set_aside("directory_records", csv_records.get_rejected_records(records))

    branches = read_input(spark, stored.latest(warehouse, data_dir), "branches")
    merged = places.upsert_directory(
        branches, csv_records.get_accepted_records(records)
    )
    return warehouse.replace(stored.BRANCH_TABLE, merged)

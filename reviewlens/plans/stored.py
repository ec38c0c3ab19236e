"""Warehouse tables that multiple jobs append to. Each is seeded from an input table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from reviewlens.operators import fetching
from reviewlens.operators.ordering import add_row_numbers
from reviewlens.plans import inputs
from reviewlens.schemas import BIGINT, INPUT_SCHEMAS, layout
from reviewlens.session import run_concurrently
from reviewlens.sources import responses
from reviewlens.sources.formats import JSON_LINES
from reviewlens.sources.inputs import UpdatedInputs, read_input
from reviewlens.sources.tables import Table
from reviewlens.sources.warehouse import Warehouse

REVIEW_TABLE = "avis"
ENRICHED_TABLE = "avis_enrichi"
BRANCH_TABLE = "banquees"
HISTORY_SCHEMA = layout(layout(batch_id=BIGINT), responses.HISTORY_ENTRY_SCHEMA)

# Maps each input table, plus the derived fact table, to the warehouse table that supersedes it.
_WAREHOUSE_TABLE_BY_INPUT = {
    "reviews": REVIEW_TABLE,
    "enriched_reviews": ENRICHED_TABLE,
    "branches": BRANCH_TABLE,
    "places": "banque",
    "banks": "banques",
    "fact_reviews": "fact_reviews",
}


def latest(warehouse: Warehouse, data_dir: str) -> UpdatedInputs:
    """Return an input directory in which tables written by earlier jobs override the originals."""
    return UpdatedInputs(
        data_dir,
        {
            source: warehouse.table(target)
            for source, target in _WAREHOUSE_TABLE_BY_INPUT.items()
        },
    )


def reviews(warehouse: Warehouse, data_dir: str) -> Table:
    """Open the review table, which has one row per review and fetch."""
    return _open_seeded_table(warehouse, data_dir, "reviews")


def places(warehouse: Warehouse, data_dir: str) -> Table:
    """Open the insert-only place table."""
    return _open_seeded_table(warehouse, data_dir, "places")


def banks(warehouse: Warehouse, data_dir: str) -> Table:
    """Open the bank table, whose ids never change once written."""
    return _open_seeded_table(warehouse, data_dir, "banks")


def history(warehouse: Warehouse, data_dir: str) -> Table:
    """Open the JSON Lines review history. Unreadable legacy files are reported, not modified."""
    table = warehouse.table("avis_history", HISTORY_SCHEMA, JSON_LINES)
    if not table.exists():
        parsed = inputs.history(warehouse.spark, data_dir)
        warehouse.set_aside("history_files", responses.unusable(parsed))
        table.replace(
            fetching.extract_history_reviews(parsed).withColumn("batch_id", lit(None))
        )
    return table


def open_tables(
    warehouse: Warehouse, data_dir: str, *openers: Callable[[Warehouse, str], Table]
) -> list[Table]:
    """Open multiple tables concurrently, seeding any that do not exist yet."""
    return run_concurrently(
        warehouse.spark, *(partial(opener, warehouse, data_dir) for opener in openers)
    )


def with_is_new(table: Table) -> DataFrame:
    """Read a table, adding an ``is_new`` flag for rows appended after the seed data."""
    seed_part, *appended_parts = table.parts()
    seed_df = table.read([seed_part]).withColumn("is_new", lit(False))
    return seed_df.unionByName(
        table.read(appended_parts).withColumn("is_new", lit(True))
    )


def get_next_id(table: Table) -> int:
    """Return the max id plus one. Ids only increase, so the latest non-empty part is sufficient."""
    for part in reversed(table.parts()):
        (max_id,) = table.read([part]).agg(F.max("id")).first()
        if max_id is not None:
            return max_id + 1
    return 1


def append_with_ids(
    table: Table, df: DataFrame, order_by: Sequence[str], tag: str, log_table: Table
) -> DataFrame:
    """Assign sequential ids in the given order, append the rows idempotently, and return them.

    Rows already appended by an interrupted run are returned with their original ids. Ids recorded
    in ``log_table`` are never reused, even if their rows have since been deleted from the table.
    """
    if existing_parts := table.tagged(tag):
        first_id = table.read(existing_parts).agg(zeroifnull(F.min("id"))).first()[0]
    else:
        first_id = max(
            get_next_id(source) for source in (table, log_table) if source.exists()
        )
    numbered_df = add_row_numbers(df, order_by, "id", first_id)
    table.append_once(numbered_df, tag)
    return numbered_df


def _open_seeded_table(warehouse: Warehouse, data_dir: str, name: str) -> Table:
    seed_df = read_input(warehouse.spark, data_dir, name)
    return warehouse.published(
        _WAREHOUSE_TABLE_BY_INPUT[name], INPUT_SCHEMAS[name], seed_df
    )

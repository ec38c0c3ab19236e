"""Exactly-once loading of search and lookup responses into multiple tables.

A *load* is the set of responses that were still unprocessed when it started. It is first recorded
in a ledger: searches by individual id, and lookups by a high-water mark, since their ids increase
in arrival order. Each table then receives the load in a single write, tagged with the load's name.
After an interruption, the same load is replayed, and tables that already contain it skip it.

Both searches and lookups can arrive late. A hit's reviews belong to the first load in which both
the hit and a usable lookup for it are available.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reviewlens.execution import materialize
from reviewlens.operators import fetching
from reviewlens.schemas import BIGINT, layout
from reviewlens.session import run_concurrently
from reviewlens.sources import responses
from reviewlens.sources.inputs import read_input
from reviewlens.sources.tables import Part, Table
from reviewlens.sources.warehouse import Warehouse

_LEDGER_SCHEMA = layout(batch_id=BIGINT, search_id=BIGINT, last_detail_id=BIGINT)


@dataclass(frozen=True)
class Load:
    """The search hits to process, the parsed lookups for their batches, and unusable responses."""

    tag: str
    hits: DataFrame
    lookups: DataFrame
    unusable: DataFrame

    def reviews(self) -> DataFrame:
        """Return the reviews for each hit, with dates as epoch seconds."""
        return fetching.get_fetched_reviews(self.hits, self.lookups)


class LoadLedger:
    """Tracks which responses belong to each load, using one table part per load."""

    def __init__(self, warehouse: Warehouse, data_dir: str) -> None:
        self._table = warehouse.table("loads", _LEDGER_SCHEMA)
        self._searches = read_input(warehouse.spark, data_dir, "search_responses")
        self._lookups = read_input(warehouse.spark, data_dir, "detail_responses")

    def pending(self, *targets: Table) -> Iterator[Load]:
        """Record any new responses as a load, then yield each load missing from any target."""
        self._record_new_responses()
        parts = self._table.parts()
        for index, part in enumerate(parts):
            if not all(target.has(part.tag) for target in targets):
                yield self._parse(part, earlier=parts[:index])

    def _record_new_responses(self) -> None:
        existing_parts = self._table.parts()
        searches = self._searches.join(
            self._table.read(existing_parts), "search_id", "left_anti"
        )
        lookups = self._lookups.filter(~self._is_lookup_of(existing_parts))
        if searches.isEmpty() and lookups.isEmpty():
            return
        watermarks = lookups.groupBy("batch_id").agg(
            F.max("detail_id").alias("last_detail_id")
        )
        entries = searches.unionByName(watermarks, allowMissingColumns=True)
        self._table.append(entries, f"load{len(existing_parts) + 1}")

    def _is_lookup_of(self, parts: Sequence[Part]) -> Column:
        max_id = (
            self._table.read(parts).agg(F.max("last_detail_id")).first()[0]
            if parts
            else None
        )
        return lit(False) if max_id is None else col("detail_id") <= max_id

    def _parsed_searches(
        self, parts: Sequence[Part], batch_filter: Column
    ) -> DataFrame:
        searches = self._searches.join(
            self._table.read(parts), "search_id", "left_semi"
        )
        return responses.parse_searches(searches.filter(batch_filter))

    def _parse(self, part: Part, earlier: Sequence[Part]) -> Load:
        """Parse the load's response bodies once, filtering out other batches at scan time."""
        batch_range = (
            self._table.read([part]).agg(F.min("batch_id"), F.max("batch_id")).first()
        )
        batch_filter = col("batch_id").between(*batch_range)
        raw_lookups = self._lookups.filter(
            batch_filter & self._is_lookup_of([*earlier, part])
        )
        searches, lookups = run_concurrently(
            self._table.spark,
            lambda: materialize(self._parsed_searches([part], batch_filter)),
            lambda: materialize(responses.parse_lookups(raw_lookups)),
        )

        hits = fetching.extract_search_hits(searches)
        is_prior = self._is_lookup_of(earlier)
        if earlier:
            prior_hits = fetching.extract_search_hits(
                self._parsed_searches(earlier, batch_filter)
            )
            hits = hits.unionByName(
                fetching.find_hits_without_lookup(prior_hits, lookups.filter(is_prior))
            )
        unusable = responses.unusable(searches).unionByName(
            responses.unusable(lookups.filter(~is_prior)), allowMissingColumns=True
        )
        return Load(part.tag, hits, lookups, unusable)

"""Batch upserts into keyed tables, rewriting only the affected buckets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from reviewlens.execution import materialize, release
from reviewlens.sources.tables import BUCKET_COLUMN, Table


@dataclass(frozen=True)
class MergedTable:
    """A table with one row per key; ``combine`` reduces a key's rows to one with the same schema.

    ``combine`` must be commutative and associative, like a sum or a minimum.
    ``bucket`` is a non-null integer expression determined by the key.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    bucket: Column

    def merge(
        self,
        df: DataFrame,
        tag: str,
        before_commit: Callable[["Change", str], object] | None = None,
    ) -> None:
        """Upsert rows atomically.

        ``before_commit`` updates another table first. It reruns if the job stops before the commit.
        """
        incoming_df = materialize(self.combine(df))
        buckets = [
            bucket for (bucket,) in incoming_df.select(self.bucket).distinct().collect()
        ]
        existing_df = self.table.read_buckets(buckets)
        merged_df = (
            self.combine(existing_df.unionByName(incoming_df))
            if existing_df.inputFiles()
            else incoming_df
        )
        change = Change(
            incoming_df,
            existing_df,
            merged_df.withColumn(BUCKET_COLUMN, self.bucket),
            buckets,
        )
        if before_commit:
            before_commit(change, tag)
        self.table.replace_buckets(change.merged, buckets, tag)
        release(incoming_df)

    def merge_and_show(
        self,
        df: DataFrame,
        tag: str,
        shown: Table,
        view: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Run `merge` and maintain ``shown`` as a materialized row-wise ``view`` of this table."""

        def refresh_view(change: Change, tag: str) -> None:
            shown.replace_buckets(view(change.merged), change.buckets, tag)

        self.merge(df, tag, refresh_view)


@dataclass(frozen=True)
class Change:
    """A batch with one row per key, and the rows of its ``buckets`` before and after the merge."""

    arrived: DataFrame
    stored: DataFrame
    merged: DataFrame
    buckets: list[int]

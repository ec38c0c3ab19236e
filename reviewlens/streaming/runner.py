"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewlens.sources.tables import Table


def process_available_batches(
    stream_df: DataFrame, target: Table, write_batch: Callable[[DataFrame, str], object]
) -> None:
    """Call ``write_batch(batch_df, tag)`` for each micro-batch of new files, then stop.

    ``write_batch`` must finish by writing to ``target`` with the tag. Spark replays a batch if the
    query stopped before checkpointing it; the tag makes that replay idempotent.
    The checkpoint is stored next to the target, and the two must be kept or deleted together.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if not target.has(tag):
            write_batch(batch_df, tag)

    writer = stream_df.writeStream.foreachBatch(write_if_uncommitted).trigger(
        availableNow=True
    )
    writer.option(
        "checkpointLocation", f"{target.path}_checkpoint"
    ).start().awaitTermination()

"""Helpers for running checkpointed streaming queries that can stop and resume at any point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lendspark.sources.store import Store


def run(
    writer: DataStreamWriter, store: Store, stream_name: str, every: str | None = None
) -> None:
    """Process all data that has arrived since the last checkpoint, then return.

    If `every` is a trigger interval such as '1 minute', keep running until the query is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", store.checkpoint_path(stream_name))
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_update_writer(
    aggregate_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create an update-mode writer that passes each batch's changed groups to `process_batch`.

    The rows hold running totals, so replaying them after a restart is idempotent. There is no
    watermark because late data must never be dropped; the state is one row per group.
    """
    return aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


@contextmanager
def computed(batch: DataFrame) -> Iterator[None]:
    """Materialize every partition of a batch and keep it cached until the context exits."""
    try:
        batch.persist().count()
        yield
    finally:
        batch.unpersist()

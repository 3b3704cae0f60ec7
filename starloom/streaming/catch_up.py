"""Run a streaming query until all available input is processed, then stop.

These loads use no watermark, since late rows must not be dropped. Their state is kept in the
target table itself, so it does not accumulate in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.operators.frames import empty_dataframe
from starloom.storage.keyed import KeyedTable
from starloom.storage.work import staging_scope


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID, blocking until done.

    After an interruption, the unfinished batch is replayed with the same rows and ID, so
    ``process_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream(
    table: KeyedTable,
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    also: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Merge all new rows of a stream into a table exactly once, and return the table.

    ``transform`` converts a micro-batch to the table's schema and may use operations unsupported
    on streams. ``also`` is an additional sink, called with each original batch after the merge.
    The checkpoint is stored in the table's directory because the two are coupled by batch IDs.
    For the same reason, only one stream may write to a table.
    """

    @staging_scope()
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(transform(batch_df), batch_id)
        if also:
            also(batch_df, batch_id)

    with staging_scope():
        table.create_if_absent(
            transform(empty_dataframe(stream.sparkSession, stream.schema))
        )
    process_available_batches(stream, f"{table.path}/_checkpoint", merge_batch)
    return table.read()

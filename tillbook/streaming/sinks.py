"""Exactly-once writes from a stream into a table store."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.operators.staging import scratch_scope
from tillbook.storage.table_store import TableStore, Update

BatchHandler = Callable[[Update, int, DataFrame], None]

_CHECKPOINT = "_checkpoint"


def create_checkpointed_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer with a trigger ``interval`` such as ``"5 minutes"``, or ``availableNow`` if unset."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/{_CHECKPOINT}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_stream_to_store(
    stream_df: DataFrame,
    folder: str,
    batch_handler: BatchHandler,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that writes each micro-batch as one commit to the tables under ``folder``.

    On restart, Spark replays the last batch with the same batch ID. If that batch was committed it is skipped;
    otherwise none of its writes were ever visible. Batch IDs are tracked per streaming query ID, so they never collide
    with loads from other jobs or batches from an earlier stream.
    """
    store = TableStore(stream_df.sparkSession, folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((store.folder / _CHECKPOINT / "metadata").read_text())[
            "id"
        ]
        if store.has_load(batch_id, query_id):
            # A skipped batch must still be evaluated so that upstream stateful operators update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.update(batch_id, query_id) as update:
            batch_handler(update, batch_id, batch_df)

    return (
        create_checkpointed_writer(stream_df, folder, interval)
        .outputMode(output_mode)
        .foreachBatch(commit_batch)
        .start()
    )

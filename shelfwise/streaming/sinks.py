"""Exactly-once micro-batch sinks for stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.plans.lineage import materialize, temporary_steps
from shelfwise.sources.store import Store


def batch_writer(
    stream: DataFrame,
    store: Store,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    stateful: bool = True,
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that calls `process_batch` and checkpoints under `store`.

    On restart, Spark replays the uncommitted batch with the same batch ID, so `process_batch`
    must be safe to retry.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(store.spark):
            # A stateful batch must be fully consumed to commit its state, and its session has AQE
            # disabled. Materialize it in the store's session, where AQE can split skewed joins.
            process_batch(
                materialize(batch_df, store.spark) if stateful else batch_df, batch_id
            )

    checkpoint = store.path(f"checkpoints/{checkpoint_name}")
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data since the checkpoint, then stop. Use `writer.start()` to keep running."""
    writer.trigger(availableNow=True).start().awaitTermination()

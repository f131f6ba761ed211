"""Run streaming queries that write to the warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhall.session import materialize
from tallyhall.settings import Settings
from tallyhall.sources.export import create_empty_df, stream_table
from tallyhall.sources.tables import Table
from tallyhall.sources.warehouse import Warehouse

# Retain old table versions for this many batches, since readers may still be using them.
GRACE_BATCHES = 20


def read_input_stream(store: Warehouse, table: Table, settings: Settings) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_table(store.spark, store.data_dir, table, settings.files_per_batch)


def run_stream(
    store: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Warehouse, DataFrame], object],
    settings: Settings,
    output_mode: str = "append",
    on_idle: Callable[[Warehouse], object] | None = None,
) -> None:
    """Call `process_batch` on each micro-batch until the input is exhausted, or indefinitely if `poll_seconds` is set.

    A batch's writes are committed atomically with its batch id. If Spark replays a batch after a restart, it is
    reprocessed if it never committed and skipped otherwise. `on_idle` is a heartbeat callback for streams that
    run indefinitely: it is called once per polling interval while no input is pending.
    """
    write_lock = threading.Lock()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in the stream's session. The union moves the batch to the main
        # session, where downstream joins can be broadcast or split based on runtime statistics.
        df = create_empty_df(store.spark, batch_df.schema).union(batch_df)
        if output_mode == "update":
            # Aggregation state only advances when the output is computed, so materialize even skipped batches.
            df = materialize(df)
        with write_lock:
            store.once(name, batch_id, lambda txn: process_batch(txn, df))
            store.reclaim(GRACE_BATCHES)

    trigger_options = (
        {"processingTime": f"{settings.poll_seconds} seconds"}
        if settings.poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .queryName(f"{name} into {store.root}")
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .foreachBatch(on_batch)
        .trigger(**trigger_options)
        .start()
    )
    try:
        while (
            on_idle
            and settings.poll_seconds
            and not query.awaitTermination(settings.poll_seconds)
        ):
            query.processAllAvailable()
            with write_lock:
                with store.atomic() as txn:
                    on_idle(txn)
                store.reclaim(GRACE_BATCHES)
        query.awaitTermination()
    finally:
        query.stop()

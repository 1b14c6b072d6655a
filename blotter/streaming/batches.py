"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.scratch import tidied_up
from blotter.workspace import Workspace


def run_micro_batches(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    batch_handler: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> None:
    """Call ``batch_handler`` with each micro-batch and a label that is stable across replays.

    Returns once all available input is processed, or keeps running given a ``trigger_interval`` such
    as ``"5 minutes"``. The checkpoint is stored in the workspace under ``name``; later calls resume from it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, batch ids restart, but under a new query id.
        query_id = workspace.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with tidied_up(workspace.spark):
            batch_handler(batch_df, f"{name}.{query_id}.{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", workspace.path(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

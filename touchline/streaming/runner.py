"""Runner for streaming queries that can be safely stopped and resumed at any point."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.workspace import Workspace
from touchline.session import overridden
from touchline.sources.scratch import scratch_scope
from touchline.sources.versioned import VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CommitMarkers = Mapping[str, str]


def start_table_stream(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, CommitMarkers], object],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch(batch, marks)` for each micro-batch. Its last step must commit the markers to `table`.

    The stream resumes from the checkpoint `name`. `every` is the trigger interval, such as "1 minute";
    if it is None, the query processes all available data and stops. A batch that Spark replays after
    a restart is skipped if its markers were already committed.
    """

    def process_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        # Include the query ID: a new checkpoint gets a new one, while batch IDs restart from zero.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        marks = {name: f"{query_id}/{batch_id}"}
        if table.has_marks(marks):
            # Stateful operators commit their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(workspace.spark):
                process_batch(batch, marks)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_batch_idempotently
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # With no watermark, state never expires, so keep it off-heap in RocksDB unless the user configured a provider.
    provider = workspace.spark.conf.get(_STATE_STORE_SETTING, None) or _ROCKSDB
    with overridden(workspace.spark, {_STATE_STORE_SETTING: provider}):
        return writer.start(checkpointLocation=workspace.path(f"checkpoints/{name}"))

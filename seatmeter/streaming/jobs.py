"""Shared helpers for starting streaming jobs and deduplicating streams.

Spark replays a micro-batch if the query stopped before committing it. Every sink here is idempotent, which
gives the jobs exactly-once semantics.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from seatmeter.session import default_settings, estimate_task_slots
from seatmeter.storage.batch_log import BatchLog
from seatmeter.storage.scratch import batch_scope
from seatmeter.storage.warehouse import Warehouse

# State grows with the number of users and, since late rows are never dropped, of days. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start_streaming_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``, resuming from the job's checkpoint.

    With a ``trigger_interval`` such as ``"10 minutes"``, the query keeps running. Otherwise it processes all
    available data and stops.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with batch_scope(warehouse.spark):
            write_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.queryName(f"{warehouse.name}_{name}")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder}/_checkpoints/{name}")
        .foreachBatch(write_batch_with_cleanup)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    state_partition_settings = {
        "spark.sql.shuffle.partitions": str(estimate_task_slots(warehouse.spark))
    }
    with default_settings(warehouse.spark, _STATE_SETTINGS | state_partition_settings):
        return writer.start()


def start_batch_log_writer(
    warehouse: Warehouse,
    log: BatchLog,
    updates: DataFrame,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch of ``updates`` to a batch log."""
    log.ensure(warehouse, updates.schema)
    return start_streaming_job(
        warehouse, log.name, updates, partial(log.add, warehouse), trigger_interval
    )


def running_totals(stream: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Aggregate a stream by ``keys``, adding an ``is_new`` flag for keys first seen in the current micro-batch.

    This relies on ``current_timestamp`` being constant within a micro-batch and unchanged when it is replayed.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggs)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. The result is an update-mode stream.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Aggregating deduplicates before the shuffle.
    """
    return running_totals(stream, stream.columns).filter("is_new").drop("is_new")

"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from seatmeter.llm.arrays import run_bounds
from seatmeter.session import default_settings
from seatmeter.storage.scratch import batch_scope, materialize, save, new_scratch_folder

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]
# Task output: batches of rows, each mapping column names to arrays or lists.
Results = Iterable[Mapping[str, Any]]

SLICE_BYTES = 2_500_000

_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default batch sizes suit small rows. With full documents they use hundreds of megabytes per core.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and let Spark clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows, purpose)


def materialize_result(
    spark: SparkSession, steps: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``steps`` as :func:`stored` does, and clean up its intermediate results."""
    folder = new_scratch_folder(spark, purpose)
    with batch_scope(spark), default_settings(spark, _STORE_SETTINGS):
        return save(steps(), f"{folder}/rows")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def required_shards(total_size: int | None, shard_size: int) -> int:
    """Return the number of shards needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // shard_size))


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size along with its code. Each Python worker caches one copy across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Results], columns: str
) -> DataFrame:
    """Stream each partition through ``func`` in order, as non-empty batches of about ``SLICE_BYTES``."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for result in func(
            sub_batch for batch in batches for sub_batch in _split_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Results], columns: str
) -> DataFrame:
    """Apply ``func`` to each batch independently."""
    return map_partitions(
        rows,
        lambda batches: (result for batch in batches for result in func(batch)),
        columns,
    )


def map_shards(
    rows: DataFrame,
    shards: int,
    func: Callable[[int, Batches], Results],
    columns: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``rows`` by the ``shard`` column (less than ``shards``) and stream each shard through ``func``."""

    def split_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, stop in pairwise(run_bounds(shard_ids)):
                yield int(shard_ids[start]), batch[start:stop]

    def process_partition(batches: Batches) -> Results:
        for shard, group in groupby(split_by_shard(batches), itemgetter(0)):
            yield from func(shard, map(itemgetter(1), group))

    partitioned_df = rows.repartitionById(
        min(shards, shuffle_partitions(rows.sparkSession)), col("shard").cast("int")
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("shard", *order_by),
        process_partition,
        columns,
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group is split across batches. Groups must be of bounded size."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending


def batch_by_size(
    items: Iterable[Item], limit: int, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into lists, yielding each as soon as its total size reaches ``limit``."""
    pending, total = [], 0
    for item in items:
        pending.append(item)
        total += size(item)
        if total >= limit:
            yield pending
            pending, total = [], 0
    if pending:
        yield pending


def apply_arrow_function(
    func: Callable[..., Any], result_type: str, *input_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, calling it on each bounded batch with one Arrow array per input column."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sub_batch in _split_batch(pa.RecordBatch.from_struct_array(batch)):
                yield pa.array(func(*sub_batch.columns), arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or the optimizer would re-evaluate it for each filter on its result.
    udf = arrow_udf(process_batches, data_type).asNondeterministic()
    return udf(
        struct(*(column.alias(f"_{index}") for index, column in enumerate(input_cols)))
    )


def _split_batch(batch: pa.RecordBatch) -> Batches:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where the modules defining its classes cannot be imported."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)

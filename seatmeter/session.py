"""Spark session configuration and job execution helpers."""

import inspect
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

PLAN_SETTINGS = {
    # A single automation ID can dominate a report, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and the activity report is wide enough to generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
SESSION_SETTINGS = {
    **PLAN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ELASTIC_CLUSTER_SLOTS = 200
_SHUFFLE_PARTITIONS_PER_SLOT = 8
_CONF_OVERRIDE_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_OVERRIDE_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, leaving master, memory and catalog configuration to ``spark-submit``."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("seatmeter").config(map=config).getOrCreate()
    cluster_defaults = get_listing_settings(spark)
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # Start high: adaptive query execution coalesces small shuffle partitions but cannot add more.
        num_partitions = estimate_task_slots(spark) * _SHUFFLE_PARTITIONS_PER_SLOT
        cluster_defaults[
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        ] = str(num_partitions)
    for key, value in cluster_defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def estimate_task_slots(spark: SparkSession) -> int:
    """Estimate task slots from the cluster's core count, with headroom if dynamic allocation is enabled."""
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation_enabled = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return max(cores, _ELASTIC_CLUSTER_SLOTS) if dynamic_allocation_enabled else cores


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit partition discovery to one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            estimate_task_slots(spark)
        )
    }


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not explicitly configured on the session.

    Contexts may overlap across threads. Each setting is reference-counted and unset when its last context exits.
    """
    with _CONF_OVERRIDE_LOCK:
        keys = [
            key
            for key in settings
            if _CONF_OVERRIDE_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in keys:
            _CONF_OVERRIDE_COUNTS[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            for key in keys:
                _CONF_OVERRIDE_COUNTS[spark, key] -= 1
                if not _CONF_OVERRIDE_COUNTS[spark, key]:
                    del _CONF_OVERRIDE_COUNTS[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently for a few independent items so that their stages share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it requires no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def shipped(task: Callable[..., Result]) -> Callable[..., Result]:
    """Register the module of ``task`` for pickling by value, so executors do not need this package installed.

    The task may use third-party packages, its own module and other ``@shipped`` functions.
    """
    cloudpickle.register_pickle_by_value(inspect.getmodule(task))
    return task

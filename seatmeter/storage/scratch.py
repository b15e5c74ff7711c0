"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from seatmeter.errors import JobFailed
from seatmeter.storage.folders import Folder, generate_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_BATCH_FOLDER: ContextVar[str | None] = ContextVar("batch_folder", default=None)


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a run with no configured output location. The output persists after the run."""
    return f"{_get_scratch_root(spark)}/{prefix}_{generate_unique_name()}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path shared by all executors. It is deleted when the application or :func:`batch_scope` exits."""
    if batch_folder := _BATCH_FOLDER.get():
        return f"{batch_folder}/{prefix}_{generate_unique_name()}"
    return Folder(spark, _get_scratch_root(spark)).make_temporary(prefix)


@contextmanager
def batch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so that a stream does not accumulate them."""
    with Folder(spark, _get_scratch_root(spark)).temporary("batch") as folder:
        token = _BATCH_FOLDER.set(folder)
        try:
            yield
        finally:
            _BATCH_FOLDER.reset(token)


def materialize(
    rows: DataFrame, prefix: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Compute ``rows`` once, write them to a :func:`new_scratch_folder` and read them back.

    This truncates the lineage, survives executor loss and gives the planner the actual size. Pass ``read_session``
    to detach a micro-batch from its stream's cloned session, where adaptive execution is disabled for stateful streams.
    """
    return save(
        rows, f"{new_scratch_folder(rows.sparkSession, prefix)}/rows", read_session
    )


def save(
    rows: DataFrame, output_folder: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a folder that must not exist yet, and read them back."""
    rows.write.parquet(output_folder)
    return (
        (read_session or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(output_folder)
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise JobFailed(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatmeter-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/seatmeter"

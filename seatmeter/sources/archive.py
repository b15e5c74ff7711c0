"""Read a delivery archive (a table with one row per file) and restore its files to a folder."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    substr,
    unix_micros,
    when,
)

from seatmeter.functions.numbers import sum_or_zero
from seatmeter.functions.paths import FOLDER_LEVELS, PATH_PREFIX, with_delivery_tag
from seatmeter.schema import ReportFamily
from seatmeter.session import shipped
from seatmeter.sources.deliveries import Deliveries
from seatmeter.storage.folders import Folder, task_file_system

# Reject segments that start with a dot to prevent path traversal outside the report folder.
_REPORT_PATH_PATTERN = (
    rf"^{PATH_PREFIX}(?:[^./][^/]*/){{{len(FOLDER_LEVELS)}}}[^./][^/]*\.csv\z"
)


def read_archive(archive_df: DataFrame, family: ReportFamily) -> Deliveries:
    """Read a family's archived files in a single scan, splitting large files into chunks."""
    return Deliveries.of_texts(family, archive_df).in_short_chunks()


def restore_files(archive_df: DataFrame, report_folder: str) -> int:
    """Restore archived files to ``report_folder`` on the executors and return the number of files processed.

    Each file is written to a temporary path and renamed once complete, and existing files are skipped. This makes
    it safe to watch the folder during a restore and to retry tasks. File names get a ``delivered_at`` suffix, as in
    ``IDE_1.delivered_<microseconds>.csv``, which the readers strip. Where the file system supports it, the
    modification time is also set to ``delivered_at``.
    """
    folder = Folder(archive_df.sparkSession, report_folder)
    folder.create()
    path = col("file_path")
    relative_path = when(
        path.rlike(_REPORT_PATH_PATTERN), substr(path, lit(len(PATH_PREFIX) + 1))
    ).otherwise(raise_error(concat(lit("Not the path of a report file: "), path)))
    return (
        archive_df.select(
            relative_path.alias("path"),
            with_delivery_tag(relative_path, "delivered_at").alias("tagged_path"),
            unix_micros("delivered_at").alias("micros"),
            col("csv_text").cast("binary").alias("content"),
        )
        .mapInArrow(partial(_write_files, folder.location), "files bigint")
        .agg(sum_or_zero("files"))
        .first()[0]
    )


@shipped
def _write_files(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = task_file_system(location)
    for batch in batches:
        for path, tagged_path, micros, content in zip(*batch.columns, strict=True):
            target_path = f"{root}/{tagged_path.as_py()}"
            if any(
                info.is_file
                for info in file_system.get_file_info(
                    [target_path, f"{root}/{path.as_py()}"]
                )
            ):
                continue
            parent_dir = target_path.rpartition("/")[0]
            temp_path = f"{parent_dir}/.{uuid4().hex}"
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            if isinstance(file_system, fs.LocalFileSystem):
                os.utime(temp_path, ns=(micros.as_py() * 1000,) * 2)
            file_system.move(temp_path, target_path)
        yield pa.record_batch({"files": [batch.num_rows]})

"""Batch reads, streaming reads and file listing for the folder where the service delivers CSV reports.

A file's ``delivered_at`` is the timestamp in its name if it was restored, and its modification time otherwise. There
are many small files, and Spark's built-in readers collect all their paths on the driver. To avoid that, tasks list the
folder into a table, which is then repartitioned across the tasks that read the files.
"""

import logging
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import lru_cache, partial
from io import BufferedReader
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_count,
    timestamp_millis,
)

from seatmeter.errors import JobFailed
from seatmeter.functions.paths import FOLDER_LEVELS, report_path, tagged_delivery
from seatmeter.schema import ReportFamily
from seatmeter.session import (
    default_settings,
    get_listing_settings,
    shipped,
    create_local_dataframe,
    estimate_task_slots,
)
from seatmeter.sources.deliveries import Deliveries
from seatmeter.storage.folders import Folder, task_file_system
from seatmeter.storage.scratch import materialize

FILES_PER_BATCH = 100_000
# Files up to this size are parsed by a single task. Larger files are split into parts of this size.
WHOLE_FILE_BYTES = 16 * 2**20
UNLIMITED_FILE_AGE = "36500d"

# ``path`` is relative to ``folder`` and starts with a slash. ``bytes`` is null for directories.
_ENTRY_SCHEMA = "path string, bytes bigint, modified_millis bigint"
FILE_LISTING_SCHEMA = f"folder string, {_ENTRY_SCHEMA}"

_BYTES_PER_TASK = 64 * 2**20
_FILES_PER_TASK = 5_000
_BYTES_PER_ARROW_BATCH = 2 * 2**20
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_RECURSIVE_CSV_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
_PART_SCHEMA = "path string, modified_millis bigint, first_line bigint, header_line binary, content binary"
# Without this, Spark treats the glob as a possible streaming sink directory and warns that it does not exist.
_IGNORE_SINK_METADATA_SETTINGS = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


def read_deliveries(
    spark: SparkSession,
    report_folder: str,
    family: ReportFamily,
    account_prefix: str = "",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> Deliveries:
    """Read a family's files from every log root of the accounts that start with ``account_prefix``."""
    if is_pyarrow_accessible(spark, report_folder):
        files = materialize(
            find_files(spark, report_folder, family, account_prefix), "listing"
        )
        return read_files(files, family, whole_file_bytes)
    pattern = _build_family_glob(spark, report_folder, family, account_prefix)
    reader = (
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**_RECURSIVE_CSV_OPTIONS)
    )
    try:
        with default_settings(
            spark, get_listing_settings(spark) | _IGNORE_SINK_METADATA_SETTINGS
        ):
            binary_files = reader.load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        binary_files = reader.load([])
    return Deliveries.of_parts(family, _parts(binary_files, whole_file_bytes))


def is_pyarrow_accessible(spark: SparkSession, report_folder: str) -> bool:
    """Return whether PyArrow can access the folder. If only Hadoop can, Spark's built-in listing must be used."""
    location = _require_folder(spark, report_folder).location
    try:
        file_system, root = task_file_system(location)
        return file_system.get_file_info(root).type == fs.FileType.Directory
    except (pa.ArrowException, OSError) as error:
        logging.getLogger(__name__).warning(
            "Tasks cannot list %s, so one process holds its names: %s", location, error
        )
        return False


def find_files(
    spark: SparkSession,
    report_folder: str,
    family: ReportFamily,
    account_prefix: str = "",
) -> DataFrame:
    """List a family's non-empty, non-hidden files as a DataFrame with ``FILE_LISTING_SCHEMA``."""
    parent_patterns = (f"{account_prefix}*", "*", family.name)
    files = _list_matching_files(spark, report_folder, (*parent_patterns, "[!._]*"))
    return files.filter(
        (col("bytes") > 0) & (regexp_count("path", lit("/")) > len(parent_patterns))
    )


def read_files(
    files: DataFrame, family: ReportFamily, whole_file_bytes: int | None = None
) -> Deliveries:
    """Read the files in a materialized :func:`find_files` result. Large files are split and repartitioned."""
    part_bytes = whole_file_bytes or WHOLE_FILE_BYTES
    is_large = col("bytes") > part_bytes
    size_stats = {
        row[0]: row[1:]
        for row in files.groupBy(is_large).agg(count("*"), F.sum("bytes")).collect()
    }

    def read_parts(large: bool) -> DataFrame:
        num_files, total_bytes = size_stats.get(large, (1, 0))
        required_tasks = math.ceil(
            num_files / _FILES_PER_TASK + total_bytes / _BYTES_PER_TASK
        )
        num_partitions = min(
            num_files, max(required_tasks, estimate_task_slots(files.sparkSession))
        )
        # Use round-robin partitioning: range partitioning would sample hundreds of paths per task to the driver.
        partitioned_files = (
            files.filter(is_large == large)
            .repartition(num_partitions)
            .sortWithinPartitions("path")
        )
        return partitioned_files.mapInArrow(
            partial(_split_files, part_bytes), _PART_SCHEMA
        )

    parts = read_parts(large=False)
    if True in size_stats:
        parts = parts.union(read_parts(large=True).repartition("path", "first_line"))
    return Deliveries.of_parts(family, _decode_parts(parts))


def read_file_stream(
    spark: SparkSession,
    report_folder: str,
    family: ReportFamily,
    account_prefix: str = "",
) -> DataFrame:
    """Stream a family's files as they arrive, regardless of age. Batches can be passed to ``Deliveries.of_parts``.

    This uses Spark's built-in file source, so a folder with millions of files is best sharded by account.
    """
    pattern = _build_family_glob(spark, report_folder, family, account_prefix)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**_RECURSIVE_CSV_OPTIONS)
    )
    return _parts(
        reader.load(
            pattern, maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=UNLIMITED_FILE_AGE
        ),
        WHOLE_FILE_BYTES,
    )


def read_record_stream(
    spark: SparkSession, report_folder: str, family: ReportFamily
) -> DataFrame:
    """Stream a family's typed records."""
    return Deliveries.of_parts(
        family, read_file_stream(spark, report_folder, family)
    ).records()


def list_files(spark: SparkSession, report_folder: str) -> DataFrame:
    """List the ``file_path`` and ``bytes`` of every report file, including the empty files that the readers skip."""
    files = _list_matching_files(spark, report_folder, ("[!._]*", "*"))
    return files.select(
        report_path(concat("folder", "path")).alias("file_path"), "bytes"
    )


def _list_matching_files(
    spark: SparkSession, report_folder: str, patterns: Sequence[str]
) -> DataFrame:
    """List the CSV files whose path matches one glob pattern per level. The last pattern applies to all deeper levels.

    Tasks list the accounts, then each account's months. Repartitioning after each step keeps a whole account from
    being listed by a single task.
    """
    location = _require_folder(spark, report_folder).location
    entries = create_local_dataframe(spark, [("", None, None)], _ENTRY_SCHEMA)
    for level in ("account_id", "path_month"):
        entries = entries.mapInArrow(
            partial(_walk, location, patterns, FOLDER_LEVELS.index(level) + 1),
            _ENTRY_SCHEMA,
        )
        entries = entries.repartition(estimate_task_slots(spark), "path")
    files = entries.mapInArrow(partial(_walk, location, patterns, None), _ENTRY_SCHEMA)
    return files.select(lit(location).alias("folder"), "*")


def _require_folder(spark: SparkSession, report_folder: str) -> Folder:
    folder = Folder(spark, report_folder)
    if not folder.exists():
        raise JobFailed(f"There is no report folder at {folder.location}")
    return folder


def _build_family_glob(
    spark: SparkSession, report_folder: str, family: ReportFamily, account_prefix: str
) -> str:
    return f"{_escape_glob(_require_folder(spark, report_folder).location)}/{account_prefix}*/*/{family.name}"


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _parts(binary_files: DataFrame, whole_file_bytes: int) -> DataFrame:
    """Keep small files whole, and split and repartition large ones. File sizes come from the listing metadata."""
    is_large = col("_metadata.file_size") > whole_file_bytes
    modified_expr = "unix_millis(modificationTime) AS modified_millis"
    small_files = binary_files.filter(~is_large).selectExpr(
        "path",
        modified_expr,
        "1L AS first_line",
        r"binary(substring_index(string(content), '\n', 1)) AS header_line",
        "content",
    )
    large_files = binary_files.filter(is_large).selectExpr(
        "regexp_extract(path, '(?s)(.*)/') AS folder",
        "'/' || substring_index(path, '/', -1) AS path",
        "length AS bytes",
        modified_expr,
    )
    parts = large_files.mapInArrow(
        partial(_split_files, whole_file_bytes), _PART_SCHEMA
    )
    return _decode_parts(small_files.union(parts.repartition("path", "first_line")))


def _decode_parts(parts: DataFrame) -> DataFrame:
    return parts.select(
        report_path("path").alias("file_path"),
        coalesce(tagged_delivery("path"), timestamp_millis("modified_millis")).alias(
            "delivered_at"
        ),
        "first_line",
        col("header_line").cast("string"),
        col("content").cast("string").alias("csv_text"),
    )


@shipped
def _split_files(
    part_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each file once in line-aligned parts, buffering only one large part or a few small files at a time."""
    get_file_system = lru_cache(task_file_system)
    parts = []
    buffered_bytes = 0
    for file in (row for batch in batches for row in batch.to_pylist()):
        file_system, root = get_file_system(file["folder"])
        file_metadata = {
            "path": file["folder"] + file["path"],
            "modified_millis": file["modified_millis"],
        }
        with BufferedReader(
            file_system.open_input_stream(root.rstrip("/") + file["path"])
        ) as stream:
            first_line, header = 1, None
            while (
                part := stream.read(min(part_bytes, file["bytes"])) + stream.readline()
            ):
                header = part.partition(b"\n")[0] if header is None else header
                parts.append(
                    file_metadata
                    | {"first_line": first_line, "header_line": header, "content": part}
                )
                first_line += part.count(b"\n")
                buffered_bytes += len(part) + len(header)
                if buffered_bytes >= _BYTES_PER_ARROW_BATCH:
                    yield pa.RecordBatch.from_pylist(parts)
                    parts, buffered_bytes = [], 0
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


@shipped
def _walk(
    location: str,
    patterns: Sequence[str],
    depth: int | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the CSV files at or below the input paths, listing one directory at a time.

    Directories at level ``depth`` are yielded without being traversed.
    """
    file_system, root = task_file_system(location)

    def walk_path(
        path: str, size: int | None, modified_millis: int | None
    ) -> Iterator[dict]:
        level = path.count("/")
        if size is not None or level == depth:
            yield {"path": path, "bytes": size, "modified_millis": modified_millis}
            return
        for entry in file_system.get_file_info(
            fs.FileSelector(root.rstrip("/") + path or root, allow_not_found=True)
        ):
            name = entry.base_name
            if not fnmatchcase(name, patterns[min(level, len(patterns) - 1)]):
                continue
            if entry.type == fs.FileType.Directory:
                yield from walk_path(f"{path}/{name}", None, None)
            elif entry.is_file and fnmatchcase(name, "[!._]*.csv"):
                yield from walk_path(
                    f"{path}/{name}", entry.size, entry.mtime_ns // 10**6
                )

    for batch in batches:
        entries = (
            entry for row in batch.to_pylist() for entry in walk_path(*row.values())
        )
        while chunk := list(islice(entries, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)

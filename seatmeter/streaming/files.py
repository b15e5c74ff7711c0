"""Incremental ingestion of report files."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatmeter.plans.loading import add_files, ensure_report_table
from seatmeter.schema import FAMILIES, ReportFamily
from seatmeter.session import default_settings, get_listing_settings
from seatmeter.sources.deliveries import Deliveries
from seatmeter.sources.report_folder import is_pyarrow_accessible, read_file_stream
from seatmeter.storage.warehouse import Warehouse
from seatmeter.streaming.arrivals import FileTracker
from seatmeter.streaming.jobs import start_streaming_job


def load_arriving_files(
    warehouse: Warehouse,
    report_folder: str,
    family: ReportFamily,
    every: str | None = None,
    account_prefix: str = "",
) -> StreamingQuery:
    """Append the records of each new file to its family's report table, regardless of the file's header or date.

    The checkpoint lets later runs skip processed files. The table itself guards against duplicate loads.
    The work can be sharded across jobs with non-overlapping account prefixes.
    """
    spark = warehouse.spark
    name = family.table + account_prefix

    def start_query(
        job_name: str, files: DataFrame, read_batch: Callable[[DataFrame], Deliveries]
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, _: int) -> None:
            add_files(warehouse, read_batch(batch_df))

        ensure_report_table(warehouse, family)
        return start_streaming_job(
            warehouse, job_name, files, write_batch, every, "append"
        )

    if not is_pyarrow_accessible(spark, report_folder):
        files = read_file_stream(spark, report_folder, family, account_prefix)
        return start_query(name, files, partial(Deliveries.of_parts, family))
    tracker = FileTracker(
        spark,
        f"{warehouse.folder}/_arrivals/{name}",
        report_folder,
        family,
        account_prefix,
    )
    tracker.look()
    query = start_query(f"{name}_arrivals", tracker.stream(), tracker.read)
    if every:
        tracker.keep_looking(query, every)
    return query


def ingest_new_files(
    warehouse: Warehouse,
    report_folder: str,
    every: str | None = None,
    account_prefix: str = "",
) -> None:
    """Ingest both families' files delivered since the last run. If ``every`` is set, keep running at that interval.

    If either family's query fails, the other is stopped too.
    """
    with default_settings(
        warehouse.spark, get_listing_settings(warehouse.spark)
    ), ExitStack() as stack:
        queries = []
        for family in FAMILIES:
            queries.append(
                load_arriving_files(
                    warehouse, report_folder, family, every, account_prefix
                )
            )
            stack.callback(queries[-1].stop)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]

"""Tests for distributed listing and reading of many small files. All files are synthetic."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from seatmeter.plans import crawling, deployment, loading
from seatmeter.schema import CREDITS, DIRECTORY_TABLE, MAPPING_TABLE
from seatmeter.session import estimate_task_slots
from seatmeter.sources import report_folder
from seatmeter.storage.scratch import materialize
from seatmeter.streaming.arrivals import FileTracker
from seatmeter.streaming.files import load_arriving_files, ingest_new_files
from tests.comparison import collect_sorted_rows
from tests.samples import write_report_file, file_path, table
from tests.test_scale import get_executed_plan

FILE_COUNT = 1500


@pytest.fixture
def crowded_folder(tmp_path):
    for i in range(FILE_COUNT):
        write_report_file(
            tmp_path,
            file_path(CREDITS, f"IDE_{i}", account=f"{i % 40:03d}"),
            f"userid\nu{i}\n",
        )
    return str(tmp_path / "reports")


@contextmanager
def few_names_in_one_process(spark):
    """Assert that Spark's built-in file listing discovers fewer than FILE_COUNT / 3 files within the block."""
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered.getCount()
    yield
    assert files_discovered.getCount() - initial_count < FILE_COUNT / 3


def test_stream_loads_many_files_without_driver_listing(
    spark, warehouse, crowded_folder
):
    with few_names_in_one_process(spark):
        ingest_new_files(warehouse, crowded_folder)
    assert collect_sorted_rows(
        warehouse.table(CREDITS.table).selectExpr("count(*)", "count(DISTINCT userid)")
    ) == [(FILE_COUNT, FILE_COUNT)]


def test_running_stream_fails_on_listing_error(warehouse, tmp_path, monkeypatch):
    def fail_listing(_):
        raise OSError("made-up outage")

    query = load_arriving_files(
        warehouse, str(tmp_path), CREDITS, every="200 milliseconds"
    )
    try:
        monkeypatch.setattr(FileTracker, "look", fail_listing)
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            query.awaitTermination(60)
    finally:
        query.stop()


def test_small_files_are_packed_into_few_partitions(spark, crowded_folder):
    with few_names_in_one_process(spark):
        chunks_df = report_folder.read_deliveries(spark, crowded_folder, CREDITS).chunks
    assert chunks_df.rdd.getNumPartitions() <= estimate_task_slots(spark)
    assert chunks_df.count() == FILE_COUNT


def test_large_listing_is_partitioned_without_collecting_paths(spark):
    listing_df = spark.range(200_000, numPartitions=2).selectExpr(
        "'file:/reports' AS folder",
        "'/' || sha2(string(id), 256) || '.csv' AS path",
        "10L AS bytes",
    )
    files_df = materialize(listing_df.selectExpr("*", "0L AS modified_millis"), "test")
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    result_bytes = executor_source.metricRegistry().counter("resultSize")
    initial_bytes = result_bytes.getCount()
    assert (
        report_folder.read_files(files_df, CREDITS).chunks.rdd.getNumPartitions() == 41
    )
    assert 0 < result_bytes.getCount() - initial_bytes < 200_000


def test_hadoop_only_filesystem_matches_local_read(spark, tmp_path):
    path = file_path(CREDITS, "IDE_1")
    for candidate_path in (
        path,
        path.replace("/00/", "/_draft/"),
        path.replace("IDE", ".IDE"),
        "reports/001/stray.csv",
    ):
        write_report_file(tmp_path, candidate_path, "userid\nu1\n")
    write_report_file(tmp_path, file_path(CREDITS, "IDE_2"), "")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.reports.link./in", tmp_path.as_uri()
    )
    local_rows, hadoop_rows = (
        collect_sorted_rows(
            report_folder.read_deliveries(spark, folder, CREDITS).chunks.select(
                "file_path", "delivered_at"
            )
        )
        for folder in (str(tmp_path / "reports"), "viewfs://reports/in/reports")
    )
    assert local_rows == hadoop_rows and [
        actual_path for actual_path, _ in local_rows
    ] == [path]


def test_incremental_load_finds_new_files_without_driver_listing(
    spark, warehouse, crowded_folder, tmp_path
):
    loading.add_files(
        warehouse, report_folder.read_deliveries(spark, crowded_folder, CREDITS)
    )
    for run_number in (1, 2):
        write_report_file(
            tmp_path, file_path(CREDITS, f"CLI_{run_number}"), "userid\nlate\n"
        )
        with few_names_in_one_process(spark):
            ingest_new_files(warehouse, crowded_folder)
        assert warehouse.table(CREDITS.table).count() == FILE_COUNT + run_number


def test_nightly_refresh_maps_all_users_without_driver_listing(
    spark, warehouse, crowded_folder
):
    with few_names_in_one_process(spark):
        deployment.nightly_refresh(
            warehouse, crowded_folder, table(spark, DIRECTORY_TABLE)
        )
    assert warehouse.table(MAPPING_TABLE).count() == FILE_COUNT


def test_partitions_are_registered_without_driver_listing(
    spark, warehouse, crowded_folder
):
    with few_names_in_one_process(spark):
        partitions_df = crawling.register_folders(warehouse, crowded_folder)
    assert collect_sorted_rows(
        partitions_df.selectExpr("count(*)", "sum(files)", "sum(records)")
    ) == [(40, FILE_COUNT, FILE_COUNT)]


def test_repeated_crawl_does_not_broadcast_partitions(
    warehouse, crowded_folder, tmp_path, monkeypatch
):
    for account in ("000", "gone"):
        write_report_file(
            tmp_path / "earlier",
            file_path(CREDITS, "IDE_0", account=account),
            "userid\nu0\n",
        )
    crawling.register_folders(warehouse, str(tmp_path / "earlier" / "reports"))
    written_dfs = []
    original_replace = warehouse.replace
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda target, df: written_dfs.append(df) or original_replace(target, df),
    )
    partitions_df = crawling.register_folders(warehouse, crowded_folder)
    assert collect_sorted_rows(
        partitions_df.selectExpr("count(*)", "sum(files)", "sum(records)")
    ) == [(41, FILE_COUNT + 1, FILE_COUNT + 1)]
    assert "Broadcast" not in get_executed_plan(*written_dfs)

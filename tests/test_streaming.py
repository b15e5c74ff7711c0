"""Streaming results do not depend on arrival order, batching, restarts or replayed batches."""

import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from seatmeter.plans.mapping import MAPPING_UPDATES, sync_user_mapping
from seatmeter.schema import ACTIVITY, CREDITS, DIRECTORY_TABLE, MAPPING_TABLE
from seatmeter.sources import report_folder
from seatmeter.storage.warehouse import Table
from seatmeter.streaming import names
from seatmeter.streaming.files import load_arriving_files, ingest_new_files
from tests.comparison import collect_sorted_rows
from tests.samples import credit_rows, write_report_file, file_path, table


@pytest.fixture
def crash_after_next_write(warehouse, monkeypatch):
    """Return a function that injects a one-time failure after a table write, before the micro-batch commits."""

    def inject_failure():
        original_define = warehouse.define

        def write_and_crash(*statements):
            original_define(*statements)
            monkeypatch.setattr(warehouse, "define", original_define)
            raise RuntimeError("made-up crash")

        monkeypatch.setattr(warehouse, "define", write_and_crash)

    return inject_failure


@pytest.fixture
def feed_in_disorder(spark, tmp_path, crash_after_next_write):
    """Return a function that streams reports out of order in three batches. The second fails and is retried."""

    def run_batches(start_query, *report_dfs):
        source_dirs = [f"{tmp_path}/{i}" for i in range(len(report_dfs))]
        for bucket in range(3):
            stream_dfs = []
            for df, source_dir in zip(report_dfs, source_dirs, strict=True):
                df.filter(pmod(F.hash(*df.columns), lit(3)) == bucket).write.parquet(
                    source_dir, "append"
                )
                stream_dfs.append(
                    spark.readStream.schema(df.schema).parquet(source_dir)
                )
            if bucket == 1:
                crash_after_next_write()
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start_query(*stream_dfs).awaitTermination()
            start_query(*stream_dfs).awaitTermination()

    return run_batches


def test_user_mapping_combines_batch_sync_and_streaming_upserts(
    spark, warehouse, tmp_path
):
    def make_directory_df(name):
        return table(
            spark,
            DIRECTORY_TABLE,
            *({"user_id": f"u{i}", "display_name": name} for i in range(4)),
        )

    def run_batch_sync(name, *ids):
        warehouse.replace(
            Table(CREDITS.table),
            credit_rows(spark, *({"userid": userid} for userid in ids)),
        )
        sync_user_mapping(warehouse, make_directory_df(name), [CREDITS.table])

    def append_and_process(*ids):
        credit_rows(spark, *({"userid": userid} for userid in ids)).coalesce(
            1
        ).write.parquet(str(tmp_path), "append")
        query.processAllAvailable()
        query.processAllAvailable()

    run_batch_sync("streamed", "u0")
    stream_df = spark.readStream.schema(CREDITS.schema()).parquet(str(tmp_path))
    query = names.start_mapping_upserts(
        warehouse, make_directory_df("streamed"), stream_df, every="100 milliseconds"
    )
    try:
        append_and_process("u0", "u1")
        assert collect_sorted_rows(
            warehouse.table(MAPPING_UPDATES.table.name).select("userid")
        ) == [("u1",)]
        run_batch_sync("synced", "u1", "u2")
        append_and_process("u3")
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.table(MAPPING_TABLE)) == [
        ("u1", "synced"),
        ("u2", "synced"),
        ("u3", "streamed"),
    ]


def test_ingests_each_file_exactly_once_regardless_of_age(
    warehouse, tmp_path, crash_after_next_write
):
    reports_dir = str(tmp_path / "reports")
    write_report_file(tmp_path, file_path(CREDITS, "IDE_1"), "userid\nu1\n")
    ingest_new_files(warehouse, reports_dir)

    late_file = write_report_file(
        tmp_path,
        file_path(CREDITS, "IDE_2", date(2020, 1, 1), account="002"),
        "new,userid\nx,u2\n",
    )
    os.utime(late_file, (1e9, 1e9))
    crash_after_next_write()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_new_files(warehouse, reports_dir)

    for _ in range(2):
        ingest_new_files(warehouse, reports_dir)
        assert collect_sorted_rows(
            warehouse.table(CREDITS.table).select("userid", "new")
        ) == [("u1", None), ("u2", "x")]
    assert warehouse.table(ACTIVITY.table).isEmpty()
    assert not warehouse.spark.streams.active


def test_ingestion_shards_by_account_prefix_and_handles_large_files(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(report_folder, "WHOLE_FILE_BYTES", 12)
    base_dir = tmp_path / "[not a pattern]"
    write_report_file(
        base_dir, file_path(CREDITS, "IDE_1", account="100"), "userid\nu1\n"
    )
    write_report_file(
        base_dir, file_path(CREDITS, "IDE_1", account="200"), "userid\nu2\nu3\nu4\n"
    )
    for prefix, expected_count in (("1", 1), ("2", 4), ("", 4)):
        ingest_new_files(warehouse, str(base_dir / "reports"), account_prefix=prefix)
        assert warehouse.table(CREDITS.table).count() == expected_count


def test_running_query_ingests_new_files(warehouse, tmp_path):
    (tmp_path / "reports").mkdir()
    query = load_arriving_files(
        warehouse, str(tmp_path / "reports"), CREDITS, every="1 second"
    )
    try:
        write_report_file(
            tmp_path / "outside", file_path(CREDITS, "IDE_1"), "userid\nu1\n"
        )
        (tmp_path / "outside/reports/001").rename(tmp_path / "reports/001")
        deadline = time.monotonic() + 120
        while not warehouse.partitions(CREDITS.table) and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.table(CREDITS.table).select("userid")) == [
        ("u1",)
    ]

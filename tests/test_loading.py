"""Tests for idempotent, out-of-order and interrupted loads and merges. Files are synthetic and deliberately malformed."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from seatmeter.errors import JobFailed
from seatmeter.plans import compaction, crawling, loading, redelivery
from seatmeter.plans.loading import LoadResult
from seatmeter.schema import ACTIVITY, CREDITS, LOAD_ID
from seatmeter.sources.deliveries import ContentSummary, Deliveries
from seatmeter.sources.report_folder import read_deliveries
from seatmeter.sources.snapshot import Snapshot
from seatmeter.streaming.files import ingest_new_files
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import (
    DEFAULT_DELIVERED_AT,
    activity_rows,
    credit_rows,
    write_report_file,
    file_path,
    table,
)


@pytest.fixture
def files(spark):
    def make_deliveries(family, days_late=0, **texts):
        rows = (
            {
                "file_path": file_path(family, name),
                "csv_text": text,
                "delivered_at": DEFAULT_DELIVERED_AT + timedelta(days_late),
            }
            for name, text in texts.items()
        )
        return Deliveries.of_texts(family, table(spark, family.archive, *rows))

    return make_deliveries


def test_load_reports_line_counts_and_is_idempotent(warehouse, files):
    deliveries = files(CREDITS, IDE_1='userid,bonus\nu1,1\nu1,1\n\nu2\nu3,"cut')
    for _ in range(2):
        assert loading.load_files(warehouse, deliveries) == LoadResult(
            records=2, lines_left_out=2
        )
        assert (
            collect_sorted_rows(
                warehouse.table(CREDITS.table).select("userid", "bonus")
            )
            == [("u1", "1")] * 2
        )
    assert warehouse.describe(CREDITS.table)["partition_columns"] == [
        "path_day",
        LOAD_ID,
    ]


def test_add_files_skips_loaded_files_and_evolves_schema_without_rewrite(
    warehouse, files
):
    loading.load_files(warehouse, files(CREDITS, IDE_1="userid\nu1"))
    existing_files = set(warehouse.table(CREDITS.table).inputFiles())
    deliveries = files(
        CREDITS, IDE_1="userid\nu1", IDE_2="Bonus,userid\n5,u2", IDE_3="unused\n"
    )

    assert loading.add_files(warehouse, deliveries) == LoadResult(
        records=1, lines_left_out=0
    )
    assert loading.add_files(warehouse, deliveries) == LoadResult(
        records=0, lines_left_out=0
    )

    loaded_df = warehouse.table(CREDITS.table)
    assert collect_sorted_rows(loaded_df.select("userid", "bonus", "unused")) == [
        ("u1", None, None),
        ("u2", "5", None),
    ]
    assert existing_files < set(loaded_df.inputFiles())


@pytest.mark.parametrize("streaming", [False, True])
def test_wide_file_loads_alongside_regular_file(spark, warehouse, tmp_path, streaming):
    header = ",".join(f"c{i}" for i in range(2001))
    write_report_file(tmp_path, file_path(CREDITS, "IDE_1"), "userid\nu1\n")
    write_report_file(tmp_path, file_path(CREDITS, "IDE_2"), f"{header}\n{header}\n")
    if streaming:
        ingest_new_files(warehouse, str(tmp_path / "reports"))
    else:
        loading.load_files(
            warehouse, read_deliveries(spark, str(tmp_path / "reports"), CREDITS)
        )
    assert collect_sorted_rows(
        warehouse.table(CREDITS.table).select("userid", "c2000")
    ) == [("u1", None), (None, "c2000")]


@pytest.mark.parametrize("load", [loading.add_files, loading.load_with_quarantine])
def test_headers_colliding_with_internal_columns_are_preserved(warehouse, files, load):
    column_names = [
        "${system:user.name}",
        "fields",
        "line_fault",
        "line_number",
        "record",
    ]
    load(
        warehouse,
        files(
            CREDITS,
            IDE_1=f"date,userid,{','.join(column_names)}\n2026-04-30,u1,a,b,c,d,e",
        ),
    )
    row = warehouse.table(CREDITS.table).first()
    assert [row[name] for name in column_names] == list("abcde")
    assert set(column_names) < {
        row.column_name
        for row in loading.summarize_schema_evolution(warehouse, CREDITS, []).collect()
    }


@pytest.mark.parametrize(
    "load", [loading.load_files, loading.add_files, loading.load_with_quarantine]
)
def test_load_reads_each_file_once(spark, warehouse, tmp_path, load):
    for name in ("IDE_1", "IDE_2"):
        write_report_file(
            tmp_path, file_path(CREDITS, name), "date,userid\n2026-04-30,u1\n"
        )
    loading.ensure_report_table(warehouse, CREDITS)
    chunks_df = read_deliveries(spark, str(tmp_path / "reports"), CREDITS).chunks
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    load(
        warehouse,
        Deliveries(CREDITS, chunks_df.mapInArrow(count_reads, chunks_df.schema)),
    )
    assert (read_count.value, warehouse.table(CREDITS.table).count()) == (2, 2)


def test_imported_history_is_partitioned_by_record_date(spark, warehouse):
    loading.import_history(
        warehouse,
        CREDITS,
        credit_rows(spark, {"date": "2026-03-01"}, {"date": "unknown"}),
    )
    assert collect_sorted_rows(warehouse.table(CREDITS.table).select("path_day")) == [
        (date(2026, 3, 1),),
        (None,),
    ]


def test_quarantine_records_first_failure_reason_and_loads_valid_rows(warehouse, files):
    lines = [
        "date,userid,credits_used",
        '"open',
        "",
        "a,b",
        "never, ,x",
        '2026-04-30,"""""",x',
        "2026-04-30,u1,x",
    ]
    deliveries = files(CREDITS, IDE_1="\n".join([*lines, "2026-04-30,u2,1.005"]))

    assert loading.load_with_quarantine(warehouse, deliveries) == {
        CREDITS: LoadResult(1, 5)
    }

    reasons_by_line = dict(
        collect_sorted_rows(
            warehouse.table(loading.QUARANTINE.name).select("line_number", "reason")
        )
    )
    assert reasons_by_line == {
        2: "open_quote",
        4: "field_count",
        5: "bad_date",
        6: "blank_userid",
        7: "bad_number",
    }
    assert collect_sorted_rows(
        warehouse.table(CREDITS.table).select("userid", "credits_used")
    ) == [("u2", Decimal("1.01"))]


def test_quarantine_fails_when_line_counts_do_not_reconcile(
    warehouse, files, monkeypatch
):
    monkeypatch.setattr(Deliveries, "contents", lambda _: ContentSummary((), lines=2))
    with pytest.raises(JobFailed, match="1 credits lines are neither"):
        loading.load_with_quarantine(
            warehouse, files(CREDITS, IDE_1="date,userid\n2026-04-30,u1")
        )


def test_upsert_keeps_latest_version_and_recovers_from_interruption(
    spark, warehouse, files, monkeypatch
):
    days = ("2026-04-29", "2026-04-30", "unknown")
    existing_rows = (
        {"date": day, "userid": "u1", "total_messages": 1, "subscription_tier": "PRO"}
        for day in days
    )
    redelivery.start_current_credits(warehouse, credit_rows(spark, *existing_rows))

    def make_updates(messages, days_late):
        lines = "".join(f"{day},u1,{messages}\n" for day in days)
        return files(
            CREDITS, days_late, IDE_1=f"date,userid,total_messages\n{lines}"
        ).records()

    def collect_current_rows():
        return collect_sorted_rows(
            warehouse.table(redelivery.CURRENT_CREDITS.name).select(
                "total_messages", "subscription_tier"
            )
        )

    with monkeypatch.context() as patch:
        patch.setattr(
            warehouse, "define", lambda first_statement, *_: spark.sql(first_statement)
        )
        redelivery.upsert_credits(warehouse, make_updates(2, days_late=1))
    assert collect_current_rows() == [(1, "PRO"), (1, "PRO"), (2, None)]

    redelivery.upsert_credits(warehouse, make_updates(2, days_late=1))
    redelivery.upsert_credits(warehouse, make_updates(9, days_late=-1))
    assert collect_current_rows() == [(2, None)] * 3


def test_latest_nonempty_file_replaces_report_regardless_of_load_order(
    spark, warehouse, files
):
    history_df = activity_rows(
        spark,
        {"date": "04-30-2026", "client_type": "IDE", "userid": "withdrawn"},
        {"date": "04-30-2026", "client_type": "CLI", "userid": "other client"},
        {"date": "04-29-2026", "client_type": "IDE", "userid": "other day"},
    )
    redelivery.start_current_activity(warehouse, history_df)
    latest = files(ACTIVITY, 2, IDE_2="userid\nlatest")
    for deliveries in (
        latest,
        files(ACTIVITY, 1, IDE_1="userid\nolder"),
        files(ACTIVITY, 3, IDE_3="userid\n"),
        latest,
    ):
        redelivery.replace_redelivered_activity(warehouse, deliveries.records())
        users_df = warehouse.table(redelivery.CURRENT_ACTIVITY.name).select("userid")
        assert collect_sorted_rows(users_df) == [
            ("latest",),
            ("other client",),
            ("other day",),
        ]
    assert all(
        path.endswith("2026-04-30")
        for path in warehouse.superseded_folders(redelivery.CURRENT_ACTIVITY.name)
    )


def test_compaction_preserves_rows_and_writes_one_file_per_day(
    spark, warehouse, odd_snapshot
):
    activity_df = Snapshot(spark, odd_snapshot).activity.repartition(5)
    compaction.compact_activity(warehouse, activity_rows(spark, {"date": "01-01-2020"}))
    compaction.compact_activity(warehouse, activity_df)

    compacted_df = warehouse.table(compaction.ACTIVITY_BY_DAY.name)
    assert_same_rows(compacted_df.select(*activity_df.columns), activity_df)
    assert len(compacted_df.inputFiles()) == len(
        warehouse.partitions(compaction.ACTIVITY_BY_DAY.name)
    )


def test_register_folders_is_idempotent(warehouse, tmp_path):
    write_report_file(tmp_path, file_path(CREDITS, "IDE_1"), "userid\nu1\n")
    write_report_file(tmp_path, file_path(CREDITS, "CLI_1"), "")
    write_report_file(tmp_path, "reports/notes.txt", "not a report")
    for _ in range(2):
        partitions = collect_sorted_rows(
            crawling.register_folders(warehouse, str(tmp_path / "reports"))
        )
        assert partitions == [
            (
                "001",
                "current_logs",
                "credits",
                "north-1",
                "2026",
                "04",
                "30",
                "00",
                2,
                10,
                1,
            )
        ]


def test_partition_with_missing_files_is_logged_and_retained(spark, warehouse, files):
    crawling.register_loaded_days(warehouse, activity_rows(spark), credit_rows(spark))
    files_df = files(CREDITS, IDE_1="").files()
    empty_df = files(CREDITS).files()
    for crawl_df, status in (
        (files_df, "added"),
        (files_df, "updated"),
        (empty_df, "kept"),
    ):
        assert collect_sorted_rows(
            crawling.upsert_crawled_partitions(warehouse, crawl_df).select("status")
        ) == [(status,)]
    log_df = warehouse.table(crawling.PARTITIONS_WITHOUT_FILES.name).drop(LOAD_ID)
    assert collect_sorted_rows(log_df) == [
        ("credits", "001", "north-1", date(2026, 4, 30))
    ]

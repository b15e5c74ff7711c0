"""Tests for reading, listing and restoring report folders. Files are synthetic and deliberately malformed."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, size

from seatmeter.errors import SPARK_ERRORS, JobFailed
from seatmeter.schema import ACTIVITY, CREDITS, STRING_TYPE
from seatmeter.sources.archive import read_archive, restore_files
from seatmeter.sources.deliveries import ContentSummary, Deliveries
from seatmeter.sources.report_folder import list_files, read_deliveries
from seatmeter.sources.snapshot import Snapshot
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import write_report_file, file_path, table


def select_checked_lines(deliveries):
    return deliveries.checked_lines().select(
        "record.*", "line_number", "line_fault", "line_text"
    )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_report_file(
        tmp_path, file_path(CREDITS, "IDE_1"), "userid,total_messages\nu1,1\n"
    )
    write_report_file(
        tmp_path,
        file_path(CREDITS, "IDE_2"),
        'Bonus,TOTAL_MESSAGES,UserId\r\nx,2,"""u2"""\r\n\r\nshort\r\n',
    )
    deliveries = read_deliveries(spark, str(tmp_path / "reports"), CREDITS)

    assert deliveries.contents() == ContentSummary(extra_columns=("bonus",), lines=3)
    records_df = deliveries.records({"bonus": STRING_TYPE}).select(
        "userid", "total_messages", "bonus", "account_id", "path_day"
    )
    day = date(2026, 4, 30)
    assert collect_sorted_rows(records_df) == [
        ('"u2"', 2, "x", "001", day),
        ("u1", 1, None, "001", day),
    ]


def test_header_does_not_override_file_metadata_columns(spark, tmp_path):
    path = file_path(CREDITS, "IDE_1")
    write_report_file(tmp_path, path, "account_id,file_path\n999,main.py\n")
    deliveries = read_deliveries(spark, str(tmp_path / "reports"), CREDITS)
    records_df = deliveries.records(
        dict.fromkeys(deliveries.contents().extra_columns, STRING_TYPE)
    )
    assert collect_sorted_rows(
        records_df.select("account_id", "file_path", "csv_file_path")
    ) == [("001", path, "main.py")]


def test_restored_folder_matches_archive_regardless_of_modification_times(
    spark, odd_snapshot
):
    snapshot = Snapshot(spark, odd_snapshot)
    folder = snapshot.report_folder(CREDITS)
    for file in Path(urlparse(folder).path).rglob("*.csv"):
        file.touch()
    assert_same_rows(
        read_deliveries(spark, folder, CREDITS).records(),
        snapshot.deliveries(CREDITS).records(),
    )
    file_sizes_df = snapshot.archive(CREDITS).select(
        "file_path", octet_length("csv_text")
    )
    assert_same_rows(list_files(spark, folder), file_sizes_df)


def test_split_read_of_large_files_matches_whole_file_read(
    spark, odd_snapshot, tmp_path
):
    folder = str(tmp_path / "reports")
    restore_files(Snapshot(spark, odd_snapshot).archive(CREDITS), folder)
    lines = "".join(f"2026-04-30,u{i},{i}\r\n" for i in range(2000))
    write_report_file(
        tmp_path,
        file_path(CREDITS, "IDE_[1] a+b%20"),
        f"date,userid,total_messages\r\n{lines}",
    )
    unsplit = read_deliveries(spark, folder, CREDITS)

    split = read_deliveries(spark, folder, CREDITS, whole_file_bytes=750)

    assert split.chunks.agg(F.max(size("lines"))).first()[0] < 50
    assert split.contents() == unsplit.contents()
    assert_same_rows(select_checked_lines(split), select_checked_lines(unsplit))


def test_chunked_read_of_large_archived_file_matches_whole_file_read(spark):
    lines = "".join(f"u{i}\n" if i % 1000 else "\n" for i in range(25_000))
    texts = {"IDE_1": f"userid\n{lines}", "IDE_2": "userid\nsmall"}
    archive_rows = (
        {"file_path": file_path(CREDITS, name), "csv_text": text}
        for name, text in texts.items()
    )
    archive_df = table(spark, CREDITS.archive, *archive_rows)
    unsplit = Deliveries.of_texts(CREDITS, archive_df)
    split = read_archive(archive_df, CREDITS)

    assert (unsplit.chunks.count(), split.chunks.count(), split.files().count()) == (
        2,
        4,
        2,
    )
    assert split.contents() == unsplit.contents()
    assert_same_rows(select_checked_lines(split), select_checked_lines(unsplit))


def test_report_family_without_files_is_empty_but_missing_folder_fails(spark, tmp_path):
    write_report_file(tmp_path, file_path(CREDITS, "IDE_1"), "userid\nu1\n")
    assert (
        read_deliveries(spark, str(tmp_path / "reports"), ACTIVITY).records().isEmpty()
    )
    with pytest.raises(JobFailed, match="no report folder"):
        read_deliveries(spark, str(tmp_path / "elsewhere"), ACTIVITY)


def test_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = table(
        spark,
        CREDITS.archive,
        {"file_path": "reports/../a/b/c/d/e/f/g/IDE_1.csv", "csv_text": ""},
    )
    with pytest.raises(SPARK_ERRORS, match="Not the path of a report file"):
        restore_files(archive_df, str(tmp_path / "reports"))
    assert not list(tmp_path.rglob("*.csv"))

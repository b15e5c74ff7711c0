"""Tests for syncing and validating the user mapping. All users are synthetic."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatmeter.errors import JobFailed
from seatmeter.operators.names import shared_usernames
from seatmeter.plans.mapping import (
    PUBLISHED_MAPPING,
    read_published_mapping,
    sync_user_mapping,
)
from seatmeter.schema import ACTIVITY, CREDITS, DIRECTORY_TABLE, MAPPING_TABLE
from seatmeter.storage.warehouse import Table, Warehouse
from tests.comparison import collect_sorted_rows
from tests.samples import EDGE_CASE_NAMES, credit_rows, table


def write_user_ids(warehouse, family, *user_ids):
    df = table(
        warehouse.spark, family.table, *({"userid": userid} for userid in user_ids)
    )
    warehouse.replace(Table(family.table), df)


def list_table_files(warehouse, name):
    return sorted(
        Path(urlparse(file).path) for file in warehouse.table(name).inputFiles()
    )


def test_published_files_are_standard_csv_sorted_by_id(spark, warehouse):
    expected = [[f"u{i:02}", name] for i, name in enumerate(EDGE_CASE_NAMES)]
    directory_df = table(
        spark,
        DIRECTORY_TABLE,
        *({"user_id": userid, "display_name": name} for userid, name in expected),
    )
    write_user_ids(warehouse, ACTIVITY, *(userid for userid, _ in reversed(expected)))

    sync_user_mapping(warehouse, directory_df, [ACTIVITY.table])

    published_rows = []
    for file in list_table_files(warehouse, PUBLISHED_MAPPING.name):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["userid", "username"]
        published_rows += rows
    assert published_rows == expected


@given(
    st.lists(
        st.text('",\\\r\n\0 #', min_size=1) | st.text(min_size=1),
        min_size=60,
        unique=True,
    )
)
def test_published_format_round_trips_arbitrary_text(spark, texts):
    warehouse = Warehouse.fresh(spark, "test")
    mapping_df = table(
        spark, MAPPING_TABLE, *({"userid": text, "username": text} for text in texts)
    )
    warehouse.replace(PUBLISHED_MAPPING, mapping_df)
    assert collect_sorted_rows(
        warehouse.table(PUBLISHED_MAPPING.name)
    ) == collect_sorted_rows(mapping_df)


def test_sync_replaces_mapping_and_falls_back_from_name_to_login_to_id(
    spark, warehouse
):
    directory_df = table(
        spark,
        DIRECTORY_TABLE,
        {"user_id": "u1", "display_name": "Name", "user_name": "login1"},
        {"user_id": "u2", "display_name": "", "user_name": "login2"},
        {"user_id": "u3", "user_name": ""},
    )
    write_user_ids(warehouse, ACTIVITY, "former")
    write_user_ids(warehouse, CREDITS, '"u1 "', ' "u1"', "u2", '" "', None)
    first_result = sync_user_mapping(warehouse, directory_df)
    write_user_ids(warehouse, ACTIVITY, "u2", '"u3"')

    result = sync_user_mapping(warehouse, directory_df)

    assert (result.users, result.named_users) == (4, 2)
    expected = {'"u1 "': "Name", ' "u1"': '"u1', "u2": "login2", '"u3"': "u3"}
    assert dict(collect_sorted_rows(warehouse.table(MAPPING_TABLE))) == expected
    assert result.address == first_result.address
    assert (
        dict(collect_sorted_rows(read_published_mapping(spark, first_result.address)))
        == expected
    )


def test_repeated_sync_swaps_table_location_atomically(spark, warehouse, monkeypatch):
    write_user_ids(warehouse, ACTIVITY, "u1")
    sync_user_mapping(warehouse, table(spark, DIRECTORY_TABLE), [ACTIVITY.table])
    statements = []
    monkeypatch.setattr(warehouse, "define", lambda *args: statements.extend(args))
    sync_user_mapping(warehouse, table(spark, DIRECTORY_TABLE), [ACTIVITY.table])
    table_ddl, view_ddl = statements
    assert "SET LOCATION" in table_ddl and view_ddl.startswith("CREATE OR REPLACE VIEW")


def test_sync_skips_corrupt_source_and_never_empties_mapping(spark, warehouse, caplog):
    directory_df = table(spark, DIRECTORY_TABLE)
    write_user_ids(warehouse, ACTIVITY, "u1")
    write_user_ids(warehouse, CREDITS, "u2")
    for file in list_table_files(warehouse, CREDITS.table):
        file.write_text("made-up damage")

    result = sync_user_mapping(warehouse, directory_df)
    assert (result.sources_read, list(result.sources_skipped)) == (
        (ACTIVITY.table,),
        [CREDITS.table],
    )
    assert "Skipping credit_report" in caplog.text

    with pytest.raises(JobFailed, match="No source"):
        sync_user_mapping(warehouse, directory_df, [CREDITS.table, "absent"])
    assert collect_sorted_rows(warehouse.table(MAPPING_TABLE)) == [("u1", "u1")]


def test_mapping_with_duplicate_id_is_rejected(spark):
    mapping_df = table(
        spark,
        MAPPING_TABLE,
        {"userid": "u1", "username": "A"},
        {"userid": "u1", "username": "B"},
    )
    with pytest.raises(JobFailed, match="'u1' 2 times"):
        shared_usernames(mapping_df, credit_rows(spark))

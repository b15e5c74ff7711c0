"""End-to-end CLI tests on synthetic reports, from initial deployment to nightly refresh."""

import json
import subprocess
import sys
from datetime import date

import pytest

import seatmeter
from seatmeter.cli import main
from seatmeter.errors import JobFailed
from seatmeter.plans import deployment
from seatmeter.schema import ACTIVITY, CREDITS, DIRECTORY_TABLE
from seatmeter.storage.folders import Folder
from seatmeter.storage.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.samples import write_report_file, file_path, write_snapshot


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    write_report_file(
        tmp_path,
        file_path(ACTIVITY, "IDE_1"),
        "date,userid,chat_aicodelines\n04-30-2026,u1,5\n",
    )
    write_report_file(
        tmp_path,
        file_path(CREDITS, "IDE_1"),
        "date,userid,credits_used\n2026-04-30,u1,1.50\n",
    )
    users = [
        {"user_id": "u1", "display_name": "First"},
        {"user_id": "u2", "display_name": "Second"},
    ]
    write_snapshot(tmp_path, {DIRECTORY_TABLE: users})
    return [
        "--reports",
        f"{tmp_path}/reports",
        "--directory",
        f"{tmp_path}/{DIRECTORY_TABLE}.parquet",
    ]


@pytest.fixture
def run(warehouse, capsys):
    """Return a function that runs a CLI command, asserts success and returns its parsed JSON output."""

    def run_command(command, *options):
        assert main(build_cli_args(warehouse, command, *options)) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def build_cli_args(warehouse: Warehouse, command: str, *options: str) -> list[str]:
    return [
        command,
        "--database",
        warehouse.name,
        "--warehouse",
        warehouse.folder,
        *options,
    ]


def fail(*_):
    raise JobFailed("made-up outage")


def test_nightly_run_ingests_each_file_exactly_once_after_failure(
    warehouse, inputs, tmp_path, monkeypatch, run
):
    run("deploy", *inputs)
    write_report_file(
        tmp_path,
        file_path(CREDITS, "IDE_2"),
        "userid,date,bonus,credits_used\nu2,2026-04-30,x,2\n",
    )
    with monkeypatch.context() as patch:
        patch.setattr(deployment, "sync_user_mapping", fail)
        assert main(build_cli_args(warehouse, "nightly", *inputs)) == 1
    top_users_query = (
        "SELECT group1, value FROM usage_dashboard WHERE visual = 'top_credits'"
    )
    assert collect_sorted_rows(warehouse.query(top_users_query)) == [("First", 1.5)]

    result = run("nightly", *inputs, "--account-prefixes", "0", "1")
    assert (result["users"], result["dashboard_version"]) == (2, 2)
    assert collect_sorted_rows(warehouse.query(top_users_query)) == [
        ("First", 1.5),
        ("Second", 2),
    ]
    user_credits = warehouse.table("credit_dataset").select("username", "credits_used")
    assert collect_sorted_rows(user_credits) == [("First", 1.5), ("Second", 2)]
    assert run("validate") == {ACTIVITY.table: 1, CREDITS.table: 2}
    assert run("publish") == {"version": 3}
    assert run(
        "recent-credits", "--results", f"{tmp_path}/results", "--as-of", "2026-05-07"
    ) == {"rows": 2}
    assert run("sync-mapping", *inputs[2:])["named_users"] == 2
    assert len(run("superseded", "--table", "synced_names")["folders"]) == 2
    for command in (
        ["statements"],
        ["compact"],
        ["views"],
        ["crawl", *inputs[:2]],
        ["roll-back", "--version", "1"],
    ):
        run(*command)


def test_streams_and_merges_read_directly_from_report_folder(
    warehouse, inputs, tmp_path, run
):
    key_columns = "userid,profileid,client_type"
    key_values = "u2,p1,IDE"
    report_args = inputs[:2]
    assert run("reload", *report_args)["credits"] == {"records": 1, "lines_left_out": 0}
    run("sync-mapping", *inputs[2:])
    write_report_file(
        tmp_path,
        file_path(ACTIVITY, "IDE_2"),
        f"date,{key_columns}\n04-30-2026,{key_values}\nnever,{key_values}",
    )
    write_report_file(
        tmp_path,
        file_path(CREDITS, "IDE_2"),
        f"date,{key_columns},credits_used,overage_cap\n2026-04-30,{key_values},9,5",
    )

    run("follow-names", *inputs)
    run("follow", *report_args, "--job", "usage_alerts")
    run("follow", *report_args, "--job", "matched_reports")
    run("merge", *report_args)

    assert collect_sorted_rows(
        warehouse.table("usage_alerts").select("username", "usage_status")
    ) == [("Second", "Over Limit")]
    assert collect_sorted_rows(
        warehouse.table("matched_reports").select("userid", "credits_used")
    ) == [("u2", 9)]
    assert collect_sorted_rows(
        warehouse.table("current_activity").select("userid")
    ) == [("u2",), ("u2",)]
    assert collect_sorted_rows(
        warehouse.table("current_credits").select("userid", "credits_used")
    ) == [("u1", 1.5), ("u2", 9)]
    assert run("reload", *report_args, "--quarantine")["activity"] == {
        "records": 2,
        "lines_left_out": 1,
    }


def test_merge_and_crawl_retain_data_from_deleted_source_files(
    warehouse, inputs, tmp_path, run, caplog
):
    report_args = inputs[:2]
    old_file = write_report_file(
        tmp_path,
        file_path(CREDITS, "IDE_0", date(2026, 3, 1)),
        "date,userid\n2026-03-01,old\n",
    )
    run("load", *report_args)
    run("crawl", *report_args)
    old_file.unlink()
    write_report_file(
        tmp_path, file_path(CREDITS, "IDE_2"), "date,userid\n2026-04-30,new\n"
    )

    assert run("merge", *report_args) == {"merged_loads": {"activity": 1, "credits": 2}}
    assert collect_sorted_rows(warehouse.table("current_credits").select("userid")) == [
        ("new",),
        ("old",),
        ("u1",),
    ]
    output_paths = Folder(warehouse.spark, warehouse.folder).matching("current_*/*")
    assert run("merge", *report_args) == {"merged_loads": {"activity": 0, "credits": 0}}
    assert (
        Folder(warehouse.spark, warehouse.folder).matching("current_*/*")
        == output_paths
    )

    write_report_file(
        tmp_path, file_path(CREDITS, "IDE_3"), "date,userid\n2026-04-30,newer\n"
    )
    assert run("merge", *report_args) == {"merged_loads": {"activity": 0, "credits": 1}}
    assert [
        folder[-10:] for folder in warehouse.superseded_folders("current_credits")
    ] == ["2026-04-30"]
    run("crawl", *report_args)
    partitions = warehouse.table("folder_partitions").select("path_month", "files")
    assert collect_sorted_rows(partitions) == [("03", 1), ("04", 1), ("04", 3)]
    assert "Keeping 1 partitions whose files are gone" in caplog.text


def test_ask_runs_read_only_queries_and_rejects_ddl_and_invalid_input(
    warehouse, inputs, tmp_path, run, caplog
):
    run("deploy", *inputs)
    ask_args = ["ask", "--results", f"{tmp_path}/results"]
    result = run(
        *ask_args, "--sql", "SELECT username, credits_used FROM credit_dataset; "
    )
    assert collect_sorted_rows(warehouse.spark.read.parquet(result["location"])) == [
        ("First", 1.5)
    ]
    assert run(*ask_args, "--question", "unresolved_users")["rows"] == 0
    idle_seats_args = ["--question", "idle_seats"]
    assert (
        run(
            *ask_args,
            *idle_seats_args,
            "--parameter",
            "as_of=2026-05-09",
            "--parameter",
            "days=5",
        )["rows"]
        == 1
    )
    for invalid_args in (
        ["--sql", "DROP TABLE credit_report"],
        ["--sql", "SELECT * FROM nowhere"],
        idle_seats_args,
    ):
        assert main(build_cli_args(warehouse, *ask_args, *invalid_args)) == 1
    assert "`nowhere` cannot be found" in caplog.text and "'as_of'" in caplog.text
    assert (
        warehouse.has(CREDITS.table)
        and warehouse.spark.catalog.currentDatabase() == "default"
    )


def test_validate_exits_nonzero_on_empty_database(warehouse):
    assert main(build_cli_args(warehouse, "validate")) == 1


@pytest.mark.usefixtures("spark")
def test_query_command_runs_named_query(small_snapshot, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "--name",
                "overview_kpis",
                "--snapshot",
                small_snapshot,
                "--results",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"rows": 1}

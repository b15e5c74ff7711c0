"""Run seatmeter jobs. Each job prints its result as JSON, or exits with status 1 on failure."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from seatmeter import queries
from seatmeter.errors import SPARK_ERRORS, JobFailed, reason
from seatmeter.operators.views import analysis_views, recent_credits
from seatmeter.plans import (
    catalog,
    compaction,
    crawling,
    deployment,
    loading,
    mapping,
    publishing,
    questions,
    redelivery,
)
from seatmeter.schema import ACTIVITY, CREDITS, FAMILIES
from seatmeter.session import build_session
from seatmeter.sources.deliveries import Deliveries
from seatmeter.sources.report_folder import read_deliveries, read_record_stream
from seatmeter.storage.warehouse import Warehouse
from seatmeter.streaming import feeds, names, summaries
from seatmeter.streaming.files import ingest_new_files

log = logging.getLogger("seatmeter")

# Maps each output table to its streaming job and the report families that the job reads.
_STREAMING_JOBS = {
    summaries.LIVE_DAILY_SUMMARY.name: (summaries.keep_daily_summary, ACTIVITY),
    summaries.WEEKLY_LEADERS.name: (summaries.keep_weekly_leaders, ACTIVITY),
    summaries.MONTHLY_BALANCES.name: (summaries.keep_monthly_balances, CREDITS),
    feeds.DISTINCT_CREDITS.name: (feeds.pass_on_distinct_credits, CREDITS),
    feeds.USAGE_ALERTS.name: (feeds.raise_usage_alerts, CREDITS),
    feeds.MATCHED_REPORTS.name: (feeds.match_reports, ACTIVITY, CREDITS),
}


def _deploy(
    warehouse: Warehouse,
    reports: str,
    directory: str,
    from_step: deployment.Step,
    strict_dates: bool,
    account_prefixes: list[str],
) -> None:
    """Build the tables, views, user mapping, datasets and dashboard from the delivered files."""
    directory_df = warehouse.spark.read.parquet(directory)
    deployment.deploy(
        warehouse,
        reports,
        directory_df,
        from_step,
        strict_dates=strict_dates,
        account_prefixes=account_prefixes,
    )


def _nightly(
    warehouse: Warehouse, reports: str, directory: str, account_prefixes: list[str]
) -> dict:
    """Load new files, rebuild the user mapping and publish the dashboard."""
    result = deployment.nightly_refresh(
        warehouse, reports, warehouse.spark.read.parquet(directory), account_prefixes
    )
    return asdict(result.names) | {"dashboard_version": result.dashboard_version}


def _load(
    warehouse: Warehouse, reports: str, every: str | None, account_prefix: str
) -> None:
    """Load new files, either once or continuously."""
    ingest_new_files(warehouse, reports, every, account_prefix)


def _reload(warehouse: Warehouse, reports: str, quarantine: bool) -> dict:
    """Rebuild both report tables from the delivered files."""
    deliveries = _read_all_deliveries(warehouse.spark, reports)
    if quarantine:
        load_results = loading.load_with_quarantine(warehouse, *deliveries)
    else:
        load_results = {
            files.family: loading.load_files(warehouse, files) for files in deliveries
        }
    return {family.name: asdict(result) for family, result in load_results.items()}


def _merge(warehouse: Warehouse, reports: str) -> dict:
    """Load new files and merge the new loads into the tables that hold only the latest records."""
    ingest_new_files(warehouse, reports)
    return {"merged_loads": redelivery.merge_redeliveries(warehouse)}


def _follow(warehouse: Warehouse, reports: str, job: str, every: str | None) -> None:
    """Run a streaming job that updates a summary or feed as files arrive."""
    start_query, *families = _STREAMING_JOBS[job]
    streams = [
        read_record_stream(warehouse.spark, reports, family) for family in families
    ]
    start_query(warehouse, *streams, every=every).awaitTermination()


def _follow_names(
    warehouse: Warehouse, reports: str, directory: str, every: str | None
) -> None:
    """Upsert into the user mapping as files arrive."""
    directory_df = warehouse.spark.read.parquet(directory)
    streams = [
        read_record_stream(warehouse.spark, reports, family) for family in FAMILIES
    ]
    names.start_mapping_upserts(
        warehouse, directory_df, *streams, every=every
    ).awaitTermination()


def _crawl(warehouse: Warehouse, reports: str) -> None:
    """Store the merged schemas of the delivered files and register their partitions."""
    crawling.discover_schemas(
        warehouse, *_read_all_deliveries(warehouse.spark, reports)
    )
    crawling.register_folders(warehouse, reports)


def _validate(warehouse: Warehouse) -> dict:
    """Check that both report tables exist and return their row counts."""
    return {
        check.table_name: check.row_count
        for check in catalog.validate_report_tables(warehouse)
    }


def _views(warehouse: Warehouse, strict_dates: bool) -> None:
    """Create or replace the five analysis views."""
    catalog.create_views(warehouse, analysis_views(strict=strict_dates))


def _sync_mapping(warehouse: Warehouse, directory: str) -> dict:
    """Rebuild the table that maps user ids to names."""
    return asdict(
        mapping.sync_user_mapping(warehouse, warehouse.spark.read.parquet(directory))
    )


def _publish(warehouse: Warehouse) -> dict:
    """Update the datasets and publish a new version of the dashboard."""
    catalog.create_datasets(warehouse)
    return {"version": publishing.publish_dashboard(warehouse)}


def _roll_back(warehouse: Warehouse, version: int) -> None:
    """Roll back the dashboard by republishing an earlier version."""
    publishing.roll_back_dashboard(warehouse, version)


def _statements(warehouse: Warehouse) -> None:
    """Write the monthly statements."""
    publishing.write_statements(warehouse, warehouse.table(CREDITS.table))


def _compact(warehouse: Warehouse) -> None:
    """Compact the activity report by calendar day."""
    compaction.compact_activity(warehouse, warehouse.table(ACTIVITY.table))


def _recent_credits(warehouse: Warehouse, results: str, as_of: date | None) -> dict:
    """Save the credit rows from the last seven days."""
    recent_df = recent_credits(warehouse.table(CREDITS.table), as_of)
    return {
        "rows": publishing.save_result(recent_df, results, "recent_credits").count()
    }


def _ask(
    warehouse: Warehouse,
    results: str,
    question: str,
    sql: str | None,
    parameter: list[tuple],
) -> dict:
    """Run a named query or ad hoc SQL against the deployed database and save the result."""
    result = questions.ask(warehouse, results, question, sql, **dict(parameter))
    if result.state == questions.FAILED:
        raise JobFailed(f"{question} failed: {result.reason}")
    return asdict(result)


def _superseded(warehouse: Warehouse, table: str) -> dict:
    """List the data folders that a table no longer references."""
    return {"folders": warehouse.superseded_folders(table)}


def _query(spark: SparkSession, name: str, snapshot: str, results: str) -> dict:
    """Run any analysis or job on a snapshot of the input tables and save the result."""
    return {
        "rows": publishing.save_result(
            snapshot_queries()[name](spark, snapshot), results, name
        ).count()
    }


# Each command's CLI options are derived from its handler's parameters, excluding the first.
COMMANDS: dict[str, Callable[..., dict | None]] = {
    "deploy": _deploy,
    "nightly": _nightly,
    "load": _load,
    "reload": _reload,
    "merge": _merge,
    "follow": _follow,
    "follow-names": _follow_names,
    "crawl": _crawl,
    "validate": _validate,
    "views": _views,
    "sync-mapping": _sync_mapping,
    "publish": _publish,
    "roll-back": _roll_back,
    "statements": _statements,
    "compact": _compact,
    "recent-credits": _recent_credits,
    "ask": _ask,
    "superseded": _superseded,
    "query": _query,
}


def snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in :mod:`seatmeter.queries`, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    handler = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if "warehouse" in options:
            result = handler(
                Warehouse(spark, options.pop("database"), options.pop("warehouse")),
                **options,
            )
        else:
            result = handler(spark, **options)
    except (JobFailed, *SPARK_ERRORS) as error:
        log.error("%s", reason(error), exc_info=not isinstance(error, JobFailed))
        return 1
    print(json.dumps(result or {}))
    return 0


def _read_all_deliveries(spark: SparkSession, reports: str) -> list[Deliveries]:
    return [read_deliveries(spark, reports, family) for family in FAMILIES]


def _parameter(text: str) -> tuple[str, int | date]:
    name, _, value = text.partition("=")
    return name, int(value) if value.isdigit() else date.fromisoformat(value)


def _build_parser() -> argparse.ArgumentParser:
    steps = deployment.Step
    option_specs = {
        "database": {
            "default": "usage_analytics",
            "help": "the database's name (default: %(default)s)",
        },
        "warehouse": {
            "required": True,
            "help": "the folder that holds the database's files",
        },
        "reports": {
            "required": True,
            "help": "the folder into which the reports are delivered",
        },
        "directory": {"required": True, "help": "the identity directory, as Parquet"},
        "from_step": {
            "type": steps,
            "choices": list(steps),
            "default": steps.LOAD,
            "help": "the step to start from",
        },
        "strict_dates": {
            "action": "store_true",
            "help": "make the views fail on a malformed date",
        },
        "every": {
            "help": "keep looking for files at this interval, such as '10 minutes'"
        },
        "account_prefix": {
            "default": "",
            "help": "load only the accounts that start with these digits",
        },
        "account_prefixes": {
            "nargs": "+",
            "default": [""],
            "help": "load in turns, by the accounts' first digits",
        },
        "question": {
            "default": "sql",
            "help": f"one of {', '.join(questions.QUESTIONS)}; or a label for --sql",
        },
        "sql": {"help": "a query over the database's tables and views"},
        "parameter": {
            "type": _parameter,
            "action": "append",
            "default": [],
            "help": "such as as_of=2026-05-08",
        },
        "quarantine": {
            "action": "store_true",
            "help": "set lines with bad dates, ids or numbers aside",
        },
        "job": {
            "required": True,
            "choices": list(_STREAMING_JOBS),
            "help": "the table to keep current",
        },
        "version": {"type": int, "required": True, "help": "the version's number"},
        "results": {
            "required": True,
            "help": "the folder under which results are saved",
        },
        "as_of": {
            "type": date.fromisoformat,
            "help": "the day to count back from (default: today)",
        },
        "table": {"required": True, "help": "the table's name"},
        "name": {
            "required": True,
            "choices": sorted(snapshot_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "snapshot": {
            "required": True,
            "help": "a folder with the input tables as Parquet",
        },
    }
    parser = argparse.ArgumentParser(prog="seatmeter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        first_param, *option_names = inspect.signature(handler).parameters
        for option in (
            ["database", "warehouse", *option_names]
            if first_param == "warehouse"
            else option_names
        ):
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **option_specs[option]
            )
    return parser

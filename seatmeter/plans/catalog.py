"""Validate the report tables and create the views and datasets over them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from seatmeter.errors import SPARK_ERRORS, JobFailed, reason
from seatmeter.operators.datasets import DATASETS, Dataset
from seatmeter.operators.rows import union_by_name
from seatmeter.operators.views import View
from seatmeter.schema import FAMILIES, MAPPING_TABLE
from seatmeter.session import run_concurrently
from seatmeter.storage.database import Database

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableCheck:
    """The result of checking that a table exists and is readable. ``problem`` holds the error message, if any."""

    table_name: str
    table_exists: bool
    row_count: int | None = None
    problem: str | None = None

    @property
    def passed(self) -> bool:
        """Whether the check succeeded. An empty table passes, since its first delivery may take days to arrive."""
        return self.problem is None


def check_table(database: Database, name: str) -> TableCheck:
    """Check that a table exists and count its rows."""
    if not database.has(name):
        return TableCheck(
            name, False, problem=f"not found in the database {database.name}"
        )
    try:
        return TableCheck(name, True, database.table(name).count())
    except SPARK_ERRORS as error:
        return TableCheck(name, True, problem=reason(error))


def validate_report_tables(database: Database) -> list[TableCheck]:
    """Check both report tables and raise ``JobFailed`` with the reasons if either is missing or unreadable."""
    checks = run_concurrently(
        database.spark,
        partial(check_table, database),
        [family.table for family in FAMILIES],
    )
    for check in checks:
        if check.passed:
            log.info("%s has %d rows", check.table_name, check.row_count)
    _raise_on_errors(
        "Report tables failed their check",
        {c.table_name: c.problem for c in checks if not c.passed},
    )
    return checks


def create_views(database: Database, views: Sequence[View]) -> None:
    """Create or replace views over the report tables. Every view is attempted before any failure is raised."""
    errors = {}
    for view in views:
        try:
            database.create_view(
                view.name,
                view.select.format(report=database.qualified(view.family.table)),
            )
        except SPARK_ERRORS as error:
            errors[view.name] = reason(error)
    log.info("Created %d of %d views", len(views) - len(errors), len(views))
    _raise_on_errors("Views could not be created", errors)


def create_datasets(database: Database, datasets: Sequence[Dataset] = DATASETS) -> None:
    """Create or update datasets. They are views, so they reflect changes to both their report and the mapping."""
    for dataset in datasets:
        report_table = database.qualified(dataset.family.table)
        mapping_table = database.qualified(MAPPING_TABLE)
        database.create_view(
            dataset.name,
            dataset.select.format(report=report_table, mapping=mapping_table),
        )


def sizes(database: Database, table_names: Sequence[str]) -> DataFrame:
    """Return the ``name``, ``column_count`` and ``row_count`` of each table or view, queried by name."""

    def get_table_stats(name: str) -> DataFrame:
        df = database.table(name)
        return df.agg(
            lit(name).alias("name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return union_by_name(map(get_table_stats, table_names))


def _raise_on_errors(summary: str, errors: dict[str, str]) -> None:
    for name, error in errors.items():
        log.error("%s: %s", name, error)
    if errors:
        raise JobFailed(
            f"{summary}: "
            + "; ".join(f"{name} ({error})" for name, error in errors.items())
        )

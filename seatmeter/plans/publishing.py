"""Publish dashboard versions, monthly statements, HyperLogLog sketches and query results."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, hll_union_agg, lit, when

from seatmeter.errors import JobFailed
from seatmeter.functions.policy import STANDARD_POLICY, Policy
from seatmeter.operators.dashboard import USAGE_DASHBOARD, Dashboard
from seatmeter.operators.datasets import Dataset
from seatmeter.operators.rows import union_by_name
from seatmeter.operators.sketches import daily_user_sketches
from seatmeter.operators.spend import monthly_statements
from seatmeter.schema import MAPPING_TABLE
from seatmeter.session import run_concurrently
from seatmeter.storage.folders import generate_unique_name
from seatmeter.storage.scratch import save
from seatmeter.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

STATEMENTS = Table(
    "monthly_statements",
    partition_by=("year_month",),
    sort_by=("account_id", "profileid"),
)
USER_SKETCHES = Table("daily_user_sketches")


def get_versions_table(dashboard: Dashboard) -> Table:
    """Return the table that stores the cells of every version of a dashboard."""
    return Table(f"{dashboard.name}_versions", partition_by=("version",), gather=False)


def list_versions(
    warehouse: Warehouse, dashboard: Dashboard = USAGE_DASHBOARD
) -> list[int]:
    """Return a dashboard's fully written version numbers in ascending order."""
    name = get_versions_table(dashboard).name
    partitions = warehouse.partitions(name) if warehouse.has(name) else []
    return sorted(int(partition.removeprefix("version=")) for partition in partitions)


def publish_dashboard(
    warehouse: Warehouse, dashboard: Dashboard = USAGE_DASHBOARD
) -> int:
    """Compute all visuals from the warehouse's datasets, publish them as a new version and return its number.

    Each report is aggregated before joining usernames. Readers see the previous version until every visual of the
    new one has been written.
    """
    mapping = warehouse.table(MAPPING_TABLE)

    def compute_cells(dataset: Dataset) -> DataFrame:
        return dashboard.cells(dataset, warehouse.table(dataset.family.table), mapping)

    cells = run_concurrently(warehouse.spark, compute_cells, dashboard.datasets)
    version = max(list_versions(warehouse, dashboard), default=0) + 1
    warehouse.replace_partitions(
        get_versions_table(dashboard),
        union_by_name(cells).withColumn("version", lit(version)),
    )
    _publish_version(warehouse, dashboard, version)
    return version


def roll_back_dashboard(
    warehouse: Warehouse, version: int, dashboard: Dashboard = USAGE_DASHBOARD
) -> None:
    """Republish an earlier dashboard version."""
    _require_version(warehouse, dashboard, version)
    _publish_version(warehouse, dashboard, version)


def diff_versions(
    warehouse: Warehouse, old: int, new: int, dashboard: Dashboard = USAGE_DASHBOARD
) -> DataFrame:
    """Return the cells that were ``added``, ``removed`` or ``changed`` between two dashboard versions."""
    for version in (old, new):
        _require_version(warehouse, dashboard, version)
    in_old = col("version") == old
    in_new = col("version") == new
    change_type = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .otherwise("changed")
    )
    return (
        warehouse.table(get_versions_table(dashboard).name)
        .filter(in_old | in_new)
        .groupBy("visual", "group1", "group2", "group3", "measure", "statistic")
        .agg(
            change_type.alias("change_type"),
            F.max(when(in_old, col("value"))).alias("old_value"),
            F.max(when(in_new, col("value"))).alias("new_value"),
        )
        .filter("change_type != 'changed' OR old_value IS DISTINCT FROM new_value")
    )


def write_statements(
    warehouse: Warehouse, credits: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Overwrite the statement partition for each month in ``credits``, and return all stored statements."""
    statements = monthly_statements(credits, policy)
    warehouse.replace_partitions(STATEMENTS, statements)
    return warehouse.table(STATEMENTS.name).select(*statements.columns)


def store_user_sketches(warehouse: Warehouse, activity: DataFrame) -> DataFrame:
    """Merge the users in ``activity`` into the stored daily HyperLogLog sketches, and return all sketches.

    Sketches count distinct users, so the input can safely overlap with previously merged rows.
    """
    sketches = daily_user_sketches(activity)
    if warehouse.has(USER_SKETCHES.name):
        all_sketches = union_by_name([warehouse.table(USER_SKETCHES.name), sketches])
        sketches = all_sketches.groupBy("report_day").agg(
            hll_union_agg("sketch").alias("sketch")
        )
    warehouse.replace(USER_SKETCHES, sketches)
    return warehouse.table(USER_SKETCHES.name)


def save_result(result: DataFrame, results_folder: str, name: str) -> DataFrame:
    """Write a query result to a new subfolder of ``results_folder`` and read it back."""
    folder = f"{results_folder}/{name}/{generate_unique_name()}"
    saved = save(result, folder)
    log.info("Saved %s to %s", name, folder)
    return saved


def _require_version(warehouse: Warehouse, dashboard: Dashboard, version: int) -> None:
    if version not in list_versions(warehouse, dashboard):
        raise JobFailed(f"{dashboard.name} has no version {version}")


def _publish_version(warehouse: Warehouse, dashboard: Dashboard, version: int) -> None:
    versions_table = warehouse.qualified(get_versions_table(dashboard).name)
    warehouse.create_view(
        dashboard.name, f"SELECT * FROM {versions_table} WHERE version = {version:d}"
    )
    log.info("Published version %d of %s", version, dashboard.name)

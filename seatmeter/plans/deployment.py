"""End-to-end orchestration of the initial deployment and the nightly refresh."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seatmeter.errors import SPARK_ERRORS, JobFailed, reason
from seatmeter.functions.policy import STANDARD_POLICY, Policy
from seatmeter.operators.dashboard import USAGE_DASHBOARD
from seatmeter.operators.datasets import DATASETS
from seatmeter.operators.rows import union_by_name
from seatmeter.operators.views import analysis_views
from seatmeter.operators.visuals import VisualType
from seatmeter.plans.catalog import (
    create_datasets,
    create_views,
    sizes,
    validate_report_tables,
)
from seatmeter.plans.loading import add_files
from seatmeter.plans.mapping import SyncResult, sync_user_mapping
from seatmeter.plans.publishing import publish_dashboard
from seatmeter.schema import (
    ACTIVITY,
    AMOUNT_TOTAL_TYPE,
    CREDITS,
    DIRECTORY_TABLE,
    FAMILIES,
    MAPPING_TABLE,
    ReportFamily,
)
from seatmeter.session import run_concurrently
from seatmeter.sources.report_folder import read_deliveries
from seatmeter.storage.warehouse import Table, Warehouse
from seatmeter.streaming.files import ingest_new_files

log = logging.getLogger(__name__)


class Step(StrEnum):
    """The steps of a deployment, in order."""

    LOAD = auto()
    VALIDATE = auto()
    VIEWS = auto()
    MAPPING = auto()
    DATASETS = auto()
    DASHBOARD = auto()


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a nightly refresh: the user mapping sync result (``names``) and published dashboard version."""

    names: SyncResult
    dashboard_version: int


def deploy(
    warehouse: Warehouse,
    report_folder: str,
    directory: DataFrame,
    from_step: Step = Step.LOAD,
    policy: Policy = STANDARD_POLICY,
    strict_dates: bool = False,
    account_prefixes: Sequence[str] = ("",),
) -> None:
    """Build the warehouse and dashboard from the delivered files, stopping at the first step that fails.

    Steps are idempotent and share state only through the warehouse, so a run can resume from any of them.
    Use ``account_prefixes`` to load in batches when a folder has too many files for a single listing.
    """

    def load_family(family: ReportFamily) -> None:
        for prefix in account_prefixes:
            add_files(
                warehouse,
                read_deliveries(warehouse.spark, report_folder, family, prefix),
            )

    step_handlers = {
        Step.LOAD: lambda: run_concurrently(warehouse.spark, load_family, FAMILIES),
        Step.VALIDATE: lambda: validate_report_tables(warehouse),
        Step.VIEWS: lambda: create_views(
            warehouse, analysis_views(policy, strict_dates)
        ),
        Step.MAPPING: lambda: _sync_names(warehouse, directory),
        Step.DATASETS: lambda: create_datasets(warehouse),
        Step.DASHBOARD: lambda: publish_dashboard(warehouse),
    }
    steps = list(Step)
    for step in steps[steps.index(from_step) :]:
        log.info("Deploying %s: %s", warehouse.name, step)
        try:
            step_handlers[step]()
        except (JobFailed, *SPARK_ERRORS) as error:
            raise JobFailed(
                f"The step '{step}' failed, and the run can restart from it: {reason(error)}"
            ) from error


def nightly_refresh(
    warehouse: Warehouse,
    report_folder: str,
    directory: DataFrame,
    account_prefixes: Sequence[str] = ("",),
) -> RefreshResult:
    """Ingest the files delivered since the last run, sync the user mapping and republish the dashboard.

    The job catches up after any number of missed runs. If it fails, the previous dashboard version stays readable.
    """
    for prefix in account_prefixes:
        ingest_new_files(warehouse, report_folder, account_prefix=prefix)
    sync_result = _sync_names(warehouse, directory)
    create_datasets(warehouse)
    return RefreshResult(sync_result, publish_dashboard(warehouse))


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every deployed table, view and dataset, along with the published KPIs."""
    table_names = [
        *(family.table for family in FAMILIES),
        MAPPING_TABLE,
        *(view.name for view in analysis_views()),
    ]
    mapping = warehouse.table(MAPPING_TABLE)
    dataset_sizes = (
        dataset.size(warehouse.table(dataset.family.table), mapping)
        for dataset in DATASETS
        if warehouse.has(dataset.name)
    )
    row_counts = union_by_name([sizes(warehouse, table_names), *dataset_sizes])
    row_counts = row_counts.replace(
        {ACTIVITY.table: "activity_table", CREDITS.table: "credit_table"}
    )
    kpis = warehouse.table(USAGE_DASHBOARD.name).filter(
        col("shape") == VisualType.KPI.value
    )
    items = row_counts.selectExpr(
        "name AS item", f"CAST(row_count AS {AMOUNT_TOTAL_TYPE}) AS value"
    )
    return items.unionByName(kpis.selectExpr("visual AS item", "exact_value AS value"))


def _sync_names(warehouse: Warehouse, directory: DataFrame) -> SyncResult:
    """Store the user directory for user-level queries, then sync the user mapping from it."""
    warehouse.replace(Table(DIRECTORY_TABLE), directory)
    return sync_user_mapping(warehouse, warehouse.table(DIRECTORY_TABLE))

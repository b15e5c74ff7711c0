"""Load delivered files into the report tables.

Report tables are partitioned by the date in the file path, then by load ID. All records from a file therefore
become visible atomically, and the table itself tracks which files have been loaded.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, map_from_arrays
from pyspark.sql.types import StructType

from seatmeter.errors import JobFailed
from seatmeter.functions.dates import report_day
from seatmeter.functions.quoting import identifier, literal
from seatmeter.operators.rows import union_by_name
from seatmeter.schema import LOAD_ID, STRING_TYPE, ReportFamily
from seatmeter.session import run_concurrently
from seatmeter.sources.deliveries import (
    METADATA_COLUMNS,
    FILE_COLUMNS,
    ContentSummary,
    Deliveries,
)
from seatmeter.storage.folders import generate_unique_name
from seatmeter.storage.scratch import materialize
from seatmeter.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = Table("quarantined_lines")
HISTORY_LOAD_ID = "history"


@dataclass(frozen=True)
class LoadResult:
    """Counts of input data lines that were and were not loaded into the table."""

    records: int
    lines_left_out: int


def get_report_table(family: ReportFamily) -> Table:
    """Return the target table for a report family."""
    return Table(family.table, partition_by=("path_day", LOAD_ID))


def ensure_report_table(warehouse: Warehouse, family: ReportFamily) -> None:
    """Create an empty report table for the family if it does not exist."""
    warehouse.ensure(
        get_report_table(family), StructType.fromDDL(family.schema(**METADATA_COLUMNS))
    )


def load_files(warehouse: Warehouse, deliveries: Deliveries) -> LoadResult:
    """Overwrite the family's report table with these files. Undeclared columns are loaded as strings."""
    deliveries = deliveries.staged()
    summary = deliveries.contents()
    load_id = generate_unique_name()
    records = deliveries.records(dict.fromkeys(summary.extra_columns, STRING_TYPE))
    warehouse.replace(
        get_report_table(deliveries.family), records.withColumn(LOAD_ID, lit(load_id))
    )
    return _reconcile_load(warehouse, deliveries.family, load_id, summary)


def add_files(warehouse: Warehouse, deliveries: Deliveries) -> LoadResult:
    """Append files to the report table, skipping those already loaded.

    Columns are matched by name. New columns are added as strings without rewriting existing rows.
    """
    table = get_report_table(deliveries.family)
    load_id = generate_unique_name()
    deliveries = deliveries.staged()
    if warehouse.has(table.name):
        files = deliveries.files()
        # Use groupBy instead of a join: paths compress so well that Spark would broadcast even a large list.
        stored_paths = warehouse.rows_beside(table, files).selectExpr(
            "file_path", "true AS is_stored"
        )
        by_path = union_by_name(
            [stored_paths, files.selectExpr("file_path", "false AS is_stored")]
        ).groupBy("file_path")
        loaded_paths = (
            by_path.agg(expr("any(is_stored) AND any(NOT is_stored) AS in_both"))
            .filter("in_both")
            .drop("in_both")
        )
        # Materialize this usually empty list so Spark knows its size and can join without shuffling file contents.
        deliveries = deliveries.without(materialize(loaded_paths, "loaded_files"))
    ensure_report_table(warehouse, deliveries.family)
    summary = deliveries.contents()
    stored_types = dict(warehouse.table(table.name).dtypes)
    records = deliveries.records(
        {name: stored_types.get(name, STRING_TYPE) for name in summary.extra_columns}
    )
    warehouse.append(table, records, load_id)
    return _reconcile_load(warehouse, deliveries.family, load_id, summary)


def import_history(
    warehouse: Warehouse, family: ReportFamily, history: DataFrame
) -> None:
    """Append externally loaded historical rows. They have no source file, so they are partitioned by report day."""
    records = history.withColumns(
        {name: lit(None).cast(sql_type) for name, sql_type in FILE_COLUMNS.items()}
    )
    warehouse.append(
        get_report_table(family),
        records.withColumn("path_day", report_day(family)),
        HISTORY_LOAD_ID,
    )


def summarize_schema_evolution(
    warehouse: Warehouse, family: ReportFamily, history_columns: list[str]
) -> DataFrame:
    """Return whether each report column was added by a file load, with its historical and total non-null counts."""
    report = warehouse.table(family.table)
    columns = [column for column in report.columns if column not in METADATA_COLUMNS]

    def count_non_nulls(df: DataFrame, is_history: bool) -> DataFrame:
        counts = array(*(count(identifier(column)) for column in columns))
        return df.agg(map_from_arrays(lit(columns), counts).alias("counts")).selectExpr(
            "explode(counts) AS (column_name, filled)", f"{is_history} AS is_history"
        )

    is_history_load = col(LOAD_ID) == HISTORY_LOAD_ID
    return (
        count_non_nulls(report.filter(is_history_load), True)
        .unionByName(count_non_nulls(report.filter(~is_history_load), False))
        .groupBy("column_name")
        .agg(
            (~col("column_name").isin(history_columns)).alias("is_new"),
            expr("sum(if(is_history, filled, 0)) AS filled_before"),
            F.sum("filled").alias("filled_after"),
        )
    )


def load_with_quarantine(
    warehouse: Warehouse, *deliveries: Deliveries
) -> dict[ReportFamily, LoadResult]:
    """Overwrite each family's report table with its valid lines, and quarantine invalid lines with a reason.

    Fails if the row counts read back from the report and quarantine tables do not account for every data line.
    """

    def load_valid_lines(files: Deliveries) -> tuple[LoadResult, DataFrame]:
        files = files.staged()
        summary = files.contents()
        load_id = generate_unique_name()
        lines = materialize(
            files.checked_lines(dict.fromkeys(summary.extra_columns, STRING_TYPE)),
            "checked_lines",
        )
        valid_records = lines.filter("line_fault IS NULL").select("record.*")
        warehouse.replace(
            get_report_table(files.family),
            valid_records.withColumn(LOAD_ID, lit(load_id)),
        )
        invalid_lines = lines.filter("line_fault IS NOT NULL").selectExpr(
            f"{literal(files.family.name)} AS family",
            "record.file_path",
            "line_number",
            "line_fault AS reason",
            "line_text",
        )
        return _reconcile_load(warehouse, files.family, load_id, summary), invalid_lines

    results, invalid_dfs = zip(
        *run_concurrently(warehouse.spark, load_valid_lines, deliveries), strict=True
    )
    warehouse.replace(QUARANTINE, union_by_name(invalid_dfs).hint("rebalance"))
    quarantine_counts = dict(
        warehouse.table(QUARANTINE.name).groupBy("family").count().collect()
    )
    results_by_family = {
        files.family: result for files, result in zip(deliveries, results, strict=True)
    }
    for family, result in results_by_family.items():
        if missing_count := result.lines_left_out - quarantine_counts.get(
            family.name, 0
        ):
            raise JobFailed(
                f"{missing_count} {family.name} lines are neither loaded nor in quarantine"
            )
    return results_by_family


def _reconcile_load(
    warehouse: Warehouse, family: ReportFamily, load_id: str, summary: ContentSummary
) -> LoadResult:
    record_count = warehouse.table(family.table).filter(col(LOAD_ID) == load_id).count()
    result = LoadResult(record_count, summary.lines - record_count)
    log.info(
        "%s: loaded %d records and left out %d lines",
        family.table,
        result.records,
        result.lines_left_out,
    )
    return result

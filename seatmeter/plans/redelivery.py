"""Maintain current-state tables, where redelivered data replaces earlier versions. The report tables keep both.

Both current-state tables are partitioned by day, and a merge rewrites only the affected partitions. Each partition
is swapped atomically, so an interrupted merge leaves the table readable and can be completed by rerunning it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from seatmeter.functions.dates import report_day
from seatmeter.functions.numbers import sum_or_zero
from seatmeter.functions.paths import file_client
from seatmeter.functions.quoting import identifier
from seatmeter.operators.rows import union_by_name
from seatmeter.plans.loading import HISTORY_LOAD_ID
from seatmeter.schema import ACTIVITY, CREDITS, DELIVERY_COLUMNS, LOAD_ID, REPORT_KEY
from seatmeter.sources.deliveries import METADATA_COLUMNS, FILE_COLUMNS
from seatmeter.storage.scratch import materialize
from seatmeter.storage.warehouse import Table, Warehouse

CURRENT_CREDITS = Table("current_credits", partition_by=("report_day",))
CURRENT_ACTIVITY = Table("current_activity", partition_by=("report_day",))

# Each activity file contains the complete report for one value of this composite key.
REPORT_REPLACEMENT_KEY = ("account_id", "cloud_region", "report_day", "client")

# Ordering used to deduplicate credit rows: the highest version is kept. Nulls sort lowest.
_CREDIT_PRECEDENCE = (
    "delivered_at",
    "credits_used",
    "overage_credits_used",
    "total_messages",
)


def merge_redeliveries(warehouse: Warehouse) -> dict[str, int]:
    """Merge loads added to the report tables since the last run, and return the load count per family.

    Rows are read from the report tables, so the source files do not need to remain in the report folder.
    """
    steps_by_family = {
        ACTIVITY: (
            CURRENT_ACTIVITY,
            start_current_activity,
            replace_redelivered_activity,
        ),
        CREDITS: (CURRENT_CREDITS, start_current_credits, upsert_credits),
    }
    load_counts = {}
    for family, (target_table, initialize, merge) in steps_by_family.items():
        checkpoint_table = Table(f"{target_table.name}_loads")
        loads = warehouse.loads(family.table).select(LOAD_ID).distinct()
        warehouse.ensure(checkpoint_table, loads.schema)
        new_load_ids = [
            load_id
            for (load_id,) in loads.subtract(
                warehouse.table(checkpoint_table.name)
            ).collect()
        ]
        report = warehouse.table(family.table).select(
            *family.columns, *DELIVERY_COLUMNS, *METADATA_COLUMNS
        )
        if HISTORY_LOAD_ID in new_load_ids or not warehouse.has(target_table.name):
            warehouse.replace(checkpoint_table, loads.limit(0))
            initialize(
                warehouse,
                report.filter(col(LOAD_ID) == HISTORY_LOAD_ID).drop(*METADATA_COLUMNS),
            )
            new_load_ids = [load_id for (load_id,) in loads.collect()]
        if new_load_ids:
            is_new_file = col(LOAD_ID).isin(new_load_ids) & (
                col(LOAD_ID) != HISTORY_LOAD_ID
            )
            merge(warehouse, report.filter(is_new_file).drop(LOAD_ID))
            warehouse.replace(checkpoint_table, loads)
        load_counts[family.name] = len(new_load_ids)
    return load_counts


def start_current_credits(warehouse: Warehouse, credits: DataFrame) -> None:
    """Initialize ``current_credits`` with the latest version of each report row."""
    versions = credits.withColumns(
        {"report_day": report_day(CREDITS), "outcome": lit("kept")}
    )
    warehouse.replace(CURRENT_CREDITS, _get_latest_versions(versions))


def upsert_credits(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert credit file records into ``current_credits``. An older delivery never overwrites a newer one.

    A key's ``outcome`` is ``kept`` if it appears only in the initial report, ``inserted`` if it appears only in
    delivered files, and ``matched`` if it appears in both.
    """
    records = records.drop(*FILE_COLUMNS)
    updates = materialize(
        records.withColumns(
            {"report_day": report_day(CREDITS), "outcome": lit("inserted")}
        ),
        "credits",
    )
    existing = warehouse.rows_beside(CURRENT_CREDITS, updates)
    warehouse.replace_partitions(
        CURRENT_CREDITS, _get_latest_versions(union_by_name([existing, updates]))
    )


def start_current_activity(warehouse: Warehouse, activity: DataFrame) -> None:
    """Initialize ``current_activity`` with the report's rows."""
    warehouse.replace(CURRENT_ACTIVITY, _with_report_columns(activity))


def replace_redelivered_activity(warehouse: Warehouse, records: DataFrame) -> None:
    """Replace each redelivered report in ``current_activity`` in full with its latest non-empty file.

    Previously merged files are included in the comparison, so the result does not depend on merge order.
    """
    records = records.withColumns(
        {
            "report_day": col("path_day"),
            "client": file_client(),
            "source_file": col("file_path"),
        }
    )
    updates = materialize(records.drop(*FILE_COLUMNS), "activity")
    existing = warehouse.rows_beside(CURRENT_ACTIVITY, updates)
    candidates = union_by_name(
        [
            existing.filter("source_file IS NOT NULL"),
            updates.withColumn("is_new", lit(True)),
        ]
    )
    replacement_files = materialize(
        candidates.groupBy(*REPORT_REPLACEMENT_KEY)
        .agg(F.max(struct("delivered_at", "source_file", "is_new")).alias("latest"))
        .filter("latest.is_new")
        .select(*REPORT_REPLACEMENT_KEY, "latest.source_file"),
        "winning_files",
    )
    unchanged = existing.join(replacement_files, list(REPORT_REPLACEMENT_KEY), "anti")
    warehouse.replace_partitions(
        CURRENT_ACTIVITY,
        union_by_name(
            [unchanged, updates.join(replacement_files, "source_file", "semi")]
        ),
    )


def summarize_replacements(
    warehouse: Warehouse, original_activity: DataFrame
) -> DataFrame:
    """Summarize each report in ``current_activity``, including its source file and count of original rows removed."""
    current_totals = (
        warehouse.table(CURRENT_ACTIVITY.name)
        .groupBy(*REPORT_REPLACEMENT_KEY, "source_file")
        .agg(
            count("*").alias("row_count"),
            sum_or_zero(ACTIVITY.messages).alias("messages"),
        )
    )
    original_counts = (
        _with_report_columns(original_activity)
        .groupBy(*REPORT_REPLACEMENT_KEY)
        .agg(count("*").alias("original_rows"))
    )
    rows_removed = coalesce(
        when(isnotnull("source_file"), col("original_rows")), lit(0)
    )
    return current_totals.join(
        original_counts, list(REPORT_REPLACEMENT_KEY), "left"
    ).select(
        *REPORT_REPLACEMENT_KEY,
        "row_count",
        "messages",
        rows_removed.alias("rows_removed"),
        "source_file",
    )


def _with_report_columns(activity: DataFrame) -> DataFrame:
    return activity.withColumns(
        {
            "report_day": report_day(ACTIVITY),
            "client": col("client_type"),
            "source_file": lit(None).cast("string"),
        }
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per key. Unlike a window function, aggregation drops older versions before the shuffle."""
    key_columns = (*REPORT_KEY, "report_day")
    other_columns = [
        identifier(column)
        for column in versions.columns
        if column not in (*key_columns, *_CREDIT_PRECEDENCE, "outcome")
    ]
    outcome = when(F.min("outcome") == F.max("outcome"), F.min("outcome")).otherwise(
        "matched"
    )
    return (
        versions.groupBy(*key_columns)
        .agg(
            F.max(struct(*_CREDIT_PRECEDENCE, *other_columns)).alias("latest"),
            outcome.alias("outcome"),
        )
        .select(*key_columns, "latest.*", "outcome")
    )

"""Compact the activity history into daily partitions to enable partition pruning on date filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from seatmeter.errors import JobFailed
from seatmeter.functions.dates import report_day
from seatmeter.operators.rows import union_by_name
from seatmeter.schema import ACTIVITY
from seatmeter.storage.warehouse import Table, Warehouse

# Sorting enables data skipping by account within each partition and improves compression.
ACTIVITY_BY_DAY = Table(
    "activity_by_day", partition_by=("report_day",), sort_by=("account_id", "userid")
)


def compact_activity(warehouse: Warehouse, activity: DataFrame) -> None:
    """Overwrite ``activity_by_day`` only if the written row count matches the source.

    Rows without a valid date go to the null partition.
    """

    def validate_row_count(written_df: DataFrame) -> None:
        actual = written_df.count()
        expected = activity.count()
        if actual != expected:
            raise JobFailed(
                f"Compaction wrote {actual} of {expected} rows, so the table is left as it was"
            )

    warehouse.replace(
        ACTIVITY_BY_DAY,
        activity.withColumn("report_day", report_day(ACTIVITY)),
        validate_row_count,
    )


def compute_day_statistics(warehouse: Warehouse) -> DataFrame:
    """Compute statistics for each partition of ``activity_by_day``, including its number of source deliveries."""
    activity = warehouse.table(ACTIVITY_BY_DAY.name)
    # Use two column-pruned scans with partial aggregation. Three distinct counts in one would expand every row 4x.
    user_counts = activity.groupBy("report_day").agg(
        count_distinct("userid").alias("users")
    )
    account_stats = (
        activity.groupBy("report_day", "account_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("cloud_region", "delivered_at").alias("deliveries"),
            F.sum("transformation_linesgenerated").alias("transformed_lines"),
        )
        .withColumn("accounts", lit(1))
    )
    metrics = ("row_count", "accounts", "users", "deliveries", "transformed_lines")
    return (
        union_by_name([user_counts, account_stats])
        .groupBy("report_day")
        .agg(*(F.sum(c).alias(c) for c in metrics))
    )

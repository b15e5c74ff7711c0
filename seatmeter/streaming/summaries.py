"""Streaming summaries that are updated incrementally as report rows arrive.

Files can be weeks late, so there is no watermark: a late row updates the day, week or month it belongs to.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seatmeter.functions.dates import month_number, week_start, year_month
from seatmeter.functions.numbers import ai_codelines, amount_sum_or_zero
from seatmeter.functions.policy import STANDARD_POLICY, Policy
from seatmeter.operators.ranking import top_n_per_group
from seatmeter.operators.rows import filter_valid_user_rows, union_by_name
from seatmeter.operators.tiers import latest_tier
from seatmeter.operators.views import DAILY_TOTALS
from seatmeter.schema import ACTIVITY, CREDITS
from seatmeter.storage.batch_log import BatchLog
from seatmeter.storage.scratch import materialize
from seatmeter.storage.warehouse import Table, Warehouse, build_partition_filter
from seatmeter.streaming.jobs import running_totals, start_streaming_job

LIVE_DAILY_SUMMARY = Table("live_daily_summary")
WEEKLY_CODELINES = BatchLog(
    "weekly_codelines", keys=("week_start", "userid"), partition_by=("week_start",)
)
WEEKLY_LEADERS = Table("weekly_leaders", partition_by=("week_start",))
MONTHLY_BALANCES = BatchLog(
    "monthly_balances", keys=("year_month", "userid"), partition_by=("year_month",)
)


def keep_daily_summary(
    warehouse: Warehouse, activity: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily summary of all rows received so far in ``live_daily_summary``, with exact user counts.

    The ``last_batch`` column holds the ID of the micro-batch that last updated each row.
    """
    # The state has one entry per (date, userid), plus one per date with a null userid for that date's totals.
    amounts = activity.selectExpr(
        "date", *(f"{expr} AS {metric}" for metric, expr in DAILY_TOTALS.items())
    )
    user_dates = activity.filter("userid IS NOT NULL").select("date", "userid")
    updates = running_totals(
        union_by_name([amounts, user_dates]),
        ["date", "userid"],
        *(F.sum(name).alias(name) for name in DAILY_TOTALS),
    )
    columns_ddl = ", ".join(
        f"{column} bigint" for column in ("active_users", *DAILY_TOTALS, "last_batch")
    )
    warehouse.ensure(
        LIVE_DAILY_SUMMARY, StructType.fromDDL(f"date string, {columns_ddl}")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = warehouse.table(LIVE_DAILY_SUMMARY.name)
        is_first_attempt = existing.filter(col("last_batch") == batch_id).isEmpty()
        daily_updates = batch_df.groupBy("date").agg(
            count(when(col("is_new") & is_first_attempt, col("userid"))).alias(
                "active_users"
            ),
            *(F.max(metric).alias(metric) for metric in DAILY_TOTALS),
            lit(batch_id).alias("last_batch"),
        )
        summary = (
            union_by_name([existing, daily_updates])
            .groupBy("date")
            .agg(
                F.sum("active_users").alias("active_users"),
                *(
                    max_by(column, "last_batch").alias(column)
                    for column in (*DAILY_TOTALS, "last_batch")
                ),
            )
        )
        warehouse.replace(LIVE_DAILY_SUMMARY, summary)

    return start_streaming_job(
        warehouse, LIVE_DAILY_SUMMARY.name, updates, write_batch, every
    )


def keep_weekly_leaders(
    warehouse: Warehouse,
    activity: DataFrame,
    every: str | None = None,
    places: int = 10,
) -> StreamingQuery:
    """Maintain each week's top users by AI code lines in ``weekly_leaders``.

    A correction can lower a leader's total and promote any other user, so ``weekly_codelines`` stores all totals.
    """
    totals = (
        filter_valid_user_rows(activity.filter(ai_codelines().isNotNull()), ACTIVITY)
        .groupBy(week_start("report_day").alias("week_start"), "userid")
        .agg(F.sum(ai_codelines()).alias("ai_codelines"))
    )
    WEEKLY_CODELINES.ensure(warehouse, totals.schema)
    warehouse.ensure(WEEKLY_LEADERS, totals.withColumn("place", lit(1)).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df, "changes", warehouse.spark)
        WEEKLY_CODELINES.add(warehouse, changes, batch_id)
        affected_weeks = warehouse.table(WEEKLY_CODELINES.name).filter(
            build_partition_filter(changes, "week_start")
        )
        ranked = top_n_per_group(
            affected_weeks, "week_start", [desc("ai_codelines"), asc("userid")], places
        )
        warehouse.replace_partitions(WEEKLY_LEADERS, ranked)

    return start_streaming_job(
        warehouse, WEEKLY_LEADERS.name, totals, write_batch, every
    )


def keep_monthly_balances(
    warehouse: Warehouse,
    credits: DataFrame,
    every: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> StreamingQuery:
    """Maintain credits, overage cost and latest tier per user and month in ``monthly_balances``."""
    balances = (
        filter_valid_user_rows(credits, CREDITS)
        .groupBy("userid", month_number("report_day").alias("month"))
        .agg(
            amount_sum_or_zero("credits_used").alias("credits"),
            policy.overage_cost("nvl(sum(overage_credits_used), 0)").alias(
                "overage_cost_usd"
            ),
            F.max("report_day").alias("last_day"),
            latest_tier().alias("last_tier"),
        )
        .select(
            "userid",
            year_month(),
            "credits",
            "overage_cost_usd",
            "last_day",
            "last_tier",
        )
    )
    MONTHLY_BALANCES.ensure(warehouse, balances.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df, "changes", warehouse.spark)
        MONTHLY_BALANCES.add(warehouse, changes, batch_id)

    return start_streaming_job(
        warehouse, MONTHLY_BALANCES.name, balances, write_batch, every
    )

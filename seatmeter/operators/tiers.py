"""Subscription tiers over time.

Window functions run on daily per-user data rather than raw report rows, so the date range bounds their partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from seatmeter.functions.dates import month_number, year_month
from seatmeter.functions.numbers import ai_codelines, amount_sum_or_zero, sum_or_zero
from seatmeter.functions.policy import BASE_TIER, UPPER_TIER
from seatmeter.operators.rows import filter_valid_user_rows, union_by_name
from seatmeter.schema import ACTIVITY, CREDITS


def latest_tier() -> Column:
    """Return an aggregate for the latest non-null tier by ``report_day``, breaking ties by the greatest tier value."""
    dated_tier = when(
        isnotnull("subscription_tier"), struct("report_day", "subscription_tier")
    )
    return F.max(dated_tier)["subscription_tier"]


def tier_history(credits: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 tier history. ``valid_to`` is exclusive, and null for the current period."""
    user_window = Window.partitionBy("userid")
    ordered_window = user_window.orderBy("report_day")
    period_starts = (
        filter_valid_user_rows(
            credits.filter(col("subscription_tier").isin(BASE_TIER, UPPER_TIER)),
            CREDITS,
        )
        .groupBy("userid", "report_day")
        .agg(_highest_tier().alias("subscription_tier"))
        .select(
            "*",
            lag("subscription_tier").over(ordered_window).alias("previous_tier"),
            (row_number().over(ordered_window) - 1).alias("days_before"),
            count("*").over(user_window).alias("all_days"),
        )
        .filter("subscription_tier IS DISTINCT FROM previous_tier")
    )
    next_period_offset = coalesce(lead("days_before").over(ordered_window), "all_days")
    return period_starts.select(
        "userid",
        col("report_day").alias("valid_from"),
        lead("report_day").over(ordered_window).alias("valid_to"),
        "subscription_tier",
        "previous_tier",
        (next_period_offset - col("days_before")).alias("reported_days"),
    )


def activity_by_tier(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Aggregate monthly activity by each user's tier as of the activity date.

    Activity and tier records are unioned into one timeline per user, and the tier is forward-filled.
    """
    daily_activity = (
        filter_valid_user_rows(activity, ACTIVITY)
        .groupBy("userid", "report_day")
        .agg(count("*").alias("rows"), F.sum(ai_codelines()).alias("lines"))
    )
    daily_tiers = (
        filter_valid_user_rows(credits.filter("subscription_tier IS NOT NULL"), CREDITS)
        .select("userid", "report_day", "subscription_tier")
        .distinct()
    )
    # Within a day, tier rows sort ascending and before the activity row, which therefore gets the greatest tier.
    forward_fill_window = (
        Window.partitionBy("userid")
        .orderBy("report_day", asc_nulls_last("subscription_tier"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([daily_activity, daily_tiers])
        .withColumn(
            "subscription_tier",
            last("subscription_tier", ignorenulls=True).over(forward_fill_window),
        )
        .filter(isnotnull("rows"))
        .groupBy(month_number("report_day").alias("month"), "subscription_tier")
        .agg(
            F.sum("rows").alias("activity_rows"),
            count_distinct("userid").alias("users"),
            sum_or_zero("lines").alias("ai_codelines"),
        )
        .select(
            year_month(), "subscription_tier", "activity_rows", "users", "ai_codelines"
        )
    )


def tier_upgrade_effect(
    activity: DataFrame, credits: DataFrame, window_days: int = 14
) -> DataFrame:
    """Sum credits, overage and chat code lines for ``window_days`` before and starting on each user's first upgrade."""
    billing_df = filter_valid_user_rows(credits, CREDITS).select(
        "userid",
        "report_day",
        "subscription_tier",
        "credits_used",
        "overage_credits_used",
    )
    usage_df = filter_valid_user_rows(
        activity.filter("chat_aicodelines != 0"), ACTIVITY
    )
    daily_totals = (
        union_by_name(
            [billing_df, usage_df.select("userid", "report_day", "chat_aicodelines")]
        )
        .groupBy("userid", "report_day")
        .agg(
            _highest_tier().alias("tier"),
            F.sum("credits_used").alias("credits"),
            F.sum("overage_credits_used").alias("overage"),
            F.sum("chat_aicodelines").alias("chat_lines"),
        )
    )
    user_window = Window.partitionBy("userid")
    first_base_day = F.min(when(col("tier") == BASE_TIER, col("report_day"))).over(
        user_window
    )
    is_upgraded = (col("tier") == UPPER_TIER) & (
        col("report_day") > col("first_base_day")
    )
    days_since_upgrade = datediff("report_day", "upgrade_day")
    period_filters = {
        "before": days_since_upgrade < 0,
        "after": days_since_upgrade >= 0,
    }
    agg_funcs = {
        "credits": amount_sum_or_zero,
        "overage": amount_sum_or_zero,
        "chat_lines": sum_or_zero,
    }
    return (
        daily_totals.withColumn("first_base_day", first_base_day)
        .withColumn(
            "upgrade_day", F.min(when(is_upgraded, col("report_day"))).over(user_window)
        )
        .filter(days_since_upgrade.between(-window_days, window_days - 1))
        .groupBy("userid", "upgrade_day")
        .agg(
            *(
                agg_func(when(in_period, col(column))).alias(f"{column}_{period}")
                for column, agg_func in agg_funcs.items()
                for period, in_period in period_filters.items()
            )
        )
    )


def _highest_tier() -> Column:
    """Return an aggregate for the higher of the two known tiers in a group, or null if neither is present."""
    tier = col("subscription_tier")
    return when(bool_or(tier == UPPER_TIER), UPPER_TIER).when(
        bool_or(tier == BASE_TIER), BASE_TIER
    )

"""Data quality checks for the reports: invalid rows, duplicates, delivery delays, gaps and reconciliation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    isnull,
    lead,
    lit,
    lower,
    struct,
    when,
)

from seatmeter.functions.dates import report_day, utc_day
from seatmeter.functions.ids import clean_id, is_blank_id
from seatmeter.functions.numbers import amount_sum_or_zero
from seatmeter.functions.policy import BASE_TIER, UPPER_TIER
from seatmeter.operators.ranking import standings
from seatmeter.operators.rows import (
    filter_valid_dates,
    filter_valid_user_rows,
    apply_to_both_families,
    union_by_name,
)
from seatmeter.schema import (
    ACTIVITY,
    CREDIT_REPORTING_START,
    CREDITS,
    REPORT_KEY,
    ReportFamily,
)
from seatmeter.storage.scratch import materialize


def build_quality_rules(family: ReportFamily) -> dict[str, Column]:
    """Return the quality rules the views rely on for ``family``, mapping each name to its violation condition."""
    common_rules = {
        "bad_date": report_day(family).isNull(),
        "blank_userid": is_blank_id(),
        "untidy_userid": ~clean_id().isin(lit(""), col("userid")),
    }
    if family is ACTIVITY:
        return common_rules | {
            "missing_codelines": isnull("chat_aicodelines")
            | isnull("inline_aicodelines"),
            "accepted_over_suggested": col("inline_acceptancecount")
            > col("inline_suggestionscount"),
        }
    return common_rules | {
        "negative_credits": col("credits_used") < 0,
        "overage_while_disabled": (col("overage_credits_used") > 0)
        & (lower("overage_enabled") == "false"),
    }


def report_quality_checks(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Count the rows that violate each rule from :func:`build_quality_rules`, scanning each report once."""

    def count_violations(report: DataFrame, family: ReportFamily) -> DataFrame:
        rules = build_quality_rules(family)
        counts = (
            count_if(is_violated).alias(rule) for rule, is_violated in rules.items()
        )
        return (
            report.agg(count("*").alias("total_rows"), *counts)
            .unpivot("total_rows", list(rules), "rule", "failing_rows")
            .select(
                lit(family.table).alias("table_name"),
                "rule",
                "failing_rows",
                "total_rows",
            )
        )

    return union_by_name(
        [count_violations(activity, ACTIVITY), count_violations(credits, CREDITS)]
    )


def redelivery_overcount(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Compare each account's row and message counts in the views with counts using only the latest row per key."""

    def compute_overcount(report: DataFrame, family: ReportFamily) -> DataFrame:
        messages = coalesce(family.messages, lit(0))
        key_stats = report.groupBy(*REPORT_KEY).agg(
            count("*").alias("versions"),
            (F.min(messages) != F.max(messages)).alias("revised"),
            F.sum(messages).alias("reported"),
            F.max(struct("delivered_at", messages.alias("messages"))).alias("current"),
        )
        return key_stats.groupBy("account_id").agg(
            F.sum("versions").alias("row_count"),
            F.sum(col("versions") - 1).alias("surplus_rows"),
            count_if("revised").alias("revised_keys"),
            F.sum("reported").alias("reported_messages"),
            F.sum("current.messages").alias("current_messages"),
        )

    return apply_to_both_families(activity, credits, compute_overcount)


def delivery_delays(
    activity: DataFrame, credits: DataFrame, expected_days: int = 2
) -> DataFrame:
    """Summarize the delay in days between report date and delivery for each account.

    Percentiles are exact. They are computed from a histogram of delays, so they scale to accounts of any size.
    """

    def compute_delays(report: DataFrame, family: ReportFamily) -> DataFrame:
        delay = datediff(utc_day("delivered_at"), "report_day")
        return filter_valid_dates(report, family).select(
            "account_id", "report_day", delay.alias("delay")
        )

    def compute_percentile(percentile: int) -> Column:
        return F.min(
            when(
                col("rows_so_far") * 100 >= col("account_rows") * percentile,
                col("delay"),
            )
        )

    account_window = Window.partitionBy("family", "account_id")
    return (
        apply_to_both_families(activity, credits, compute_delays)
        .groupBy("family", "account_id", "delay")
        .agg(count("*").alias("rows"), F.max("report_day").alias("latest_day"))
        .withColumn("rows_so_far", F.sum("rows").over(account_window.orderBy("delay")))
        .withColumn("account_rows", F.sum("rows").over(account_window))
        .groupBy("family", "account_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("delay") > expected_days, col("rows")).otherwise(0)).alias(
                "late_rows"
            ),
            compute_percentile(50).alias("median_delay"),
            compute_percentile(95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
            F.max("latest_day").alias("latest_day"),
        )
    )


def missing_report_days(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Find date gaps in each feed, from its first day through the latest day in its report family."""

    def get_reported_days(report: DataFrame, family: ReportFamily) -> DataFrame:
        return filter_valid_dates(
            report.select("account_id", "cloud_region", "date").distinct(), family
        ).drop("date")

    feed_keys = ["family", "account_id", "cloud_region"]
    feed_days = materialize(
        apply_to_both_families(activity, credits, get_reported_days), "feed_days"
    )
    family_end_dates = feed_days.groupBy("family").agg(
        F.max("report_day").alias("family_end")
    )
    next_day = lead("report_day").over(
        Window.partitionBy(*feed_keys).orderBy("report_day")
    )
    gap_end = coalesce(date_sub("next_day", 1), "family_end")
    return (
        feed_days.withColumn("next_day", next_day)
        .join(broadcast(family_end_dates), "family")
        .select(
            *feed_keys,
            date_add("report_day", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, "report_day").alias("gap_days"),
            isnull("next_day").alias("ongoing"),
        )
        .filter("gap_days > 0")
    )


def reconcile_reports(
    activity: DataFrame, credits: DataFrame, since: date = CREDIT_REPORTING_START
) -> DataFrame:
    """Count daily users in one or both reports, and sum the credits with and without matching activity."""
    activity_rows = filter_valid_user_rows(activity, ACTIVITY).selectExpr(
        "report_day", "userid", "true AS active", "false AS billed"
    )
    credit_rows = filter_valid_user_rows(credits, CREDITS).selectExpr(
        "report_day", "userid", "false AS active", "true AS billed", "credits_used"
    )
    is_active = col("active")
    is_billed = col("billed")
    return (
        union_by_name([activity_rows, credit_rows])
        .filter(col("report_day") >= since)
        .groupBy("report_day", "userid")
        .agg(
            bool_or("active").alias("active"),
            bool_or("billed").alias("billed"),
            F.sum("credits_used").alias("credits"),
        )
        .groupBy("report_day")
        .agg(
            count_if(is_active & is_billed).alias("users_in_both"),
            count_if(~is_billed).alias("activity_only"),
            count_if(~is_active).alias("credits_only"),
            amount_sum_or_zero(when(is_active, col("credits"))).alias(
                "matched_credits"
            ),
            amount_sum_or_zero(when(~is_active, col("credits"))).alias(
                "unmatched_credits"
            ),
        )
    )


def restated_days(
    report: DataFrame, new_records: DataFrame, family: ReportFamily
) -> DataFrame:
    """Find loaded days whose totals ``new_records`` would change, with counts of duplicate and late-arriving rows.

    A new record is ``repeated`` if its key appears in the report or an earlier new record, and ``late`` otherwise.
    """
    messages = coalesce(family.messages, lit(0))
    new_rows = materialize(
        filter_valid_dates(new_records, family).select(
            *REPORT_KEY, messages.alias("new")
        ),
        "new_records",
    )
    # Broadcast the affected dates (bounded by the date range) to avoid shuffling the rest of the history.
    existing_rows = report.join(
        broadcast(new_rows.select("date").distinct()), "date", "semi"
    )
    key_stats = (
        union_by_name(
            [existing_rows.select(*REPORT_KEY, messages.alias("old")), new_rows]
        )
        .groupBy(*REPORT_KEY)
        .agg(
            *(
                expr(f"{agg}({side}) AS {agg}_{side}")
                for agg in ("count", "sum")
                for side in ("old", "new")
            )
        )
    )
    daily_stats = key_stats.groupBy("date").agg(
        F.sum("count_old").alias("rows_before"),
        count_if(col("count_old") == 0).alias("late_rows"),
        (F.sum("count_new") - count_if(col("count_old") == 0)).alias("repeated_rows"),
        F.sum("sum_old").alias("messages_before"),
        F.sum("sum_new").alias("messages_added"),
    )
    return (
        filter_valid_dates(daily_stats, family)
        .filter("rows_before > 0")
        .select(
            lit(family.name).alias("family"), "report_day", *daily_stats.columns[1:]
        )
    )


def early_credit_outliers(
    credits: DataFrame, since: date = CREDIT_REPORTING_START, percentile: int = 99
) -> DataFrame:
    """Count the ``PRO`` rows per day whose credits exceed the exact ``percentile`` of all ``PRO_PLUS`` rows.

    Early ``PRO`` credits were heavily over-metered, so the reliable ``PRO_PLUS`` values serve as the baseline.
    """
    valid_credits = filter_valid_dates(
        credits.filter("credits_used IS NOT NULL"), CREDITS
    ).filter(col("report_day") >= since)
    threshold = (
        standings(
            valid_credits.filter(col("subscription_tier") == UPPER_TIER), "credits_used"
        )
        .filter(col("above") * 100 <= col("total") * (100 - percentile))
        .agg(F.min("credits_used"))
        .scalar()
    )
    is_outlier = coalesce(col("credits_used") > col("threshold"), lit(False))
    return (
        valid_credits.filter(col("subscription_tier") == BASE_TIER)
        .withColumn("threshold", threshold)
        .groupBy("report_day", "threshold")
        .agg(
            count("*").alias("pro_rows"),
            count_if(is_outlier).alias("outlier_rows"),
            amount_sum_or_zero(when(is_outlier, col("credits_used"))).alias(
                "outlier_credits"
            ),
            amount_sum_or_zero(when(~is_outlier, col("credits_used"))).alias(
                "other_credits"
            ),
        )
    )

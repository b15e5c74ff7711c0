"""User engagement metrics: active users, retention and feature adoption.

These analyses first aggregate each user to their active days, weeks or months. Spark partially aggregates before
the shuffle, and the result is bounded by the number of calendar periods, so even skewed user IDs stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    arrays_zip,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    first,
    grouping,
    inline,
    lag,
    lead,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    weekday,
    when,
)

from seatmeter.functions.dates import (
    WORKING_DAYS_PER_WEEK,
    month_number,
    week_number,
    week_start,
    year_month,
)
from seatmeter.functions.numbers import (
    ai_codelines,
    amount_sum_or_zero,
    percent,
    ratio,
    sum_or_zero,
)
from seatmeter.functions.policy import STANDARD_POLICY, Policy
from seatmeter.operators.rows import filter_valid_user_rows
from seatmeter.schema import (
    ACTIVITY,
    COUNT_TYPE,
    CREDITS,
    FEATURE_ACCEPTANCES,
    FEATURE_USES,
)
from seatmeter.storage.scratch import materialize

INACTIVE = "Inactive"


def feature_adoption(activity: DataFrame) -> DataFrame:
    """Compute monthly adoption, usage and acceptance metrics for each feature."""
    counters = [*FEATURE_USES.values(), *FEATURE_ACCEPTANCES.values()]
    grouped_by_month = (
        filter_valid_user_rows(activity, ACTIVITY)
        .groupBy(month_number("report_day").alias("month"), "userid")
        .agg(
            *(F.sum(counter).alias(counter) for counter in counters),
            *(
                bool_or(col(usage_col) > 0).alias(f"used_{feature}")
                for feature, usage_col in FEATURE_USES.items()
            ),
        )
        .groupBy("month")
    )

    def build_feature_metrics(feature: str) -> Column:
        acceptance_col = FEATURE_ACCEPTANCES.get(feature)
        return struct(
            lit(feature).alias("feature"),
            count_if(f"used_{feature}").alias("users"),
            sum_or_zero(FEATURE_USES[feature]).alias("uses"),
            (
                sum_or_zero(acceptance_col)
                if acceptance_col
                else lit(None).cast(COUNT_TYPE)
            ).alias("accepted"),
        )

    return (
        grouped_by_month.agg(
            count("*").alias("month_users"),
            array(*map(build_feature_metrics, FEATURE_USES)).alias("features"),
        )
        .select(year_month(), "month_users", inline("features"))
        .select(
            "year_month",
            "feature",
            "users",
            percent("users", "month_users").alias("adoption_pct"),
            "uses",
            "accepted",
            percent("accepted", "uses").alias("acceptance_pct"),
        )
    )


def rolling_active_users(
    activity: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active user counts for every calendar day over the trailing ``windows``, given in days.

    A user is in a window if their latest active day falls within it, so each active day counts until the user's
    next one. Visits with the same day and gap to the next visit are aggregated before being exploded into days.
    """
    min_window = min(windows)
    max_window = max(windows)
    active_days = _collect_active_periods(activity, col("report_day"), "userid")
    visits = active_days.select(
        inline(
            arrays_zip(
                col("periods").alias("day"),
                _drop_first_element("periods").alias("next_day"),
            )
        )
    )
    counts = (
        visits.groupBy(
            "day", least(datediff("next_day", "day"), lit(max_window)).alias("wait")
        )
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("wait") - 1)))
        .groupBy(date_add("day", "age").alias("report_day"))
        .agg(
            bool_or(col("age") == 0).alias("observed"),
            *(
                sum_or_zero(when(col("age") < size, col("users"))).alias(
                    f"users_{size}d"
                )
                for size in windows
            ),
        )
    )
    stickiness = ratio(f"users_{min_window}d", f"users_{max_window}d")
    return _fill_missing_periods(counts, "report_day").withColumn(
        "stickiness", stickiness
    )


def weekly_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    counts = (
        _collect_active_periods(activity, week_start("report_day"), "userid")
        .select(
            col("periods")[0].alias("cohort_week"), explode("periods").alias("week")
        )
        .groupBy("cohort_week", "week")
        .agg(lit(True).alias("observed"), count("*").alias("active_users"))
    )
    return (
        _fill_missing_periods(
            counts, "week", "cohort_week", step=expr("INTERVAL 7 DAYS")
        )
        .select(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
            first("active_users")
            .over(Window.partitionBy("cohort_week").orderBy("week"))
            .alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention_pct", percent("active_users", "cohort_users"))
    )


def monthly_user_growth(activity: DataFrame) -> DataFrame:
    """Count active users (new, retained and returned) and churned users per account and month."""
    month = col("month")
    is_active = array_contains("periods", month)
    was_active = array_contains("periods", month - 1)
    is_first_month = month == col("periods")[0]
    counts = (
        _collect_active_periods(
            activity, month_number("report_day"), "account_id", "userid"
        )
        .withColumn(
            "month",
            explode(
                array_union("periods", transform("periods", lambda period: period + 1))
            ),
        )
        .groupBy("account_id", "month")
        .agg(
            bool_or(is_active).alias("observed"),
            count_if(is_active).alias("active_users"),
            count_if(is_first_month).alias("new_users"),
            count_if(is_active & was_active).alias("retained_users"),
            count_if(is_active & ~was_active & ~is_first_month).alias("returned_users"),
            count_if(~is_active).alias("lost_users"),
        )
    )
    return _fill_missing_periods(counts, "month", "account_id").select(
        "account_id",
        year_month(),
        "active_users",
        "new_users",
        "retained_users",
        "returned_users",
        "lost_users",
    )


def activity_streaks(activity: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive working days, including the longest (earliest on ties)."""
    working_day = when(weekday("report_day") < WORKING_DAYS_PER_WEEK, col("report_day"))
    working_day_number = week_number("day") * WORKING_DAYS_PER_WEEK + weekday("day")
    # Gaps and islands: the working day number minus its array position is constant within a streak.
    streaks = (
        _collect_active_periods(activity, working_day, "userid")
        .select("userid", posexplode("periods").alias("position", "day"))
        .groupBy("userid", working_day_number - col("position"))
        .agg(
            count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    longest_streak = F.min(struct(-col("days"), "first_day", "last_day"))
    return streaks.groupBy("userid").agg(
        F.sum("days").alias("working_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        longest_streak["first_day"].alias("longest_start"),
        longest_streak["last_day"].alias("longest_end"),
    )


def segment_transitions(
    activity: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count month-over-month user transitions between segments.

    A user's monthly segment is based on their AI code lines per active day.
    """
    active_days = bit_count(bit_or(expr("shiftleft(1L, day(report_day))")))
    month = col("month")
    user_window = Window.partitionBy("userid").orderBy("month")
    user_months = (
        filter_valid_user_rows(activity, ACTIVITY)
        .groupBy("userid", month_number("report_day").alias("month"))
        .agg((sum_or_zero(ai_codelines()) / active_days).alias("lines_per_day"))
        .withColumn("segment", policy.segment("lines_per_day"))
        .select(
            "month",
            "segment",
            when(
                lag(month).over(user_window) == month - 1,
                lag("segment").over(user_window),
            ).alias("previous"),
            lead(month).over(user_window).eqNullSafe(month + 1).alias("continues"),
        )
    )
    # This aggregation leaves at most 24 rows per month, so the unpartitioned windows stay small.
    transition_counts = (
        user_months.groupBy("month", "previous", "segment", "continues")
        .agg(count("*").alias("users"))
        .withColumn("has_month_before", month > F.min(month).over(Window.partitionBy()))
        .withColumn("has_month_after", month < F.max(month).over(Window.partitionBy()))
    )

    def build_transition(to_month: Column, source: Column, target: Column) -> Column:
        return struct(
            to_month.alias("month"),
            source.alias("from_segment"),
            target.alias("to_segment"),
        )

    segment = col("segment")
    inactive = lit(INACTIVE)
    inflow = when(
        col("has_month_before"),
        build_transition(month, coalesce("previous", inactive), segment),
    )
    churn = when(
        col("has_month_after") & ~col("continues"),
        build_transition(month + 1, segment, inactive),
    )
    return (
        transition_counts.select(inline(array_compact(array(inflow, churn))), "users")
        .groupBy(year_month(), "from_segment", "to_segment")
        .agg(F.sum("users").alias("users"))
    )


def client_overlap(credits: DataFrame) -> DataFrame:
    """Aggregate monthly users, credits and messages by client mix: IDE only, CLI only, both or unknown."""
    used_ide, used_cli = (
        bool_or(lower("client_type") == client) for client in ("ide", "cli")
    )
    client_mix = (
        when(used_ide & used_cli, "both")
        .when(used_ide, "ide_only")
        .when(used_cli, "cli_only")
        .otherwise("unknown")
    )
    return (
        filter_valid_user_rows(credits, CREDITS)
        .groupBy(month_number("report_day").alias("month"), "userid")
        .agg(
            client_mix.alias("client_mix"),
            F.sum("credits_used").alias("credits"),
            F.sum("total_messages").alias("messages"),
        )
        .groupBy(year_month(), "client_mix")
        .agg(
            count("*").alias("users"),
            amount_sum_or_zero("credits").alias("credits"),
            sum_or_zero("messages").alias("messages"),
        )
    )


def client_version_adoption(activity: DataFrame) -> DataFrame:
    """Compute weekly users per client version and their share of that client's users.

    Users who upgrade during a week count toward both versions, so the shares can sum to more than 100%.
    """
    group_cols = ["week_start", "client_type"]
    counts = (
        filter_valid_user_rows(activity, ACTIVITY)
        .withColumn("week_start", week_start("report_day"))
        .groupingSets(
            [group_cols, [*group_cols, "client_version"]], *group_cols, "client_version"
        )
        .agg(
            count_distinct("userid").alias("users"),
            (grouping("client_version") == 1).alias("is_total"),
        )
    )
    counts = materialize(counts, "version_users")
    totals = counts.filter("is_total").selectExpr(
        "week_start AS week", "client_type AS client", "users AS client_users"
    )
    return (
        counts.filter("NOT is_total")
        .join(totals, expr("week_start = week AND client_type <=> client"))
        .select(
            *group_cols,
            "client_version",
            "users",
            percent("users", "client_users").alias("share_pct"),
        )
    )


def _collect_active_periods(
    activity: DataFrame, period: Column, *keys: str
) -> DataFrame:
    """Collect each key's distinct non-null ``period`` values into an ascending ``periods`` array."""
    return (
        filter_valid_user_rows(activity, ACTIVITY)
        .groupBy(*keys)
        .agg(sort_array(collect_set(period)).alias("periods"))
    )


def _drop_first_element(array_col: str) -> Column:
    return F.slice(array_col, 2, F.size(array_col))


def _fill_missing_periods(
    counts: DataFrame, period_col: str, *keys: str, step: Column | None = None
) -> DataFrame:
    """Zero-fill ``counts`` from each key's first period through the last ``observed`` period across all keys."""
    counts = materialize(counts, "period_counts")
    calendar = (
        counts.groupBy(*keys)
        .agg(F.min(period_col).alias("first"))
        .withColumn("last", counts.filter("observed").agg(F.max(period_col)).scalar())
        .select(*keys, explode(sequence("first", "last", step)).alias(period_col))
    )
    return calendar.join(counts.drop("observed"), [*keys, period_col], "left").fillna(0)

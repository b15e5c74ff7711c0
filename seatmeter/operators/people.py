"""Per-user metrics across both reports, grouped by normalized user ID."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, isnotnull, lit, size

from seatmeter.functions.dates import report_day
from seatmeter.functions.ids import clean_id
from seatmeter.functions.numbers import (
    ai_codelines,
    amount_sum_or_zero,
    percent,
    sum_or_zero,
)
from seatmeter.functions.policy import STANDARD_POLICY, Policy
from seatmeter.operators.names import with_directory_names
from seatmeter.operators.ranking import with_rank
from seatmeter.operators.rows import filter_valid_user_rows, union_by_name
from seatmeter.operators.tiers import latest_tier
from seatmeter.schema import ACTIVITY, COUNT_TYPE, CREDITS
from seatmeter.storage.scratch import materialize


def user_scorecard(
    activity: DataFrame,
    credits: DataFrame,
    directory: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return each user's name, active days, code output, spend and rank by AI code lines. Ties share a rank."""
    activity_metrics = activity.select(
        "userid",
        report_day(ACTIVITY).alias("report_day"),
        ai_codelines().alias("ai_codelines"),
        "inline_acceptancecount",
        "inline_suggestionscount",
    )
    user_metrics = materialize(
        union_by_name(
            [
                activity_metrics,
                credits.select("userid", "credits_used", "overage_credits_used"),
            ]
        )
        .groupBy(clean_id().alias("user_id"))
        .agg(
            # collect_set avoids the second shuffle of a distinct count; its size is bounded by the date range.
            size(collect_set("report_day")).cast(COUNT_TYPE).alias("active_days"),
            F.max("report_day").alias("last_day"),
            sum_or_zero("ai_codelines").alias("ai_codelines"),
            percent(
                "nvl(sum(inline_acceptancecount), 0)", "sum(inline_suggestionscount)"
            ).alias("acceptance_pct"),
            amount_sum_or_zero("credits_used").alias("credits"),
            policy.overage_cost("nvl(sum(overage_credits_used), 0)").alias(
                "overage_cost_usd"
            ),
        ),
        "people",
    ).filter("user_id != ''")
    return with_directory_names(
        with_rank(user_metrics, "ai_codelines", "code_rank"), directory
    ).select("user_id", "username", *user_metrics.columns[1:], "code_rank")


def idle_seats(
    activity: DataFrame,
    credits: DataFrame,
    directory: DataFrame,
    as_of: date,
    days: int = 30,
) -> DataFrame:
    """Find subscribers with no rows in either report during the ``days`` days before ``as_of``."""
    activity_rows = filter_valid_user_rows(activity, ACTIVITY).select(
        "userid", "report_day"
    )
    credit_rows = filter_valid_user_rows(credits, CREDITS).selectExpr(
        "userid", "report_day", "subscription_tier", "true AS billed"
    )
    idle_users = (
        union_by_name([activity_rows, credit_rows])
        .filter(col("report_day") < as_of)
        .groupBy(clean_id().alias("user_id"))
        .agg(
            F.max("report_day").alias("last_day"),
            latest_tier().alias("last_tier"),
            F.max("billed").alias("billed"),
        )
        .filter(
            col("billed")
            & (col("user_id") != "")
            & (col("last_day") < as_of - timedelta(days))
        )
    )
    return idle_users.join(
        directory.select("user_id", lit(True).alias("listed")), "user_id", "left"
    ).select(
        "user_id",
        "last_day",
        datediff(lit(as_of), "last_day").alias("idle_days"),
        "last_tier",
        isnotnull("listed").alias("in_directory"),
    )

"""Forecast each account's daily credits as the account's level times a weekly seasonality shared by all accounts.

Medians are used throughout, so missing, duplicated or incorrectly metered days do not skew the forecast.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    datediff,
    explode,
    expr,
    floor,
    get,
    lit,
    median,
    percentile,
    sequence,
    weekday,
)

from seatmeter.functions.numbers import amount_sum_or_zero
from seatmeter.operators.rows import filter_valid_dates, union_by_name
from seatmeter.schema import CREDITS
from seatmeter.storage.scratch import materialize

# Weights of the weeks before the cutoff, most recent first.
WEEK_WEIGHTS = (1.0, 0.8, 0.64, 0.51)

# Weighted percentiles require integer weights.
_WEIGHT_RESOLUTION = 10_000


def credit_forecast(
    credits: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual credits for ``horizon_days`` starting on ``cutoff``, for each account seen before it.

    The forecast uses only data before the cutoff, so the same call works for both planning and backtesting.
    """
    first_day = cutoff - timedelta(weeks=len(WEEK_WEIGHTS))
    last_day = cutoff + timedelta(horizon_days - 1)
    calendar = _account_calendar(credits, cutoff, first_day, last_day)
    history = calendar.filter(col("report_day") < cutoff)
    seasonality = broadcast(_weekly_seasonality(history))
    weeks_ago = floor((datediff(lit(cutoff), "report_day") - 1) / 7).cast("int")
    # Down-weight low-volume weekdays, which carry little information about an account's level.
    weight = ceil(
        get(lit(list(WEEK_WEIGHTS)), weeks_ago) * col("share") * _WEIGHT_RESOLUTION
    )
    levels = (
        history.join(seasonality, "weekday")
        .groupBy("account_id")
        .agg(
            percentile(col("credits") / col("share"), 0.5, weight).alias(
                "weekly_credits"
            )
        )
    )
    return (
        calendar.filter(col("report_day") >= cutoff)
        .join(seasonality, "weekday", "left")
        .join(levels, "account_id", "left")
        .withColumn("forecast_credits", expr("greatest(weekly_credits * share, 0)"))
        .selectExpr(
            "account_id", "report_day", "forecast_credits", "credits AS actual_credits"
        )
    )


def _account_calendar(
    credits: DataFrame, cutoff: date, first_day: date, last_day: date
) -> DataFrame:
    """Return daily credits over a date range, zero-filling missing days, for accounts with a row before the cutoff."""
    totals = credits.groupBy("account_id", "date").agg(
        F.sum("credits_used").alias("credits")
    )
    daily_totals = materialize(
        filter_valid_dates(totals, CREDITS).drop("date"), "account_days"
    )
    date_spine = (
        daily_totals.filter(col("report_day") < cutoff)
        .select("account_id", lit(True).alias("expected"))
        .distinct()
        .withColumn("report_day", explode(sequence(lit(first_day), lit(last_day))))
    )
    return (
        union_by_name([date_spine, daily_totals])
        .groupBy("account_id", "report_day")
        .agg(
            bool_or("expected").alias("expected"),
            amount_sum_or_zero("credits").alias("credits"),
        )
        .filter("expected")
        .withColumn("weekday", weekday("report_day"))
    )


def _weekly_seasonality(history: DataFrame) -> DataFrame:
    """Return each weekday's typical ``share`` of weekly credits: at most seven rows, omitting idle weekdays."""
    return (
        history.groupBy("weekday", "report_day")
        .agg(F.sum("credits").alias("credits"))
        .groupBy("weekday")
        .agg(median("credits").cast("decimal(38,3)").alias("typical"))
        .filter("typical > 0")
        .selectExpr(
            "weekday", "double(typical) / double(sum(typical) OVER ()) AS share"
        )
    )

"""Approximate aggregations using fixed-size sketches, computed in one scan without shuffling raw rows or IDs."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    trunc,
    xxhash64,
)

from seatmeter.functions.dates import month_number, week_start, year_month
from seatmeter.operators.rows import filter_valid_dates, filter_valid_user_rows
from seatmeter.schema import ACTIVITY, AMOUNT_TYPE, COUNT_TYPE, CREDITS

# 2^14 registers take 8 KB and give a standard error of 0.8%.
_LOG_REGISTERS = 14
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of the total row count.
_COUNT_ERROR_TIMES_COUNTERS = 3.5
# A KLL sketch of this size has a normalized rank error of at most about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384
_SALT_BUCKETS = 512


def daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of user IDs per ``report_day``."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("userid"), _LOG_REGISTERS)
    return (
        filter_valid_user_rows(activity, ACTIVITY)
        .groupBy("report_day")
        .agg(sketch.alias("sketch"))
    )


def approx_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week, month and overall from the output of :func:`daily_user_sketches`."""
    periods = {
        "day": col("report_day"),
        "week": week_start("report_day"),
        "month": trunc("report_day", "month"),
        "all": lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(periods)
        .unpivot(["report_day", "sketch"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("report_day")).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"),
        )
        .drop("period")
    )


def approx_credit_percentiles(credits: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of credits per row, by month and tier, without interpolation."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    # Store amounts in the sketch as integer hundredths to avoid rounding.
    scaled_credits = (col("credits_used") * 100).cast(COUNT_TYPE)
    estimates = (
        (kll_sketch_get_quantile_bigint("sketch", lit(quantile)) * Decimal("0.01"))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        _with_salt(
            filter_valid_dates(credits.filter("credits_used IS NOT NULL"), CREDITS)
        )
        .groupBy(month_number("report_day").alias("month"), "subscription_tier", "lane")
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_bigint(scaled_credits, _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("month", "subscription_tier")
        .agg(
            F.sum("rows").alias("row_count"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(year_month(), "subscription_tier", "row_count", *estimates)
    )


def approx_heavy_users(activity: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every user ID with at least ``min_share`` of the rows, and none with under half that."""
    max_error = min_share / 4
    threshold = min_share - max_error
    num_counters = math.ceil(_COUNT_ERROR_TIMES_COUNTERS / max_error)
    max_candidates = math.ceil(1 / (threshold - max_error))
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_candidates})"
    return (
        _with_salt(activity.select("userid").dropna())
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(userid, {num_counters}) AS sketch"),
        )
        .groupBy(lit("all lanes"))
        .agg(expr(top_k_sql).alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(inline("frequent").alias("userid", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * threshold)
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a per-partition salt as ``lane`` for two-stage aggregation, so no single task merges every sketch."""
    return df.withColumn("lane", spark_partition_id() % _SALT_BUCKETS)

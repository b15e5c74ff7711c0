"""Estimate each tier's baseline credit range by iteratively removing outliers until none remain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    log,
    sqrt,
    when,
)

from seatmeter.functions.numbers import ratio
from seatmeter.storage.scratch import materialize

# If nine of ten values are equal, the tenth is exactly three standard deviations out. Rounding must not clip it.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def clipped_credit_baseline(credits: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return the range and mean of each tier's positive credits after sigma clipping on a log scale.

    The report is scanned once and aggregated to a count per tier and amount. Each iteration reads only those counts.
    """
    amount_counts = materialize(
        credits.filter("credits_used > 0")
        .groupBy("subscription_tier", "credits_used")
        .agg(count("*").alias("rows")),
        "credit_amounts",
    ).withColumn("log_credits", log("credits_used"))
    tier_stats = amount_counts.groupBy(col("subscription_tier").alias("tier")).agg(
        F.sum("rows").alias("row_count"),
        lit(0).alias("rounds"),
        F.sum("rows").alias("kept_rows"),
        F.min("credits_used").alias("lowest_kept"),
        F.max("credits_used").alias("highest_kept"),
        (F.sum(col("rows") * col("log_credits")) / F.sum("rows")).alias("center"),
        lit(float("inf")).alias("reach"),
    )
    # The initial threshold is infinite, so the first pass removes nothing and only computes the standard deviation.
    tier_stats = _clip(amount_counts, tier_stats, n_sigma)
    while True:
        tier_stats = materialize(
            _clip(amount_counts, tier_stats, n_sigma), "tier_ranges"
        )
        if tier_stats.filter("lost_rows").isEmpty():
            return tier_stats.withColumnRenamed("tier", "subscription_tier").drop(
                "lost_rows", "center", "reach"
            )


def _clip(amount_counts: DataFrame, tier_stats: DataFrame, n_sigma: float) -> DataFrame:
    """Filter to the amounts within ``reach`` of each tier's ``center``, then recompute both from the remaining rows."""
    # Moments about the previous center are numerically stable even when all values are close together.
    offset = col("log_credits") - col("center")
    row_count = col("rows")
    mean_offset = F.sum(row_count * offset) / F.sum(row_count)
    variance = greatest(
        F.sum(row_count * offset * offset) / F.sum(row_count)
        - mean_offset * mean_offset,
        lit(0.0),
    )
    threshold = sqrt(variance) * n_sigma * _ROUNDING_TOLERANCE_FACTOR
    all_equal = F.min("log_credits") == F.max("log_credits")
    has_clipped_rows = F.sum(row_count) < first("kept_rows")
    return (
        amount_counts.join(tier_stats, expr("subscription_tier <=> tier"))
        .filter(
            expr("credits_used BETWEEN lowest_kept AND highest_kept")
            & (F.abs(offset) <= col("reach"))
        )
        .groupBy("tier", "row_count")
        .agg(
            has_clipped_rows.alias("lost_rows"),
            (first("rounds") + has_clipped_rows.cast("int")).alias("rounds"),
            F.sum(row_count).alias("kept_rows"),
            F.min("credits_used").alias("lowest_kept"),
            F.max("credits_used").alias("highest_kept"),
            ratio("sum(credits_used * rows)", "sum(rows)").alias("mean_kept"),
            (first("center") + mean_offset).alias("center"),
            when(all_equal, float("inf")).otherwise(threshold).alias("reach"),
        )
    )

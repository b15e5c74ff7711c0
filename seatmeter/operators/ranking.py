"""Exact ranking without a single-partition sort of all rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor, log1p, signum

from seatmeter.storage.scratch import materialize

# Values are bucketed on a log scale. Each bucket has a relative width of 0.1%, and 180,000 cover the decimal range.
_BUCKETS_PER_LOG_UNIT = 1000
# A value is frequent if it occurs in more than 1 in N rows, so there are fewer than N frequent values.
_FREQUENT_VALUE_DIVISOR = 10_000


def standings(df: DataFrame, column: str) -> DataFrame:
    """Return rank statistics for each distinct non-null value of a numeric column.

    ``ties`` counts the rows with that value, ``above`` the rows with a greater value and ``total`` all non-null rows.
    Equal values are aggregated before the shuffle. Cumulative counts are then computed within narrow buckets of
    the value range, so only a bounded number of bucket sizes is summed in a single partition.
    """
    value = col(column).cast("double")
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("ties"))
        .withColumn(
            "slice", floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
        )
    )
    descending_window = Window.orderBy(desc("slice"))
    bucket_offsets = (
        value_counts.groupBy("slice")
        .agg(F.sum("ties").alias("size"))
        .select(
            "slice",
            (F.sum("size").over(descending_window) - col("size")).alias("above_slice"),
            F.sum("size").over(Window.partitionBy()).alias("total"),
        )
    )
    offset_in_bucket = F.sum("ties").over(
        Window.partitionBy("slice").orderBy(desc(column))
    ) - col("ties")
    return value_counts.join(broadcast(bucket_offsets), "slice", "left").select(
        column, "ties", (col("above_slice") + offset_in_bucket).alias("above"), "total"
    )


def with_rank(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the descending rank of a numeric column as ``name``, dropping rows where it is null. Ties share a rank.

    Frequent values, such as zero, are ranked through a broadcast join to avoid a skewed shuffle.
    """
    ranks = materialize(standings(df, column), "standings").withColumn(
        name, col("above") + 1
    )
    hot_keys = broadcast(
        ranks.filter(col("ties") * _FREQUENT_VALUE_DIVISOR > col("total")).select(
            column, name
        )
    )
    non_skewed_df = df.join(hot_keys, column, "anti").join(
        ranks.select(column, name), column
    )
    return df.join(hot_keys, column).unionByName(non_skewed_df)


def top_n_per_group(
    df: DataFrame, group_column: str, order_by: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``place``.

    Spark applies the limit in each task before the shuffle, so a large group never lands in a single partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)

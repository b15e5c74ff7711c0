"""Common row filters and union helpers for report analyses."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from seatmeter.functions.dates import report_day
from seatmeter.functions.evaluation import once
from seatmeter.schema import ACTIVITY, CREDITS, ReportFamily


def filter_valid_dates(report: DataFrame, family: ReportFamily) -> DataFrame:
    """Keep rows with a valid ``date`` and add the parsed value as ``report_day``."""
    return report.withColumn("report_day", once(report_day(family))).filter(
        "report_day IS NOT NULL"
    )


def filter_valid_user_rows(report: DataFrame, family: ReportFamily) -> DataFrame:
    """Apply :func:`filter_valid_dates` to rows with a non-null ``userid``. Blank IDs are kept."""
    return filter_valid_dates(report.filter("userid IS NOT NULL"), family)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls.

    A union followed by a group-by can replace a join, with one shuffle and no fan-out from duplicate rows.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def apply_to_both_families(
    activity: DataFrame,
    credits: DataFrame,
    transform: Callable[[DataFrame, ReportFamily], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each report and union the results, with ``family`` as the first column."""
    return union_by_name(
        transform(report, family).select(lit(family.name).alias("family"), "*")
        for report, family in ((activity, ACTIVITY), (credits, CREDITS))
    )

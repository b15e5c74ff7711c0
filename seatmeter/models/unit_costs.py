"""Estimate the credit cost of each request type with a least squares regression per tier and month.

A single aggregation computes the means and covariances for all regressions, leaving one small linear system
to solve per row.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt

from seatmeter.functions.dates import month_number, year_month
from seatmeter.functions.policy import BASE_TIER, UPPER_TIER
from seatmeter.operators.rows import filter_valid_dates, union_by_name
from seatmeter.schema import ACTIVITY, CREDITS, REQUEST_COUNTERS
from seatmeter.session import estimate_task_slots

ROWS_PER_TASK = 200_000

_SEAT_DAY_KEY = [
    "report_day",
    "account_id",
    "cloud_region",
    "profileid",
    "userid",
    "client_type",
]
_TIERS = [BASE_TIER, UPPER_TIER]
_INPUT_COLUMNS = list(REQUEST_COUNTERS)
_TARGET = "credits"
_VARIABLES = [*_INPUT_COLUMNS, _TARGET]

# An input is treated as collinear with the others if its residual variance is within rounding error.
_VARIANCE_NOISE = 1e-11
_SQUARED_MEAN_NOISE = 1e-24


def observations(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Return mean requests and mean credits per tier for each seat, client and day present in both reports.

    Each report has about one row per key, so map-side aggregation would only buffer a whole scan task's rows in
    memory. The rows are repartitioned first instead, with the partition count scaled to the size of the reports.
    """
    n_partitions = max(
        estimate_task_slots(activity.sparkSession),
        math.ceil((activity.count() + credits.count()) / ROWS_PER_TASK),
    )
    requests = filter_valid_dates(activity, ACTIVITY).selectExpr(
        *_SEAT_DAY_KEY,
        *(
            f"nvl({counter}, 0) AS {request}"
            for request, counter in REQUEST_COUNTERS.items()
        ),
    )
    charges = filter_valid_dates(credits, CREDITS).selectExpr(
        *_SEAT_DAY_KEY,
        *(
            f"if(subscription_tier = '{tier}', double(nvl(credits_used, 0)), NULL) AS {tier}"
            for tier in _TIERS
        ),
    )
    return (
        union_by_name([requests, charges])
        .dropna(subset=_SEAT_DAY_KEY)
        .repartition(n_partitions, *_SEAT_DAY_KEY)
        .groupBy(*_SEAT_DAY_KEY)
        .agg(*(avg(column).alias(column) for column in (*_INPUT_COLUMNS, *_TIERS)))
        .unpivot(["report_day", *_INPUT_COLUMNS], _TIERS, "subscription_tier", _TARGET)
        .dropna()
    )


def credit_cost_model(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the intercept, credits per request and RMSE of each fit. All are null if the solution is not unique."""
    pairs = combinations_with_replacement(_VARIABLES, 2)
    moments = (
        observations(activity, credits)
        .groupBy("subscription_tier", month_number("report_day").alias("month"))
        .agg(
            count("*").alias("observations"),
            *(expr(f"avg({x}) AS mean_{x}") for x in _VARIABLES),
            *(
                expr(f"covar_pop({x}, {y}) AS {_covariance_column_name(x, y)}")
                for x, y in pairs
            ),
        )
    )
    explained_mean = " + ".join(
        f"{_cell_column_name(x, _TARGET)} * mean_{x}" for x in _INPUT_COLUMNS
    )
    return _solve_least_squares(moments).select(
        "subscription_tier",
        year_month(),
        "observations",
        expr(f"mean_{_TARGET} - ({explained_mean}) AS intercept"),
        *(col(_cell_column_name(x, _TARGET)).alias(f"per_{x}") for x in _INPUT_COLUMNS),
        sqrt(F.abs(_cell_column_name(_TARGET, _TARGET))).alias("rmse"),
    )


def _solve_least_squares(moments: DataFrame) -> DataFrame:
    """Run Gauss-Jordan elimination on each row's covariance matrix.

    The resulting target column holds the coefficients and the residual variance. A near-zero pivot is
    set to null, which propagates to every value derived from it.
    """
    matrix = moments.selectExpr(
        "*",
        *(
            f"{_covariance_column_name(x, y)} AS {_cell_column_name(x, y)}"
            for x in _VARIABLES
            for y in _VARIABLES
        ),
    )
    for step, x in enumerate(_INPUT_COLUMNS, start=1):
        tolerance = f"{_VARIANCE_NOISE} * {_covariance_column_name(x, x)} + {_SQUARED_MEAN_NOISE} * mean_{x} * mean_{x}"
        pivot = f"if({_cell_column_name(x, x)} > {tolerance}, {_cell_column_name(x, x)}, NULL)"
        cells = []
        for column in _VARIABLES[step:]:
            scaled = f"({_cell_column_name(x, column)} / {pivot})"
            for row in _VARIABLES:
                value = (
                    scaled
                    if row == x
                    else f"{_cell_column_name(row, column)} - {_cell_column_name(row, x)} * {scaled}"
                )
                cells.append(f"{value} AS {_cell_column_name(row, column)}")
        matrix = matrix.selectExpr(*moments.columns, *cells)
    return matrix


def _covariance_column_name(x: str, y: str) -> str:
    return "_".join(["covariance", *sorted((x, y))])


def _cell_column_name(row: str, column: str) -> str:
    return f"cell_{row}_{column}"

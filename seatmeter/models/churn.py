"""Predict the churn risk of active users with logistic regression on their recent activity.

A user is active at a cutoff if they have a row in the four weeks before it, and has churned if they have none in
the four weeks starting on it. The model is trained on the latest period whose labels are known at the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    lit,
    log,
    log1p,
    when,
)

from seatmeter.functions.quoting import literal
from seatmeter.operators.rows import filter_valid_user_rows
from seatmeter.schema import ACTIVITY
from seatmeter.storage.scratch import materialize
from seatmeter.storage.warehouse import Warehouse

CHURN_MODEL = "churn_model"
PERIOD_DAYS = 28

_FEATURE_COLUMNS = ("idle_days", "active_days", "span_days")

# A weak prior keeps the fit well-defined with short history or a single label: daily users stay, inactive users churn.
_PRIOR_SQL = f"""
    SELECT * FROM VALUES (1, {PERIOD_DAYS}, {PERIOD_DAYS}, false, 1L), ({PERIOD_DAYS}, 1, 1, true, 1L)
    AS prior({", ".join(_FEATURE_COLUMNS)}, churned, users)
"""


def build_churn_features(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return point-in-time features and the ``churned`` label for each user active at ``cutoff``.

    The features are ``idle_days`` since the last activity, ``active_days``, and the ``span_days`` those days cover.
    """
    days_ago = datediff(lit(cutoff), "report_day")
    days_before_cutoff = when(col("days_ago") > 0, col("days_ago"))
    return (
        filter_valid_user_rows(activity, ACTIVITY)
        .withColumn("days_ago", days_ago)
        .filter(col("days_ago").between(1 - PERIOD_DAYS, PERIOD_DAYS))
        .groupBy("userid")
        .agg(
            F.min(days_before_cutoff).alias("idle_days"),
            expr(
                "bit_count(bit_or(if(days_ago > 0, shiftleft(1L, days_ago), 0))) AS active_days"
            ),
            (F.max(days_before_cutoff) - F.min(days_before_cutoff) + 1).alias(
                "span_days"
            ),
            (F.min("days_ago") > 0).alias("churned"),
        )
        .filter("active_days > 0")
    )


def train_churn_model(
    warehouse: Warehouse, activity: DataFrame, cutoff: date
) -> LogisticRegressionModel:
    """Train a model on activity before ``cutoff`` and save it as the warehouse's current model."""
    # Collapse users with the same features and label into one weighted example. There are at most a few thousand
    # combinations, so training cost is independent of scale. Sorting them makes the fit deterministic.
    examples = materialize(
        build_churn_features(activity, cutoff - timedelta(PERIOD_DAYS))
        .groupBy(*_FEATURE_COLUMNS, "churned")
        .agg(count("*").alias("users"))
        .unionByName(warehouse.spark.sql(_PRIOR_SQL))
        .repartition(1)
        .sortWithinPartitions(*_FEATURE_COLUMNS, "churned", "users"),
        "churn_examples",
    )
    regression = LogisticRegression(weightCol="users", regParam=0.001)
    model = regression.fit(
        _with_features(examples).withColumn("label", col("churned").cast("double"))
    )
    location = warehouse.new_folder(CHURN_MODEL)
    model.save(location)
    warehouse.create_view(
        CHURN_MODEL,
        f"SELECT DATE '{cutoff:%Y-%m-%d}' AS cutoff, {literal(location)} AS location",
    )
    return model


def load_churn_model(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the latest successfully trained model, as referenced by the ``churn_model`` view."""
    return LogisticRegressionModel.load(warehouse.table(CHURN_MODEL).first().location)


def churn_risk(
    model: LogisticRegressionModel, activity: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``risk`` of each user active at ``cutoff``, with a ``churned`` label based on the available data."""
    scored = model.transform(_with_features(build_churn_features(activity, cutoff)))
    return scored.select(
        "userid", vector_to_array("probability")[1].alias("risk"), "churned"
    )


def _with_features(activity_stats: DataFrame) -> DataFrame:
    idle_days = col("idle_days")
    active_days = col("active_days")
    # A week of inactivity is a much stronger churn signal for a daily user than for an occasional one.
    visits_missed = (idle_days - 1) * active_days / (col("span_days") + 7)
    features = array(log(idle_days), log(active_days), log1p(visits_missed))
    return activity_stats.withColumn("features", array_to_vector(features))

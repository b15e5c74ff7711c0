"""Detect user-days that deviate from both the user's history and same-day peers, suggesting misuse or a metering fault.

Each day is described by log-scaled signals: usage of each feature, code lines, credits and credits per message.
A signal is anomalous only to the extent that it deviates from both baselines in the same direction. This avoids
flagging consistently heavy users, or holidays on which usage is low for everyone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    expr,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    when,
    zip_with,
)

from seatmeter.functions.evaluation import once
from seatmeter.functions.numbers import non_negative
from seatmeter.operators.rows import filter_valid_user_rows, union_by_name
from seatmeter.schema import ACTIVITY, CREDITS, FEATURE_USES
from seatmeter.storage.scratch import materialize

SIGNALS = (*FEATURE_USES, "code_lines", "credits", "credits_per_message")
LINE_COUNTERS = (
    "chat_aicodelines",
    "inline_aicodelines",
    "dev_generatedlines",
    "transformation_linesgenerated",
)

# Standard deviation floor (about a factor of two), so that the first use of a feature is not flagged.
_MIN_STDDEV = 0.7


def unusual_usage_days(
    activity: DataFrame,
    credits: DataFrame,
    threshold: float = 4.0,
    min_history_days: int = 5,
) -> DataFrame:
    """Return the anomaly ``score``, top contributing signal and ``is_unusual`` flag for each user and day.

    The score is the L2 norm of the per-signal scores, in standard deviations. Users with fewer than
    ``min_history_days`` prior days are compared only with their peers.
    """
    daily_signals = materialize(_daily_signals(activity, credits), "usage_signals")
    history_window = "OVER (PARTITION BY userid ORDER BY report_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_history = daily_signals.selectExpr(
        "userid",
        "report_day",
        "credits_used",
        f"count(*) {history_window} AS history_days",
        f"{_signal_array_sql('{}')} AS value",
        f"{_signal_array_sql('avg({}) ' + history_window)} AS own_mean",
        f"{_signal_array_sql('stddev({}) ' + history_window)} AS own_spread",
    )
    # One row per calendar day.
    peer_stats = daily_signals.groupBy("report_day").agg(
        expr(_signal_array_sql("avg({})")).alias("peer_mean"),
        expr(_signal_array_sql("stddev({})")).alias("peer_spread"),
    )

    def combine_z_scores(user_z: Column, peer_z: Column) -> Column:
        user_z = when(col("history_days") >= min_history_days, user_z)
        return greatest(lit(0.0), least(user_z, peer_z), -greatest(user_z, peer_z))

    signal_scores = zip_with(_z_scores("own"), _z_scores("peer"), combine_z_scores)
    top_signal_position = array_position("surprises", array_max("surprises")).cast(
        "int"
    )
    return (
        with_history.join(broadcast(peer_stats), "report_day")
        .withColumn("surprises", once(signal_scores))
        .withColumn(
            "score", sqrt(aggregate("surprises", lit(0.0), lambda acc, x: acc + x * x))
        )
        .select(
            "userid",
            "report_day",
            "score",
            (col("score") > threshold).alias("is_unusual"),
            when(
                col("score") > 0, element_at(lit(list(SIGNALS)), top_signal_position)
            ).alias("main_signal"),
            "history_days",
            "credits_used",
        )
    )


def _daily_signals(activity: DataFrame, credits: DataFrame) -> DataFrame:
    """Aggregate the signals per user and day. A signal is null if its source report has no row for that user-day."""
    usage = filter_valid_user_rows(activity, ACTIVITY).select(
        "userid",
        "report_day",
        *(
            non_negative(usage_column).alias(feature)
            for feature, usage_column in FEATURE_USES.items()
        ),
        sum(non_negative(counter).cast("double") for counter in LINE_COUNTERS).alias(
            "code_lines"
        ),
    )
    charges = filter_valid_user_rows(credits, CREDITS).select(
        "userid",
        "report_day",
        "credits_used",
        non_negative("total_messages").alias("messages"),
    )
    total_credits = F.sum("credits_used")
    log_credits = signum(total_credits) * log1p(F.abs(total_credits))
    return (
        union_by_name([usage, charges])
        .groupBy("userid", "report_day")
        .agg(
            *(
                log1p(F.sum(counter)).alias(counter)
                for counter in (*FEATURE_USES, "code_lines")
            ),
            log_credits.alias("credits"),
            (log_credits - log1p(F.sum("messages"))).alias("credits_per_message"),
            total_credits.alias("credits_used"),
        )
    )


def _signal_array_sql(template: str) -> str:
    """Build a SQL array expression by substituting each signal for the ``{}`` in ``template``."""
    return f"array({', '.join(map(template.format, SIGNALS))})"


def _z_scores(baseline: str) -> Column:
    """Return each signal's z-score against the baseline, or null if the signal or the baseline mean is null."""
    stddev = f"greatest({baseline}_spread[index], {_MIN_STDDEV}D)"
    return expr(
        f"transform(value, (signal, index) -> (signal - {baseline}_mean[index]) / {stddev})"
    )

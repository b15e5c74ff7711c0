"""Sketches and statistical models. These have no exact reference SQL, so tests check their accuracy instead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatmeter.models import (
    anomalies,
    churn,
    clipping,
    clusters,
    forecast,
    recommendations,
    unit_costs,
)
from seatmeter.operators import sketches
from seatmeter.plans.publishing import store_user_sketches
from seatmeter.sources.snapshot import Snapshot


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily user sketches and use them to estimate daily, weekly, monthly and all-time active users."""
    snapshot = Snapshot(spark, folder)
    return sketches.approx_active_users(
        store_user_sketches(snapshot.warehouse("sketches"), snapshot.activity)
    )


def approx_credit_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily credit usage percentiles per tier and month, as a basis for setting caps."""
    return sketches.approx_credit_percentiles(Snapshot(spark, folder).credits)


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: shared, automated or placeholder user IDs with at least 0.1% of the activity rows."""
    return sketches.approx_heavy_users(Snapshot(spark, folder).activity)


def clipped_credit_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tier's baseline range and mean of daily credits, removing outliers until convergence."""
    return clipping.clipped_credit_baseline(Snapshot(spark, folder).credits)


def usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group users into five clusters by feature usage mix and store the centroids."""
    snapshot = Snapshot(spark, folder)
    return clusters.cluster_users(snapshot.warehouse("clusters"), snapshot.activity)


def credit_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the credit cost of a message, suggestion, agent run, code review and test run, per tier and month."""
    snapshot = Snapshot(spark, folder)
    return unit_costs.credit_cost_model(snapshot.activity, snapshot.credits)


def credit_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 4, 16)
) -> DataFrame:
    """Return forecast and actual daily credits per account for the two weeks starting at ``cutoff``."""
    return forecast.credit_forecast(Snapshot(spark, folder).credits, cutoff)


def churn_risk(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 4, 3)
) -> DataFrame:
    """Train and save a churn model, then return each active user's predicted risk at ``cutoff`` and actual outcome."""
    snapshot = Snapshot(spark, folder)
    activity = snapshot.activity
    model = churn.train_churn_model(snapshot.warehouse("churn"), activity, cutoff)
    return churn.churn_risk(model, activity, cutoff)


def feature_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to three unused features per user, based on adoption by similar users."""
    return recommendations.feature_recommendations(Snapshot(spark, folder).activity)


def unusual_usage_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score per user-day against both the user's history and same-day peer usage."""
    snapshot = Snapshot(spark, folder)
    return anomalies.unusual_usage_days(snapshot.activity, snapshot.credits)

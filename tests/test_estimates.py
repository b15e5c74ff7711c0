"""Tests for sketches and models against exact results, brute force and held-out data. Inline rows are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatmeter.functions.dates import report_day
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
from seatmeter.queries import estimates
from seatmeter.queries.sql_terms import CLEAN_ID, USER_ACTIVITY, USER_CREDITS, dated
from seatmeter.schema import ACTIVITY, CREDITS, FEATURE_USES, REQUEST_COUNTERS
from seatmeter.sources.snapshot import Snapshot
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import activity_rows, credit_rows, format_report_date

FORECAST_CUTOFF = date(2026, 4, 16)
CHURN_CUTOFF = date(2026, 4, 3)


@pytest.fixture(params=["odd_snapshot", "medium_snapshot"])
def snapshot_folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query: str, folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, folder).to_pylist()]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "snapshot_folder", ["odd_snapshot", "large_snapshot"], indirect=True
)
class TestSketches:
    def test_user_counts(self, spark, snapshot_folder):
        periods = {
            grain: f"date_trunc('{grain}', report_day)::DATE"
            for grain in ("day", "week", "month")
        }
        query = " UNION ALL ".join(
            f"SELECT '{grain}', {start}, count(DISTINCT userid) FROM {USER_ACTIVITY} GROUP BY ALL"
            for grain, start in (periods | {"all": "min(report_day)"}).items()
        )
        expected = {
            (grain, start): users
            for grain, start, users in run_exact_query(query, snapshot_folder)
        }
        actual = {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                estimates.approx_active_users(spark, snapshot_folder)
            )
        }
        assert actual == pytest.approx(expected, rel=0.03, abs=1)

    def test_percentiles(self, spark, snapshot_folder):
        query = f"""SELECT year_month, subscription_tier, list(credits_used ORDER BY credits_used)
                        FROM {dated(CREDITS)} WHERE credits_used IS NOT NULL GROUP BY ALL"""
        groups = {
            (month, tier): values
            for month, tier, values in run_exact_query(query, snapshot_folder)
        }
        for month, tier, count, *percentiles in collect_sorted_rows(
            estimates.approx_credit_percentiles(spark, snapshot_folder)
        ):
            values = groups.pop((month, tier))
            assert count == len(values)
            for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
                ranks = [
                    rank for rank, value in enumerate(values, 1) if value == estimate
                ]
                assert (
                    min(abs(rank - quantile * count) for rank in ranks)
                    <= 0.0002 * count + 1
                )
        assert not groups

    def test_heavy_users(self, spark, snapshot_folder):
        query = "SELECT userid, count(*) FROM activity_report WHERE userid IS NOT NULL GROUP BY ALL"
        exact_counts = dict(run_exact_query(query, snapshot_folder))
        assert_heavy_users(
            estimates.approx_heavy_users(spark, snapshot_folder), exact_counts
        )


def assert_heavy_users(result, exact_counts):
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(result)
    assert {
        userid
        for userid, row_count in exact_counts.items()
        if row_count >= total / 1000
    } <= {row[0] for row in actual}
    for userid, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            abs(estimate - exact_counts[userid]) <= total / 2000 <= exact_counts[userid]
        )


def test_heavy_users_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    userid_expr = """CASE WHEN id % 3 = 1 THEN 'busy' WHEN id % 999 = 0 THEN 'just enough'
                     WHEN id % 2100 = 2 THEN 'too rare' ELSE string(id) END"""
    activity = spark.range(300_000, numPartitions=7).selectExpr(
        f"{userid_expr} AS userid"
    )
    assert_heavy_users(
        sketches.approx_heavy_users(activity),
        dict(activity.groupBy("userid").count().collect()),
    )


def test_percentiles_preserve_decimal_precision_for_max_amount(spark):
    amount = Decimal("9999999999999999.99")
    credits = credit_rows(spark, {"date": "2026-04-01", "credits_used": amount})
    assert collect_sorted_rows(sketches.approx_credit_percentiles(credits)) == [
        ("2026-04", None, 1, amount, amount, amount)
    ]


def test_percentiles_stay_accurate_when_many_full_sketches_are_merged(spark):
    count = 2_000_000
    credits = spark.range(count, numPartitions=20).selectExpr(
        "'2026-04-01' AS date",
        "'PRO' AS subscription_tier",
        f"decimal(id * 7919 % {count} + 1) AS credits_used",
    )
    (percentiles,) = collect_sorted_rows(
        sketches.approx_credit_percentiles(credits).select("p50", "p90", "p99")
    )
    assert [float(rank) / count for rank in percentiles] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.0005
    )


def test_incremental_sketch_updates_do_not_double_count_users(spark, warehouse):
    for users in (["", "u1"], ["u1", "u2"]):
        activity = activity_rows(
            spark, *({"date": "04-01-2026", "userid": userid} for userid in users)
        )
        stored_sketches = store_user_sketches(warehouse, activity)
    assert {
        row.approx_users
        for row in sketches.approx_active_users(stored_sketches).collect()
    } == {3}


def test_sigma_clipping_matches_numpy_reference(spark, snapshot_folder):
    expected = {}
    query = """SELECT subscription_tier, list(credits_used::DOUBLE)
                   FROM credit_report WHERE credits_used > 0 GROUP BY ALL"""
    for tier, values in run_exact_query(query, snapshot_folder):
        inliers, iterations = np.array(values), 0
        while (
            outlier_mask := np.abs(np.log(inliers) - np.log(inliers).mean())
            > 3 * np.log(inliers).std()
        ).any():
            inliers = inliers[~outlier_mask]
            iterations = iterations + 1
        expected[tier] = pytest.approx(
            [
                len(values),
                iterations,
                len(inliers),
                inliers.min(),
                inliers.max(),
                inliers.mean(),
            ]
        )
    actual = collect_sorted_rows(
        estimates.clipped_credit_baseline(spark, snapshot_folder)
    )
    assert {tier: list(map(float, metrics)) for tier, *metrics in actual} == expected


def test_sigma_clipping_keeps_constant_values_and_values_at_three_sigma(spark):
    values_by_tier = {
        "equal": ["0.07"] * 13,
        "on the edge": ["100.00"] * 9 + ["100.01"],
        "beyond": ["3"] * 10 + ["7"],
    }
    rows = (
        {"subscription_tier": tier, "credits_used": Decimal(value)}
        for tier in values_by_tier
        for value in values_by_tier[tier]
    )
    actual = clipping.clipped_credit_baseline(credit_rows(spark, *rows)).select(
        "subscription_tier", "kept_rows"
    )
    assert dict(collect_sorted_rows(actual)) == {
        "equal": 13,
        "on the edge": 10,
        "beyond": 10,
    }


def test_clustering_converges_with_inertia_close_to_reference_kmeans(
    spark, warehouse, medium_snapshot
):
    feature_exprs = ", ".join(
        f"ln(1 + avg(greatest({counter}, 0)))" for counter in clusters.FEATURE_COLUMNS
    )
    query = f"SELECT userid, [{feature_exprs}] FROM activity_report WHERE userid IS NOT NULL GROUP BY 1"
    features_by_user = dict(run_exact_query(query, medium_snapshot))
    assignments = clusters.cluster_users(
        warehouse, Snapshot(spark, medium_snapshot).activity
    ).toPandas()
    assert sorted(assignments.userid) == sorted(features_by_user)
    points = np.array([features_by_user[userid] for userid in assignments.userid])

    def compute_centers(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_distances(centers):
        return np.linalg.norm(points[:, None] - centers, axis=2)

    def compute_reference_inertia(seed):
        centers = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(100):
            centers = compute_centers(compute_distances(centers).argmin(axis=1))
        return (compute_distances(centers).min(axis=1) ** 2).sum()

    centers = compute_centers(assignments.cluster_id)
    stored_centers = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(
                warehouse.table(clusters.CLUSTER_CENTERS.name)
            )
        ]
    )
    assert len(centers) == 5 and stored_centers == pytest.approx(centers)
    assert assignments.distance.to_numpy() == pytest.approx(
        compute_distances(centers)[assignments.index, assignments.cluster_id]
    )
    assert (
        compute_distances(centers).argmin(axis=1) == assignments.cluster_id
    ).mean() >= 0.99
    assert (assignments.distance**2).sum() <= 1.1 * min(
        map(compute_reference_inertia, range(10))
    )


@pytest.mark.parametrize("levels", [[0], [0, 1, 2, 1000, 1001]])
def test_clustering_creates_one_cluster_per_distinct_point_up_to_k(
    spark, warehouse, levels
):
    rows = (
        {"userid": f"u{i}", "chat_messagessent": level}
        for i, level in enumerate([0] * 300 + levels)
    )
    assignments = clusters.cluster_users(
        warehouse, activity_rows(spark, *rows)
    ).toPandas()
    assert assignments.cluster_id.nunique() == len(levels)
    assert assignments.distance.max() < 1e-9


def test_unit_costs_match_numpy(spark, snapshot_folder):
    join_keys = "report_day, year_month, account_id, cloud_region, profileid, userid, client_type"
    feature_exprs = ", ".join(
        f"avg(coalesce({counter}, 0))" for counter in REQUEST_COUNTERS.values()
    )
    query = f"""
        SELECT subscription_tier, year_month, list(inputs), list(target)
        FROM (SELECT {join_keys}, [1, {feature_exprs}] AS inputs FROM {USER_ACTIVITY} GROUP BY ALL)
        JOIN (SELECT {join_keys}, subscription_tier, avg(coalesce(credits_used, 0)::DOUBLE) AS target FROM {USER_CREDITS}
              WHERE subscription_tier IN ('PRO', 'PRO_PLUS') GROUP BY ALL) USING ({join_keys})
        GROUP BY ALL
    """
    expected = {}
    for tier, month, design_matrix, targets in run_exact_query(query, snapshot_folder):
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
            np.array(design_matrix), np.array(targets), rcond=None
        )
        expected[tier, month] = pytest.approx(
            (len(targets), *coefficients, np.sqrt(residual_sum_squares / len(targets))),
            rel=1e-8,
        )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.credit_cost_model(spark, snapshot_folder)
        )
    } == expected


def test_unit_costs_are_null_when_design_matrix_is_rank_deficient(spark):
    rng = random.Random(1)
    transforms_by_month = {
        1: lambda row: row,
        2: lambda row: row | {"testgeneration_eventcount": 7},
        3: lambda row: row
        | {
            "dev_generationeventcount": row["chat_messagessent"]
            + row["inline_suggestionscount"]
        },
        4: lambda row: row,
    }
    activity, credits = [], []
    for month, transform in transforms_by_month.items():
        for user in range(5 if month == 4 else 30):
            seat_key = {"userid": f"u{user}", "profileid": "p", "client_type": "IDE"}
            day = date(2026, month, 1)
            counters = transform(
                {counter: rng.randrange(50) for counter in REQUEST_COUNTERS.values()}
            )
            charge = {
                "subscription_tier": "PRO",
                "credits_used": Decimal(1 + 2 * counters["chat_messagessent"]),
            }
            activity.append(
                seat_key | counters | {"date": format_report_date(day, ACTIVITY)}
            )
            credits.append(
                seat_key | charge | {"date": format_report_date(day, CREDITS)}
            )
    fits = collect_sorted_rows(
        unit_costs.credit_cost_model(
            activity_rows(spark, *activity), credit_rows(spark, *credits)
        )
    )
    assert [fit[3:] for fit in fits] == [
        pytest.approx((1, 2, 0, 0, 0, 0, 0), abs=1e-6),
        *[(None,) * 7] * 3,
    ]


@pytest.mark.parametrize("cutoff", [date(2026, 4, 2), FORECAST_CUTOFF])
def test_forecast_outperforms_seasonal_naive_baseline(spark, large_snapshot, cutoff):
    query = f"SELECT account_id, report_day, coalesce(sum(credits_used), 0) FROM {dated(CREDITS)} GROUP BY ALL"
    daily_credits = {
        (account, day): amount
        for account, day, amount in run_exact_query(query, large_snapshot)
    }
    predictions = collect_sorted_rows(
        estimates.credit_forecast(spark, large_snapshot, cutoff)
    )
    assert len(predictions) == 14 * len(
        {account for account, day in daily_credits if day < cutoff}
    )
    error = naive_error = 0
    for account, day, predicted, actual in predictions:
        assert predicted >= 0 and actual == daily_credits.get((account, day), 0)
        error += abs(predicted - float(actual))
        naive_error += abs(
            daily_credits.get(
                (account, cutoff + timedelta((day - cutoff).days % 7 - 7)), 0
            )
            - actual
        )
    assert error <= 0.9 * float(naive_error)


def test_forecast_is_non_negative_and_has_no_data_leakage(spark, odd_snapshot):
    credits, cutoff = Snapshot(spark, odd_snapshot).credits, date(2026, 4, 1)
    refund = {"account_id": "refunded", "credits_used": Decimal(-1)}
    credits = credits.union(
        credit_rows(
            spark, *(refund | {"date": f"2026-03-{day:02}"} for day in range(1, 32))
        )
    )
    with_future_data, without_future_data = (
        forecast.credit_forecast(df, cutoff).drop("actual_credits")
        for df in (credits, credits.where(report_day(CREDITS) < cutoff))
    )
    assert_same_rows(with_future_data, without_future_data)
    assert collect_sorted_rows(
        with_future_data.agg(F.min("forecast_credits"), F.count("forecast_credits"))
    ) == [(0, 4 * 14)]


def test_churn_risk_matches_recency_baseline_auc_and_is_calibrated(
    spark, large_snapshot
):
    query = f"""
        SELECT userid, min(days_ago) FILTER (days_ago > 0) AS idle_days, min(days_ago) > 0 AS left_us
        FROM (SELECT userid, DATE '{CHURN_CUTOFF}' - report_day AS days_ago FROM {USER_ACTIVITY})
        WHERE days_ago BETWEEN -27 AND 28 GROUP BY userid HAVING idle_days IS NOT NULL
    """
    predictions = estimates.churn_risk(spark, large_snapshot).toPandas()
    users = predictions.merge(
        run_sql(query, large_snapshot).to_pandas(), "outer", "userid", validate="1:1"
    )
    assert (users.churned == users.left_us).all() and users.risk.between(0, 1).all()
    assert (
        compute_roc_auc(users.risk, users.churned)
        >= compute_roc_auc(users.idle_days, users.churned) - 0.02
    )
    assert users.risk.mean() == pytest.approx(users.churned.mean(), abs=0.05)


def test_saved_churn_model_predicts_same_risk_with_or_without_future_data(
    spark, warehouse, odd_snapshot
):
    activity = Snapshot(spark, odd_snapshot).activity
    pre_cutoff_activity = activity.where(report_day(ACTIVITY) < CHURN_CUTOFF)
    with_future_data = churn.churn_risk(
        churn.train_churn_model(warehouse, activity, CHURN_CUTOFF),
        activity,
        CHURN_CUTOFF,
    )
    churn.train_churn_model(warehouse, pre_cutoff_activity, CHURN_CUTOFF)
    without_future_data = churn.churn_risk(
        churn.load_churn_model(warehouse), pre_cutoff_activity, CHURN_CUTOFF
    )
    assert_same_rows(
        with_future_data.drop("churned"), without_future_data.drop("churned")
    )


def test_recommendations_exclude_adopted_features(spark, snapshot_folder):
    query = " UNION ".join(
        f"SELECT {CLEAN_ID}, '{feature}' FROM activity_report WHERE {counter} > 0"
        for feature, counter in FEATURE_USES.items()
    )
    actual = (
        estimates.feature_recommendations(spark, snapshot_folder)
        .toPandas()
        .sort_values("place")
    )
    assert len(actual) and actual.score.between(0, 1).all()
    assert not set(zip(actual.user_id, actual.feature, strict=True)) & set(
        run_exact_query(query, snapshot_folder)
    )
    for _, user_rows in actual.groupby("user_id"):
        assert (
            list(user_rows.place) == [1, 2, 3][: len(user_rows)]
            and user_rows.score.is_monotonic_decreasing
        )


def test_recommendation_scores_match_brute_force_reference(spark):
    rng = random.Random(1)
    features_by_user = {
        f"u{i}": set(rng.sample(list(FEATURE_USES)[:5], rng.randrange(4)))
        for i in range(80)
    }
    rows = [
        {"userid": f'"{user}"', "chat_messagessent": -1} for user in features_by_user
    ]
    rows += [
        {"userid": user, FEATURE_USES[feature]: 1}
        for user in features_by_user
        for feature in features_by_user[user]
    ]
    rows += [
        {"userid": placeholder, "transformation_eventcount": 9}
        for placeholder in (None, " ")
    ]

    def compute_score(adopted, feature):
        peer_adoption = [
            feature in other
            for other in features_by_user.values()
            if other - {feature} == adopted
        ]
        similarities = [
            len(adopted & other) if adopted else 1
            for other in features_by_user.values()
        ]
        prior_rate = np.average(
            [feature in other for other in features_by_user.values()],
            weights=similarities,
        )
        return (sum(peer_adoption) + 20 * prior_rate) / (len(peer_adoption) + 20)

    expected = {
        (user, candidate): compute_score(adopted, candidate)
        for user, adopted in features_by_user.items()
        for candidate in FEATURE_USES.keys() - adopted
    }
    actual = recommendations.feature_recommendations(
        activity_rows(spark, *rows), places=9
    ).collect()
    assert {(row.user_id, row.feature): row.score for row in actual} == pytest.approx(
        {key: value for key, value in expected.items() if value > 0}
    )


def test_held_out_feature_ranks_above_more_popular_features(spark):
    def make_user_row(userid, *features):
        return {"userid": userid} | {FEATURE_USES[feature]: 1 for feature in features}

    existing_users = [
        make_user_row(f"writer{i}", "chat", "docgeneration") for i in range(300)
    ]
    existing_users += [
        make_user_row(f"tester{i}", "dev", "testgeneration") for i in range(60)
    ]
    actual = recommendations.feature_recommendations(
        activity_rows(spark, *existing_users, make_user_row("new", "dev"))
    )
    assert collect_sorted_rows(
        actual.where("user_id = 'new'").select("place", "feature")
    )[0] == (1, "testgeneration")


def test_held_out_feature_hit_rate_exceeds_random_baseline(spark, large_snapshot):
    query = " UNION ".join(
        f"SELECT {CLEAN_ID} AS person, '{feature}' FROM activity_report WHERE {counter} > 0 AND person != ''"
        for feature, counter in FEATURE_USES.items()
    )
    adopted = sorted(run_exact_query(query, large_snapshot))
    held_out = dict(random.Random(1).sample(adopted, 1000))
    rows = (
        {"userid": user, FEATURE_USES[feature]: int(held_out.get(user) != feature)}
        for user, feature in adopted
    )
    actual = recommendations.feature_recommendations(
        activity_rows(spark, *rows), places=1
    ).collect()
    hits = sum(held_out.get(row.user_id) == row.feature for row in actual)
    feature_counts = Counter(user for user, _ in adopted)
    assert hits >= 2 * sum(
        1 / (len(FEATURE_USES) - feature_counts[user] + 1) for user in held_out
    )


def test_anomaly_requires_deviation_from_both_user_history_and_peers(spark):
    def get_daily_credits(user, day):
        overrides = {"steadily heavy": 900, "suddenly heavy": 900 if day == 15 else 10}
        return 0 if day == 12 else overrides.get(user, 8 + day % 5)

    users = ["steadily heavy", "suddenly heavy", *(f"u{i}" for i in range(100))]
    rows = (
        {
            "userid": user,
            "date": f"2026-03-{day:02}",
            "credits_used": Decimal(get_daily_credits(user, day)),
            "total_messages": 10,
        }
        for user in users
        for day in range(1, 21)
    )
    scored_days = anomalies.unusual_usage_days(
        activity_rows(spark), credit_rows(spark, *rows)
    )
    flagged = collect_sorted_rows(
        scored_days.where("is_unusual AND history_days >= 5").select(
            "userid", "report_day", "main_signal"
        )
    )
    assert [row[:2] for row in flagged] == [("suddenly heavy", date(2026, 3, 15))]
    assert flagged[0][2].startswith("credits")


def test_anomaly_scores_match_pandas(spark, odd_snapshot):
    usage_exprs = ", ".join(
        f"ln(1 + sum(greatest({counter}, 0))) AS {feature}"
        for feature, counter in FEATURE_USES.items()
    )
    code_lines_expr = " + ".join(
        f"greatest({counter}, 0)" for counter in anomalies.LINE_COUNTERS
    )
    query = f"""
        FROM (SELECT userid, report_day, {usage_exprs}, ln(1 + sum({code_lines_expr})) AS code_lines FROM {USER_ACTIVITY} GROUP BY ALL)
        FULL JOIN (SELECT userid, report_day, sign(sum(credits_used)) * ln(1 + abs(sum(credits_used))) AS credits,
                          credits - ln(1 + sum(greatest(total_messages, 0))) AS credits_per_message
                   FROM {USER_CREDITS} GROUP BY userid, report_day) USING (userid, report_day)
    """
    daily_signals = (
        run_sql(query, odd_snapshot)
        .to_pandas()
        .set_index(["userid", "report_day"])
        .sort_index()
    )

    def compute_z_scores(level, agg_func):
        groups = daily_signals.groupby(level)
        mean, stddev = (
            groups.transform(partial(agg_func, name=name)) for name in ("mean", "std")
        )
        return (daily_signals - mean) / stddev.fillna(0).clip(lower=0.7)

    peer_z = compute_z_scores("report_day", lambda values, name: values.agg(name))
    history_z = compute_z_scores(
        "userid", lambda values, name: values.shift().expanding().agg(name)
    )
    history_z = (
        history_z[daily_signals.groupby("userid").cumcount() >= 5]
        .reindex(daily_signals.index)
        .fillna(peer_z)
    )
    signal_scores = np.minimum(history_z.abs(), peer_z.abs()).where(
        history_z * peer_z > 0, 0
    )

    actual = estimates.unusual_usage_days(spark, odd_snapshot).collect()
    expected = np.sqrt((signal_scores**2).sum(axis=1)).to_dict()
    assert {(row.userid, row.report_day): row.score for row in actual} == pytest.approx(
        expected, abs=1e-9
    )


def test_anomaly_scores_detect_early_metering_fault_with_low_flag_rate(
    spark, medium_snapshot
):
    query = f"""SELECT userid, report_day, sum(credits_used) > 30 * (sum(total_messages) + 10) AS faulty
                    FROM {USER_CREDITS} GROUP BY ALL HAVING faulty IS NOT NULL"""
    scored_days = estimates.unusual_usage_days(spark, medium_snapshot).toPandas()
    labeled_days = scored_days.merge(
        run_sql(query, medium_snapshot).to_pandas(),
        on=["userid", "report_day"],
        validate="1:1",
    )
    assert labeled_days.faulty.sum() > 20
    assert compute_roc_auc(labeled_days.score, labeled_days.faulty) > 0.9
    assert np.isfinite(scored_days.score).all() and scored_days.is_unusual.mean() < 0.03

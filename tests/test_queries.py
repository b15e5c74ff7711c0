"""Tests that each query with a reference SQL statement returns exactly the same columns and rows."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pytest
from pyspark.sql import SparkSession

from seatmeter.cli import snapshot_queries
from seatmeter.queries import (
    dashboard,
    deployment,
    engagement,
    estimates,
    ingestion,
    names,
    quality,
    spend,
)
from tests.comparison import assert_matches_sql

QUERIES = snapshot_queries()
STATEMENTS = {
    "deploy_end_to_end": deployment.DEPLOYMENT_INVENTORY_SQL,
    "nightly_refresh": deployment.REFRESHED_TOTALS_SQL,
    "morning_dashboard": deployment.MORNING_CELLS_SQL,
    "query_deployed_database": deployment.ANSWER_TOTALS_SQL,
    "validate_report_tables": deployment.TABLE_CHECKS_SQL,
    "load_activity_files": ingestion.LOADED_ACTIVITY_SQL,
    "load_credit_files": ingestion.LOADED_CREDITS_SQL,
    "merge_log_roots": ingestion.LOG_ROOT_SPLIT_SQL,
    "evolve_activity_table": ingestion.SCHEMA_EVOLUTION_SQL,
    "quarantine_report_lines": ingestion.MALFORMED_LINES_SQL,
    "discover_report_schemas": ingestion.REPORT_SCHEMAS_SQL,
    "register_report_partitions": ingestion.FOLDER_PARTITIONS_SQL,
    "crawl_partition_changes": ingestion.PARTITION_CHANGES_SQL,
    "upsert_credit_files": ingestion.CURRENT_CREDITS_SQL,
    "replace_redelivered_activity": ingestion.REPLACED_REPORTS_SQL,
    "compact_activity_table": ingestion.DAY_STATISTICS_SQL,
    "activity_dataset": dashboard.ACTIVITY_DATASET_SQL,
    "credit_dataset": dashboard.CREDIT_DATASET_SQL,
    "overview_kpis": dashboard.OVERVIEW_KPIS_SQL,
    "daily_credit_trend": dashboard.DAILY_CREDIT_TREND_SQL,
    "top_credit_users": dashboard.TOP_CREDIT_USERS_SQL,
    "tier_user_counts": dashboard.TIER_USER_COUNTS_SQL,
    "behavior_kpis": dashboard.BEHAVIOR_KPIS_SQL,
    "daily_code_trend": dashboard.DAILY_CODE_TREND_SQL,
    "inline_acceptance_trend": dashboard.INLINE_ACCEPTANCE_TREND_SQL,
    "top_code_users": dashboard.TOP_CODE_USERS_SQL,
    "daily_overage_trend": dashboard.DAILY_OVERAGE_TREND_SQL,
    "tier_average_credits": dashboard.TIER_AVERAGE_CREDITS_SQL,
    "user_credit_detail": dashboard.USER_CREDIT_DETAIL_SQL,
    "publish_dashboard": dashboard.DASHBOARD_CELLS_SQL,
    "dashboard_version_changes": dashboard.DASHBOARD_CHANGES_SQL,
    "sync_user_mapping": names.USER_MAPPING_SQL,
    "sync_mapping_missing_source": names.ONE_SOURCE_SYNC_SQL,
    "unresolved_users": names.UNRESOLVED_USERS_SQL,
    "mapping_changes": names.MAPPING_CHANGES_SQL,
    "id_spellings": names.ID_SPELLINGS_SQL,
    "shared_usernames": names.SHARED_USERNAMES_SQL,
    "report_quality_checks": quality.QUALITY_CHECKS_SQL,
    "redelivery_overcount": quality.REDELIVERY_OVERCOUNT_SQL,
    "delivery_delays": quality.DELIVERY_DELAYS_SQL,
    "missing_report_days": quality.MISSING_REPORT_DAYS_SQL,
    "reconcile_reports": quality.RECONCILIATION_SQL,
    "restated_days": quality.RESTATED_DAYS_SQL,
    "early_credit_outliers": quality.EARLY_CREDIT_OUTLIERS_SQL,
    "user_scorecard": engagement.USER_SCORECARD_SQL,
    "idle_seats": engagement.IDLE_SEATS_SQL,
    "feature_adoption": engagement.FEATURE_ADOPTION_SQL,
    "rolling_active_users": engagement.ROLLING_ACTIVE_USERS_SQL,
    "weekly_retention": engagement.WEEKLY_RETENTION_SQL,
    "monthly_user_growth": engagement.MONTHLY_USER_GROWTH_SQL,
    "activity_streaks": engagement.ACTIVITY_STREAKS_SQL,
    "segment_transitions": engagement.SEGMENT_TRANSITIONS_SQL,
    "client_overlap": engagement.CLIENT_OVERLAP_SQL,
    "client_version_adoption": engagement.CLIENT_VERSION_ADOPTION_SQL,
    "monthly_chargeback": spend.MONTHLY_STATEMENTS_SQL,
    "seat_rightsizing": spend.SEAT_COSTS_SQL,
    "credit_cube": spend.CREDIT_CUBE_SQL,
    "top_spenders_with_rest": spend.TOP_SPENDERS_WITH_REST_SQL,
    "credits_per_code_line": spend.CREDITS_PER_CODE_LINE_SQL,
    "overage_cap_breaches": spend.OVERAGE_CAP_BREACHES_SQL,
    "credit_concentration": spend.CREDIT_CONCENTRATION_SQL,
    "credit_spikes": spend.CREDIT_SPIKES_SQL,
    "tier_history": spend.TIER_HISTORY_SQL,
    "activity_by_tier": spend.ACTIVITY_BY_TIER_SQL,
    "tier_upgrade_effect": spend.TIER_UPGRADE_EFFECT_SQL,
}


def test_only_estimate_queries_lack_reference_sql():
    assert {
        inspect.getmodule(QUERIES[name]) for name in QUERIES.keys() - STATEMENTS.keys()
    } == {estimates}


def check(spark: SparkSession, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], folder)
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since a single query on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (snapshot, name): pool.submit(
            check, spark, name, request.getfixturevalue(snapshot)
        )
        for snapshot, name in map(itemgetter("snapshot", "name"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize(
    "snapshot", ["odd_snapshot", "small_snapshot", "empty_snapshot"]
)
def test_query_matches_reference_sql(checks, snapshot, name):
    checks[snapshot, name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("snapshot", ["empty_snapshot"])
def test_estimates_are_empty_for_empty_input(checks, snapshot, name):
    checks[snapshot, name].result()

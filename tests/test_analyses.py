"""Boundary tests for the analyses, using small synthetic inputs and hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from seatmeter.operators import engagement, people, quality, spend, tiers
from seatmeter.schema import (
    ACTIVITY,
    AMOUNT_TYPE,
    CREDITS,
    DIRECTORY_TABLE,
    MAPPING_TABLE,
    ReportFamily,
)
from tests.comparison import collect_sorted_rows
from tests.samples import DEFAULT_DELIVERED_AT, table, format_report_date

MONDAY = date(2026, 3, 2)
CODE_LINE_COLUMNS = "chat_aicodelines inline_aicodelines"


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_report_builder(spark, family: ReportFamily):
    """Return a function that builds a report DataFrame from (user ID, days since ``MONDAY``, *column values) rows."""

    def build_report(columns: str = "", *rows: tuple):
        def make_record(userid, offset, *values):
            fields = dict(zip(columns.split(), values, strict=True))
            amounts = {
                name: Decimal(str(fields[name]))
                for name in fields
                if family.columns.get(name) == AMOUNT_TYPE
            }
            return {
                "userid": userid,
                "date": format_report_date(day(offset), family),
                "profileid": "p",
                **fields,
                **amounts,
            }

        return table(spark, family.table, *(make_record(*row) for row in rows))

    return build_report


@pytest.fixture
def used(spark):
    return make_report_builder(spark, ACTIVITY)


@pytest.fixture
def billed(spark):
    return make_report_builder(spark, CREDITS)


def test_feature_adoption_requires_positive_usage(used):
    adoption = engagement.feature_adoption(
        used("chat_messagessent", ("a", 0, 1), ("b", 0, 0))
    )
    assert collect_sorted_rows(
        adoption.filter("feature = 'chat'").select("users", "adoption_pct")
    ) == [(1, 50)]


def test_rolling_seven_day_window_excludes_user_on_eighth_day(used):
    rolling = engagement.rolling_active_users(used("", ("a", 0), ("b", 7))).select(
        "report_day", "users_1d", "users_7d"
    )
    assert collect_sorted_rows(rolling)[-2:] == [(day(6), 0, 1), (day(7), 1, 1)]


def test_retention_week_ends_on_sunday(used):
    retention = engagement.weekly_retention(
        used("", ("a", 0), ("a", 6), ("b", 6), ("b", 7))
    )
    assert collect_sorted_rows(retention) == [
        (MONDAY, 0, 2, 2, 100),
        (MONDAY, 1, 2, 1, 50),
    ]


def test_user_inactive_for_a_month_counts_as_churned_then_returning(used):
    growth = engagement.monthly_user_growth(
        used("", ("a", 29), ("a", 60), ("b", 29), ("b", 30))
    ).drop("account_id")
    assert collect_sorted_rows(growth) == [
        ("2026-03", 2, 2, 0, 0, 0),
        ("2026-04", 1, 0, 1, 0, 1),
        ("2026-05", 1, 0, 0, 1, 1),
    ]


def test_streaks_ignore_weekends_and_break_ties_by_earliest_start(used):
    streaks = engagement.activity_streaks(
        used("", *(("a", offset) for offset in (4, 5, 7, 9, 10)))
    )
    assert collect_sorted_rows(streaks) == [("a", 4, 2, 2, day(4), day(7))]


def test_segment_lower_bounds_are_exclusive(used):
    activity = used(
        CODE_LINE_COLUMNS,
        ("a", 0, 50, 0),
        ("a", 30, 50, 1),
        ("b", 0, 500, 0),
        ("b", 30, 500, 1),
    )
    transitions = engagement.segment_transitions(activity)
    assert collect_sorted_rows(transitions) == [
        ("2026-04", "Light", "Medium", 1),
        ("2026-04", "Medium", "Heavy", 1),
    ]


def test_quality_checks_allow_equal_counts_and_zero_amounts(used, billed):
    activity = used(
        "inline_acceptancecount inline_suggestionscount",
        ("a", 0, 5, 5),
        ('"a"', 0, 6, 5),
    )
    credits = billed(
        "credits_used overage_credits_used overage_enabled",
        ("a", 0, 0, 0, "false"),
        (" ", 0, -0.01, 0.01, "FALSE"),
    )
    failed_checks = (
        quality.report_quality_checks(activity, credits)
        .filter("failing_rows > 0")
        .select("rule", "failing_rows")
    )
    single_failure_rules = "accepted_over_suggested blank_userid negative_credits overage_while_disabled untidy_userid".split()
    assert dict(collect_sorted_rows(failed_checks)) == dict.fromkeys(
        single_failure_rules, 1
    ) | {"missing_codelines": 2}


def test_redelivery_uses_latest_value_even_when_lower(used, billed):
    activity = used(
        "chat_messagessent delivered_at",
        ("a", 0, 9, DEFAULT_DELIVERED_AT),
        ("a", 0, 4, DEFAULT_DELIVERED_AT + timedelta(1)),
    )
    assert collect_sorted_rows(quality.redelivery_overcount(activity, billed())) == [
        ("activity", "001", 2, 1, 1, 13, 4)
    ]


def test_delivery_counts_as_late_at_three_days(used, billed):
    midnight = datetime(2026, 3, 5, tzinfo=UTC)
    activity = used(
        "delivered_at", ("a", 0, midnight - timedelta(seconds=1)), ("a", 0, midnight)
    )
    assert collect_sorted_rows(quality.delivery_delays(activity, billed())) == [
        ("activity", "001", 2, 1, 2, 3, 3, MONDAY)
    ]


def test_missing_report_days_detects_single_day_gaps(used, billed):
    activity = used(
        "cloud_region", ("a", 0, "x"), ("a", 1, "x"), ("a", 3, "x"), ("a", 2, "y")
    )
    gaps = quality.missing_report_days(activity, billed()).drop("family", "account_id")
    assert collect_sorted_rows(gaps) == [
        ("x", day(2), day(2), 1, False),
        ("y", day(3), day(3), 1, True),
    ]


def test_reconciliation_start_date_is_inclusive(used, billed):
    credits = billed("credits_used", ("a", 1, 2), ("c", 1, 3))
    reconciliation = quality.reconcile_reports(
        used("", ("a", 0), ("a", 1), ("b", 1)), credits, since=day(1)
    )
    assert collect_sorted_rows(reconciliation) == [(day(1), 1, 1, 1, 2, 3)]


def test_outlier_percentile_threshold_is_exclusive(billed):
    baseline_rows = (("a", 0, "PRO_PLUS", amount) for amount in range(1, 101))
    credits = billed(
        "subscription_tier credits_used",
        *baseline_rows,
        ("b", 0, "PRO", 99),
        ("b", 0, "PRO", 99.5)
    )
    assert collect_sorted_rows(quality.early_credit_outliers(credits)) == [
        (MONDAY, 99, 2, 1, 99.5, 99)
    ]


def test_higher_tier_takes_precedence_and_is_effective_same_day(used, billed):
    credits = billed(
        "subscription_tier",
        ("a", 1, "PRO"),
        ("a", 3, "PRO"),
        ("a", 3, "PRO_PLUS"),
        ("a", 4, "PRO_PLUS"),
    )
    expected_periods = [
        ("a", day(1), day(3), "PRO", None, 1),
        ("a", day(3), None, "PRO_PLUS", "PRO", 2),
    ]
    assert collect_sorted_rows(tiers.tier_history(credits)) == expected_periods
    by_tier = tiers.activity_by_tier(
        used(CODE_LINE_COLUMNS, ("a", 0, 1, 0), ("a", 2, 10, 0), ("a", 3, 100, 0)),
        credits,
    )
    assert collect_sorted_rows(by_tier.select("subscription_tier", "ai_codelines")) == [
        ("PRO", 10),
        ("PRO_PLUS", 100),
        (None, 1),
    ]


def test_upgrade_effect_compares_fourteen_days_before_and_after(used, billed):
    before = ("a", -15, "PRO", 1), ("a", -14, "PRO", 2)
    after = ("a", 0, "PRO_PLUS", 4), ("a", 13, "PRO_PLUS", 8), ("a", 14, "PRO_PLUS", 16)
    effect = tiers.tier_upgrade_effect(
        used(), billed("subscription_tier credits_used", *before, *after)
    )
    assert collect_sorted_rows(
        effect.select("upgrade_day", "credits_before", "credits_after")
    ) == [(MONDAY, 2, 12)]


def test_scorecard_normalizes_user_ids_and_ranks_ties_equally(spark, used, billed):
    activity = used(
        CODE_LINE_COLUMNS,
        ("a", 0, 2, 0),
        ('"a"', 0, 1, 2),
        ("b", 1, 5, 0),
        ("c", 1, 4, 0),
        ("c", 2, 9, None),
    )
    scorecards = people.user_scorecard(
        activity, billed(), table(spark, DIRECTORY_TABLE)
    )
    metrics = scorecards.select("user_id", "active_days", "ai_codelines", "code_rank")
    assert collect_sorted_rows(metrics) == [
        ("a", 1, 5, 1),
        ("b", 1, 5, 1),
        ("c", 2, 4, 3),
    ]


def test_seat_is_idle_after_more_than_thirty_days(spark, used, billed):
    activity = used("", ("a", 31), ("unbilled", 0))
    credits = billed("", ("a", 0), ("b", 1))
    idle = people.idle_seats(
        activity, credits, table(spark, DIRECTORY_TABLE), as_of=day(31)
    )
    assert collect_sorted_rows(idle) == [("a", MONDAY, 31, None, False)]


def test_statement_uses_latest_delivery_and_rounds_after_summing(billed):
    rows = (
        ("a", 0, 50, DEFAULT_DELIVERED_AT),
        ("a", 0, 0.12, DEFAULT_DELIVERED_AT + timedelta(1)),
        ("b", 0, 0.01, DEFAULT_DELIVERED_AT),
    )
    statements = spend.monthly_statements(
        billed("overage_credits_used delivered_at", *rows)
    )
    assert collect_sorted_rows(statements.select("users", "overage_cost_usd")) == [
        (2, Decimal("0.01"))
    ]


def test_rightsizing_recommends_tier_change_only_when_strictly_cheaper(billed):
    rows = [
        ("a", 30, "PRO", 220),
        ("b", 30, "PRO", 245),
        ("c", 30, "PRO_PLUS", 220),
        ("d", 30, "PRO_PLUS", 195),
    ]
    credits = billed(
        "subscription_tier credits_used",
        *rows,
        ("e", 29, "PRO_PLUS", 350),
        ("e", 60, "PRO", 1)
    )
    assert collect_sorted_rows(
        spend.seat_rightsizing(credits, date(2026, 4, 1)).drop(
            "profileid", "current_tier"
        )
    ) == [
        ("a", 1, 8, 8, "keep", 0),
        ("b", 1, 9, 8, "upgrade", 1),
        ("c", 1, 8, 8, "keep", 0),
        ("d", 1, 7, 8, "downgrade", 1),
        ("e", 2, 8.6, 9, "reclaim", 8),
    ]


def test_overage_cap_is_breached_only_when_exceeded(billed):
    credits = billed(
        "overage_credits_used overage_cap",
        ("a", 0, 10, 10),
        ("a", 1, 25, 10),
        ("b", 0, 10, 10),
    )
    assert collect_sorted_rows(spend.overage_cap_breaches(credits)) == [
        ("a", "p", "2026-03", 10, day(1), 35, 35, 1)
    ]


def test_spike_requires_five_prior_days_and_exceeds_five_times_their_mean(
    spark, billed
):
    baseline_rows = [(user, offset, 2) for user in "abc" for offset in range(5)]
    credits = billed(
        "credits_used", *baseline_rows, ("a", 28, 10.5), ("b", 28, 10), ("c", 29, 99)
    )
    assert collect_sorted_rows(
        spend.credit_spikes(credits, table(spark, MAPPING_TABLE))
    ) == [("a", day(28), None, 10.5, 5, 2)]


def test_top_spenders_aggregates_remaining_users_into_one_row(spark, billed):
    mapping = table(
        spark,
        MAPPING_TABLE,
        *({"userid": user, "username": user.upper()} for user in "abc")
    )
    credits = billed("credits_used", ("a", 0, 5), ("b", 0, 5), ("c", 0, 1))
    top_spenders = spend.top_spenders_with_rest(credits, mapping, places=1)
    assert collect_sorted_rows(top_spenders) == [
        ("001", 1, "A", 1, 5),
        ("001", 2, None, 2, 6),
    ]


def test_credit_concentration_excludes_users_with_zero_spend(billed):
    credits = billed(
        "credits_used", ("a", 0, 5), ("b", 0, 1), ("c", 0, 1), ("d", 0, 1), ("e", 0, 0)
    )
    assert collect_sorted_rows(spend.credit_concentration(credits, bands=2)) == [
        (1, 2, 6, 1, 75),
        (2, 2, 2, 1, 100),
    ]

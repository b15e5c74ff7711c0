"""Tests for dashboards, billing statements and saved results."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct

from seatmeter.errors import SPARK_ERRORS, JobFailed
from seatmeter.operators import visuals
from seatmeter.operators.dashboard import OVERVIEW_KPIS, USAGE_DASHBOARD, Dashboard
from seatmeter.operators.datasets import CREDIT_DATASET
from seatmeter.operators.visuals import Measure, VisualType, Aggregation, Visual
from seatmeter.plans import catalog, publishing
from seatmeter.schema import CREDITS, MAPPING_TABLE
from seatmeter.sources.snapshot import Snapshot
from seatmeter.storage.warehouse import Table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import credit_rows, table

ALL_STATISTICS_VISUAL = Visual(
    name="custom",
    title="Every statistic by name and client",
    shape=VisualType.TABLE,
    dataset=CREDIT_DATASET,
    groups=("username", "client_type"),
    measures=(
        Measure("total", "credits_used"),
        Measure("mean", "total_messages", Aggregation.MEAN),
        Measure("most", "total_messages", Aggregation.MAX),
        Measure("days", "date", Aggregation.DISTINCT),
    ),
)


def test_usage_dashboard_has_sixteen_visuals_on_three_sheets():
    visual_counts = {
        sheet: len(sheet_visuals)
        for sheet, sheet_visuals in USAGE_DASHBOARD.sheets.items()
    }
    assert visual_counts == {"overview": 7, "behavior": 6, "cost": 3}


def test_preaggregation_matches_direct_aggregation(spark, odd_snapshot):
    snapshot = Snapshot(spark, odd_snapshot)
    dataset_df = CREDIT_DATASET.over(snapshot.credits, snapshot.mapping)
    expected_df = dataset_df.groupBy("username", "client_type").agg(
        F.sum("credits_used"),
        avg("total_messages"),
        F.max("total_messages"),
        count_distinct("date"),
    )
    assert_same_rows(
        visuals.compute_visual(
            ALL_STATISTICS_VISUAL, snapshot.credits, snapshot.mapping
        ),
        expected_df,
    )
    results_by_visual = visuals.compute_visuals(
        [ALL_STATISTICS_VISUAL, *OVERVIEW_KPIS], snapshot.credits, snapshot.mapping
    )
    assert_same_rows(results_by_visual[ALL_STATISTICS_VISUAL], expected_df)


def test_invalid_definitions_are_rejected(spark):
    with pytest.raises(ValueError, match="cannot have 2 groups"):
        replace(ALL_STATISTICS_VISUAL, shape=VisualType.BAR)
    with pytest.raises(ValueError, match="a name of its own"):
        Dashboard(
            "twice",
            {"first": (ALL_STATISTICS_VISUAL,), "second": (ALL_STATISTICS_VISUAL,)},
        )
    with pytest.raises(ValueError, match="the same groups"):
        visuals.combined([ALL_STATISTICS_VISUAL, replace(ALL_STATISTICS_VISUAL, top=3)])
    with pytest.raises(ValueError, match="needs a mapping"):
        visuals.compute_visual(ALL_STATISTICS_VISUAL, credit_rows(spark))


def test_dashboard_publishes_only_complete_versions_and_supports_rollback(
    spark, warehouse
):
    dashboard = Dashboard("board", {"sheet": OVERVIEW_KPIS[-1:]})
    broken_visual = replace(
        ALL_STATISTICS_VISUAL, measures=(Measure("nonsense", "userid"),)
    )

    def collect_published_rows():
        return collect_sorted_rows(warehouse.table("board").select("version", "value"))

    warehouse.replace(Table(MAPPING_TABLE), table(spark, MAPPING_TABLE))
    for version, messages in ((1, 10), (2, 20)):
        warehouse.replace(
            Table(CREDITS.table),
            credit_rows(spark, {"userid": "u1", "total_messages": messages}),
        )
        catalog.create_datasets(warehouse, [CREDIT_DATASET])
        assert publishing.publish_dashboard(warehouse, dashboard) == version
        assert collect_published_rows() == [(version, messages)]

    with pytest.raises(SPARK_ERRORS):
        publishing.publish_dashboard(
            warehouse, Dashboard("board", {"sheet": (*OVERVIEW_KPIS, broken_visual)})
        )
    with pytest.raises(JobFailed, match="no version 3"):
        publishing.roll_back_dashboard(warehouse, 3, dashboard)
    assert collect_published_rows() == [(2, 20)]

    publishing.roll_back_dashboard(warehouse, 1, dashboard)
    assert collect_published_rows() == [(1, 10)]


def test_statement_rerun_overwrites_only_affected_months(spark, warehouse):
    def make_charge(day, profile, credits):
        return {"date": day, "profileid": profile, "credits_used": Decimal(credits)}

    both_months_df = credit_rows(
        spark, make_charge("2026-03-01", "a", 1), make_charge("2026-04-01", "a", 2)
    )
    publishing.write_statements(warehouse, both_months_df)
    statements_df = publishing.write_statements(
        warehouse, credit_rows(spark, make_charge("2026-04-01", "b", 3))
    )
    billed_df = statements_df.select("year_month", "profileid", "credits")
    assert collect_sorted_rows(billed_df) == [("2026-03", "a", 1), ("2026-04", "b", 3)]
    assert warehouse.partitions(publishing.STATEMENTS.name) == [
        "year_month=2026-03",
        "year_month=2026-04",
    ]


def test_save_result_does_not_overwrite_previous_results(spark, tmp_path):
    for _ in range(2):
        assert (
            publishing.save_result(spark.range(3), str(tmp_path), "numbers").count()
            == 3
        )
    assert len(list((tmp_path / "numbers").iterdir())) == 2

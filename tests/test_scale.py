"""Tests for query plan scalability: scans, shuffles and data skew."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from seatmeter.cli import snapshot_queries
from seatmeter.operators import visuals
from seatmeter.operators.dashboard import USAGE_DASHBOARD
from seatmeter.operators.datasets import CREDIT_DATASET, DATASETS, aggregate_by_username
from seatmeter.operators.ranking import standings, with_rank
from seatmeter.plans.compaction import ACTIVITY_BY_DAY, compact_activity
from seatmeter.schema import ACTIVITY
from seatmeter.session import create_local_dataframe
from seatmeter.sources.snapshot import Snapshot
from seatmeter.storage.scratch import materialize
from tests.comparison import collect_sorted_rows

QUERIES = snapshot_queries()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, small_snapshot):
    return lambda name: get_executed_plan(QUERIES[name](spark, small_snapshot))


@pytest.fixture
def nothing_is_small(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")


@pytest.mark.parametrize(
    "name",
    [
        "top_code_users",
        "user_credit_detail",
        "mapping_changes",
        "unresolved_users",
        "report_quality_checks",
        "reconcile_reports",
        "feature_adoption",
        "activity_streaks",
        "segment_transitions",
        "activity_by_tier",
        "tier_upgrade_effect",
        "credit_spikes",
        "credit_cost_model",
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_reports_are_scanned_once_in_jvm_without_forced_broadcast(plan_of, name):
    plan = plan_of(name)
    assert set(
        Counter(re.findall(r"(activity|credit)_report\.parquet", plan)).values()
    ) == {1}
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize("name", ["top_credit_users", "top_code_users"])
def test_top_n_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .*Partial", plan_of("top_spenders_with_rest"))


def test_usernames_are_joined_after_preaggregation_and_only_when_needed(plan_of):
    assert "Join" not in plan_of("daily_code_trend")
    join_subplan = plan_of("top_credit_users").partition("Join")[2]
    assert "partial_sum(credits_used" in join_subplan
    assert (
        "ReadSchema: struct<userid:string,credits_used:decimal(18,2)>" in join_subplan
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_dashboard_partially_aggregates_reports_before_first_shuffle(
    spark, small_snapshot, monkeypatch
):
    snapshot = Snapshot(spark, small_snapshot)
    result_dfs = [
        aggregate_by_username(snapshot.activity, snapshot.credits, snapshot.mapping)
    ]
    monkeypatch.setattr(
        visuals,
        "materialize",
        lambda df, name: result_dfs.append(df) or materialize(df, name),
    )
    for dataset in DATASETS:
        input_dfs = snapshot.report(dataset.family), snapshot.mapping
        result_dfs += [
            USAGE_DASHBOARD.cells(dataset, *input_dfs),
            dataset.size(*input_dfs),
        ]
    scan_pattern = re.compile(r"FileScan.*_report\.parquet")
    plan_fragments = [
        fragment
        for df in result_dfs
        for fragment in scan_pattern.split(get_executed_plan(df))[:-1]
    ]
    assert len(plan_fragments) == 6
    assert all(
        "partial_" in fragment.rpartition("Exchange")[2]
        for fragment in plan_fragments
        if "Exchange" in fragment
    )


def test_activity_streaks_use_single_shuffle(plan_of):
    assert plan_of("activity_streaks").count("Exchange") == 1


def test_credit_concentration_uses_single_scan(plan_of):
    assert plan_of("credit_concentration").count("credit_report.parquet") == 1


def test_date_parsing_does_not_block_predicate_pushdown(plan_of):
    assert re.search(
        r"PushedFilters: \[.*In\(subscription_tier", plan_of("tier_history")
    )


def test_files_are_parsed_without_shuffle(spark, small_snapshot):
    plan = get_executed_plan(
        Snapshot(spark, small_snapshot).deliveries(ACTIVITY).checked_lines()
    )
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_join_splits_hot_key_when_mapping_is_not_broadcast(
    spark, medium_snapshot, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    snapshot = Snapshot(spark, medium_snapshot)
    skewed_df = snapshot.credits.withColumn(
        "userid", expr("if(pmod(hash(userid), 3) = 0, 'hot', userid)")
    )
    dataset_df = CREDIT_DATASET.over(
        materialize(skewed_df.repartition(4), "test"), snapshot.mapping
    )
    assert "skew=true" in get_executed_plan(dataset_df)


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_partition_is_written_in_parallel_and_others_are_pruned(
    spark, warehouse, medium_snapshot
):
    skewed_date = expr("if(date = '03-02-2026', date, '03-03-2026')")
    activity_df = Snapshot(spark, medium_snapshot).activity.withColumn(
        "date", skewed_date
    )
    compact_activity(warehouse, materialize(activity_df.repartition(4), "test"))
    partition_files = (
        warehouse.table(ACTIVITY_BY_DAY.name)
        .filter("report_day = '2026-03-03'")
        .inputFiles()
    )
    assert len(partition_files) > 1 and all(
        "2026-03-03" in file for file in partition_files
    )


def test_rank_counts_are_exact_across_signs_magnitudes_and_ties(spark):
    values = [
        *range(-3, 4),
        *range(10**6, 10**6 + 3000, 7),
        *[0] * 500,
        2**63 - 1,
        2**63 - 2,
        -(2**63),
    ]
    result_df = standings(
        create_local_dataframe(
            spark, [(value,) for value in [*values, None]], "value bigint"
        ),
        "value",
    )
    assert collect_sorted_rows(result_df) == [
        (
            value,
            values.count(value),
            sum(other > value for other in values),
            len(values),
        )
        for value in sorted(set(values))
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_ranking_keeps_skewed_value_distributed_across_partitions(spark):
    df = spark.range(40_000, numPartitions=10).selectExpr(
        "if(id % 2 = 0, 0, nullif(id, 1)) AS value"
    )
    ranked_rows = (
        with_rank(df, "value", "place")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = {(value, (40_001 - value) // 2): 1 for value in range(3, 40_000, 2)} | {
        (0, 20_000): 20_000
    }
    assert Counter((row.value, row.place) for row in ranked_rows) == expected
    assert len({row.task for row in ranked_rows if row.value == 0}) == 10


@pytest.mark.usefixtures("nothing_is_small")
def test_dataset_hash_join_builds_on_mapping_without_sorting(plan_of):
    plan = plan_of("activity_dataset")
    assert (
        re.search("ShuffledHashJoin.*LeftOuter, BuildRight", plan)
        and "Sort" not in plan
    )

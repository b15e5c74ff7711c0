"""Queries for the datasets, individual visuals and the full dashboard."""

from pyspark.sql import DataFrame, SparkSession

from seatmeter.operators import dashboard, visuals
from seatmeter.operators.datasets import ACTIVITY_DATASET, CREDIT_DATASET, Dataset
from seatmeter.plans import publishing
from seatmeter.plans.catalog import create_datasets
from seatmeter.plans.mapping import sync_user_mapping
from seatmeter.queries.sql_terms import FRESH_MAPPING
from seatmeter.schema import ACTIVITY, CREDITS, MAPPING_TABLE
from seatmeter.sources.snapshot import Snapshot


def activity_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return the dataset of activity rows joined with usernames."""
    return _create_dataset(ACTIVITY_DATASET, Snapshot(spark, folder))


ACTIVITY_DATASET_SQL = f"""
    SELECT date, userid, username, {", ".join(ACTIVITY_DATASET.columns)}
    FROM activity_report LEFT JOIN user_mapping USING (userid)
"""


def credit_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return the dataset of credit rows joined with usernames."""
    return _create_dataset(CREDIT_DATASET, Snapshot(spark, folder))


CREDIT_DATASET_SQL = f"""
    SELECT date, userid, username, {", ".join(CREDIT_DATASET.columns)}
    FROM credit_report LEFT JOIN user_mapping USING (userid)
"""


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overview sheet's KPIs: active users, credits, overage credits and messages."""
    return visuals.compute_visual(
        visuals.combined(dashboard.OVERVIEW_KPIS), Snapshot(spark, folder).credits
    )


OVERVIEW_KPIS_SQL = """
    SELECT count(DISTINCT userid) AS active_users, sum(credits_used)::DECIMAL(28,2) AS total_credits,
           sum(overage_credits_used)::DECIMAL(28,2) AS overage_credits, sum(total_messages)::BIGINT AS total_messages
    FROM credit_report
"""


def daily_credit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total credits and overage credits per day."""
    return visuals.compute_visual(
        dashboard.DAILY_CREDIT_TREND, Snapshot(spark, folder).credits
    )


DAILY_CREDIT_TREND_SQL = """
    SELECT date, sum(credits_used)::DECIMAL(28,2) AS cr_used, sum(overage_credits_used)::DECIMAL(28,2) AS cr_over
    FROM credit_report GROUP BY ALL
"""


def top_credit_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten usernames by credits used."""
    snapshot = Snapshot(spark, folder)
    return visuals.compute_visual(
        dashboard.TOP_CREDIT_USERS, snapshot.credits, snapshot.mapping
    )


TOP_CREDIT_USERS_SQL = f"""
    SELECT username, sum(credits_used)::DECIMAL(28,2) AS cr_sum FROM ({CREDIT_DATASET_SQL})
    GROUP BY ALL ORDER BY cr_sum DESC NULLS LAST, username NULLS LAST LIMIT 10
"""


def tier_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users per subscription tier."""
    return visuals.compute_visual(
        dashboard.TIER_USER_COUNTS, Snapshot(spark, folder).credits
    )


TIER_USER_COUNTS_SQL = "SELECT subscription_tier, count(DISTINCT userid) AS tier_users FROM credit_report GROUP BY ALL"


def behavior_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the behavior sheet's KPIs: chat code lines, inline code lines and chat messages."""
    return visuals.compute_visual(
        visuals.combined(dashboard.BEHAVIOR_KPIS), Snapshot(spark, folder).activity
    )


BEHAVIOR_KPIS_SQL = """
    SELECT sum(chat_aicodelines)::BIGINT AS chat_codelines, sum(inline_aicodelines)::BIGINT AS inline_codelines,
           sum(chat_messagessent)::BIGINT AS chat_messages
    FROM activity_report
"""


def daily_code_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total chat and inline code lines per day."""
    return visuals.compute_visual(
        dashboard.DAILY_CODE_TREND, Snapshot(spark, folder).activity
    )


DAILY_CODE_TREND_SQL = """
    SELECT date, sum(chat_aicodelines)::BIGINT AS chat_cl, sum(inline_aicodelines)::BIGINT AS inline_cl
    FROM activity_report GROUP BY ALL
"""


def inline_acceptance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted and total inline suggestion counts per day."""
    return visuals.compute_visual(
        dashboard.INLINE_ACCEPTANCE_TREND, Snapshot(spark, folder).activity
    )


INLINE_ACCEPTANCE_TREND_SQL = """
    SELECT date, sum(inline_acceptancecount)::BIGINT AS accepted, sum(inline_suggestionscount)::BIGINT AS suggested
    FROM activity_report GROUP BY ALL
"""


def top_code_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten usernames by chat code lines, along with their inline code lines."""
    snapshot = Snapshot(spark, folder)
    return visuals.compute_visual(
        dashboard.TOP_CODE_USERS, snapshot.activity, snapshot.mapping
    )


TOP_CODE_USERS_SQL = f"""
    SELECT username, sum(chat_aicodelines)::BIGINT AS u_chat, sum(inline_aicodelines)::BIGINT AS u_inline
    FROM ({ACTIVITY_DATASET_SQL}) GROUP BY ALL ORDER BY u_chat DESC NULLS LAST, username NULLS LAST LIMIT 10
"""


def daily_overage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total overage credits per day."""
    return visuals.compute_visual(
        dashboard.DAILY_OVERAGE_TREND, Snapshot(spark, folder).credits
    )


DAILY_OVERAGE_TREND_SQL = (
    f"SELECT date, cr_over AS ov_sum FROM ({DAILY_CREDIT_TREND_SQL})"
)


def tier_average_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average credits and overage cap across each subscription tier's rows."""
    return visuals.compute_visual(
        dashboard.TIER_AVERAGE_CREDITS, Snapshot(spark, folder).credits
    )


TIER_AVERAGE_CREDITS_SQL = """
    SELECT subscription_tier, avg(credits_used) AS avg_cr, avg(overage_cap) AS avg_cap
    FROM credit_report GROUP BY ALL
"""


def user_credit_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return credits, overage, maximum overage cap and messages by username, tier and client."""
    snapshot = Snapshot(spark, folder)
    return visuals.compute_visual(
        dashboard.USER_CREDIT_DETAIL, snapshot.credits, snapshot.mapping
    )


USER_CREDIT_DETAIL_SQL = f"""
    SELECT username, subscription_tier, client_type, sum(credits_used)::DECIMAL(28,2) AS t_credits,
           sum(overage_credits_used)::DECIMAL(28,2) AS t_overage, max(overage_cap) AS t_cap,
           sum(total_messages)::BIGINT AS t_msgs
    FROM ({CREDIT_DATASET_SQL}) GROUP BY ALL
"""


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all sixteen visuals as one version and return its cells, one row per visual, group and measure."""
    warehouse = Snapshot(spark, folder).warehouse(
        "dashboard", ACTIVITY.table, CREDITS.table, MAPPING_TABLE
    )
    create_datasets(warehouse)
    publishing.publish_dashboard(warehouse)
    published = warehouse.table(dashboard.USAGE_DASHBOARD.name)
    return published.select("visual", "group1", "group2", "group3", "measure", "value")


def _cells_sql(source_sql: str, *visual_specs: visuals.Visual) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{visual.name}', {", ".join([*visual.groups, *["NULL::VARCHAR"] * 3][:3])},
                   '{measure.column}', {measure.name}::DOUBLE FROM ({source_sql})"""
        for visual in visual_specs
        for measure in visual.measures
    )


DASHBOARD_CELLS_SQL = f"""
    FROM ({_cells_sql(OVERVIEW_KPIS_SQL, *dashboard.OVERVIEW_KPIS)}
          UNION ALL {_cells_sql(DAILY_CREDIT_TREND_SQL, dashboard.DAILY_CREDIT_TREND)}
          UNION ALL {_cells_sql(TOP_CREDIT_USERS_SQL, dashboard.TOP_CREDIT_USERS)}
          UNION ALL {_cells_sql(TIER_USER_COUNTS_SQL, dashboard.TIER_USER_COUNTS)}
          UNION ALL {_cells_sql(BEHAVIOR_KPIS_SQL, *dashboard.BEHAVIOR_KPIS)}
          UNION ALL {_cells_sql(DAILY_CODE_TREND_SQL, dashboard.DAILY_CODE_TREND)}
          UNION ALL {_cells_sql(INLINE_ACCEPTANCE_TREND_SQL, dashboard.INLINE_ACCEPTANCE_TREND)}
          UNION ALL {_cells_sql(TOP_CODE_USERS_SQL, dashboard.TOP_CODE_USERS)}
          UNION ALL {_cells_sql(DAILY_OVERAGE_TREND_SQL, dashboard.DAILY_OVERAGE_TREND)}
          UNION ALL {_cells_sql(TIER_AVERAGE_CREDITS_SQL, dashboard.TIER_AVERAGE_CREDITS)}
          UNION ALL {_cells_sql(USER_CREDIT_DETAIL_SQL, dashboard.USER_CREDIT_DETAIL)}
    ) AS cells(visual, group1, group2, group3, measure, value)
"""


def dashboard_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard before and after a user mapping sync, and return the cells that differ."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse(
        "dashboard", ACTIVITY.table, CREDITS.table, MAPPING_TABLE
    )
    create_datasets(warehouse)
    old_version = publishing.publish_dashboard(warehouse)
    sync_user_mapping(warehouse, snapshot.directory)
    return publishing.diff_versions(
        warehouse, old_version, publishing.publish_dashboard(warehouse)
    ).drop("statistic")


DASHBOARD_CHANGES_SQL = f"""
    WITH stale AS (SELECT *, [visual, group1, group2, group3, measure] AS cell FROM ({DASHBOARD_CELLS_SQL})),
         synced AS (WITH user_mapping AS {FRESH_MAPPING}
                    SELECT *, [visual, group1, group2, group3, measure] AS cell FROM ({DASHBOARD_CELLS_SQL}))
    SELECT cell[1] AS visual, cell[2] AS group1, cell[3] AS group2, cell[4] AS group3, cell[5] AS measure,
           CASE WHEN stale.cell IS NULL THEN 'added' WHEN synced.cell IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           stale.value AS old_value, synced.value AS new_value
    FROM stale FULL JOIN synced USING (cell)
    WHERE change_type != 'changed' OR old_value IS DISTINCT FROM new_value
"""


def _create_dataset(dataset: Dataset, snapshot: Snapshot) -> DataFrame:
    warehouse = snapshot.warehouse("datasets", dataset.family.table, MAPPING_TABLE)
    create_datasets(warehouse, [dataset])
    return warehouse.table(dataset.name)

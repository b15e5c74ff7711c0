"""End-to-end jobs that deploy, validate and refresh a warehouse."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from seatmeter.functions.numbers import amount_sum
from seatmeter.operators.dashboard import USAGE_DASHBOARD
from seatmeter.operators.datasets import aggregate_by_username
from seatmeter.operators.rows import union_by_name
from seatmeter.operators.views import analysis_views
from seatmeter.plans import catalog, deployment, questions
from seatmeter.plans.loading import add_files, import_history
from seatmeter.plans.publishing import publish_dashboard
from seatmeter.queries.dashboard import DASHBOARD_CELLS_SQL
from seatmeter.queries.names import UNRESOLVED_USERS_SQL
from seatmeter.queries.sql_terms import (
    ACTIVITY_RECORDS,
    CREDIT_RECORDS,
    FRESH_MAPPING,
    USAGE_STATUS,
    reports_with_archive_ctes,
    user_mapping_sql,
)
from seatmeter.schema import ACTIVITY, CREDITS, DIRECTORY_TABLE, FAMILIES, MAPPING_TABLE
from seatmeter.session import run_concurrently, create_local_dataframe
from seatmeter.sources.archive import restore_files
from seatmeter.sources.snapshot import Snapshot
from seatmeter.storage.scratch import new_output_folder, new_scratch_folder
from seatmeter.storage.warehouse import Warehouse


def deploy_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tables, views, mapping, datasets and dashboard from the delivered files and return an inventory."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("deployment")
    deployment.deploy(warehouse, snapshot.report_folder(*FAMILIES), snapshot.directory)
    return deployment.build_inventory(warehouse)


DEPLOYMENT_INVENTORY_SQL = f"""
    WITH activity AS MATERIALIZED {ACTIVITY_RECORDS}, credits AS MATERIALIZED {CREDIT_RECORDS}
    SELECT item, value::DECIMAL(28,2) AS value FROM (
        SELECT unnest(['activity_table', 'user_activity_enhanced', 'activity_dataset']), count(*) FROM activity
        UNION ALL SELECT unnest(['credit_table', 'user_credits_enhanced', 'credit_dataset']), count(*) FROM credits
        UNION ALL SELECT 'daily_summary', count(DISTINCT [date]) FROM activity
        UNION ALL SELECT 'top_users', least(count(DISTINCT [userid]), 100) FROM activity
        UNION ALL SELECT 'tier_summary', count(DISTINCT [subscription_tier]) FROM credits
        UNION ALL SELECT 'user_mapping', count(*) FROM {user_mapping_sql("activity", "credits")}
        UNION ALL SELECT 'kpi_users', count(DISTINCT userid) FROM credits
        UNION ALL SELECT 'kpi_credits', sum(credits_used) FROM credits
        UNION ALL SELECT 'kpi_overage', sum(overage_credits_used) FROM credits
        UNION ALL SELECT 'kpi_messages', sum(total_messages)::BIGINT FROM credits
        UNION ALL SELECT 'kpi_codelines', sum(chat_aicodelines)::BIGINT FROM activity
        UNION ALL SELECT 'kpi_inline', sum(inline_aicodelines)::BIGINT FROM activity
        UNION ALL SELECT 'kpi_chat', sum(chat_messagessent)::BIGINT FROM activity
    ) AS built(item, value)
"""


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Append new files to the history, rebuild the user mapping and aggregate both datasets by username."""
    snapshot = Snapshot(spark, folder)
    warehouse = _create_warehouse_with_history(snapshot, "refresh")
    deployment.nightly_refresh(
        warehouse, snapshot.report_folder(*FAMILIES), snapshot.directory
    )
    return aggregate_by_username(
        *map(warehouse.table, (ACTIVITY.table, CREDITS.table, MAPPING_TABLE))
    )


REFRESHED_TOTALS_SQL = f"""
    WITH reports AS MATERIALIZED (
        SELECT *, true AS is_activity FROM (FROM activity_report UNION ALL BY NAME FROM {ACTIVITY_RECORDS})
        UNION ALL BY NAME
        SELECT *, false AS is_activity FROM (FROM credit_report UNION ALL BY NAME FROM {CREDIT_RECORDS})
    )
    SELECT username, count(*) FILTER (is_activity) AS activity_rows, count(*) FILTER (NOT is_activity) AS credit_rows,
           sum(chat_aicodelines)::BIGINT AS chat_lines, sum(inline_aicodelines)::BIGINT AS inline_lines,
           sum(credits_used)::DECIMAL(28,2) AS credits, sum(overage_credits_used)::DECIMAL(28,2) AS overage_credits
    FROM reports LEFT JOIN {user_mapping_sql("reports")} USING (userid) GROUP BY username
"""


def morning_dashboard(
    spark: SparkSession,
    folder: str,
    first_refresh_at: datetime = datetime(2026, 5, 2, 2, tzinfo=UTC),
) -> DataFrame:
    """Return dashboard cells initially (run 0), after the ``first_refresh_at`` run (1) and after a catch-up run (2)."""
    snapshot = Snapshot(spark, folder)
    warehouse = _create_warehouse_with_history(snapshot, "mornings", MAPPING_TABLE)
    archive = union_by_name(map(snapshot.archive, FAMILIES))
    report_folder = new_scratch_folder(spark, "reports")

    def read_dashboard_cells(run_number: int) -> DataFrame:
        cells = warehouse.table(USAGE_DASHBOARD.name).select(
            "visual", "group1", "group2", "group3", "measure", "value"
        )
        return cells.select(lit(run_number).alias("run_number"), "*")

    catalog.create_datasets(warehouse)
    publish_dashboard(warehouse)
    cells_by_run = [read_dashboard_cells(0)]
    for delivered_files in (
        archive.filter(col("delivered_at") <= first_refresh_at),
        archive,
    ):
        restore_files(delivered_files, report_folder)
        deployment.nightly_refresh(warehouse, report_folder, snapshot.directory)
        cells_by_run.append(read_dashboard_cells(len(cells_by_run)))
    return union_by_name(cells_by_run)


MORNING_CELLS_SQL = f"""
    SELECT 0 AS run_number, * FROM ({DASHBOARD_CELLS_SQL})
    UNION ALL (WITH {reports_with_archive_ctes("delivered_at <= TIMESTAMPTZ '2026-05-02 02:00:00+00'")},
                    user_mapping AS {FRESH_MAPPING}
               SELECT 1, * FROM ({DASHBOARD_CELLS_SQL}))
    UNION ALL (WITH {reports_with_archive_ctes()}, user_mapping AS {FRESH_MAPPING} SELECT 2, * FROM ({DASHBOARD_CELLS_SQL}))
"""


def query_deployed_database(
    spark: SparkSession, folder: str, as_of: date = date(2026, 5, 8)
) -> DataFrame:
    """Run five queries on a deployed database (the first is meant to fail) and aggregate each saved result by user."""
    snapshot = Snapshot(spark, folder)
    warehouse = _create_warehouse_with_history(
        snapshot, "questions", MAPPING_TABLE, DIRECTORY_TABLE
    )
    run_concurrently(
        spark,
        lambda family: add_files(warehouse, snapshot.deliveries(family)),
        FAMILIES,
    )
    catalog.create_views(warehouse, analysis_views())
    results_folder = new_output_folder(spark, "results")

    def run_and_summarize(
        value_column: str, query_name: str, **query_kwargs: str | date
    ) -> DataFrame:
        result = questions.ask(warehouse, results_folder, query_name, **query_kwargs)
        if result.location:
            result_df = spark.read.parquet(result.location)
            summary_df = result_df.groupBy("userid").agg(
                count("*").alias("result_rows"), amount_sum(value_column).alias("value")
            )
        else:
            summary_df = create_local_dataframe(
                spark,
                [(None, None, None)],
                "userid string, result_rows bigint, value decimal(28,2)",
            )
        state = lit(result.state).alias("state")
        return summary_df.select(
            lit(query_name).alias("question"), "userid", state, "result_rows", "value"
        )

    over_limit_sql = (
        "SELECT * FROM user_credits_enhanced WHERE usage_status = 'Over Limit'"
    )
    return union_by_name(
        [
            run_and_summarize(
                "credits_used", "missing_table", sql="SELECT * FROM no_such_table"
            ),
            run_and_summarize("credits_used", "over_limit", sql=over_limit_sql),
            run_and_summarize("credits_used", "recent_credits", as_of=as_of),
            run_and_summarize("chat_code", "user_code_totals"),
            run_and_summarize("report_rows", "unresolved_users"),
        ]
    )


ANSWER_TOTALS_SQL = f"""
    WITH {reports_with_archive_ctes()}
    SELECT question, userid, 'SUCCEEDED' AS state, count(*) AS result_rows, sum(value)::DECIMAL(28,2) AS value
    FROM (SELECT 'over_limit', userid, credits_used FROM credit_report WHERE {USAGE_STATUS} = 'Over Limit'
          UNION ALL SELECT 'recent_credits', userid, credits_used FROM credit_report WHERE date >= '2026-05-01'
          UNION ALL SELECT 'user_code_totals', userid, sum(chat_aicodelines)::BIGINT FROM activity_report GROUP BY ALL
          UNION ALL SELECT 'unresolved_users', userid, report_rows FROM ({UNRESOLVED_USERS_SQL})
    ) AS results(question, userid, value)
    GROUP BY ALL
    UNION ALL SELECT 'missing_table', NULL, 'FAILED', NULL, NULL
"""


def validate_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check that both report tables exist in the catalog and that their rows can be counted; raise otherwise."""
    warehouse = Snapshot(spark, folder).warehouse(
        "validation", ACTIVITY.table, CREDITS.table
    )
    checks = catalog.validate_report_tables(warehouse)
    return create_local_dataframe(
        spark,
        [
            (check.table_name, check.table_exists, check.row_count, check.passed)
            for check in checks
        ],
        "table_name string, table_exists boolean, row_count bigint, passed boolean",
    )


TABLE_CHECKS_SQL = """
    SELECT 'activity_report' AS table_name, true AS table_exists, count(*) AS row_count, true AS passed
    FROM activity_report
    UNION ALL SELECT 'credit_report', true, count(*), true FROM credit_report
"""


def _create_warehouse_with_history(
    snapshot: Snapshot, purpose: str, *tables: str
) -> Warehouse:
    warehouse = snapshot.warehouse(purpose, *tables)
    run_concurrently(
        snapshot.spark,
        lambda family: import_history(warehouse, family, snapshot.report(family)),
        FAMILIES,
    )
    return warehouse

"""Data quality queries for report completeness, timeliness and consistency."""

from pyspark.sql import DataFrame, SparkSession

from seatmeter.operators import quality
from seatmeter.operators.rows import union_by_name
from seatmeter.queries.sql_terms import (
    CLEAN_ID,
    dated,
    report_day_sql,
    union_families_sql,
    archive_records_sql,
)
from seatmeter.schema import ACTIVITY, CREDITS, FAMILIES, REPORT_KEY, ReportFamily
from seatmeter.sources.snapshot import Snapshot


def report_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each report that violate each data quality rule the views rely on."""
    snapshot = Snapshot(spark, folder)
    return quality.report_quality_checks(snapshot.activity, snapshot.credits)


def _failing_rows_sql(family: ReportFamily, **family_rules: str) -> str:
    common_rules = {
        "bad_date": f"{report_day_sql(family)} IS NULL",
        "blank_userid": f"userid IS NULL OR {CLEAN_ID} = ''",
        "untidy_userid": f"{CLEAN_ID} != '' AND {CLEAN_ID} != userid",
    }
    return " UNION ALL ".join(
        f"""SELECT '{family.table}' AS table_name, '{rule}' AS rule, count(*) FILTER ({failure_condition}) AS failing_rows,
                   count(*) AS total_rows FROM {family.table}"""
        for rule, failure_condition in (common_rules | family_rules).items()
    )


QUALITY_CHECKS_SQL = " UNION ALL ".join(
    [
        _failing_rows_sql(
            ACTIVITY,
            missing_codelines="chat_aicodelines IS NULL OR inline_aicodelines IS NULL",
            accepted_over_suggested="inline_acceptancecount > inline_suggestionscount",
        ),
        _failing_rows_sql(
            CREDITS,
            negative_credits="credits_used < 0",
            overage_while_disabled="overage_credits_used > 0 AND overage_enabled ILIKE 'false'",
        ),
    ]
)


def redelivery_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate and redelivered rows inflate each account's totals."""
    snapshot = Snapshot(spark, folder)
    return quality.redelivery_overcount(snapshot.activity, snapshot.credits)


REDELIVERY_OVERCOUNT_SQL = f"""
    SELECT family, account_id, count(*) AS row_count, count(*) FILTER (age > 1) AS surplus_rows,
           count(*) FILTER (age = 1 AND readings > 1) AS revised_keys, sum(messages)::BIGINT AS reported_messages,
           (sum(messages) FILTER (age = 1))::BIGINT AS current_messages
    FROM (SELECT *, row_number() OVER (versions ORDER BY delivered_at DESC, messages DESC) AS age,
                 count(DISTINCT messages) OVER versions AS readings
          FROM {union_families_sql(lambda f: f"SELECT *, coalesce({f.messages}, 0) AS messages FROM {f.table}")}
          WINDOW versions AS (PARTITION BY family, {", ".join(REPORT_KEY)}))
    GROUP BY ALL
"""


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each account's report delivery latency against the expected one to two days."""
    snapshot = Snapshot(spark, folder)
    return quality.delivery_delays(snapshot.activity, snapshot.credits)


DELIVERY_DELAYS_SQL = f"""
    SELECT family, account_id, count(*) AS row_count, count(*) FILTER (delay > 2) AS late_rows,
           list(delay ORDER BY delay)[ceil(count(*) * 0.5)::BIGINT] AS median_delay,
           list(delay ORDER BY delay)[ceil(count(*) * 0.95)::BIGINT] AS p95_delay,
           max(delay) AS max_delay, max(report_day) AS latest_day
    FROM (SELECT *, (make_timestamp(epoch_us(delivered_at))::DATE - report_day)::INT AS delay
          FROM {union_families_sql(dated)})
    GROUP BY family, account_id
"""


def missing_report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges with no delivered report, per account and region."""
    snapshot = Snapshot(spark, folder)
    return quality.missing_report_days(snapshot.activity, snapshot.credits)


MISSING_REPORT_DAYS_SQL = f"""
    WITH reported AS (SELECT DISTINCT family, account_id, cloud_region, report_day,
                             max(report_day) OVER (PARTITION BY family) AS family_end
                      FROM {union_families_sql(dated)}),
         expected AS (SELECT family, account_id, cloud_region,
                             unnest(generate_series(min(report_day), family_end, INTERVAL 1 DAY))::DATE AS report_day,
                             family_end
                      FROM reported GROUP BY family, account_id, cloud_region, family_end),
         missing AS (SELECT *,
                            row_number() OVER (PARTITION BY family, account_id, cloud_region ORDER BY report_day) AS n
                     FROM (FROM expected EXCEPT FROM reported))
    SELECT family, account_id, cloud_region, min(report_day) AS gap_start, max(report_day) AS gap_end,
           count(*)::INT AS gap_days, bool_or(report_day = family_end) AS ongoing
    FROM missing GROUP BY family, account_id, cloud_region, report_day - n::INT
"""


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the reports by day, counting users in only one report and summing credits with no matching activity."""
    snapshot = Snapshot(spark, folder)
    return quality.reconcile_reports(snapshot.activity, snapshot.credits)


RECONCILIATION_SQL = f"""
    SELECT report_day, count(*) FILTER (len(families) = 2) AS users_in_both,
           count(*) FILTER (families = ['activity']) AS activity_only,
           count(*) FILTER (families = ['credits']) AS credits_only,
           sum(if(len(families) = 2, credits, 0))::DECIMAL(28,2) AS matched_credits,
           sum(if(len(families) = 1, credits, 0))::DECIMAL(28,2) AS unmatched_credits
    FROM (SELECT report_day, userid, list(DISTINCT family) AS families, coalesce(sum(credits_used), 0) AS credits
          FROM {union_families_sql(dated)} WHERE userid IS NOT NULL AND report_day >= '2026-02-10' GROUP BY ALL)
    GROUP BY ALL
"""


def restated_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find already reported days that the new files would restate, with late-arriving and duplicate row counts."""
    snapshot = Snapshot(spark, folder)
    return union_by_name(
        quality.restated_days(
            snapshot.report(family), snapshot.deliveries(family).records(), family
        )
        for family in FAMILIES
    )


def _old_and_new_rows_sql(family: ReportFamily) -> str:
    return f"""
        SELECT {report_day_sql(family)} AS report_day, file_path IS NOT NULL AS is_new, coalesce({family.messages}, 0) AS sent,
               row_number() OVER (PARTITION BY {", ".join(REPORT_KEY)} ORDER BY is_new) = 1 AS is_first
        FROM (FROM {family.table} UNION ALL BY NAME FROM {archive_records_sql(family)})
    """


RESTATED_DAYS_SQL = f"""
    SELECT family, report_day, count(*) FILTER (NOT is_new) AS rows_before,
           count(*) FILTER (is_new AND is_first) AS late_rows,
           count(*) FILTER (is_new AND NOT is_first) AS repeated_rows,
           (sum(sent) FILTER (NOT is_new))::BIGINT AS messages_before,
           (sum(sent) FILTER (is_new))::BIGINT AS messages_added
    FROM {union_families_sql(_old_and_new_rows_sql)} WHERE report_day IS NOT NULL
    GROUP BY family, report_day HAVING count(DISTINCT is_new) = 2
"""


def early_credit_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PRO credit outliers by day, using the p99 of the reliable PRO_PLUS values as the threshold."""
    return quality.early_credit_outliers(Snapshot(spark, folder).credits)


EARLY_CREDIT_OUTLIERS_SQL = f"""
    WITH charged AS (FROM {dated(CREDITS)} WHERE credits_used IS NOT NULL AND report_day >= '2026-02-10'),
         sound AS (SELECT list(credits_used ORDER BY credits_used)[ceil(count(*) * 0.99)::BIGINT]
                   FROM charged WHERE subscription_tier = 'PRO_PLUS')
    SELECT report_day, threshold, count(*) AS pro_rows, count(*) FILTER (credits_used > threshold) AS outlier_rows,
           sum(if(credits_used > threshold, credits_used, 0))::DECIMAL(28,2) AS outlier_credits,
           sum(if(credits_used > threshold, 0, credits_used))::DECIMAL(28,2) AS other_credits
    FROM (SELECT *, (FROM sound) AS threshold FROM charged WHERE subscription_tier = 'PRO') GROUP BY ALL
"""

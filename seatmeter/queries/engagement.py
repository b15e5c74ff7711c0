"""User engagement queries: active users, retention, and feature and client adoption."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatmeter.operators import engagement, people
from seatmeter.queries.sql_terms import (
    CLEAN_ID,
    DIRECTORY_NAME,
    USER_ACTIVITY,
    USER_CREDITS,
    dated,
    report_day_sql,
    union_families_sql,
)
from seatmeter.schema import ACTIVITY
from seatmeter.sources.snapshot import Snapshot


def user_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity and credit metrics into one row per normalized user ID."""
    snapshot = Snapshot(spark, folder)
    return people.user_scorecard(
        snapshot.activity, snapshot.credits, snapshot.directory
    )


USER_SCORECARD_SQL = f"""
    SELECT user_id, coalesce(any_value({DIRECTORY_NAME}), user_id) AS username,
           count(DISTINCT report_day) AS active_days, max(report_day) AS last_day,
           coalesce(sum(chat_aicodelines + inline_aicodelines), 0)::BIGINT AS ai_codelines,
           100 * coalesce(sum(inline_acceptancecount), 0) / nullif(sum(inline_suggestionscount), 0) AS acceptance_pct,
           coalesce(sum(credits_used), 0)::DECIMAL(28,2) AS credits,
           coalesce(sum(overage_credits_used), 0)::DOUBLE * 0.04 AS overage_cost_usd,
           rank() OVER (ORDER BY ai_codelines DESC) AS code_rank
    FROM (SELECT *, {CLEAN_ID} AS user_id, {report_day_sql(ACTIVITY)} AS report_day FROM activity_report
          UNION ALL BY NAME SELECT *, {CLEAN_ID} AS user_id FROM credit_report)
    LEFT JOIN user_directory USING (user_id)
    WHERE user_id != '' GROUP BY user_id
"""


def idle_seats(
    spark: SparkSession, folder: str, as_of: date = date(2026, 5, 1)
) -> DataFrame:
    """Return subscribers with no usage in the 30 days before ``as_of``."""
    snapshot = Snapshot(spark, folder)
    return people.idle_seats(
        snapshot.activity, snapshot.credits, snapshot.directory, as_of
    )


IDLE_SEATS_SQL = f"""
    SELECT user_id, max(report_day) AS last_day, (DATE '2026-05-01' - last_day)::INT AS idle_days,
           any_value(subscription_tier ORDER BY report_day DESC, subscription_tier DESC) AS last_tier,
           user_id IN (SELECT user_id FROM user_directory) AS in_directory
    FROM (SELECT *, {CLEAN_ID} AS user_id FROM {union_families_sql(dated)})
    WHERE user_id != '' AND report_day < '2026-05-01'
    GROUP BY user_id HAVING bool_or(family = 'credits') AND last_day < '2026-04-01'
"""


def feature_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly user counts, adoption rates and acceptance rates for each of the nine features."""
    return engagement.feature_adoption(Snapshot(spark, folder).activity)


FEATURE_ADOPTION_SQL = f"""
    SELECT year_month, feature, count(DISTINCT userid) FILTER (used > 0) AS users,
           100 * users / count(DISTINCT userid) AS adoption_pct, coalesce(sum(used), 0)::BIGINT AS uses,
           sum(taken)::BIGINT AS accepted, 100 * accepted::DOUBLE / nullif(uses, 0) AS acceptance_pct
    FROM {USER_ACTIVITY}, LATERAL (VALUES
        ('chat', chat_messagessent, coalesce(chat_messagesinteracted, 0)),
        ('inline', inline_suggestionscount, coalesce(inline_acceptancecount, 0)),
        ('codefix', codefix_generationeventcount, coalesce(codefix_acceptanceeventcount, 0)),
        ('dev', dev_generationeventcount, coalesce(dev_acceptanceeventcount, 0)),
        ('inlinechat', inlinechat_totaleventcount, coalesce(inlinechat_acceptanceeventcount, 0)),
        ('testgeneration', testgeneration_generatedtests, coalesce(testgeneration_acceptedtests, 0)),
        ('codereview', codereview_succeededeventcount, NULL),
        ('docgeneration', docgeneration_eventcount, NULL),
        ('transformation', transformation_eventcount, NULL)) AS features(feature, used, taken)
    GROUP BY year_month, feature
"""


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count active users over rolling 1-, 7- and 28-day windows for every calendar day."""
    return engagement.rolling_active_users(Snapshot(spark, folder).activity)


ROLLING_ACTIVE_USERS_SQL = f"""
    WITH visits AS (SELECT DISTINCT userid, report_day AS visit FROM {USER_ACTIVITY}),
         calendar AS (SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS report_day
                      FROM visits)
    SELECT report_day, count(DISTINCT userid) FILTER (visit = report_day) AS users_1d,
           count(DISTINCT userid) FILTER (visit > report_day - 7) AS users_7d, count(DISTINCT userid) AS users_28d,
           users_1d / nullif(users_28d, 0) AS stickiness
    FROM calendar LEFT JOIN visits ON visit BETWEEN report_day - 27 AND report_day GROUP BY report_day
"""


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention by cohort, where a user's cohort is their first active week."""
    return engagement.weekly_retention(Snapshot(spark, folder).activity)


WEEKLY_RETENTION_SQL = f"""
    WITH visits AS (SELECT DISTINCT userid, date_trunc('week', report_day)::DATE AS week FROM {USER_ACTIVITY}),
         chances AS (SELECT userid, min(week) AS cohort_week,
                            unnest(generate_series(min(week), (SELECT max(week) FROM visits), INTERVAL 7 DAY))::DATE
                                AS week
                     FROM visits GROUP BY userid)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS cohort_users,
           count(visits.userid) AS active_users, 100 * active_users / cohort_users AS retention_pct
    FROM chances LEFT JOIN visits USING (userid, week) GROUP BY cohort_week, week
"""


def monthly_user_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per account and month."""
    return engagement.monthly_user_growth(Snapshot(spark, folder).activity)


MONTHLY_USER_GROWTH_SQL = f"""
    WITH users AS (SELECT account_id, userid, list(date_trunc('month', report_day)) AS months
                   FROM {USER_ACTIVITY} GROUP BY ALL),
         calendar AS (SELECT *, unnest(generate_series(list_min(months), (SELECT max(list_max(months)) FROM users),
                                                       INTERVAL 1 MONTH)) AS month
                      FROM users),
         states AS (SELECT *, month IN months AS is_active, month - INTERVAL 1 MONTH IN months AS was_active,
                           month = list_min(months) AS is_new
                    FROM calendar)
    SELECT account_id, strftime(month, '%Y-%m') AS year_month, count(*) FILTER (is_active) AS active_users,
           count(*) FILTER (is_new) AS new_users, count(*) FILTER (is_active AND was_active) AS retained_users,
           active_users - new_users - retained_users AS returned_users,
           count(*) FILTER (was_active AND NOT is_active) AS lost_users
    FROM states GROUP BY account_id, month
"""


def activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's longest streak of consecutive active weekdays."""
    return engagement.activity_streaks(Snapshot(spark, folder).activity)


ACTIVITY_STREAKS_SQL = f"""
    WITH visits AS (SELECT DISTINCT userid, report_day FROM {USER_ACTIVITY} WHERE isodow(report_day) <= 5),
         marked AS (SELECT *, lag(report_day) OVER (PARTITION BY userid ORDER BY report_day)
                                  IS DISTINCT FROM report_day - if(isodow(report_day) = 1, 3, 1) AS starts
                    FROM visits),
         runs AS (SELECT userid, count(*) AS length, min(report_day) AS first_day, max(report_day) AS last_day
                  FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY userid ORDER BY report_day) AS run FROM marked)
                  GROUP BY userid, run)
    SELECT userid, sum(length)::BIGINT AS working_days, count(*) AS streaks, max(length) AS longest_days,
           first(first_day ORDER BY length DESC, first_day) AS longest_start,
           first(last_day ORDER BY length DESC, first_day) AS longest_end
    FROM runs GROUP BY userid
"""


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count month-over-month user transitions between the Heavy, Medium, Light and Inactive segments."""
    return engagement.segment_transitions(Snapshot(spark, folder).activity)


SEGMENT_TRANSITIONS_SQL = f"""
    WITH levels AS (SELECT userid, date_trunc('month', report_day) AS month,
                           coalesce(sum(chat_aicodelines + inline_aicodelines), 0) / count(DISTINCT report_day) AS level
                    FROM {USER_ACTIVITY} GROUP BY ALL),
         calendar AS (SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM levels),
         moves AS (SELECT month,
                          CASE WHEN level > 500 THEN 'Heavy' WHEN level > 50 THEN 'Medium'
                               WHEN level IS NULL THEN 'Inactive' ELSE 'Light' END AS to_segment,
                          lag(to_segment) OVER (PARTITION BY userid ORDER BY month) AS from_segment
                   FROM (SELECT DISTINCT userid, unnest((FROM calendar)) AS month FROM levels)
                   LEFT JOIN levels USING (userid, month))
    SELECT strftime(month, '%Y-%m') AS year_month, from_segment, to_segment, count(*) AS users
    FROM moves WHERE from_segment IS NOT NULL AND (from_segment != 'Inactive' OR to_segment != 'Inactive') GROUP BY ALL
"""


def client_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly users and credits by client mix: IDE only, CLI only, both or unknown."""
    return engagement.client_overlap(Snapshot(spark, folder).credits)


CLIENT_OVERLAP_SQL = f"""
    SELECT year_month,
           CASE WHEN ide AND cli THEN 'both' WHEN ide THEN 'ide_only' WHEN cli THEN 'cli_only' ELSE 'unknown' END
               AS client_mix,
           count(DISTINCT userid) AS users, coalesce(sum(credits_used), 0)::DECIMAL(28,2) AS credits,
           coalesce(sum(total_messages), 0)::BIGINT AS messages
    FROM (SELECT *, bool_or(client_type ILIKE 'IDE') OVER own AS ide, bool_or(client_type ILIKE 'CLI') OVER own AS cli
          FROM {USER_CREDITS} WINDOW own AS (PARTITION BY userid, year_month))
    GROUP BY ALL
"""


def client_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly users per client type and version, to track rollouts and find outdated clients."""
    return engagement.client_version_adoption(Snapshot(spark, folder).activity)


CLIENT_VERSION_ADOPTION_SQL = f"""
    SELECT week_start, client_type, client_version, count(DISTINCT userid) AS users,
           100 * users / any_value(client_users) AS share_pct
    FROM (SELECT *, date_trunc('week', report_day)::DATE AS week_start,
                 count(DISTINCT userid) OVER (PARTITION BY week_start, client_type) AS client_users
          FROM {USER_ACTIVITY})
    GROUP BY week_start, client_type, client_version
"""

"""Queries for assistant costs and subscription tier changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatmeter.operators import spend, tiers
from seatmeter.plans.publishing import write_statements
from seatmeter.queries.sql_terms import (
    CLEAN_ID,
    USER_ACTIVITY,
    USER_CREDITS,
    report_day_sql,
)
from seatmeter.schema import CREDITS, REPORT_KEY
from seatmeter.sources.snapshot import Snapshot


def monthly_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly chargeback statements per account and profile, deduplicating redelivered rows."""
    snapshot = Snapshot(spark, folder)
    return write_statements(snapshot.warehouse("chargeback"), snapshot.credits)


MONTHLY_STATEMENTS_SQL = f"""
    SELECT *, 100 * credits::DOUBLE / nullif(sum(credits) OVER (PARTITION BY year_month, account_id), 0)
                  AS account_share_pct
    FROM (SELECT strftime({report_day_sql(CREDITS)}, '%Y-%m') AS year_month, account_id, profileid,
                 count(DISTINCT userid) AS users, coalesce(sum(credits_used), 0)::DECIMAL(28,2) AS credits,
                 round(coalesce(sum(overage_credits_used), 0) * 0.04, 2)::DECIMAL(28,2) AS overage_cost_usd
          FROM (FROM credit_report QUALIFY 1 = row_number() OVER (
                    PARTITION BY {", ".join(REPORT_KEY)}
                    ORDER BY delivered_at DESC, credits_used DESC, overage_credits_used DESC))
          GROUP BY ALL)
"""


def seat_rightsizing(
    spark: SparkSession, folder: str, last_month: date = date(2026, 4, 1)
) -> DataFrame:
    """Compute each seat's cost under both tiers and the monthly savings from reclaiming it or switching tiers."""
    return spend.seat_rightsizing(Snapshot(spark, folder).credits, last_month)


SEAT_COSTS_SQL = f"""
    WITH billed AS (
        SELECT *, {CLEAN_ID} AS user_id, date_diff('month', report_day, DATE '2026-04-01') AS months_ago,
               1 = row_number() OVER (PARTITION BY {", ".join(REPORT_KEY)}
                                      ORDER BY delivered_at DESC, credits_used DESC) AS is_latest
        FROM {USER_CREDITS} WHERE profileid IS NOT NULL AND year_month <= '2026-04'),
    tiers AS (
        SELECT profileid, user_id, first(subscription_tier ORDER BY report_day DESC, subscription_tier DESC) AS tier
        FROM billed WHERE subscription_tier IN ('PRO', 'PRO_PLUS') AND user_id != '' GROUP BY ALL),
    costs AS (
        SELECT profileid, user_id, (max(months_ago) + 1)::INT AS months, min(months_ago) > 0 AS idle,
               4 * months + 0.04 * sum(greatest(credits - 120, 0)) AS pro,
               8 * months + 0.04 * sum(greatest(credits - 300, 0)) AS plus
        FROM (SELECT profileid, user_id, months_ago, sum(credits_used) FILTER (is_latest) AS credits
              FROM billed GROUP BY ALL)
        GROUP BY profileid, user_id)
    SELECT profileid, user_id, tier AS current_tier, months, pro::DOUBLE / months AS pro_cost_usd,
           plus::DOUBLE / months AS plus_cost_usd,
           CASE WHEN idle THEN 'reclaim' WHEN tier = 'PRO' AND plus < pro THEN 'upgrade'
                WHEN tier = 'PRO_PLUS' AND pro < plus THEN 'downgrade' ELSE 'keep' END AS action,
           CASE action WHEN 'reclaim' THEN if(tier = 'PRO', 4, 8) WHEN 'keep' THEN 0
                ELSE abs(pro - plus)::DOUBLE / months END AS monthly_saving_usd
    FROM tiers JOIN costs USING (profileid, user_id)
"""


def credit_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate users, credits and overage cost over a cube of month, tier and client type."""
    return spend.credit_cube(Snapshot(spark, folder).credits)


CREDIT_CUBE_SQL = f"""
    SELECT grouping(year_month, subscription_tier, client_type)::INT AS rolled_up,
           year_month, subscription_tier, client_type, count(DISTINCT userid) AS users,
           sum(credits_used)::DECIMAL(28,2) AS credits, sum(total_messages)::BIGINT AS messages,
           sum(overage_credits_used)::DOUBLE * 0.04 AS overage_cost_usd
    FROM (SELECT *, strftime({report_day_sql(CREDITS)}, '%Y-%m') AS year_month FROM credit_report)
    GROUP BY CUBE (year_month, subscription_tier, client_type) HAVING count(*) > 0
"""


def top_spenders_with_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's top ten usernames by credits used, plus one row aggregating the rest."""
    snapshot = Snapshot(spark, folder)
    return spend.top_spenders_with_rest(snapshot.credits, snapshot.mapping)


TOP_SPENDERS_WITH_REST_SQL = """
    SELECT account_id, least(position, 11)::INT AS place, if(position <= 10, username, NULL) AS username,
           count(*) AS name_count, sum(spent)::DECIMAL(28,2) AS credits
    FROM (SELECT account_id, username, coalesce(sum(credits_used), 0) AS spent,
                 row_number() OVER (PARTITION BY account_id ORDER BY spent DESC, username NULLS LAST) AS position
          FROM credit_report LEFT JOIN user_mapping USING (userid) GROUP BY account_id, username)
    GROUP BY 1, 2, 3
"""


def credits_per_code_line(spark: SparkSession, folder: str) -> DataFrame:
    """Compute credits used per line of AI-generated code, by account and month."""
    snapshot = Snapshot(spark, folder)
    return spend.credits_per_code_line(snapshot.activity, snapshot.credits)


CREDITS_PER_CODE_LINE_SQL = f"""
    SELECT account_id, year_month, count(*) AS user_days, coalesce(sum(spent), 0)::DECIMAL(28,2) AS credits,
           coalesce(sum(lines), 0)::BIGINT AS ai_codelines,
           if(ai_codelines > 0, credits::DOUBLE / ai_codelines, NULL) AS credits_per_line
    FROM (SELECT account_id, userid, report_day, year_month, sum(credits_used) AS spent
          FROM {USER_CREDITS} GROUP BY ALL)
    JOIN (SELECT account_id, userid, report_day, sum(chat_aicodelines + inline_aicodelines) AS lines
          FROM {USER_ACTIVITY} GROUP BY ALL) USING (account_id, userid, report_day)
    GROUP BY account_id, year_month
"""


def overage_cap_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first day each seat's month-to-date overage exceeded its cap, and the cost of the excess."""
    return spend.overage_cap_breaches(Snapshot(spark, folder).credits)


OVERAGE_CAP_BREACHES_SQL = f"""
    SELECT DISTINCT ON (userid, profileid, year_month) *, (month_overage - month_cap)::DOUBLE * 0.04 AS excess_cost_usd
    FROM (SELECT userid, profileid, year_month, max(overage_cap) OVER seat AS month_cap, report_day AS breach_day,
                 (sum(overage) OVER (seat ORDER BY report_day))::DECIMAL(28,2) AS overage_at_breach,
                 (sum(overage) OVER seat)::DECIMAL(28,2) AS month_overage
          FROM (SELECT *, coalesce(overage_credits_used, 0) AS overage FROM {USER_CREDITS} WHERE profileid IS NOT NULL)
          WINDOW seat AS (PARTITION BY userid, profileid, year_month))
    WHERE overage_at_breach > month_cap ORDER BY breach_day
"""


def credit_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative share of credit usage by user percentile (top 1%, top 2% and so on)."""
    return spend.credit_concentration(Snapshot(spark, folder).credits)


CREDIT_CONCENTRATION_SQL = """
    SELECT band, count(*) AS users, sum(spent)::DECIMAL(28,2) AS credits, min(spent)::DECIMAL(28,2) AS lowest_total,
           100 * (sum(credits) OVER (ORDER BY band))::DOUBLE / sum(credits) OVER () AS cumulative_pct
    FROM (SELECT spent, (1 + 100 * (row_number() OVER (ORDER BY spent DESC) - 1) // count(*) OVER ())::INT AS band
          FROM (SELECT sum(credits_used) AS spent FROM credit_report WHERE userid IS NOT NULL GROUP BY userid)
          WHERE spent > 0)
    GROUP BY band
"""


def credit_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a user's credit usage exceeded five times their trailing 28-day average."""
    snapshot = Snapshot(spark, folder)
    return spend.credit_spikes(snapshot.credits, snapshot.mapping)


CREDIT_SPIKES_SQL = f"""
    WITH daily AS (SELECT userid, report_day, coalesce(sum(credits_used), 0)::DECIMAL(28,2) AS credits
                   FROM {USER_CREDITS} GROUP BY ALL)
    SELECT userid, today.report_day, username, today.credits, count(*) AS baseline_days,
           avg(earlier.credits) AS baseline_mean
    FROM daily AS today JOIN daily AS earlier USING (userid) LEFT JOIN user_mapping USING (userid)
    WHERE today.report_day - earlier.report_day BETWEEN 1 AND 28
    GROUP BY 1, 2, 3, 4
    HAVING count(*) >= 5 AND sum(earlier.credits) > 0 AND today.credits * count(*) > 5 * sum(earlier.credits)
"""


def tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each user's subscription tier history with validity dates (SCD Type 2)."""
    return tiers.tier_history(Snapshot(spark, folder).credits)


TIER_HISTORY_SQL = f"""
    WITH daily AS (SELECT userid, report_day, max(subscription_tier) AS tier FROM {USER_CREDITS}
                   WHERE subscription_tier IN ('PRO', 'PRO_PLUS') GROUP BY ALL),
         runs AS (SELECT userid, tier, min(report_day) AS valid_from, count(*) AS reported_days
                  FROM (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY report_day)
                                  - row_number() OVER (PARTITION BY userid, tier ORDER BY report_day) AS run
                        FROM daily)
                  GROUP BY userid, tier, run)
    SELECT userid, valid_from, lead(valid_from) OVER periods AS valid_to, tier AS subscription_tier,
           lag(tier) OVER periods AS previous_tier, reported_days
    FROM runs WINDOW periods AS (PARTITION BY userid ORDER BY valid_from)
"""


def activity_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly activity by the user's subscription tier as of the activity date."""
    snapshot = Snapshot(spark, folder)
    return tiers.activity_by_tier(snapshot.activity, snapshot.credits)


ACTIVITY_BY_TIER_SQL = f"""
    SELECT year_month, subscription_tier, count(*) AS activity_rows, count(DISTINCT userid) AS users,
           coalesce(sum(chat_aicodelines + inline_aicodelines), 0)::BIGINT AS ai_codelines
    FROM {USER_ACTIVITY} AS used
    ASOF LEFT JOIN (SELECT userid, report_day, max(subscription_tier) AS subscription_tier FROM {USER_CREDITS}
                    WHERE subscription_tier IS NOT NULL GROUP BY ALL) AS subscribed USING (userid, report_day)
    GROUP BY ALL
"""


def tier_upgrade_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare credits, overage and code output in the two weeks before and after each user's first upgrade."""
    snapshot = Snapshot(spark, folder)
    return tiers.tier_upgrade_effect(snapshot.activity, snapshot.credits)


TIER_UPGRADE_EFFECT_SQL = f"""
    SELECT userid, upgrade_day,
           coalesce(sum(credits_used) FILTER (report_day < upgrade_day), 0)::DECIMAL(28,2) AS credits_before,
           coalesce(sum(credits_used) FILTER (report_day >= upgrade_day), 0)::DECIMAL(28,2) AS credits_after,
           coalesce(sum(overage_credits_used) FILTER (report_day < upgrade_day), 0)::DECIMAL(28,2) AS overage_before,
           coalesce(sum(overage_credits_used) FILTER (report_day >= upgrade_day), 0)::DECIMAL(28,2) AS overage_after,
           coalesce(sum(chat_aicodelines) FILTER (report_day < upgrade_day), 0)::BIGINT AS chat_lines_before,
           coalesce(sum(chat_aicodelines) FILTER (report_day >= upgrade_day), 0)::BIGINT AS chat_lines_after
    FROM (SELECT userid, min(valid_from) AS upgrade_day FROM ({TIER_HISTORY_SQL})
          WHERE previous_tier = 'PRO' GROUP BY ALL)
    JOIN (FROM {USER_CREDITS} UNION ALL BY NAME FROM {USER_ACTIVITY}) USING (userid)
    WHERE report_day - upgrade_day BETWEEN -14 AND 13 GROUP BY userid, upgrade_day
"""

"""Queries that sync and audit the mapping from user ID to username."""

from pyspark.sql import DataFrame, SparkSession

from seatmeter.operators import names
from seatmeter.plans import mapping
from seatmeter.queries.sql_terms import CLEAN_ID, FRESH_MAPPING, user_mapping_sql
from seatmeter.schema import ACTIVITY, CREDITS
from seatmeter.session import create_local_dataframe
from seatmeter.sources.snapshot import Snapshot


def sync_user_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map every reported user ID to a username, publish the mapping as a CSV table and read it back."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("mapping", ACTIVITY.table, CREDITS.table)
    mapping.sync_user_mapping(warehouse, snapshot.directory)
    return warehouse.table(mapping.PUBLISHED_MAPPING.name)


USER_MAPPING_SQL = f"SELECT userid, username FROM {FRESH_MAPPING}"


def sync_mapping_missing_source(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the user mapping in a database with no credit table yet and return the source and user counts."""
    snapshot = Snapshot(spark, folder)
    result = mapping.sync_user_mapping(
        snapshot.warehouse("mapping", ACTIVITY.table), snapshot.directory
    )
    return create_local_dataframe(
        spark,
        [
            (
                len(result.sources_read),
                len(result.sources_skipped),
                result.users,
                result.named_users,
            )
        ],
        "sources_read int, sources_skipped int, users bigint, named_users bigint",
    )


ONE_SOURCE_SYNC_SQL = f"""
    SELECT 1 AS sources_read, 1 AS sources_skipped, count(*) AS users, count(*) FILTER (is_named) AS named_users
    FROM {user_mapping_sql(ACTIVITY.table)}
"""


def unresolved_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return reported users that are unmapped or mapped to their own ID, and whether a sync would resolve them."""
    snapshot = Snapshot(spark, folder)
    reported_ids = names.reported_ids(snapshot.activity, snapshot.credits)
    return names.unresolved_users(reported_ids, snapshot.mapping, snapshot.directory)


UNRESOLVED_USERS_SQL = f"""
    SELECT userid, if(stored.userid IS NULL, 'unmapped', 'shows_id') AS problem, count(*) AS report_rows,
           is_named AS fixable
    FROM (SELECT userid FROM activity_report UNION ALL SELECT userid FROM credit_report)
    JOIN {FRESH_MAPPING} USING (userid) LEFT JOIN user_mapping AS stored USING (userid)
    WHERE stored.userid IS NULL OR stored.username = user_id
    GROUP BY ALL
"""


def mapping_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries that a sync would add, rename or remove in the stored mapping."""
    snapshot = Snapshot(spark, folder)
    new_mapping = names.build_user_mapping(
        names.reported_ids(snapshot.activity, snapshot.credits), snapshot.directory
    )
    return names.mapping_changes(snapshot.mapping, new_mapping)


MAPPING_CHANGES_SQL = f"""
    SELECT userid,
           CASE WHEN stored.userid IS NULL THEN 'added' WHEN fresh.userid IS NULL THEN 'removed' ELSE 'renamed' END
               AS change_type,
           stored.username AS old_username, fresh.username AS new_username
    FROM user_mapping AS stored FULL JOIN {FRESH_MAPPING} AS fresh USING (userid)
    WHERE stored.username IS DISTINCT FROM fresh.username
"""


def id_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find quoted, padded and case-mismatched user ID variants that the views count as distinct users."""
    snapshot = Snapshot(spark, folder)
    return names.id_spellings(
        names.reported_ids(snapshot.activity, snapshot.credits), snapshot.directory
    )


ID_SPELLINGS_SQL = f"""
    SELECT userid, clean_id AS user_id,
           (SELECT first(user_id ORDER BY user_id = clean_id DESC, user_id DESC) FROM user_directory
            WHERE lower(user_id) = lower(clean_id)) AS listed_id,
           userid LIKE '"%' OR userid LIKE '%"' AS quoted, trim(userid, '"') != clean_id AS padded,
           clean_id NOT IN (SELECT user_id FROM user_directory)
               AND lower(clean_id) IN (SELECT lower(user_id) FROM user_directory) AS other_case,
           report_rows
    FROM (SELECT userid, {CLEAN_ID} AS clean_id, count(*) AS report_rows
          FROM (SELECT userid FROM activity_report UNION ALL SELECT userid FROM credit_report) GROUP BY ALL)
    WHERE clean_id != '' AND (quoted OR padded OR other_case)
"""


def shared_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Return usernames shared by multiple user IDs, which the dashboard merges, with their combined credits."""
    snapshot = Snapshot(spark, folder)
    return names.shared_usernames(snapshot.mapping, snapshot.credits)


SHARED_USERNAMES_SQL = f"""
    SELECT username, count(DISTINCT userid) AS ids, count(DISTINCT {CLEAN_ID}) AS people,
           count(account_id) AS credit_rows, coalesce(sum(credits_used), 0)::DECIMAL(28,2) AS credits
    FROM user_mapping LEFT JOIN credit_report USING (userid) GROUP BY username HAVING ids > 1
"""

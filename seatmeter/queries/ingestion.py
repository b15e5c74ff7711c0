"""Ingestion queries that load, crawl and merge the delivered files."""

from pyspark.sql import DataFrame, SparkSession

from seatmeter.functions.paths import FOLDER_LEVELS
from seatmeter.operators.files import count_by_log_root
from seatmeter.operators.rows import union_by_name
from seatmeter.plans import compaction, crawling, loading, redelivery
from seatmeter.queries.sql_terms import (
    ACTIVITY_RECORDS,
    CLEAN_ID,
    CREDIT_RECORDS,
    PATH_DAY,
    dated,
    report_day_sql,
    field_text_sql,
    field_value_sql,
    headers_of,
    lines_of,
    union_families_sql,
)
from seatmeter.schema import (
    ACTIVITY,
    CREDITS,
    FAMILIES,
    FEATURE_COUNTERS,
    REPORT_KEY,
    STRING_TYPE,
    ReportFamily,
)
from seatmeter.sources.report_folder import read_deliveries
from seatmeter.sources.snapshot import Snapshot

_LINEAGE_COLUMNS = ("file_path", "account_id", "cloud_region", "path_day")
_LOADED_ACTIVITY_COLUMNS = (
    *_LINEAGE_COLUMNS,
    "date",
    "userid",
    "client_type",
    "profileid",
    *FEATURE_COUNTERS,
)
_LOADED_CREDIT_COLUMNS = (*_LINEAGE_COLUMNS, *CREDITS.columns)
_MERGED_CREDIT_COLUMNS = (
    *REPORT_KEY,
    "credits_used",
    "overage_credits_used",
    "total_messages",
)


def load_activity_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load activity files with varying headers into one typed table and return its main columns."""
    return _load_report_table(ACTIVITY, Snapshot(spark, folder)).select(
        *_LOADED_ACTIVITY_COLUMNS
    )


LOADED_ACTIVITY_SQL = (
    f"SELECT {', '.join(_LOADED_ACTIVITY_COLUMNS)} FROM {ACTIVITY_RECORDS}"
)


def load_credit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load credit files into one typed table with exact decimal amounts and return its main columns."""
    return _load_report_table(CREDITS, Snapshot(spark, folder)).select(
        *_LOADED_CREDIT_COLUMNS
    )


LOADED_CREDITS_SQL = f"SELECT {', '.join(_LOADED_CREDIT_COLUMNS)} FROM {CREDIT_RECORDS}"


def merge_log_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current and legacy activity logs into one table and return daily counts by log root."""
    return count_by_log_root(_load_report_table(ACTIVITY, Snapshot(spark, folder)))


LOG_ROOT_SPLIT_SQL = f"""
    SELECT date, count(*) FILTER (root = 'current_logs') AS current_rows,
           count(*) FILTER (root = 'legacy_logs') AS legacy_rows, count(DISTINCT userid) AS active_users,
           count(DISTINCT root || '/' || userid) - active_users AS users_in_both,
           sum(chat_aicodelines + inline_aicodelines)::BIGINT AS total_ai_codelines,
           sum(docgeneration_eventcount)::BIGINT AS doc_events
    FROM (SELECT *, split_part(file_path, '/', 3) AS root FROM {ACTIVITY_RECORDS}) GROUP BY date
"""


def evolve_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append activity files with schema evolution and return each column's non-null count before and after."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("evolution")
    # Read with the stored schema rather than the declared one, since earlier loads may have added columns.
    history = spark.read.parquet(snapshot.location(ACTIVITY.table))
    loading.import_history(warehouse, ACTIVITY, history)
    loading.add_files(warehouse, snapshot.deliveries(ACTIVITY))
    return loading.summarize_schema_evolution(warehouse, ACTIVITY, history.columns)


SCHEMA_EVOLUTION_SQL = f"""
    WITH stored AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM activity_report) ON * INTO NAME column_name VALUE filled),
         added AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM {ACTIVITY_RECORDS}) ON * INTO NAME column_name VALUE filled),
         texts AS (SELECT unnest(header) AS column_name, unnest(fields) AS field FROM {lines_of(ACTIVITY)}
                   WHERE len(fields) = len(header)
                   UNION ALL SELECT unnest(header), '' FROM {headers_of(ACTIVITY)})
    SELECT column_name, false AS is_new, stored.filled AS filled_before, stored.filled + added.filled AS filled_after
    FROM stored JOIN added USING (column_name)
    UNION ALL
    SELECT column_name, true, 0, count(nullif(field, '')) FROM texts ANTI JOIN stored USING (column_name)
    WHERE column_name != '' GROUP BY column_name
"""


def quarantine_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid lines of both report families and return the quarantined lines with their location and reason."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("quarantine")
    loading.load_with_quarantine(warehouse, *map(snapshot.deliveries, FAMILIES))
    return warehouse.table(loading.QUARANTINE.name)


def _malformed_lines_sql(family: ReportFamily) -> str:
    has_invalid_number = " OR ".join(
        f"{field_text_sql(name)} IS NOT NULL AND {field_value_sql(name, sql_type)} IS NULL"
        for name, sql_type in family.columns.items()
        if sql_type != STRING_TYPE
    )
    return f"""
        SELECT file_path, line_number,
               CASE WHEN fields IS NULL THEN 'open_quote' WHEN len(fields) != len(header) THEN 'field_count'
                    WHEN {report_day_sql(family)} IS NULL THEN 'bad_date' WHEN coalesce({CLEAN_ID}, '') = '' THEN 'blank_userid'
                    WHEN {has_invalid_number} THEN 'bad_number' END AS reason,
               line_text
        FROM (SELECT *, {field_text_sql("date")} AS date, {field_text_sql("userid")} AS userid FROM {lines_of(family)})
    """


MALFORMED_LINES_SQL = (
    f"FROM {union_families_sql(_malformed_lines_sql)} WHERE reason IS NOT NULL"
)


def discover_report_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each report family's schema from the raw files and store it."""
    snapshot = Snapshot(spark, folder)
    return crawling.discover_schemas(
        snapshot.warehouse("schemas"), *map(snapshot.deliveries, FAMILIES)
    )


def _header_and_field_texts_sql(family: ReportFamily) -> str:
    return f"""
        SELECT unnest(header) AS column_name, nullif(unnest(fields), '') AS field, NULL AS file_path
        FROM {lines_of(family)} WHERE len(fields) = len(header)
        UNION ALL SELECT unnest(header), NULL, file_path FROM {headers_of(family)}
    """


REPORT_SCHEMAS_SQL = rf"""
    SELECT family, column_name,
           CASE WHEN filled = 0 THEN 'string' WHEN integers >= 0.95 * filled THEN 'bigint'
                WHEN decimals >= 0.95 * filled THEN 'decimal' ELSE 'string' END AS column_type,
           files, filled AS filled_values,
           filled - CASE column_type WHEN 'bigint' THEN integers WHEN 'decimal' THEN decimals ELSE filled END
               AS misfit_values
    FROM (SELECT family, column_name, count(file_path) AS files, count(field) AS filled,
                 count(try_cast(regexp_extract(field, '^-?[0-9]+$') AS BIGINT)) AS integers,
                 count(*) FILTER (regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) AS decimals
          FROM {union_families_sql(_header_and_field_texts_sql)} WHERE column_name != '' GROUP BY ALL)
"""


def register_report_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the report folder's partitions with their file, byte and record counts."""
    snapshot = Snapshot(spark, folder)
    return crawling.register_folders(
        snapshot.warehouse("partitions"), snapshot.report_folder(*FAMILIES)
    )


FOLDER_PARTITIONS_SQL = f"""
    SELECT {", ".join(f"split_part(file_path, '/', {n}) AS {level}" for n, level in enumerate(FOLDER_LEVELS, 2))},
           count(*) AS files, sum(strlen(csv_text))::BIGINT AS total_bytes, coalesce(sum(records), 0)::BIGINT AS records
    FROM (FROM activity_files UNION ALL FROM credit_files)
    LEFT JOIN (SELECT file_path, count(*) AS records FROM {union_families_sql(lines_of)}
               WHERE len(fields) = len(header) GROUP BY ALL) USING (file_path)
    GROUP BY ALL
"""


def crawl_partition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new files' partitions into the registry and label each partition as added, updated or kept."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("crawl")
    crawling.register_loaded_days(warehouse, snapshot.activity, snapshot.credits)
    return crawling.upsert_crawled_partitions(
        warehouse, union_by_name(map(snapshot.archive, FAMILIES))
    )


PARTITION_CHANGES_SQL = f"""
    WITH known AS (SELECT family, account_id, cloud_region, report_day, count(*) AS n
                   FROM {union_families_sql(dated)} GROUP BY ALL),
         found AS (SELECT family, split_part(file_path, '/', 2) AS account_id,
                          split_part(file_path, '/', 5) AS cloud_region, {PATH_DAY} AS report_day, count(*) AS n
                   FROM {union_families_sql(headers_of)} GROUP BY ALL)
    SELECT family, account_id, cloud_region, report_day,
           CASE WHEN known.n IS NULL THEN 'added' WHEN found.n IS NULL THEN 'kept' ELSE 'updated' END AS status,
           coalesce(known.n, 0) AS known_rows, coalesce(found.n, 0) AS found_files
    FROM known FULL JOIN found USING (family, account_id, cloud_region, report_day)
"""


def upsert_credit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new credit files into the history, keeping the latest record per seat, client and day."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("credit_merge")
    redelivery.start_current_credits(warehouse, snapshot.credits)
    redelivery.upsert_credits(warehouse, snapshot.deliveries(CREDITS).records())
    return warehouse.table(redelivery.CURRENT_CREDITS.name).select(
        *_MERGED_CREDIT_COLUMNS, "outcome"
    )


CURRENT_CREDITS_SQL = f"""
    SELECT {", ".join(_MERGED_CREDIT_COLUMNS)},
           CASE count(file_path) OVER versions WHEN 0 THEN 'kept' WHEN count(*) OVER versions THEN 'inserted'
                ELSE 'matched' END AS outcome
    FROM (FROM credit_report UNION ALL BY NAME FROM {CREDIT_RECORDS})
    WINDOW versions AS (PARTITION BY {", ".join(REPORT_KEY)})
    QUALIFY 1 = row_number() OVER (
        versions ORDER BY delivered_at DESC, credits_used DESC, overage_credits_used DESC, total_messages DESC)
"""


def replace_redelivered_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each redelivered activity report in full with its latest file, then summarize every report."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("activity_merge")
    history = snapshot.activity
    redelivery.start_current_activity(warehouse, history)
    redelivery.replace_redelivered_activity(
        warehouse, snapshot.deliveries(ACTIVITY).records()
    )
    return redelivery.summarize_replacements(warehouse, history)


REPLACED_REPORTS_SQL = f"""
    WITH stored AS (SELECT account_id, cloud_region, {report_day_sql(ACTIVITY)} AS report_day, client_type AS client,
                           count(*) AS n, coalesce(sum(chat_messagessent), 0) AS sent
                    FROM activity_report GROUP BY ALL),
         files AS (SELECT account_id, cloud_region, path_day AS report_day,
                          split_part(split_part(file_path, '/', 10), '_', 1) AS client, delivered_at, file_path,
                          count(*) AS n, coalesce(sum(chat_messagessent), 0) AS sent
                   FROM {ACTIVITY_RECORDS} GROUP BY ALL),
         latest AS (SELECT DISTINCT ON (account_id, cloud_region, report_day, client) *
                    FROM files ORDER BY delivered_at DESC, file_path DESC)
    SELECT account_id, cloud_region, report_day, client, coalesce(latest.n, stored.n) AS row_count,
           coalesce(latest.sent, stored.sent)::BIGINT AS messages,
           if(file_path IS NULL, 0, coalesce(stored.n, 0)) AS rows_removed, file_path AS source_file
    FROM stored FULL JOIN latest USING (account_id, cloud_region, report_day, client)
"""


def compact_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the activity history by calendar day and return per-day statistics."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("compaction")
    compaction.compact_activity(warehouse, snapshot.activity)
    return compaction.compute_day_statistics(warehouse)


DAY_STATISTICS_SQL = f"""
    SELECT {report_day_sql(ACTIVITY)} AS report_day, count(*) AS row_count, count(DISTINCT account_id) AS accounts,
           count(DISTINCT userid) AS users, count(DISTINCT (account_id, cloud_region, delivered_at)) AS deliveries,
           sum(transformation_linesgenerated)::BIGINT AS transformed_lines
    FROM activity_report GROUP BY ALL
"""


def _load_report_table(family: ReportFamily, snapshot: Snapshot) -> DataFrame:
    warehouse = snapshot.warehouse("load")
    loading.load_files(
        warehouse,
        read_deliveries(snapshot.spark, snapshot.report_folder(family), family),
    )
    return warehouse.table(family.table)

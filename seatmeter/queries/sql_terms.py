"""Shared DuckDB SQL fragments for date parsing, ID normalization, username lookup and CSV parsing."""

from collections.abc import Callable

from seatmeter.schema import ACTIVITY, AMOUNT_TYPE, COUNT_TYPE, CREDITS, ReportFamily

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
CLEAN_ID = f"""regexp_replace(trim(userid, '"'), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"""
DIRECTORY_NAME = "coalesce(nullif(display_name, ''), nullif(user_name, ''))"
PATH_DAY = "array_to_string(string_split(file_path, '/')[6:8], '-')::DATE"
USAGE_STATUS = """
    CASE WHEN credits_used > overage_cap THEN 'Over Limit'
         WHEN credits_used::DOUBLE / nullif(overage_cap, 0)::DOUBLE > 0.8::DOUBLE THEN 'Warning'
         ELSE 'Normal' END
"""


def report_day_sql(family: ReportFamily) -> str:
    """Build SQL that parses ``date``, yielding null unless it round-trips through the family's date format."""
    date_format = (
        family.date_layout.replace("YYYY", "%Y").replace("MM", "%m").replace("DD", "%d")
    )
    parsed = f"try_strptime(date, '{date_format}')"
    return f"CASE WHEN year({parsed}) > 0 AND strftime({parsed}, '{date_format}') = date THEN {parsed}::DATE END"


def dated(family: ReportFamily) -> str:
    """Build a subquery of report rows with a valid date, adding ``report_day`` and ``year_month``."""
    return f"""(
        SELECT *, {report_day_sql(family)} AS report_day, strftime(report_day, '%Y-%m') AS year_month
        FROM {family.table} WHERE report_day IS NOT NULL
    )"""


def union_families_sql(build_query: Callable[[ReportFamily], str]) -> str:
    """Build a union of one query per report family, with ``family`` as the first column."""
    queries = (
        f"SELECT '{family.name}' AS family, * FROM ({build_query(family)})"
        for family in (ACTIVITY, CREDITS)
    )
    return f"({' UNION ALL BY NAME '.join(queries)})"


def user_mapping_sql(*reports: str) -> str:
    """Build a subquery for the user mapping synced from these reports, including ``user_id`` and ``is_named``."""
    ids_sql = " UNION ALL ".join(f"SELECT userid FROM {report}" for report in reports)
    return f"""(
        SELECT userid, user_id, coalesce({DIRECTORY_NAME}, user_id) AS username,
               {DIRECTORY_NAME} IS NOT NULL AS is_named
        FROM (SELECT DISTINCT userid, {CLEAN_ID} AS user_id FROM ({ids_sql})) LEFT JOIN user_directory USING (user_id)
        WHERE user_id != ''
    )"""


def split_fields_sql(line_sql: str) -> str:
    """Build SQL that splits a CSV line into unquoted fields, yielding null if a quote is unclosed."""
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    return f"""
        CASE WHEN regexp_full_match({line_sql}, '({field_pattern})(,({field_pattern}))*') THEN
            [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all({line_sql} || ',', '({field_pattern}),', 1)]
        END
    """


def headers_of(family: ReportFamily) -> str:
    """Build a subquery of archived files with their ``lines`` and parsed ``header``."""
    return rf"""(
        SELECT *, {split_fields_sql("lower(ltrim(lines[1], chr(65279)))")} AS header
        FROM (SELECT file_path, delivered_at, regexp_split_to_array(csv_text, '\r?\n|\r$') AS lines
              FROM {family.archive})
    )"""


def lines_of(family: ReportFamily) -> str:
    """Build a subquery of archived data lines with their file's ``header`` and their parsed ``fields``."""
    return f"""(
        SELECT *, {split_fields_sql("line_text")} AS fields
        FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_number
              FROM {headers_of(family)})
        WHERE line_number > 1 AND line_text != ''
    )"""


def field_text_sql(name: str) -> str:
    """Build SQL that extracts a column's text from a :func:`lines_of` row, yielding null if empty or missing."""
    return f"nullif(fields[list_position(header, '{name}')], '')"


def field_value_sql(name: str, sql_type: str) -> str:
    """Build SQL that casts :func:`field_text_sql` to ``sql_type``, yielding null if it cannot be parsed."""
    pattern = {COUNT_TYPE: "-?[0-9]+", AMOUNT_TYPE: r"-?[0-9]+(\.[0-9]+)?"}.get(
        sql_type
    )
    text_sql = field_text_sql(name)
    return (
        f"try_cast(regexp_extract({text_sql}, '^{pattern}$') AS {sql_type})"
        if pattern
        else text_sql
    )


def archive_records_sql(family: ReportFamily) -> str:
    """Build a subquery of archived records in the family's report schema, with metadata from their file paths."""
    values = ", ".join(
        f"{field_value_sql(name, sql_type)} AS {name}"
        for name, sql_type in family.columns.items()
    )
    return f"""(
        SELECT {values}, split_part(file_path, '/', 2) AS account_id, split_part(file_path, '/', 5) AS cloud_region,
               delivered_at, file_path, {PATH_DAY} AS path_day
        FROM {lines_of(family)} WHERE len(fields) = len(header)
    )"""


def reports_with_archive_ctes(condition: str = "true") -> str:
    """Build CTEs that union each report with its archived records matching ``condition``."""
    return ", ".join(
        f"""{family.table} AS MATERIALIZED (
                FROM {family.table} UNION ALL BY NAME FROM {archive_records_sql(family)} WHERE {condition})"""
        for family in (ACTIVITY, CREDITS)
    )


USER_ACTIVITY = f"(FROM {dated(ACTIVITY)} WHERE userid IS NOT NULL)"
USER_CREDITS = f"(FROM {dated(CREDITS)} WHERE userid IS NOT NULL)"
ACTIVITY_RECORDS = archive_records_sql(ACTIVITY)
CREDIT_RECORDS = archive_records_sql(CREDITS)
FRESH_MAPPING = user_mapping_sql(ACTIVITY.table, CREDITS.table)

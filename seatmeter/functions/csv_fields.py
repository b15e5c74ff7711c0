"""SQL expressions for parsing the reports' CSV dialect.

Spark's CSV reader applies one schema by position to every file in a scan and silently repairs unclosed quotes.
Report files have varying headers and may be truncated, so their lines are parsed here instead.
"""

from seatmeter.schema import AMOUNT_TYPE, COUNT_TYPE

NUMBER_PATTERNS = {
    COUNT_TYPE: r"^-?[0-9]++\z",
    AMOUNT_TYPE: r"^-?[0-9]++(?:\.[0-9]++)?\z",
}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def lines_sql(csv_text: str) -> str:
    """Return SQL that splits a file into lines without their line endings.

    The result may end with empty strings. The file's last line ending may be truncated or missing.
    """
    return rf"split(replace({csv_text} || '\n', '\r\n', '\n'), '\n')"


def fields_sql(line: str) -> str:
    """Return SQL that splits a line into unquoted fields, or yields null if a quote is unclosed."""
    # Splitting on quotes gives alternating unquoted and quoted segments. An empty unquoted segment is an escaped
    # (doubled) quote. Padding with newlines keeps the first and last segments from being mistaken for one.
    segments = rf"""split('\n' || {line} || '\n', '"')"""
    # Fields never span lines, so a newline is also safe to use as a temporary field delimiter.
    unquoted = rf"""transform({segments}, (piece, number) -> CASE
        WHEN number % 2 = 1 THEN piece WHEN piece = '' THEN '"' ELSE replace(replace(piece, '\n'), ',', '\n') END)"""
    return rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                     WHEN size({segments}) % 2 = 1 THEN split(array_join({unquoted}, ''), '\n') END"""


def header_sql(first_line: str) -> str:
    """Return SQL that parses a header into lowercase column names, stripping any byte-order mark."""
    return fields_sql(f"lower(trim(LEADING '{_BYTE_ORDER_MARK}' FROM {first_line}))")


def typed_field_sql(field: str, sql_type: str) -> str:
    """Return SQL that casts a field to ``sql_type``. Empty, malformed and out-of-range values become null."""
    is_valid = (
        f"{field} RLIKE r'{NUMBER_PATTERNS[sql_type]}'"
        if sql_type in NUMBER_PATTERNS
        else f"{field} != ''"
    )
    return f"CASE WHEN {is_valid} THEN try_cast({field} AS {sql_type}) END"

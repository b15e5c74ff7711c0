"""Tests for column expressions against pure-Python reference implementations."""

import csv
import io
import unicodedata
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import expr

from seatmeter.functions.csv_fields import (
    fields_sql,
    header_sql,
    lines_sql,
    typed_field_sql,
)
from seatmeter.functions.dates import report_day, week_number
from seatmeter.functions.ids import WHITE_SPACE, clean_id
from seatmeter.functions.policy import STANDARD_POLICY, Policy
from seatmeter.functions.quoting import identifier, literal
from seatmeter.schema import ACTIVITY, AMOUNT_TYPE, COUNT_TYPE, CREDITS, STRING_TYPE
from seatmeter.session import create_local_dataframe
from tests.samples import EDGE_CASE_NAMES


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate(expression: Column | str, schema: str, values) -> dict:
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        column = expr(expression) if isinstance(expression, str) else expression
        results = create_local_dataframe(spark, rows, schema).select(column).collect()
        return {value: result for value, (result,) in zip(values, results, strict=True)}

    return evaluate


def test_whitespace_is_unicode_separators_plus_six_control_characters():
    separators = {
        chr(code_point)
        for code_point in range(0x10000)
        if unicodedata.category(chr(code_point)).startswith("Z")
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


@given(
    st.lists(
        st.text(f'"a0~!\N{OTTER}\N{ZERO WIDTH SPACE}{WHITE_SPACE[:9]}', max_size=6),
        min_size=40,
    )
)
def test_clean_id_strips_quotes_then_whitespace(evaluate, ids):
    expected = {
        userid: userid.strip('"').strip(WHITE_SPACE)
        for userid in [*ids, ' "u1" ', '"u1 "']
    }
    assert evaluate(clean_id(), "userid string", expected) == expected


def test_report_day_requires_valid_date_in_exact_format(evaluate):
    malformed = dict.fromkeys(
        [None, "", "unknown", "3-15-2026", "03-15-2026 ", "03-15-2026\n", "2026-03-15T"]
    )
    activity_cases = malformed | {
        "02-29-2024": date(2024, 2, 29),
        "02-29-2026": None,
        "2026-03-15": None,
    }
    credit_cases = malformed | {
        "2024-02-29": date(2024, 2, 29),
        "2026-13-01": None,
        "03-15-2026": None,
    }
    assert (
        evaluate(report_day(ACTIVITY), "date string", activity_cases) == activity_cases
    )
    assert evaluate(report_day(CREDITS), "date string", credit_cases) == credit_cases


def test_week_number_increments_on_mondays_across_unix_epoch(evaluate):
    days = [date(1969, 12, 15) + timedelta(offset) for offset in range(35)]
    weeks = evaluate(week_number("day"), "day date", days)
    assert [weeks[day] - weeks[days[0]] for day in days] == [
        offset // 7 for offset in range(35)
    ]


@given(
    st.lists(
        st.lists(st.text('",\\ a\N{OTTER}', max_size=5), min_size=2, max_size=5),
        min_size=20,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_csv_writer(evaluate, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records, strict=True))
    assert evaluate(fields_sql("line"), "line string", expected) == expected


def test_line_with_unclosed_quote_parses_to_null(evaluate):
    expected = dict.fromkeys(['"', 'a,"b', 'a,"b""', '"a","b,c'])
    assert evaluate(fields_sql("line"), "line string", expected) == expected


def test_long_quoted_field_is_not_truncated(evaluate):
    field = 'x,"' * 200_000
    line = '"' + field.replace('"', '""') + '",1'
    assert evaluate(fields_sql("line"), "line string", [line])[line] == [field, "1"]


def test_splits_lines_and_normalizes_headers(evaluate):
    lines = {"a\r\n\nb": ["a", "", "b", ""], "a\rb\r": ["a\rb", ""]}
    headers = {'\N{BYTE ORDER MARK}"Date",USERID': ["date", "userid"]}
    assert evaluate(lines_sql("text"), "text string", lines) == lines
    assert evaluate(header_sql("line"), "line string", headers) == headers


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        (STRING_TYPE, {"": None, " a ": " a ", "null": "null"}),
        (
            COUNT_TYPE,
            {"007": 7, str(-(2**63)): -(2**63)}
            | dict.fromkeys([str(2**63), "+1", " 1", "1.0", "1,204", "-"]),
        ),
        (
            AMOUNT_TYPE,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "4" * 60: Decimal("0.44"),
                "0" * 50: 0,
            }
            | dict.fromkeys(["1.", ".5", "1e3", "9" * 17, "9" * 16 + ".995"]),
        ),
    ],
)
def test_field_casting_is_strict(evaluate, sql_type, expected):
    assert (
        evaluate(typed_field_sql("field", sql_type), "field string", expected)
        == expected
    )


def test_segment_thresholds_are_exclusive_and_configurable(evaluate):
    expected = {501: "Heavy", 500: "Medium", 51: "Medium", 50: "Light", None: "Light"}
    assert (
        evaluate(STANDARD_POLICY.segment("lines"), "lines bigint", expected) == expected
    )
    assert evaluate(Policy(heavy_lines=60).segment("lines"), "lines bigint", [61]) == {
        61: "Heavy"
    }


def test_usage_status_boundary_values(evaluate):
    cases = {
        "Over Limit": [("10.01", "10"), ("1", "0")],
        "Warning": [("10", "10"), ("8.01", "10"), ("0.56", "0.70"), ("-10", "-10")],
        "Normal": [("8", "10"), ("0", "0"), ("5", None), (None, "5")],
    }
    expected = {
        tuple(amount and Decimal(amount) for amount in pair): status
        for status in cases
        for pair in cases[status]
    }
    schema = f"credits_used {AMOUNT_TYPE}, overage_cap {AMOUNT_TYPE}"
    assert evaluate(STANDARD_POLICY.usage_status(), schema, expected) == expected


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    values = [*EDGE_CASE_NAMES, "it's `odd`", "${spark.app.name}"]
    row = spark.sql(
        f"SELECT array({', '.join(map(literal, values))}) AS {identifier('a.`b`')}"
    ).first()
    assert row.asDict() == {"a.`b`": values}

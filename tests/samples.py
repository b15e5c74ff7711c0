"""Small test datasets. All ids, names and reports are synthetic, and malformed values are intentional."""

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seatmeter.schema import (
    ACTIVITY,
    AMOUNT_TYPE,
    COUNT_TYPE,
    CREDITS,
    DIRECTORY_TABLE,
    FAMILIES,
    MAPPING_TABLE,
    STRING_TYPE,
    ReportFamily,
)

DEFAULT_DELIVERED_AT = datetime(2026, 5, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    STRING_TYPE: pa.string(),
    COUNT_TYPE: pa.int64(),
    AMOUNT_TYPE: pa.decimal128(18, 2),
}
_DELIVERY_FIELDS = {
    "account_id": pa.string(),
    "cloud_region": pa.string(),
    "delivered_at": _TIMESTAMP_TYPE,
}
_SCHEMAS = {
    **{
        f.table: pa.schema(
            {name: _ARROW_TYPES[sql_type] for name, sql_type in f.columns.items()}
            | _DELIVERY_FIELDS
        )
        for f in FAMILIES
    },
    **{
        f.archive: pa.schema(
            {
                "file_path": "string",
                "delivered_at": _TIMESTAMP_TYPE,
                "csv_text": "string",
            }
        )
        for f in FAMILIES
    },
    DIRECTORY_TABLE: pa.schema(
        dict.fromkeys(("user_id", "display_name", "user_name"), pa.string())
    ),
    MAPPING_TABLE: pa.schema(dict.fromkeys(("userid", "username"), pa.string())),
}
_DELIVERY_DEFAULTS = {
    "account_id": "001",
    "cloud_region": "north-1",
    "delivered_at": DEFAULT_DELIVERED_AT,
}

EDGE_CASE_NAMES = (
    'Ada "The Count", Jr.',
    "back\\slash\\",
    'both\\"kinds',
    "two\nlines",
    "carriage\rreturn",
    "windows\r\nlines\r\n",
    "  padded\t",
    " ",
    "null",
    "\\N",
    "#comment",
    '"',
    '""',
    "Zoe\N{COMBINING DIAERESIS}",
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}",
    "\N{BYTE ORDER MARK}marked",
    "\N{OTTER}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "long " * 2000,
)
_USER_IDS = [f"u{number:03}" for number in range(130)]
_EDGE_CASE_IDS = (
    None,
    "",
    " ",
    '""',
    '" "',
    '"u001"',
    '""u001',
    ' "u002" ',
    '"u003 "',
    "\tu004\N{NO-BREAK SPACE}",
    "U005",
)
_EDGE_CASE_DATES = (
    None,
    "",
    "unknown",
    "02-30-2026",
    "2026-02-30",
    "3-5-2026",
    "2026-3-5",
    "03-05-2026 ",
    "2026-03-5 ",
    "2026-03-05\n",
    "2026-03-05T00",
    "2026/03/05",
    "0000-01-01",
    "01-01-0000",
    "2026-03-0\N{FULLWIDTH DIGIT FIVE}",
)
_EDGE_CASE_NUMBERS = (
    "n/a",
    '"1,204"',
    " 7",
    "+7",
    "7.",
    ".5",
    "1e3",
    "-",
    "9" * 22,
    "1.005",
    "-2.675",
    "007",
    '""',
    '"8"',
)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame for the named input table. Omitted columns are null unless they have a delivery default."""
    return spark.createDataFrame(_build_arrow_table(name, rows))


def activity_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create an activity report DataFrame."""
    return table(spark, ACTIVITY.table, *rows)


def credit_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a credit report DataFrame."""
    return table(spark, CREDITS.table, *rows)


def format_report_date(day: date, family: ReportFamily) -> str:
    """Format a date using the report family's date format."""
    return f"{day:%m-%d-%Y}" if family is ACTIVITY else day.isoformat()


def file_path(
    family: ReportFamily,
    name: str,
    day: date = date(2026, 4, 30),
    account: str = "001",
    log_root: str = "current_logs",
) -> str:
    """Return the relative path where the service would deliver a report file."""
    return f"reports/{account}/{log_root}/{family.name}/north-1/{day:%Y/%m/%d}/00/{name}.csv"


def write_report_file(base_dir: Path, relative_path: str, csv_text: str) -> Path:
    """Write a CSV file to the report directory ``base_dir/reports`` and return its path."""
    output_path = base_dir / relative_path
    output_path.parent.mkdir(parents=True, exist_ok=True)
    output_path.write_bytes(csv_text.encode())
    return output_path


def write_snapshot(snapshot_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a Parquet snapshot of all input tables. Any table missing from ``tables`` is written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            _build_arrow_table(name, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with many nulls, ties, duplicates, date gaps and malformed strings, skewed toward one user id."""
    rng = random.Random(seed)
    names = [*EDGE_CASE_NAMES, *(f"Person {number}" for number in range(60))]
    tables = {
        DIRECTORY_TABLE: [
            {
                "user_id": user_id,
                "display_name": rng.choice(
                    [None, "", rng.choice(names), rng.choice(names)]
                ),
                "user_name": rng.choice([None, "", f"login.{user_id}"]),
            }
            for user_id in _USER_IDS[:110]
        ],
        MAPPING_TABLE: [
            {
                "userid": user_id,
                "username": rng.choice([user_id.strip('"'), *rng.sample(names, 3)]),
            }
            for user_id in (*_USER_IDS[3:90], '"u001"', '"u003 "', "", "gone")
        ],
    }
    seat_days = [_generate_seat_day(rng) for _ in range(2200)]
    for family in FAMILIES:
        rows = [
            _generate_report_row(rng, family, rng.choice(seat_days))
            for _ in range(2500)
        ]
        tables[family.table] = (
            rows
            + [
                row | {"delivered_at": DEFAULT_DELIVERED_AT}
                for row in rng.sample(rows, 100)
            ]
            + rows[:50]
        )
        tables[family.archive] = [
            _generate_file_record(rng, family, file_index, rows)
            for file_index in range(24)
        ]
    return tables


def _build_arrow_table(name: str, rows: list[dict] | tuple[dict, ...]) -> pa.Table:
    return pa.Table.from_pylist(
        [_DELIVERY_DEFAULTS | row for row in rows], _SCHEMAS[name]
    )


def _generate_seat_day(rng: random.Random) -> dict:
    # Leave date gaps: January and mid-March have no rows.
    start_date, n_days = rng.choice(
        [(date(2025, 12, 22), 5), (date(2026, 2, 7), 26), (date(2026, 3, 27), 12)]
    )
    day = start_date + timedelta(rng.randrange(n_days))
    frequent_users = _USER_IDS[: 8 if day.month == 4 else 14]
    return {
        "day": day,
        "userid": rng.choice(
            [
                _USER_IDS[0],
                _USER_IDS[0],
                *map(
                    rng.choice,
                    (frequent_users, frequent_users, _USER_IDS, _EDGE_CASE_IDS),
                ),
            ]
        ),
        "client_type": rng.choice(["IDE", "IDE", "IDE", "CLI", "cli", " IDE", None]),
        "profileid": rng.choice(["p1", "p1", "p1", "p2", None]),
        "account_id": rng.choice(
            ["001", "001", "002", "003" if day.month == 2 else "001"]
        ),
        "cloud_region": rng.choice(["north-1", "north-1", "north-1", "west-2"]),
    }


def _generate_report_row(
    rng: random.Random, family: ReportFamily, seat_day: dict
) -> dict:
    def generate_value(sql_type: str) -> object:
        if sql_type == COUNT_TYPE:
            return rng.choice(
                [None, -1, 0, 0, 25, 250, rng.randrange(40), rng.randrange(900)]
            )
        if sql_type == AMOUNT_TYPE:
            cents = rng.choice(
                [
                    None,
                    -250,
                    0,
                    56,
                    70,
                    800,
                    1000,
                    rng.randrange(500),
                    rng.randrange(20_000),
                ]
            )
            return None if cents is None else Decimal(cents) / 100
        return None

    day = seat_day["day"]
    delivery_delay = timedelta(hours=rng.choice([-3, 24, 24, 47, 96, 97, 700]))
    return (
        {name: generate_value(sql_type) for name, sql_type in family.columns.items()}
        | seat_day
        | {
            "date": (
                rng.choice(_EDGE_CASE_DATES)
                if rng.random() < 0.06
                else format_report_date(day, family)
            ),
            "client_version": rng.choice(["1.0", "1.1", 'beta "2", \\', None]),
            "subscription_tier": rng.choice(
                ["PRO", "PRO", "PRO", "PRO_PLUS", "pro", "PRO ", None]
            ),
            "overage_enabled": rng.choice(["true", "false", "FALSE", None]),
            "transformation_linesgenerated": rng.choice([None, 3, 2**40]),
            "delivered_at": datetime.combine(day, time(), UTC) + delivery_delay,
        }
    )


def _generate_file_record(
    rng: random.Random, family: ReportFamily, file_index: int, report_rows: list[dict]
) -> dict:
    def generate_csv_field(row: dict, name: str) -> str:
        if (
            family.columns.get(name) != STRING_TYPE
            and rng.random() < 0.2 / len(family.columns) + (name not in row) / 2
        ):
            return rng.choice(_EDGE_CASE_NUMBERS)
        text = "" if row.get(name) is None else str(row[name]).replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or rng.random() < 0.1
            else text
        )

    def generate_csv_line() -> str:
        row = _generate_report_row(
            rng,
            family,
            {key: rng.choice(report_rows)[key] for key in _generate_seat_day(rng)},
        )
        row = rng.choice([row, rng.choice(report_rows)])
        text = ",".join(generate_csv_field(row, name) for name in columns)
        return rng.choice(
            [*[text] * 16, "", f"{text},", text[: len(text) // 2], f'{text},"open']
        )

    columns = [name for name in family.columns if rng.random() < 0.95]
    columns += rng.sample(
        ["agent_minutes", "model.label", "odd `name`"], rng.randrange(3)
    )
    rng.shuffle(columns)
    header = rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(
        [str, str.upper, str.title]
    )(",".join(columns))
    line_ending = rng.choice(["\n", "\r\n"])
    lines = [header, *(generate_csv_line() for _ in range(rng.randrange(1, 40)))]
    content_overrides = {
        0: "",
        1: f"{header},only_in_a_header{line_ending}",
        2: line_ending,
    }
    day = rng.choice([date(2026, 2, 12), date(2026, 4, 2), date(2026, 5, 3)])
    name = f"{rng.choice(['IDE', 'CLI'])}_{file_index}"
    return {
        "file_path": file_path(
            family, name, day, "001", rng.choice(["current_logs", "legacy_logs"])
        ),
        "delivered_at": rng.choice(
            [
                DEFAULT_DELIVERED_AT,
                DEFAULT_DELIVERED_AT,
                rng.choice(report_rows)["delivered_at"],
            ]
        ),
        "csv_text": content_overrides.get(
            file_index, line_ending.join(lines) + rng.choice(["", line_ending])
        ),
    }

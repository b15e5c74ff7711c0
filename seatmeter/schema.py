"""Schemas of the two report families and names of the shared tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

STRING_TYPE = "string"
COUNT_TYPE = "bigint"
AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_TOTAL_TYPE = "decimal(28,2)"

DIRECTORY_TABLE = "user_directory"
MAPPING_TABLE = "user_mapping"
CREDIT_REPORTING_START = date(2026, 2, 10)

# Last partition column of tables written in append mode. Identifies the load that added the row.
LOAD_ID = "load_id"

# Metadata columns that every report row inherits from its source file.
DELIVERY_COLUMNS = {
    "account_id": STRING_TYPE,
    "cloud_region": STRING_TYPE,
    "delivered_at": "timestamp",
}

# Natural key of a report row. Uniqueness is expected but not enforced.
REPORT_KEY = (
    "account_id",
    "cloud_region",
    "profileid",
    "date",
    "userid",
    "client_type",
)

# Per-feature counter columns in the activity report, named <feature>_<measure>.
FEATURE_COUNTERS = (
    "chat_aicodelines",
    "chat_messagesinteracted",
    "chat_messagessent",
    "inline_aicodelines",
    "inline_acceptancecount",
    "inline_suggestionscount",
    "codefix_acceptanceeventcount",
    "codefix_acceptedlines",
    "codefix_generatedlines",
    "codefix_generationeventcount",
    "codereview_failedeventcount",
    "codereview_findingscount",
    "codereview_succeededeventcount",
    "dev_acceptanceeventcount",
    "dev_acceptedlines",
    "dev_generatedlines",
    "dev_generationeventcount",
    "testgeneration_acceptedlines",
    "testgeneration_acceptedtests",
    "testgeneration_eventcount",
    "testgeneration_generatedlines",
    "testgeneration_generatedtests",
    "inlinechat_acceptanceeventcount",
    "inlinechat_acceptedlineadditions",
    "inlinechat_acceptedlinedeletions",
    "inlinechat_totaleventcount",
    "docgeneration_eventcount",
    "docgeneration_acceptedfilescreations",
    "docgeneration_acceptedlineadditions",
    "transformation_eventcount",
    "transformation_linesgenerated",
)

# Map each feature to its usage counter and, where available, its acceptance counter.
FEATURE_USES = {
    "chat": "chat_messagessent",
    "inline": "inline_suggestionscount",
    "codefix": "codefix_generationeventcount",
    "codereview": "codereview_succeededeventcount",
    "dev": "dev_generationeventcount",
    "testgeneration": "testgeneration_generatedtests",
    "inlinechat": "inlinechat_totaleventcount",
    "docgeneration": "docgeneration_eventcount",
    "transformation": "transformation_eventcount",
}
FEATURE_ACCEPTANCES = {
    "chat": "chat_messagesinteracted",
    "inline": "inline_acceptancecount",
    "codefix": "codefix_acceptanceeventcount",
    "dev": "dev_acceptanceeventcount",
    "testgeneration": "testgeneration_acceptedtests",
    "inlinechat": "inlinechat_acceptanceeventcount",
}

# Counters for the five request types that account for most usage.
REQUEST_COUNTERS = {
    "message": "chat_messagessent",
    "suggestion": "inline_suggestionscount",
    "dev_event": "dev_generationeventcount",
    "review": "codereview_succeededeventcount",
    "test_event": "testgeneration_eventcount",
}

# Counters that are ingested and stored but not used by any analysis.
AUXILIARY_COUNTERS = (
    "chat_filesattached",
    "chat_retries",
    "inline_ignoredcount",
    "codefix_undocount",
    "codereview_scannedfiles",
    "dev_undocount",
    "testgeneration_droppedtests",
    "inlinechat_undocount",
    "docgeneration_droppedlines",
    "transformation_linesread",
)


@dataclass(frozen=True, eq=False)
class ReportFamily:
    """Schema and table names for one type of daily report.

    Attributes:
        name: Folder name of the family, also used as its label in results.
        table: Name of the report table.
        archive: Name of the table that stores the raw files.
        date_layout: Format of the ``date`` string column.
        messages: Name of the message count column.
        columns: SQL type of each known source column, keyed by column name.
    """

    name: str
    table: str
    archive: str
    date_layout: str
    messages: str
    columns: Mapping[str, str]

    def schema(self, **extra_columns: str) -> str:
        """Return the report schema as a DDL string, with any ``extra_columns`` appended."""
        columns = {**self.columns, **DELIVERY_COLUMNS, **extra_columns}
        return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


ACTIVITY = ReportFamily(
    name="activity",
    table="activity_report",
    archive="activity_files",
    date_layout="MM-DD-YYYY",
    messages="chat_messagessent",
    columns={
        **dict.fromkeys(
            ("date", "userid", "client_type", "profileid", "client_version"),
            STRING_TYPE,
        ),
        **dict.fromkeys(FEATURE_COUNTERS + AUXILIARY_COUNTERS, COUNT_TYPE),
    },
)

CREDITS = ReportFamily(
    name="credits",
    table="credit_report",
    archive="credit_files",
    date_layout="YYYY-MM-DD",
    messages="total_messages",
    columns={
        "date": STRING_TYPE,
        "userid": STRING_TYPE,
        "client_type": STRING_TYPE,
        "subscription_tier": STRING_TYPE,
        "profileid": STRING_TYPE,
        "total_messages": COUNT_TYPE,
        "chat_conversations": COUNT_TYPE,
        "credits_used": AMOUNT_TYPE,
        "overage_enabled": STRING_TYPE,
        "overage_cap": AMOUNT_TYPE,
        "overage_credits_used": AMOUNT_TYPE,
    },
)

FAMILIES = (ACTIVITY, CREDITS)

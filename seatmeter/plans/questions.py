"""Run read-only ad hoc queries against a deployed database."""

import inspect
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from seatmeter.errors import SPARK_ERRORS, JobFailed, reason
from seatmeter.operators import engagement, names, people, quality, spend, views
from seatmeter.schema import ACTIVITY, CREDITS, DIRECTORY_TABLE, MAPPING_TABLE
from seatmeter.storage.database import Database
from seatmeter.storage.folders import generate_unique_name
from seatmeter.storage.scratch import save

log = logging.getLogger(__name__)

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"


def _find_unresolved_users(
    activity: DataFrame, credits: DataFrame, mapping: DataFrame, directory: DataFrame
) -> DataFrame:
    return names.unresolved_users(
        names.reported_ids(activity, credits), mapping, directory
    )


# Maps each question name to its analysis function and input tables.
QUESTIONS: dict[str, tuple[Callable[..., DataFrame], *tuple[str, ...]]] = {
    "recent_credits": (views.recent_credits, CREDITS.table),
    "user_code_totals": (views.user_code_totals, ACTIVITY.table),
    "unresolved_users": (
        _find_unresolved_users,
        ACTIVITY.table,
        CREDITS.table,
        MAPPING_TABLE,
        DIRECTORY_TABLE,
    ),
    "shared_usernames": (names.shared_usernames, MAPPING_TABLE, CREDITS.table),
    "report_quality_checks": (
        quality.report_quality_checks,
        ACTIVITY.table,
        CREDITS.table,
    ),
    "redelivery_overcount": (
        quality.redelivery_overcount,
        ACTIVITY.table,
        CREDITS.table,
    ),
    "delivery_delays": (quality.delivery_delays, ACTIVITY.table, CREDITS.table),
    "missing_report_days": (quality.missing_report_days, ACTIVITY.table, CREDITS.table),
    "reconcile_reports": (quality.reconcile_reports, ACTIVITY.table, CREDITS.table),
    "user_scorecard": (
        people.user_scorecard,
        ACTIVITY.table,
        CREDITS.table,
        DIRECTORY_TABLE,
    ),
    "idle_seats": (people.idle_seats, ACTIVITY.table, CREDITS.table, DIRECTORY_TABLE),
    "feature_adoption": (engagement.feature_adoption, ACTIVITY.table),
    "rolling_active_users": (engagement.rolling_active_users, ACTIVITY.table),
    "weekly_retention": (engagement.weekly_retention, ACTIVITY.table),
    "credit_cube": (spend.credit_cube, CREDITS.table),
    "credit_spikes": (spend.credit_spikes, CREDITS.table, MAPPING_TABLE),
    "overage_cap_breaches": (spend.overage_cap_breaches, CREDITS.table),
    "seat_rightsizing": (spend.seat_rightsizing, CREDITS.table),
}


@dataclass(frozen=True)
class QuestionResult:
    """Status of a query, with its output location and row count on success or its reason on failure."""

    question: str
    state: str
    location: str | None = None
    rows: int | None = None
    reason: str | None = None


def ask(
    database: Database,
    results_folder: str,
    name: str,
    sql: str | None = None,
    **parameters: date | int,
) -> QuestionResult:
    """Save a query's result as Parquet in a new subfolder of ``results_folder``. Failures are returned, not raised.

    Runs ``sql`` if given, which can reference the database's tables and views by unqualified name. Otherwise runs
    the :data:`QUESTIONS` entry for ``name`` with the given ``parameters``.
    """
    location = f"{results_folder}/{name}/{generate_unique_name()}"
    try:
        df = (
            _run_named_question(database, name, parameters)
            if sql is None
            else database.query(sql)
        )
        result = QuestionResult(name, SUCCEEDED, location, save(df, location).count())
    except (JobFailed, *SPARK_ERRORS) as error:
        log.error("%s failed: %s", name, reason(error))
        return QuestionResult(name, FAILED, reason=reason(error))
    log.info("Saved the %d rows of %s to %s", result.rows, name, location)
    return result


def _run_named_question(database: Database, name: str, parameters: dict) -> DataFrame:
    if name not in QUESTIONS:
        raise JobFailed(
            f"There is no question called {name}; choose from {', '.join(QUESTIONS)}"
        )
    analysis_fn, *table_names = QUESTIONS[name]
    try:
        inspect.signature(analysis_fn).bind(*table_names, **parameters)
    except TypeError as error:
        raise JobFailed(f"Wrong parameters for {name}: {error}") from error
    return analysis_fn(*map(database.table, table_names), **parameters)

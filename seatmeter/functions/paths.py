"""Expressions for report file paths, which have no ``key=value`` folders for Spark's partition discovery.

``reports/<account_id>/<log_root>/<family>/<cloud_region>/<yyyy>/<mm>/<dd>/<hh>/<client>_<stamp>.csv``
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_micros,
    unix_micros,
)

PATH_PREFIX = "reports/"
FOLDER_LEVELS = (
    "account_id",
    "log_root",
    "family",
    "cloud_region",
    "path_year",
    "path_month",
    "path_day",
    "path_hour",
)

# Restored files carry the delivery timestamp in their name, since not every file system preserves modification times.
_DELIVERY_TAG = r"\.delivered_(-?[0-9]{1,18})(?=\.csv\z)"


def report_path(location: Column | str) -> Column:
    """Normalize a file location to a ``file_path`` rooted at ``reports/``, removing any delivery tag."""
    relative_path = substring_index(location, "/", -len(FOLDER_LEVELS) - 1)
    return concat(lit(PATH_PREFIX), regexp_replace(relative_path, _DELIVERY_TAG, ""))


def with_delivery_tag(path: Column, timestamp: Column | str) -> Column:
    """Add a delivery timestamp tag to the file name in a CSV path."""
    return regexp_replace(
        path,
        lit(r"\.csv\z"),
        format_string(".delivered_%d.csv", unix_micros(timestamp)),
    )


def tagged_delivery(location: Column | str) -> Column:
    """Extract the delivery timestamp from a file name, or return null if it has no tag."""
    return timestamp_micros(regexp_extract(location, _DELIVERY_TAG, 1).try_cast("long"))


def folder_name(level: str) -> Column:
    """Extract the ``file_path`` segment for one of the :data:`FOLDER_LEVELS`."""
    return substring_index(
        substring_index("file_path", "/", FOLDER_LEVELS.index(level) + 2), "/", -1
    )


def folder_day() -> Column:
    """Parse the date from the year, month and day folders in ``file_path``."""
    return concat_ws(
        "-", *map(folder_name, ("path_year", "path_month", "path_day"))
    ).try_cast("date")


def file_client() -> Column:
    """Extract the client prefix from the file name in ``file_path``."""
    return substring_index(substring_index("file_path", "/", -1), "_", 1)

"""Rebuild and publish the mapping from reported user IDs to usernames.

Readers query the ``user_mapping`` view, which overlays the last sync with any later streaming updates. The sync and
streaming jobs write to separate tables, so they can run concurrently.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from seatmeter.errors import SPARK_ERRORS, JobFailed, reason
from seatmeter.operators.names import (
    reported_ids,
    require_unique_ids,
    with_directory_names,
)
from seatmeter.schema import ACTIVITY, CREDITS, MAPPING_TABLE
from seatmeter.storage.batch_log import BatchLog
from seatmeter.storage.folders import Folder, generate_unique_name
from seatmeter.storage.scratch import materialize
from seatmeter.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# RFC 4180 CSV. Spark's defaults would trim names, escape quotes with backslashes and end a row at any line break.
PUBLISHED_MAPPING = Table(
    "synced_names",
    file_format="csv",
    options={
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "chartoescapequoteescaping": '"',
        "quoteall": "true",
        "multiline": "true",
        "linesep": "\n",
        "ignoreleadingwhitespace": "false",
        "ignoretrailingwhitespace": "false",
    },
)
MAPPING_UPDATES = BatchLog("arrived_names", keys=("userid",))
VALIDATION_SAMPLE_ROWS = 5

_MAPPING_SCHEMA = "userid string, username string"
_MANIFEST = "manifest"


@dataclass(frozen=True)
class SyncResult:
    """Summary of a sync: sources read, sources skipped with reasons, and counts of mapped and resolved users.

    ``folder`` contains the CSV files. ``address`` is a stable location whose manifest lists the latest sync's files.
    """

    sources_read: tuple[str, ...]
    sources_skipped: dict[str, str]
    users: int
    named_users: int
    address: str
    folder: str


def sync_user_mapping(
    warehouse: Warehouse,
    directory: DataFrame,
    sources: Sequence[str] = (ACTIVITY.table, CREDITS.table),
) -> SyncResult:
    """Rebuild ``user_mapping`` with a username for every ID in ``sources``, stored as CSV files sorted by ID.

    Unreadable sources are skipped. If no source is readable, the job fails instead of publishing an empty mapping.
    """
    ids_by_source = {}
    skipped = {}
    started_at = generate_unique_name()
    for source in sources:
        try:
            ids_by_source[source] = _read_distinct_ids(warehouse, source)
        except (JobFailed, *SPARK_ERRORS) as error:
            skipped[source] = reason(error)
            log.warning("Skipping %s: %s", source, skipped[source])
    if not ids_by_source:
        raise JobFailed(f"No source of user ids can be read: {skipped}")

    users = with_directory_names(reported_ids(*ids_by_source.values()), directory)
    users = materialize(users.select("userid", "username", "is_named"), "mapping")
    mapping = users.select("userid", "username").orderBy("userid")
    adopt_existing_mapping(warehouse, check=False)
    warehouse.replace(PUBLISHED_MAPPING, mapping)
    published = warehouse.table(PUBLISHED_MAPPING.name)
    if published.orderBy("userid").take(VALIDATION_SAMPLE_ROWS) != mapping.take(
        VALIDATION_SAMPLE_ROWS
    ):
        raise JobFailed("The mapping table does not read back as it was written")
    _create_mapping_view(warehouse, arrived_after=started_at)
    data_folder = Folder(
        warehouse.spark, warehouse.describe(PUBLISHED_MAPPING.name)["location"]
    )
    manifest_folder = Folder(warehouse.spark, f"{warehouse.folder}/{MAPPING_TABLE}_csv")
    manifest_folder.put_text(
        _MANIFEST,
        "".join(
            f"{data_folder.location}/{name}\n" for name in data_folder.matching("*.csv")
        ),
    )
    user_count, resolved_count = users.agg(count("*"), count_if("is_named")).first()
    log.info(
        "Mapped %d users, of whom the directory names %d", user_count, resolved_count
    )
    return SyncResult(
        tuple(ids_by_source),
        skipped,
        user_count,
        resolved_count,
        manifest_folder.location,
        data_folder.location,
    )


def read_published_mapping(spark: SparkSession, manifest_folder: str) -> DataFrame:
    """Read the latest sync's CSV files without using a catalog.

    The manifest in ``manifest_folder`` lists one file per line, following the Hive symlink table format.
    """
    paths = Folder(spark, manifest_folder).read_text(_MANIFEST).splitlines()
    return spark.read.load(
        paths,
        PUBLISHED_MAPPING.file_format,
        _MAPPING_SCHEMA,
        **PUBLISHED_MAPPING.options,
    )


def adopt_existing_mapping(warehouse: Warehouse, check: bool = True) -> None:
    """Register an existing external ``user_mapping`` table as the latest sync, leaving its files in place."""
    table_type = (
        warehouse.describe(MAPPING_TABLE)["type"]
        if warehouse.has(MAPPING_TABLE)
        else None
    )
    if table_type == "MANAGED":
        raise JobFailed(
            f"{MAPPING_TABLE} is not an external table, so it cannot be taken over"
        )
    if table_type == "EXTERNAL":
        if check:
            require_unique_ids(warehouse.table(MAPPING_TABLE))
        new_name = warehouse.qualified(PUBLISHED_MAPPING.name)
        warehouse.define(
            f"ALTER TABLE {warehouse.qualified(MAPPING_TABLE)} RENAME TO {new_name}"
        )
    if table_type != "VIEW" and warehouse.has(PUBLISHED_MAPPING.name):
        _create_mapping_view(warehouse, arrived_after="")


def _create_mapping_view(warehouse: Warehouse, arrived_after: str) -> None:
    MAPPING_UPDATES.ensure(
        warehouse, StructType.fromDDL(f"{_MAPPING_SCHEMA}, named_at string")
    )
    warehouse.create_view(
        MAPPING_TABLE,
        f"""WITH arrived AS (
                SELECT userid, username FROM {warehouse.qualified(MAPPING_UPDATES.name)}
                WHERE named_at > '{arrived_after}')
            SELECT userid, username FROM {warehouse.qualified(PUBLISHED_MAPPING.name)} ANTI JOIN arrived USING (userid)
            UNION ALL SELECT * FROM arrived""",
    )


def _read_distinct_ids(warehouse: Warehouse, source: str) -> DataFrame:
    """Read a source's distinct user IDs eagerly, so corrupt files fail only this source."""
    if not warehouse.has(source):
        raise JobFailed(f"not found in the database {warehouse.name}")
    return materialize(
        warehouse.table(source).select("userid").distinct(), "reported_ids"
    )

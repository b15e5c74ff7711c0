"""Keep the catalog's schema and partition metadata in sync with the delivered files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seatmeter.functions.paths import FOLDER_LEVELS
from seatmeter.operators import files
from seatmeter.operators.rows import union_by_name
from seatmeter.schema import FAMILIES, LOAD_ID
from seatmeter.sources.deliveries import Deliveries
from seatmeter.sources.report_folder import list_files, read_deliveries
from seatmeter.storage.folders import generate_unique_name
from seatmeter.storage.scratch import materialize
from seatmeter.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

SCHEMAS = Table("report_schemas", partition_by=("family",))
FOLDER_PARTITIONS = Table("folder_partitions")
DAY_PARTITIONS = Table("day_partitions")
PARTITIONS_WITHOUT_FILES = Table(
    "partitions_without_files", partition_by=(LOAD_ID,), gather=False
)


def discover_schemas(warehouse: Warehouse, *deliveries: Deliveries) -> DataFrame:
    """Merge each family's header variants into one schema, store it, and return all stored schemas."""
    schemas = union_by_name(map(files.column_types, deliveries))
    warehouse.replace_partitions(SCHEMAS, schemas)
    return warehouse.table(SCHEMAS.name).select(*schemas.columns)


def register_folders(warehouse: Warehouse, report_folder: str) -> DataFrame:
    """Refresh and return the table of the report folder's partitions and their sizes.

    Partitions whose files are missing keep their last known metadata, and their count is logged as a warning.
    """
    spark = warehouse.spark
    deliveries = [read_deliveries(spark, report_folder, family) for family in FAMILIES]
    partitions = files.compute_folder_statistics(
        list_files(spark, report_folder), deliveries
    )
    if warehouse.has(FOLDER_PARTITIONS.name):
        current_df = materialize(partitions, "found_partitions")
        # Hint a sort-merge join: folder names compress so well that Spark would broadcast even a large listing.
        missing_df = warehouse.table(FOLDER_PARTITIONS.name).join(
            current_df.hint("merge"), list(FOLDER_LEVELS), "anti"
        )
        if missing_count := missing_df.count():
            log.warning("Keeping %d partitions whose files are gone", missing_count)
        partitions = union_by_name([current_df, missing_df])
    warehouse.replace(FOLDER_PARTITIONS, partitions)
    return warehouse.table(FOLDER_PARTITIONS.name)


def register_loaded_days(
    warehouse: Warehouse, activity: DataFrame, credits: DataFrame
) -> None:
    """Initialize ``day_partitions`` with the partitions that have rows in the reports."""
    warehouse.replace(DAY_PARTITIONS, files.get_loaded_partitions(activity, credits))


def upsert_crawled_partitions(
    warehouse: Warehouse, crawled_files: DataFrame
) -> DataFrame:
    """Upsert the partitions of the crawled files into ``day_partitions`` and return the updated table.

    Partitions whose files are missing are retained and logged to the ``partitions_without_files`` table.
    """
    warehouse.replace(
        DAY_PARTITIONS,
        files.diff_partitions(warehouse.table(DAY_PARTITIONS.name), crawled_files),
    )
    partitions = warehouse.table(DAY_PARTITIONS.name)
    missing_df = partitions.filter(col("status") == "kept").select(*files.DAY_PARTITION)
    warehouse.append(PARTITIONS_WITHOUT_FILES, missing_df, generate_unique_name())
    log.info(
        "Kept %d partitions without files; see %s",
        missing_df.count(),
        PARTITIONS_WITHOUT_FILES.name,
    )
    return partitions

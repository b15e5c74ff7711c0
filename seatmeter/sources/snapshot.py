"""Reader for snapshots: folders that contain all input tables as Parquet."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from seatmeter.schema import (
    ACTIVITY,
    CREDITS,
    DIRECTORY_TABLE,
    MAPPING_TABLE,
    ReportFamily,
)
from seatmeter.sources.archive import read_archive, restore_files
from seatmeter.sources.deliveries import Deliveries
from seatmeter.storage.scratch import new_scratch_folder
from seatmeter.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Snapshot:
    """Reads tables from a folder where each is stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the path to a table's data."""
        return f"{self.folder}/{table}.parquet"

    def report(self, family: ReportFamily) -> DataFrame:
        """Read the rows loaded so far for a report family."""
        return self._read(family.table, family.schema())

    def archive(self, family: ReportFamily) -> DataFrame:
        """Read a family's raw deliveries, one row per file."""
        return self._read(
            family.archive, "file_path string, delivered_at timestamp, csv_text string"
        )

    def deliveries(self, family: ReportFamily) -> Deliveries:
        """Read a family's files directly from the archive, without restoring them."""
        return read_archive(self.archive(family), family)

    @property
    def activity(self) -> DataFrame:
        """The activity report."""
        return self.report(ACTIVITY)

    @property
    def credits(self) -> DataFrame:
        """The credit report."""
        return self.report(CREDITS)

    @property
    def directory(self) -> DataFrame:
        """The current identity directory."""
        return self._read(
            DIRECTORY_TABLE, "user_id string, display_name string, user_name string"
        )

    @property
    def mapping(self) -> DataFrame:
        """The user name mapping as of the last sync."""
        return self._read(MAPPING_TABLE, "userid string, username string")

    def warehouse(self, prefix: str, *tables: str) -> Warehouse:
        """Create a warehouse and register the given snapshot tables in it, without copying their data."""
        warehouse = Warehouse.fresh(self.spark, prefix)
        for table in tables:
            warehouse.register_parquet(table, self.location(table))
        return warehouse

    def report_folder(self, *families: ReportFamily) -> str:
        """Restore the given families' archived files to a new report folder and return its path."""
        folder = new_scratch_folder(self.spark, "reports")
        restore_files(
            reduce(DataFrame.unionByName, map(self.archive, families)), folder
        )
        return folder

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))

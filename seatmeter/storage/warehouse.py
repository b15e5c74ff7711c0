"""Crash-safe writes to catalog tables.

Every write goes to a new folder, and the catalog is pointed at that folder only when it is complete.
Readers keep seeing the old rows until then, a job may read the table that it is replacing, and no file
is ever overwritten or deleted. The tables are ordinary external tables that any engine can query.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructField, StructType

from seatmeter.errors import JobFailed
from seatmeter.functions.quoting import identifier, literal
from seatmeter.schema import LOAD_ID
from seatmeter.session import PLAN_SETTINGS, default_settings
from seatmeter.storage.database import Database
from seatmeter.storage.folders import Folder, generate_unique_name
from seatmeter.storage.scratch import new_output_folder

# For rows that consist mostly of random IDs, which the default Parquet codec cannot compress.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table's name and file layout.

    Attributes:
        name: The unqualified name.
        partition_by: The partition columns.
        sort_by: The columns to sort by within each file.
        gather: Whether to rebalance rows by the partition columns to reduce the number of files per partition.
        file_format: The Spark data source.
        options: The data source options, used for both reads and writes.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    gather: bool = True
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Warehouse(Database):
    """A database together with the folder that holds its tables, models and stream checkpoints."""

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Self:
        """Create an empty, uniquely named warehouse in the cluster's shared folder."""
        folder = new_output_folder(spark, prefix)
        return cls(spark, folder.rpartition("/")[2], folder)

    def ensure(self, table: Table, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table.name):
            folder = self.new_folder(table.name)
            Folder(self.spark, folder).create()
            self.define(
                _create_table_sql(self.qualified(table.name), table, schema, folder)
            )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Create the table from ``rows``, or replace its data and definition.

        ``audit`` is called on the written rows before they are published. If it raises, the table is left unchanged.
        """
        folder = self._write(table, rows)
        if audit:
            audit(
                self.spark.read.load(
                    folder, table.file_format, rows.schema, **table.options
                )
            )
        if self._differs_only_in_location(table, rows):
            self.define(
                f"ALTER TABLE {self.qualified(table.name)} SET LOCATION {literal(folder)}"
            )
        else:
            self._define_anew(table, rows.schema, folder)

    def replace_partitions(
        self, table: Table, rows: DataFrame, load_id: str | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows``. Each partition is replaced atomically.

        Columns are matched by name. New columns are added to the table schema and are null in existing rows.
        Pass ``load_id`` when all rows belong to one load, to limit the catalog lookup to that load's partitions.
        """
        folder = self._write(table, rows)
        if not self.has(table.name):
            self._define_anew(table, rows.schema, folder)
            return
        name = self.qualified(table.name)
        existing_columns = set(self.table(table.name).columns)
        new_columns = [
            column for column in rows.schema if column.name not in existing_columns
        ]
        written_partitions = set(self._partitions_in(table, folder))
        existing_partitions = set(self.partitions(table.name, load_id))
        statements = (
            [f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_columns)})"]
            if new_columns
            else []
        )
        statements += _add_partitions_sql(
            name, folder, sorted(written_partitions - existing_partitions)
        )
        statements += [
            f"ALTER TABLE {name} {_partition_spec(path)} SET LOCATION {literal(f'{folder}/{path}')}"
            for path in sorted(written_partitions & existing_partitions)
        ]
        self.define(*statements)

    def append(self, table: Table, rows: DataFrame, load_id: str) -> None:
        """Append ``rows`` to a table whose last partition column is ``load_id``.

        This is idempotent: rerunning a load with the same ID replaces its rows instead of duplicating them.
        """
        if table.partition_by[-1:] != (LOAD_ID,):
            raise ValueError(
                f"{table.name} has to be partitioned by {LOAD_ID} to be appended to"
            )
        self.replace_partitions(table, rows.withColumn(LOAD_ID, lit(load_id)), load_id)

    def rows_beside(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose first partition column has a value that appears in ``rows``."""
        return self.table(table.name).filter(
            build_partition_filter(rows, table.partition_by[0])
        )

    def partitions(self, name: str, load_id: str | None = None) -> list[str]:
        """List a table's ``column=value`` partition paths, optionally filtered by ``load_id``."""
        clause = f"PARTITION ({LOAD_ID} = {literal(load_id)})" if load_id else ""
        return [
            row.partition
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self.qualified(name)} {clause}"
            ).collect()
        ]

    def loads(self, name: str) -> DataFrame:
        """Return each ``partition`` of a table written by :meth:`append`, with its ``load_id``. No files are read."""
        load_id = url_decode(substring_index("partition", f"{LOAD_ID}=", -1))
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").withColumn(
            LOAD_ID, load_id
        )

    def drop_loads(self, name: str, condition: Column) -> None:
        """Drop the partitions whose ``load_id`` matches ``condition``, without deleting their files."""
        if specs := [
            _partition_spec(row.partition)
            for row in self.loads(name).filter(condition).collect()
        ]:
            self.define(f"ALTER TABLE {self.qualified(name)} DROP {', '.join(specs)}")

    def new_folder(self, name: str) -> str:
        """Return a unique path for one write of the table, model or result called ``name``."""
        return f"{self.folder}/{name}/{generate_unique_name()}"

    def superseded_folders(self, name: str) -> list[str]:
        """List the data folders that a table no longer references. They can be expired while no job is writing."""
        metadata = self.describe(name)
        partition_columns = metadata.get("partition_columns", [])
        active_paths = {metadata["location"]}
        if partition_columns:
            active_paths = {
                self.describe(name, _partition_spec(path))["location"]
                for path in self.partitions(name)
            }
        table_folder = Folder(self.spark, f"{self.folder}/{name}")
        pattern = "/".join(["*", *(f"{column}=*" for column in partition_columns)])
        return sorted(
            {
                f"{table_folder.location}/{path}"
                for path in table_folder.matching(pattern)
            }
            - active_paths
        )

    def _write(self, table: Table, rows: DataFrame) -> str:
        folder = self.new_folder(table.name)
        if table.partition_by and table.gather:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            rows = rows.hint("rebalance", *table.partition_by)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        with default_settings(rows.sparkSession, PLAN_SETTINGS):
            rows.write.partitionBy(*table.partition_by).save(
                folder, table.file_format, **table.options
            )
        return folder

    def _partitions_in(self, table: Table, folder: str) -> list[str]:
        pattern = "/".join(f"{column}=*" for column in table.partition_by)
        return Folder(self.spark, folder).matching(pattern) if pattern else []

    def _differs_only_in_location(self, table: Table, rows: DataFrame) -> bool:
        if table.partition_by or not self.has(table.name):
            return False
        metadata = self.describe(table.name)
        return (
            (metadata["type"], metadata.get("provider"))
            == ("EXTERNAL", table.file_format)
            and metadata.get("storage_properties", {}) == table.options
            and not metadata.get("partition_columns")
            and self.table(table.name).dtypes == rows.dtypes
        )

    def _define_anew(self, table: Table, schema: StructType, folder: str) -> None:
        """Create a staging table and rename it to the target, so that readers never see a partially defined table.

        The target briefly does not exist between the drop and the rename. A rerun recovers from a failure there.
        """
        name = self.qualified(table.name)
        staging_name = self.qualified(f"{table.name}_{generate_unique_name()}")
        table_exists = self.has(table.name)
        if table_exists and self.describe(table.name)["type"] != "EXTERNAL":
            raise JobFailed(
                f"{name} is not an external table, so replacing it would destroy what it holds"
            )
        self.define(
            _create_table_sql(staging_name, table, schema, folder),
            *_add_partitions_sql(
                staging_name, folder, self._partitions_in(table, folder)
            ),
            *([f"DROP TABLE {name}"] if table_exists else []),
            f"ALTER TABLE {staging_name} RENAME TO {name}",
        )


def build_partition_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate on a calendar partition column that prunes a scan to the values present in ``rows``."""
    values = [
        value
        for (value,) in rows.select(col(column).cast("string")).distinct().collect()
    ]
    return coalesce(
        col(column).cast("string").isin(values), isnull(column) & lit(None in values)
    )


def _columns_ddl(columns: Iterable[StructField]) -> str:
    return ", ".join(
        f"{identifier(column.name)} {column.dataType.simpleString()}"
        for column in columns
    )


def _create_table_sql(name: str, table: Table, schema: StructType, folder: str) -> str:
    clauses = [
        f"CREATE TABLE {name} ({_columns_ddl(schema)}) USING {table.file_format}"
    ]
    if table.options:
        options = ", ".join(
            f"{literal(key)} {literal(value)}" for key, value in table.options.items()
        )
        clauses.append(f"OPTIONS ({options})")
    if table.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(identifier, table.partition_by))})"
        )
    return " ".join([*clauses, f"LOCATION {literal(folder)}"])


def _add_partitions_sql(name: str, folder: str, paths: Sequence[str]) -> list[str]:
    clauses = [
        f"{_partition_spec(path)} LOCATION {literal(f'{folder}/{path}')}"
        for path in paths
    ]
    return [f"ALTER TABLE {name} ADD {' '.join(clauses)}"] if clauses else []


def _partition_spec(path: str) -> str:
    """Convert a ``column=value/...`` path to a SQL ``PARTITION`` clause."""
    pairs = (segment.split("=", 1) for segment in path.split("/"))
    assignments = (
        f"{identifier(column)} = {'NULL' if value == _NULL_PARTITION else literal(unquote(value))}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"

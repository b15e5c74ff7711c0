"""Access to a single database in the session catalog."""

import json
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from seatmeter.functions.quoting import identifier, literal
from seatmeter.session import default_settings
from seatmeter.storage.folders import Folder, generate_unique_name

# Column names come from delivered files, so they must not be subject to ``${variable}`` substitution.
_NO_SUBSTITUTION_SETTINGS = {"spark.sql.variable.substitute": "false"}
_CURRENT_DATABASE_LOCK = Lock()


class Database:
    """Looks up and defines the tables and views of a database, which is created on first use.

    A metastore persists definitions, but Spark's in-memory catalog does not. With the in-memory catalog, DDL
    statements are also saved in the database's folder and replayed by the next session that opens it.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, folder).location
        in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        self._scripts = (
            Folder(spark, f"{self.folder}/_definitions/{name}") if in_memory else None
        )
        if not spark.catalog.databaseExists(identifier(name)):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {literal(self.folder)}"
            )
            self._restore_definitions()

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL name of a table or view."""
        return f"{identifier(self.name)}.{identifier(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Return a table or view as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def query(self, sql_text: str) -> DataFrame:
        """Run a SQL query, resolving unqualified names against this database. Non-query statements are rejected."""
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(identifier(self.name))
            try:
                # Only a query is valid in parentheses. This check analyzes it without executing it.
                self.spark.sql(f"(\n{sql_text.strip().rstrip(';')}\n)")
                return self.spark.sql(sql_text)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def describe(self, name: str, partition_clause: str = "") -> dict[str, Any]:
        """Return the catalog metadata of a table, partition or view, such as its type, location and columns."""
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)} {partition_clause} AS JSON"
        )
        return json.loads(description.first()[0])

    def create_view(self, name: str, select_sql: str) -> None:
        """Create or replace a view. It is not materialized, so it reflects later changes to its source tables."""
        self.define(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")

    def register_parquet(self, name: str, location: str) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        root = Folder(self.spark, location).location
        self.define(
            f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION {literal(root)}"
        )
        if self.describe(name).get("partition_columns"):
            self.define(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def define(self, *statements: str) -> None:
        """Run the DDL statements that make up one logical change to the database."""
        self._run(*statements)
        if self._scripts and statements:
            self._scripts.add_text(
                f"{generate_unique_name()}.json", json.dumps(statements, indent=2)
            )

    def _restore_definitions(self) -> None:
        for script in self._scripts.matching("*.json") if self._scripts else ():
            self._run(*json.loads(self._scripts.read_text(script)))

    def _run(self, *statements: str) -> None:
        with default_settings(self.spark, _NO_SUBSTITUTION_SETTINGS):
            for statement in statements:
                self.spark.sql(statement)

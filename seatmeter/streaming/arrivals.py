"""An append-only table that tracks the files discovered in a report folder.

Streaming from the folder itself would keep every file path on the driver. A stream on this table only tracks the
table's few Parquet files, and an anti join identifies the new report files.
"""

from threading import Thread

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import StreamingQuery

from seatmeter.schema import ReportFamily
from seatmeter.session import create_local_dataframe
from seatmeter.sources.deliveries import Deliveries
from seatmeter.sources.report_folder import (
    UNLIMITED_FILE_AGE,
    FILE_LISTING_SCHEMA,
    find_files,
    read_files,
)
from seatmeter.storage.folders import Folder
from seatmeter.storage.scratch import batch_scope, materialize

_FILE_KEY = ["folder", "path"]


class FileTracker:
    """Tracks the files discovered for one family and account prefix in a table at ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        report_folder: str,
        family: ReportFamily,
        account_prefix: str = "",
    ) -> None:
        self._spark = spark
        self._location = location
        self._report_folder = report_folder
        self._family = family
        self._account_prefix = account_prefix
        self._failure: Exception | None = None
        Folder(spark, location).create()

    def look(self) -> None:
        """Poll the report folder and record new files. Any missed by an interrupted poll are added by the next."""
        listed_files = find_files(
            self._spark, self._report_folder, self._family, self._account_prefix
        )
        tracked_files = self._spark.read.schema(FILE_LISTING_SCHEMA).parquet(
            self._location
        )
        with batch_scope(self._spark):
            # Force a sort-merge join: paths compress so well that Spark would underestimate the table and broadcast it.
            new_files = materialize(
                listed_files.join(tracked_files.hint("merge"), _FILE_KEY, "anti"),
                "new_files",
            )
            if not new_files.isEmpty():
                new_files.write.parquet(self._location, "append")

    def keep_looking(self, query: StreamingQuery, poll_interval: str) -> None:
        """Poll in a background thread while ``query`` runs, with a ``poll_interval`` such as ``"10 minutes"``."""
        interval_millis = unix_millis(
            timestamp_millis(lit(0)) + lit(poll_interval).cast("interval")
        )
        interval_seconds = (
            max(self._spark.range(1).select(interval_millis).first()[0], 1) / 1000
        )

        def poll_until_terminated() -> None:
            try:
                while not query.awaitTermination(interval_seconds):
                    self.look()
            except Exception as error:
                if query.isActive:
                    self._fail(query, error)

        Thread(
            target=inheritable_thread_target(self._spark)(poll_until_terminated),
            daemon=True,
        ).start()

    def stream(self) -> DataFrame:
        """Stream file listing entries as they are discovered."""
        return (
            self._spark.readStream.schema(FILE_LISTING_SCHEMA)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .parquet(self._location)
        )

    def read(self, batch_df: DataFrame) -> Deliveries:
        """Read the files in a :meth:`stream` micro-batch, deduplicating any that a repeated poll recorded twice."""
        if self._failure:
            raise self._failure
        return read_files(
            materialize(batch_df.dropDuplicates(_FILE_KEY), "listing", self._spark),
            self._family,
        )

    def _fail(self, query: StreamingQuery, error: Exception) -> None:
        """Trigger an empty micro-batch so that :meth:`read` raises the error. If the write fails, stop the query."""
        self._failure = error
        try:
            create_local_dataframe(self._spark, [], FILE_LISTING_SCHEMA).write.parquet(
                self._location, "append"
            )
        except Exception:
            query.stop()
            raise

"""Streaming upserts to the user name mapping, in place of the nightly rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from seatmeter.operators.names import build_user_mapping, reported_ids
from seatmeter.operators.rows import union_by_name
from seatmeter.plans.mapping import MAPPING_UPDATES, adopt_existing_mapping
from seatmeter.schema import MAPPING_TABLE
from seatmeter.storage.folders import generate_unique_name
from seatmeter.storage.scratch import materialize
from seatmeter.storage.warehouse import Warehouse
from seatmeter.streaming.jobs import start_streaming_job


def start_mapping_upserts(
    warehouse: Warehouse,
    directory: DataFrame,
    *reports: DataFrame,
    every: str | None = None
) -> StreamingQuery:
    """Upsert the name of every user ID that arrives in ``reports``. IDs are never deleted.

    The job starts from the warehouse's ``user_mapping``, which must have one row per ID. Each micro-batch also
    produces one row per ID, which replaces the existing row, so IDs stay unique. Only changed rows are written.
    """
    adopt_existing_mapping(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_mapping = build_user_mapping(
            materialize(reported_ids(batch_df), "ids", warehouse.spark), directory
        )
        changed_rows = batch_mapping.join(
            warehouse.table(MAPPING_TABLE), ["userid", "username"], "anti"
        )
        MAPPING_UPDATES.add(
            warehouse,
            changed_rows.withColumn("named_at", lit(generate_unique_name())),
            batch_id,
        )

    user_ids = union_by_name(report.select("userid") for report in reports)
    return start_streaming_job(
        warehouse, MAPPING_TABLE, user_ids, upsert_batch, every, "append"
    )

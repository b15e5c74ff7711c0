"""Tests that tables remain consistent when writes succeed, fail or are retried."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from seatmeter.errors import SPARK_ERRORS, JobFailed
from seatmeter.schema import LOAD_ID
from seatmeter.session import default_settings, create_local_dataframe
from seatmeter.storage import scratch
from seatmeter.storage.warehouse import Table, Warehouse
from tests.comparison import collect_sorted_rows

PLAIN_TABLE = Table("plain")
PARTITIONED = Table("partitioned", partition_by=("part",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, "id int, part string")


@pytest.mark.parametrize("table", [PLAIN_TABLE, PARTITIONED])
def test_table_can_be_replaced_by_query_over_itself(warehouse, rows, table):
    warehouse.replace(table, rows((1, "a"), (2, "b")))
    warehouse.replace(table, warehouse.table(table.name).filter("id = 2"))
    assert collect_sorted_rows(warehouse.table(table.name)) == [(2, "b")]
    assert [
        catalog_table.name
        for catalog_table in warehouse.spark.catalog.listTables(warehouse.name)
    ] == [table.name]


def test_failed_write_or_audit_leaves_table_unchanged(warehouse, rows):
    def fail_audit(_):
        raise JobFailed("refused")

    warehouse.replace(PLAIN_TABLE, rows((1, "a")))
    with pytest.raises(SPARK_ERRORS):
        warehouse.replace(
            PLAIN_TABLE,
            warehouse.table(PLAIN_TABLE.name).withColumn(
                "part", raise_error("stop").cast("string")
            ),
        )
    with pytest.raises(JobFailed):
        warehouse.replace(PLAIN_TABLE, rows((2, "b")), fail_audit)
    assert collect_sorted_rows(warehouse.table(PLAIN_TABLE.name)) == [(1, "a")]


def test_only_partitions_with_new_rows_are_replaced(warehouse, rows):
    warehouse.replace_partitions(
        PARTITIONED, rows((1, "a"), (2, "it's a/b=c%"), (3, None))
    )
    warehouse.replace_partitions(
        PARTITIONED, rows((4, "it's a/b=c%"), (5, None), (6, "d"))
    )
    assert collect_sorted_rows(warehouse.table(PARTITIONED.name)) == [
        (1, "a"),
        (4, "it's a/b=c%"),
        (5, None),
        (6, "d"),
    ]
    assert len(warehouse.superseded_folders(PARTITIONED.name)) == 2


def test_only_affected_partitions_are_read(warehouse, rows):
    warehouse.replace(PARTITIONED, rows((1, "a"), (2, "b"), (3, "b"), (4, None)))
    affected_df = warehouse.rows_beside(PARTITIONED, rows((0, "a"), (0, None)))
    assert collect_sorted_rows(affected_df) == [(1, "a"), (4, None)]
    assert not any("part=b" in file for file in affected_df.inputFiles())


def test_append_is_idempotent_per_load_id(warehouse, rows):
    table = Table("appended", partition_by=(LOAD_ID,))
    for load_id in ("first", "second", "second"):
        warehouse.append(table, rows((1, "a")), load_id)
    assert collect_sorted_rows(warehouse.table(table.name)) == [
        (1, "a", "first"),
        (1, "a", "second"),
    ]


def test_active_folder_is_never_listed_as_superseded(spark, tmp_path, rows):
    warehouse = Warehouse(spark, "spaced", str(tmp_path / "a b"))
    warehouse.replace(PLAIN_TABLE, rows((1, "a")))
    assert warehouse.superseded_folders(PLAIN_TABLE.name) == []
    warehouse.replace(PLAIN_TABLE, rows((2, "b")))
    (superseded_folder,) = warehouse.superseded_folders(PLAIN_TABLE.name)
    assert collect_sorted_rows(spark.read.parquet(superseded_folder)) == [(1, "a")]


def test_register_parquet_discovers_partitions(warehouse, rows, tmp_path):
    rows((1, "a"), (2, "b")).write.partitionBy("part").parquet(f"{tmp_path}/data")
    warehouse.register_parquet("registered", f"{tmp_path}/data")
    assert collect_sorted_rows(warehouse.table("registered")) == [(1, "a"), (2, "b")]


def test_replace_rejects_managed_table(warehouse, rows):
    rows((1, "a")).write.saveAsTable(warehouse.qualified(PLAIN_TABLE.name))
    with pytest.raises(JobFailed, match="not an external table"):
        warehouse.replace(PLAIN_TABLE, rows((2, "b")))
    assert collect_sorted_rows(warehouse.table(PLAIN_TABLE.name)) == [(1, "a")]


def test_scratch_files_use_shared_folder_and_are_deleted_after_batch(spark, rows):
    with scratch.batch_scope(spark):
        file = Path(
            urlparse(scratch.materialize(rows((1, "a")), "test").inputFiles()[0]).path
        )
        assert file.is_relative_to(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(JobFailed, match=scratch.SHARED_FOLDER_SETTING):
        scratch.new_scratch_folder(spark, "test")


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark, set_conf):
    set_conf("test.chosen", "owner")
    defaults = {"test.chosen": "default", "test.free": "default"}
    with default_settings(spark, defaults):
        with default_settings(spark, defaults):
            pass
        assert [spark.conf.get(key) for key in defaults] == ["owner", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["owner", None]

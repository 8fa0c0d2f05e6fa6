"""Test that table commits are atomic, data files are immutable, and batch writes are idempotent."""

import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyroute import Warehouse
from tallyroute.operators.constraints import ConstraintError
from tallyroute.plans.setup import create_tables, describe_tables
from tallyroute.runtime import scratch_path
from tallyroute.schemas import DDS_SETTINGS, DM_ORDERS, FCT_DELIVERIES, LAYER_TABLES
from tallyroute.warehouse.cursors import LOAD_COURIERS, LOAD_FACTS, LOAD_ORDERS
from tallyroute.warehouse.tables import Batch, periods_from
from tests.building import RUN_DATE, cursor, make_fact

FACTS = [
    make_fact(time=time)
    for time in (
        "2024-01-05 10:00:00",
        "2024-02-05 10:00:00",
        "2024-03-05 10:00:00",
        None,
    )
]


def keys(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


@pytest.fixture(params=["flat", "partitioned"])
def warehouse(request, spark, export):
    export_dir = export(fct_deliveries=FACTS)
    if request.param == "flat":
        return Warehouse.scratch(spark, copy_of=export_dir)
    partitioned_warehouse = Warehouse.scratch(spark)
    create_tables(partitioned_warehouse, Warehouse(spark, export_dir), [FCT_DELIVERIES])
    return partitioned_warehouse


def test_reads_and_overwrites_only_selected_months(warehouse):
    table = warehouse.table(FCT_DELIVERIES)
    snapshot_df = table.read()
    assert keys(table.read([202402, 0])) == [2, 4]
    march_df = table.read([202403]).selectExpr(
        "30 AS order_id_dwh", "* EXCEPT (order_id_dwh)"
    )
    table.replace(march_df, periods_from(202402))
    assert keys(warehouse.reopen().read(FCT_DELIVERIES)) == [1, 4, 30]
    assert keys(snapshot_df) == [1, 2, 3, 4]


def test_append_is_idempotent_per_batch(warehouse):
    df = warehouse.read(FCT_DELIVERIES, [202401])
    counts = [
        warehouse.reopen()
        .table(FCT_DELIVERIES)
        .append(df, Batch("job", batch_id))
        .count
        for batch_id in "aab"
    ]
    assert counts == [1, 0, 1]
    assert keys(warehouse.reopen().read(FCT_DELIVERIES)) == [1, 1, 1, 2, 3, 4]


def test_interrupted_write_leaves_table_unchanged(warehouse, stop_at):
    stop_at(FCT_DELIVERIES, published=False)
    with pytest.raises(InterruptedError):
        warehouse.table(FCT_DELIVERIES).replace(
            warehouse.read(FCT_DELIVERIES, [202401])
        )
    assert keys(warehouse.reopen().read(FCT_DELIVERIES)) == [1, 2, 3, 4]


def test_stale_writer_fails_on_commit_conflict(warehouse):
    df = warehouse.read(FCT_DELIVERIES)
    warehouse.reopen().table(FCT_DELIVERIES).append(df)
    with pytest.raises(FileExistsError):
        warehouse.table(FCT_DELIVERIES).append(df)


def test_append_rejects_null_in_required_column(spark, warehouse_of):
    table = warehouse_of().table(DM_ORDERS)
    with pytest.raises(ConstraintError, match="order_id_source"):
        table.append(
            spark.sql("SELECT 1 AS order_id_dwh, string(NULL) AS order_id_source")
        )
    assert table.read().isEmpty()


def test_writing_to_scratch_copy_leaves_source_unchanged(spark, export):
    export_dir = Path(export(fct_deliveries=FACTS))
    original_contents = {path: path.read_bytes() for path in export_dir.iterdir()}
    scratch_copy = Warehouse.scratch(spark, copy_of=str(export_dir))
    scratch_copy.table(FCT_DELIVERIES).replace(
        scratch_copy.read(FCT_DELIVERIES, [202401])
    )
    assert {
        path: path.read_bytes() for path in export_dir.iterdir()
    } == original_contents


def test_read_raises_for_missing_warehouse_path(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="no table dds.fct_deliveries in .*typo"
    ):
        Warehouse.scratch(spark, copy_of=str(tmp_path / "typo")).read(FCT_DELIVERIES)


def test_copied_warehouse_reads_from_new_location(spark, export, tmp_path):
    create_tables(
        Warehouse(spark, tmp_path / "here"),
        Warehouse(spark, export(fct_deliveries=FACTS)),
        [FCT_DELIVERIES],
    )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = Warehouse(spark, tmp_path / "there").read(FCT_DELIVERIES)
    assert keys(copied_df) == [1, 2, 3, 4]
    assert all("/there/" in path for path in copied_df.inputFiles())


def test_create_tables_skips_existing_tables(spark, export):
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse)
    assert all(warehouse.reopen().table(spec).exists() for spec in LAYER_TABLES)
    create_tables(warehouse.reopen(), Warehouse(spark, export(fct_deliveries=FACTS)))
    assert {row.row_count for row in describe_tables(warehouse.reopen()).collect()} == {
        0
    }


def test_save_cursors_preserves_row_ids_and_microsecond_precision(warehouse_of):
    settings = [
        {"id": 7, **cursor(LOAD_ORDERS.key, "2024-01-01 00:00:00")},
        {"id": 9, **cursor("someone_else", "x")},
    ]
    warehouse = warehouse_of(srv_wf_settings=settings)
    new_york_dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    warehouse.save_cursors(
        {LOAD_ORDERS: new_york_dst_gap_ts, LOAD_COURIERS: 2**40, LOAD_FACTS: None}
    )

    reopened = warehouse.reopen()
    assert reopened.cursor(LOAD_ORDERS, RUN_DATE) == new_york_dst_gap_ts
    assert reopened.cursor(LOAD_COURIERS, RUN_DATE) == 2**40
    assert reopened.cursor(LOAD_FACTS, RUN_DATE) == datetime(2023, 12, 22)
    ids = {row.workflow_key: row.id for row in reopened.read(DDS_SETTINGS).collect()}
    assert ids == {LOAD_ORDERS.key: 7, "someone_else": 9, LOAD_COURIERS.key: 10}


def test_scratch_path_uses_checkpoint_dir(spark):
    path = scratch_path(spark, "probe")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "probe")

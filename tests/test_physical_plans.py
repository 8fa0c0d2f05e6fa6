"""Test the physical plan properties that performance at scale depends on."""

import pytest

from tallyroute import Warehouse
from tallyroute.catalog import discover_queries
from tallyroute.plans.dimensions import ORDERS, lookup_surrogate_keys
from tallyroute.plans.queries import courier_ledger
from tallyroute.plans.setup import create_tables
from tallyroute.plans.upkeep import compact_deliveries
from tallyroute.runtime import temporary_settings
from tallyroute.schemas import DM_COURIERS, DM_ORDERS, FCT_DELIVERIES, STG_DELIVERIES

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ledger_prunes_partitions_and_columns_and_shuffles_once(spark, sample, plan_of):
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse, Warehouse(spark, sample), [FCT_DELIVERIES, DM_COURIERS])
    ledger_df = courier_ledger(spark, warehouse.root)
    partition_dirs = {
        path.split("/")[-2]
        for path in ledger_df.inputFiles()
        if FCT_DELIVERIES.name in path
    }
    assert partition_dirs == {"period=202401", "period=202402", "period=202403"}
    plan = plan_of(ledger_df)
    assert "GreaterThanOrEqual(order_ts" in plan and "address" not in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("name", ["top_couriers_by_month", "sample_orders_for_audit"])
def test_rank_limits_apply_before_shuffle(spark, sample, plan_of, name):
    assert ", Partial\n" in plan_of(QUERIES[name](spark, sample))


@pytest.mark.parametrize(
    "name, feeds",
    [
        ("conform_types", 1),
        ("last_row_per_page", 1),
        ("check_value_bounds", 2),
        ("audit_feed_fetches", 2),
    ],
)
def test_page_json_is_parsed_once(spark, sample, plan_of, name, feeds):
    assert plan_of(QUERIES[name](spark, sample)).count("parseJson") == feeds


@pytest.mark.parametrize(
    "name",
    [
        "allocate_payout_to_orders",
        "courier_workload",
        "daily_payout_accrual",
        "late_order_adjustments",
        "profile_staging_loads",
        "restate_published_ledger",
        "rolling_courier_rating",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, awkward, as_if_large, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward))
    assert not [
        keyword
        for keyword in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
        if keyword in plan
    ]


def test_surrogate_key_lookup_does_not_shuffle_stored_dimension(
    spark, sample, as_if_large, plan_of
):
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse, Warehouse(spark, sample), [DM_ORDERS])
    warehouse.table(DM_ORDERS).append(
        spark.sql("SELECT 900000 AS order_id_dwh, '7' AS order_id_source")
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        ids_df = spark.range(9).selectExpr("string(id) AS order_id").distinct()
        matched_df = lookup_surrogate_keys(warehouse.reopen(), ORDERS, ids_df, "inner")
        assert matched_df.collect() == [("7", 900_000)]
        plan_tree = plan_of(matched_df.select("*")).split("\n\n")[0]
    assert (
        "Exchange" not in plan_tree[plan_tree.rindex("+- Sort") :]
        and "dm_orders" in plan_tree[plan_tree.rindex("+- Sort") :]
    )


def test_stored_table_uses_statistics_for_max_values_and_file_skipping(
    spark, sample, monkeypatch
):
    warehouse = Warehouse.scratch(spark)
    source = Warehouse(spark, sample)
    create_tables(warehouse, source, [STG_DELIVERIES])
    max_id, max_delivery_ts = (
        source.read(STG_DELIVERIES).selectExpr("max(id)", "max(delivery_ts)").first()
    )
    staging_table = warehouse.reopen().table(STG_DELIVERIES)
    assert not staging_table.read_above(
        {"id": max_id, "delivery_ts": max_delivery_ts}
    ).inputFiles()
    assert (
        staging_table.read_above(
            {"id": max_id - 1, "delivery_ts": max_delivery_ts}
        ).count()
        == 1
    )
    monkeypatch.delattr(type(staging_table), "_scan")
    assert staging_table.largest("id") == max_id


def test_compaction_writes_one_file_per_small_monthly_partition(
    spark, sample, as_if_large
):
    warehouse = Warehouse.scratch(spark, copy_of=sample)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        compact_deliveries(warehouse)
    assert len(warehouse.read(STG_DELIVERIES).inputFiles()) == len(
        warehouse.table(STG_DELIVERIES).manifest.parts
    )

"""Tests for incremental dimension and fact loads and the maintenance jobs that correct them."""

from collections import Counter
from datetime import datetime

import pytest

from tallyroute import Warehouse
from tallyroute.operators.constraints import ConstraintError
from tallyroute.plans import expected_sql, queries, upkeep
from tallyroute.plans.dimensions import DIMENSIONS, with_source_ids
from tallyroute.plans.facts import check_fact_constraints, load_star_schema
from tallyroute.plans.gate import validate_pending_facts
from tallyroute.plans.late import load_late_facts
from tallyroute.plans.loads import commit_loads
from tallyroute.plans.rebuild import rebuild, replay_dimension_loads
from tallyroute.quality.integrity import find_orphaned_facts
from tallyroute.schemas import (
    DM_COURIERS,
    DM_ORDERS,
    FCT_DELIVERIES,
    LAYER_TABLES,
    QUARANTINE,
    STG_COURIERS,
    STG_DELIVERIES,
)
from tallyroute.warehouse.cursors import LOAD_FACTS, LOAD_ORDERS
from tests.building import (
    RUN_DATE,
    cursor,
    make_fact,
    make_staged_delivery,
    make_staged_courier,
)
from tests.comparing import assert_matches_sql, to_multiset

NOON = "2024-03-10 12:00:00"


def facts_by_order(warehouse) -> dict:
    facts_df = with_source_ids(warehouse, warehouse.read(FCT_DELIVERIES), DIMENSIONS)
    return {row.order_id: row for row in facts_df.collect()}


def count_quarantine_reasons(warehouse) -> Counter:
    return Counter(row.reason for row in warehouse.read(QUARANTINE).collect())


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    "query, statement, key",
    [
        (queries.load_dim_orders, expected_sql.NEW_ORDERS, "order_id_dwh"),
        (queries.load_dim_deliveries, expected_sql.NEW_DELIVERIES, "delivery_id_dwh"),
        (queries.load_dim_couriers, expected_sql.NEW_COURIERS, "courier_id_dwh"),
    ],
    ids=["orders", "deliveries", "couriers"],
)
def test_new_dimension_rows_get_next_surrogate_keys(
    spark, request, as_if_large, data, query, statement, key
):
    data_dir = request.getfixturevalue(data)
    inserted_df = query(spark, data_dir)
    assert_matches_sql(
        inserted_df.drop(key), data_dir, f"SELECT * EXCLUDE ({key}) FROM ({statement})"
    )
    assert_matches_sql(
        inserted_df.select(key), data_dir, f"SELECT {key} FROM ({statement})"
    )


def test_fact_load_deduplicates_sums_extra_charges_and_quarantines_conflicts(
    warehouse_of,
):
    rows = [
        *[make_staged_delivery("copied")] * 2,
        make_staged_delivery("charged"),
        make_staged_delivery("charged", order_sum=50, tip_sum=None),
        make_staged_delivery("moved"),
        make_staged_delivery("moved", address="elsewhere"),
        make_staged_delivery("strangers", courier_id="x"),
        make_staged_delivery("strangers", courier_id="y"),
        make_staged_delivery(None, "2024-03-11 00:00:00"),
    ]
    warehouse = warehouse_of(
        stg_deliveries=rows, stg_couriers=[make_staged_courier("ann")]
    )
    commit_loads(warehouse, *load_star_schema(warehouse, RUN_DATE))
    facts = facts_by_order(warehouse)
    assert {
        order_id: (row.courier_id, row.total_sum, row.tip_sum)
        for order_id, row in facts.items()
    } == {
        "copied": ("ann", 1000, 10),
        "charged": ("ann", 1050, 10),
        "strangers": (None, 2000, 20),
    }
    assert count_quarantine_reasons(warehouse) == {
        "conflicting_order": 2,
        "null_order": 1,
    }

    rerun_loads = load_star_schema(warehouse, RUN_DATE)
    commit_loads(warehouse, *rerun_loads)
    assert [(load.added, load.cursor) for load in rerun_loads] == [(0, None)] * 4
    assert warehouse.reopen().saved_cursor(LOAD_FACTS) == datetime(2024, 3, 11)


def test_order_at_cursor_timestamp_is_skipped_until_late_load(warehouse_of):
    warehouse = warehouse_of(
        stg_deliveries=[
            make_staged_delivery("tied"),
            make_staged_delivery("torn"),
            make_staged_delivery("torn", rate=1),
            make_staged_delivery("next", f"{NOON}.000001"),
        ],
        srv_wf_settings=[
            cursor(f"dds_{table}", NOON)
            for table in ("dm_orders", "dm_deliveries", "fct_deliveries")
        ],
    )
    commit_loads(warehouse, *load_star_schema(warehouse, RUN_DATE))
    assert set(facts_by_order(warehouse)) == {"next"}

    assert [load_late_facts(warehouse, RUN_DATE).count for _ in range(2)] == [1, 0]
    assert facts_by_order(warehouse)["tied"].delivery_id == "trip-tied"
    assert count_quarantine_reasons(warehouse) == {"conflicting_order": 2}
    assert warehouse.reopen().saved_cursor(LOAD_FACTS) == datetime(
        2024, 3, 10, 12, 0, 0, 1
    )


def test_surrogate_key_of_orphaned_fact_is_not_reused(warehouse_of):
    warehouse = warehouse_of(
        stg_deliveries=[make_staged_delivery("new")],
        dm_orders=[{"order_id_source": "old"}],
        fct_deliveries=[make_fact(None), make_fact(None)],
    )
    load_star_schema(warehouse, RUN_DATE)
    assert facts_by_order(warehouse)["new"].order_id_dwh == 3


def test_facts_violating_key_constraints_are_rejected(spark, warehouse_of):
    warehouse = warehouse_of(
        dm_orders=[{"order_id_source": "a"}], fct_deliveries=[make_fact(None)]
    )
    key_columns = [dimension.key for dimension in DIMENSIONS]
    facts_df = spark.sql("VALUES (1L, 5L, NULL), (NULL, NULL, 5L)").toDF(*key_columns)
    with pytest.raises(ConstraintError) as exc_info:
        check_fact_constraints(warehouse, facts_df, dict.fromkeys(key_columns, 1))
    assert set(exc_info.value.violations) == {
        "null order key",
        "repeated order key",
        "unknown delivery_id_dwh",
        "unknown courier_id_dwh",
    }


def test_validation_quarantines_row_once_per_violated_rule(warehouse_of):
    warehouse = warehouse_of(
        stg_deliveries=[
            make_staged_delivery("a"),
            make_staged_delivery("a", rate=1),
            make_staged_delivery("b"),
        ],
        dm_orders=[{"order_id_source": "a"}],
        fct_deliveries=[make_fact()],
    )
    assert validate_pending_facts(warehouse, RUN_DATE).blockers == {
        "conflicting_order": 1
    }
    assert count_quarantine_reasons(warehouse) == {
        "conflicting_order": 2,
        "already_loaded": 2,
    }


def test_replay_assigns_surrogate_keys_in_load_order(spark, warehouse_of, as_if_large):
    rows = [
        make_staged_delivery(
            f"o{99 - day}", f"2024-03-{day:02} 12:00:00", load_date=f"2024-03-{day:02}"
        )
        for day in range(1, 25)
    ]
    warehouse = Warehouse.scratch(spark)
    replay_dimension_loads(
        warehouse, warehouse_of(stg_deliveries=rows).read(STG_DELIVERIES)
    )
    assert sorted(map(tuple, warehouse.read(DM_ORDERS).collect())) == [
        (day, f"o{99 - day}") for day in range(1, 25)
    ]
    assert warehouse.reopen().saved_cursor(LOAD_ORDERS) == datetime(2024, 3, 24, 12)


def test_rebuild_produces_consistent_star_schema_for_incremental_loads(spark, awkward):
    source = Warehouse(spark, awkward)
    warehouse = Warehouse.scratch(spark)
    staging_dfs = [
        warehouse.table(spec).append(source.read(spec)).rows
        for spec in (STG_DELIVERIES, STG_COURIERS)
    ]
    rebuild(warehouse, *staging_dfs)
    assert find_orphaned_facts(warehouse).isEmpty()
    assert set(count_quarantine_reasons(warehouse)) == {
        "null_order",
        "null_order_time",
        "conflicting_order",
    }
    assert load_star_schema(warehouse, RUN_DATE)[-1].added == 0
    with pytest.raises(ValueError, match="needs an empty star"):
        rebuild(warehouse, *staging_dfs)


@pytest.mark.parametrize(
    "job",
    [
        upkeep.compact_deliveries,
        upkeep.dedupe_mart,
        upkeep.merge_corrections,
        upkeep.repair_keys,
        upkeep.upsert_couriers,
    ],
)
def test_maintenance_job_is_idempotent(spark, awkward, job):
    warehouse = Warehouse.scratch(spark, copy_of=awkward)
    job(warehouse)
    written_specs = [
        spec for spec in LAYER_TABLES if warehouse.table(spec).manifest.version
    ]
    first_run_rows = [
        to_multiset(warehouse.read(spec).collect()) for spec in written_specs
    ]
    assert first_run_rows != [
        to_multiset(warehouse.base.read(spec).collect()) for spec in written_specs
    ]
    job(warehouse)
    assert [
        to_multiset(warehouse.read(spec).collect()) for spec in written_specs
    ] == first_run_rows


@pytest.mark.parametrize(
    "job, columns",
    [
        (upkeep.merge_corrections, ["rate", "address"]),
        (upkeep.repair_keys, ["courier_id_dwh", "delivery_id_dwh"]),
    ],
)
def test_fact_update_changes_only_reported_rows_and_target_columns(
    spark, awkward, job, columns
):
    warehouse = Warehouse.scratch(spark, copy_of=awkward)
    before_df = warehouse.read(FCT_DELIVERIES)
    changes_df, _ = job(warehouse)
    after_df = warehouse.reopen().read(FCT_DELIVERIES)
    assert to_multiset(after_df.drop(*columns).collect()) == to_multiset(
        before_df.drop(*columns).collect()
    )
    changed_keys = {
        row[0]
        for row in to_multiset(after_df.collect()) - to_multiset(before_df.collect())
    }
    assert changed_keys == {row.order_id_dwh for row in changes_df.collect()}
    assert to_multiset(find_orphaned_facts(warehouse).collect()) == to_multiset(
        find_orphaned_facts(warehouse.base).collect()
    )


def test_courier_upsert_preserves_surrogate_keys(warehouse_of):
    warehouse = warehouse_of(
        dm_couriers=[{"courier_id_dwh": 40, "courier_id_source": "ann", "name": "Ann"}],
        stg_couriers=[
            make_staged_courier("ann", "Anna"),
            make_staged_courier("bob", "Bob"),
            make_staged_courier("ann"),
        ],
    )
    upkeep.upsert_couriers(warehouse)
    assert to_multiset(warehouse.reopen().read(DM_COURIERS).collect()) == to_multiset(
        [(40, "ann", None), (41, "bob", "Bob")]
    )

"""Test payout rules against hand-calculated values, and publishing of the ledger data mart."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyroute import Warehouse
from tallyroute.functions.payout import STANDARD_TARIFF, RatingBand
from tallyroute.plans.ledger import build_ledger, publish_ledger
from tallyroute.plans.queries import courier_ledger
from tallyroute.reports.queries import ledger_per_order_floor
from tallyroute.runtime import temporary_settings
from tallyroute.schemas import COURIER_LEDGER, DM_COURIERS, FCT_DELIVERIES
from tests.building import RUN_DATE, make_fact

# Each case is one courier-month: input ratings, amounts and tips, then the expected fee, payout and reward.
PAYOUT_CASES = {
    "lowest band, floor": ([3, 4], [1000, 1000], [10, 10], "500", "200", "219"),
    "lowest band, share": ([3], [5000], [0], "1250", "250", "250"),
    "mean of exactly 4, floor": ([4], [1000], [100], "250", "150", "245"),
    "mean of exactly 4, share": ([4], [3000], [0], "750", "210", "210"),
    "mean of exactly 4.5, floor": ([4, 5], [1000, 1000], [0, 0], "500", "350", "350"),
    "mean of exactly 4.5, share": (
        [4, 5],
        [3000, 3000],
        [50, 50],
        "1500",
        "480",
        "575",
    ),
    "mean of exactly 4.9": (
        [5] * 9 + [4],
        [1000] * 10,
        [0] * 10,
        "2500",
        "2000",
        "2000",
    ),
    "mean a hair below 4.9": (
        [5] * 2249 + [4] * 250,
        [0] * 2499,
        [0] * 2499,
        "0",
        "437325",
        "437325",
    ),
    "highest band, share": ([5], [2500], [20], "625", "250", "269"),
    "the floor is monthly": ([5, 5], [100, 10000], [0, 0], "2525", "1010", "1010"),
    "the reward rounds once": (
        [3],
        ["2000.10"],
        ["0.10"],
        "500.025",
        "100.01",
        "100.10",
    ),
    "no ratings": ([None], [1000], [10], "250", None, None),
    "no tips": ([5], [1000], [None], "250", "200", None),
    "no amounts": ([5], [None], [10], None, "200", "209.50"),
    "an unrated order earns its floor": (
        [5, None],
        [1000, 1000],
        [0, 0],
        "500",
        "400",
        "400",
    ),
    "a zero lowers the mean": ([5, 0], [1000, 1000], [0, 0], "500", "200", "200"),
}


def get_settlement_months(rows) -> list[tuple]:
    return sorted((row.settlement_year, row.settlement_month) for row in rows)


def test_payouts_match_hand_calculated_values(spark, export):
    facts = [
        make_fact(courier_id, rate=rating, total_sum=amount, tip_sum=tip)
        for courier_id, case in enumerate(PAYOUT_CASES.values(), 1)
        for rating, amount, tip in zip(*case[:3])
    ]
    ledger_df = courier_ledger(
        spark,
        export(
            fct_deliveries=facts, dm_couriers=[{"name": name} for name in PAYOUT_CASES]
        ),
    )
    assert {
        row.courier_name: [
            row.order_processing_fee,
            row.courier_order_sum,
            row.courier_reward_sum,
        ]
        for row in ledger_df.collect()
    } == {
        name: [expected and Decimal(expected) for expected in case[3:]]
        for name, case in PAYOUT_CASES.items()
    }


def test_per_order_floor_pays_more_than_monthly_floor(spark, export):
    data_dir = export(
        fct_deliveries=[make_fact(total_sum=100), make_fact(total_sum=10000)]
    )
    (row,) = ledger_per_order_floor(spark, data_dir).collect()
    assert (row.monthly_payout, row.per_order_payout, row.difference) == (
        1010,
        1200,
        190,
    )
    warehouse = Warehouse(spark, data_dir)
    ledger_df = build_ledger(
        warehouse.read(FCT_DELIVERIES),
        warehouse.read(DM_COURIERS),
        floor_per_order=True,
    )
    assert ledger_df.first().courier_reward_sum == 1200


def test_ledger_window_has_two_month_lookback_and_no_upper_bound(spark, export):
    timestamps = [
        "2023-10-31 23:59:59.999999",
        "2023-11-01 00:00:00",
        "2024-06-01 00:00:00",
    ]
    data_dir = export(fct_deliveries=[make_fact(time=ts) for ts in timestamps])
    assert get_settlement_months(
        courier_ledger(spark, data_dir, date(2024, 1, 31)).collect()
    ) == [(2023, 11), (2024, 6)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_in_total_raises(spark, export, ansi):
    data_dir = export(fct_deliveries=[make_fact(total_sum="999999999999.99")] * 2)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="orders_total_sum .* does not fit"):
            courier_ledger(spark, data_dir).collect()


def test_republishing_preserves_closed_months_and_overwrites_open_months(warehouse_of):
    existing_rows = [
        {"settlement_year": year, "settlement_month": month}
        for year, month in [(2023, 12)] * 2 + [(2024, 2)]
    ]
    warehouse = warehouse_of(
        dm_courier_ledger=existing_rows,
        fct_deliveries=[make_fact(time="2024-01-05 10:00:00"), make_fact()],
    )
    publish_ledger(warehouse, RUN_DATE)
    publish_ledger(warehouse, RUN_DATE)
    mart_rows = warehouse.reopen().read(COURIER_LEDGER).collect()
    assert get_settlement_months(mart_rows) == [
        (2023, 12),
        (2023, 12),
        (2024, 1),
        (2024, 3),
    ]
    assert len({row.id for row in mart_rows}) == 4


def test_publish_ledger_applies_custom_tariff(warehouse_of):
    tariff = replace(
        STANDARD_TARIFF,
        bands=(RatingBand(None, Decimal("0.125"), Decimal(1)),),
        tip_share=Decimal(1),
    )
    result = publish_ledger(
        warehouse_of(fct_deliveries=[make_fact(tip_sum=7)]), RUN_DATE, tariff=tariff
    )
    assert result.rows.first().courier_reward_sum == 132

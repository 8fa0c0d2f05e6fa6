"""Verify exported files by reading them without this library, as an external consumer would."""

import json
from datetime import datetime
from decimal import Decimal

from tallyroute import Warehouse
from tallyroute.reports import exports
from tallyroute.schemas import DELIVERY_RECORD, FCT_DELIVERIES, STG_DELIVERIES
from tallyroute.sources.feeds import DELIVERY_FEED
from tests.building import make_fact


def write_and_read_documents(documents_df, output_dir) -> list[dict]:
    exports.write_documents(documents_df, str(output_dir))
    lines = [
        line
        for path in output_dir.glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    return [json.loads(line, parse_float=Decimal) for line in lines]


def to_feed_value(value):
    return (
        value.isoformat(" ", "microseconds") if isinstance(value, datetime) else value
    )


def test_feed_pages_contain_all_staged_values_in_order(
    spark, awkward, as_if_large, tmp_path
):
    staged_df = Warehouse(spark, awkward).read(STG_DELIVERIES)
    pages = sorted(
        write_and_read_documents(
            exports.build_feed_pages(staged_df), tmp_path / "pages"
        ),
        key=lambda page: page["page_offset"],
    )
    rows = sorted(
        staged_df.collect(), key=lambda row: (row.order_ts or datetime.max, row.id)
    )
    expected = [
        list(
            zip(
                DELIVERY_FEED.field_names,
                (to_feed_value(row[name]) for name in DELIVERY_RECORD),
            )
        )
        for row in rows
    ]
    assert [
        list(record.items()) for page in pages for record in page["records"]
    ] == expected


def test_statement_lines_are_in_time_order_across_sheets(
    warehouse_of, as_if_large, tmp_path
):
    facts = [
        make_fact(time=f"2024-03-{day:02} 12:00:00", total_sum=day)
        for day in (5, 3, 1, 4, 2)
    ]
    warehouse = warehouse_of(fct_deliveries=facts, dm_couriers=[{"name": "Ann"}])
    sheets_df = exports.build_statement_sheets(
        warehouse, warehouse.read(FCT_DELIVERIES), sheet_lines=2
    )
    assert {
        sheet["sheet_no"]: (
            [line["total_sum"] for line in sheet["lines"]],
            sheet["carried_sum"],
        )
        for sheet in write_and_read_documents(sheets_df, tmp_path / "sheets")
    } == {1: ([1, 2], 3), 2: ([3, 4], 10), 3: ([5], 15)}

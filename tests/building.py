"""Builders for test records and small flat exports. All ids, names and pages are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet

from tallyroute.schemas import (
    COURIER_PAGES,
    DELIVERY_PAGES,
    LAYER_TABLES,
    STG_COURIERS,
    STG_DELIVERIES,
)

RUN_DATE = date(2024, 3, 31)

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "decimal(14,2)": pyarrow.decimal128(14, 2),
    "decimal(18,4)": pyarrow.decimal128(18, 4),
}
_SPECS = {
    spec.export_name: spec for spec in (*LAYER_TABLES, COURIER_PAGES, DELIVERY_PAGES)
}


def _coerce_value(value, dtype: str):
    if value is None:
        return None
    if dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return value


def write_export(output_dir: Path, **tables: list[dict]) -> str:
    """Write all ten tables, leaving unspecified ones empty. A missing key defaults to the 1-based row number."""
    output_dir.mkdir(exist_ok=True)
    for name, spec in _SPECS.items():
        load_metadata_columns = (
            ("page_id", "pos", "copies")
            if spec in (STG_COURIERS, STG_DELIVERIES)
            else ()
        )
        rows = [
            {spec.key: row_number, **row}
            for row_number, row in enumerate(tables.get(name, []), 1)
        ]
        columns = {
            column: pyarrow.array(
                [_coerce_value(row.get(column), dtype) for row in rows],
                _ARROW_TYPES[dtype],
            )
            for column, dtype in spec.columns.items()
            if column not in load_metadata_columns
        }
        pyarrow.parquet.write_table(
            pyarrow.table(columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_staged_delivery(
    order_id: str | None, time: str | None = "2024-03-10 12:00:00", **overrides
) -> dict:
    """Build a staged delivery row with valid defaults."""
    return {
        "order_id": order_id,
        "order_ts": time,
        "delivery_id": f"trip-{order_id}",
        "courier_id": "ann",
        "address": "Hill, High Street, 1",
        "delivery_ts": time,
        "rate": 5,
        "order_sum": 1000,
        "tip_sum": 10,
        "load_date": "2024-03-18",
        **overrides,
    }


def make_staged_courier(
    courier_id: str | None, name: str | None = None, load_date: str = "2024-03-01"
) -> dict:
    return {"courier_id": courier_id, "name": name, "load_date": load_date}


def make_fact(
    courier_id: int | None = 1, time: str | None = "2024-03-10 12:00:00", **overrides
) -> dict:
    return {
        "courier_id_dwh": courier_id,
        "order_ts": time,
        "rate": 5,
        "total_sum": 1000,
        "tip_sum": 0,
        **overrides,
    }


def record(order: str, time: str = "2024-03-25 12:00:00", **overrides) -> dict:
    """Build a delivery record in the source feed's format."""
    fields = {
        "sum" if name == "order_sum" else name: value
        for name, value in make_staged_delivery(order, time).items()
    }
    del fields["load_date"]
    return {**fields, **overrides}


def page(body, offset: int = 0, status: int | None = 200, fetch: int = 1) -> dict:
    """Build a landing table row for an API response. A list body is serialized to JSON; text is stored as is."""
    timestamp = "2024-03-31 00:00:00"
    return {
        "fetch_id": fetch,
        "fetched_at": timestamp,
        "page_offset": offset,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
        "window_from": timestamp,
        "window_to": timestamp,
    }


def cursor(workflow_key: str, value: object, field: str = "last_load_date") -> dict:
    return {
        "workflow_key": workflow_key,
        "workflow_settings": json.dumps({field: value}),
    }

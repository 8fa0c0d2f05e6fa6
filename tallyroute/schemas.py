"""Warehouse table definitions.

Layers: ``raw`` holds unmodified API responses, ``stg`` typed feed records, ``dds`` the star
schema, ``cdm`` the data marts, and ``ops`` the jobs' operational metadata.
"""

from collections.abc import Mapping
from dataclasses import dataclass

TIME = "timestamp_ntz"
MONEY = "decimal(14,2)"
MONEY_CHANGE = "decimal(15,2)"
MONEY_TOTAL = "decimal(24,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's location, schema and storage layout.

    ``required`` columns are non-nullable. ``period`` is the SQL expression for the table's monthly
    partition (yyyymm); alternatively, ``bucket_by`` names its bucketing column. Each write records
    the high-water marks of the ``rising`` columns. In a flat warehouse export, the table consists of
    the rows in ``<export_name>.parquet`` that match ``export_filter``.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    period: str | None = None
    export_name: str | None = None
    export_filter: str | None = None
    rising: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def month_partition_expr(timestamp_column: str) -> str:
    """Return the yyyymm partition expression for a timestamp column. Null timestamps map to period 0."""
    return f"coalesce(year({timestamp_column}) * 100 + month({timestamp_column}), 0)"


_PAGE_COLUMNS = {
    "page_id": "bigint",
    "fetch_id": "bigint",
    "fetched_at": TIME,
    "page_offset": "bigint",
    "http_status": "int",
    "body": "string",
}
_PAGE_REQUIRED = ("page_id", "fetch_id", "fetched_at", "page_offset")
_PAGE_IDS = ("page_id", "fetch_id")

COURIER_PAGES = TableSpec(
    "raw",
    "courier_pages",
    _PAGE_COLUMNS,
    _PAGE_REQUIRED,
    export_name="courier_pages",
    rising=_PAGE_IDS,
)
DELIVERY_PAGES = TableSpec(
    "raw",
    "delivery_pages",
    {**_PAGE_COLUMNS, "window_from": TIME, "window_to": TIME},
    _PAGE_REQUIRED,
    export_name="delivery_pages",
    rising=_PAGE_IDS,
)

# The nine fields of a delivery record. Staged rows that match on all of them are duplicates.
DELIVERY_RECORD = {
    "order_id": "string",
    "order_ts": TIME,
    "delivery_id": "string",
    "courier_id": "string",
    "address": "string",
    "delivery_ts": TIME,
    "rate": "int",
    "order_sum": MONEY,
    "tip_sum": MONEY,
}
# A staged row's load date, source page and position in that page. Imported rows have no source page.
_LINEAGE_COLUMNS = {"load_date": "date", "page_id": "bigint", "pos": "int"}

STG_COURIERS = TableSpec(
    "stg",
    "couriers",
    {"id": "bigint", "courier_id": "string", "name": "string", **_LINEAGE_COLUMNS},
    ("id", "load_date"),
    export_name="stg_couriers",
    rising=("id",),
)
# ``copies`` is set by compaction: the number of fetched records deduplicated into the row.
STG_DELIVERIES = TableSpec(
    "stg",
    "deliveries",
    {"id": "bigint", **DELIVERY_RECORD, **_LINEAGE_COLUMNS, "copies": "bigint"},
    ("id", "load_date"),
    period=month_partition_expr("order_ts"),
    export_name="stg_deliveries",
    rising=("id", "order_ts", "delivery_ts"),
)
# Records fetched before their day ended. They are buffered here until a run's load window covers them.
EARLY_DELIVERIES = TableSpec(
    "stg",
    "early_deliveries",
    {"page_id": "bigint", "pos": "int", **DELIVERY_RECORD},
    rising=("order_ts",),
)

_SETTINGS_COLUMNS = {
    "id": "bigint",
    "workflow_key": "string",
    "workflow_settings": "string",
}

STG_SETTINGS = TableSpec(
    "stg",
    "srv_wf_settings",
    _SETTINGS_COLUMNS,
    tuple(_SETTINGS_COLUMNS),
    export_name="srv_wf_settings",
    export_filter="startswith(workflow_key, 'stg_')",
)
DDS_SETTINGS = TableSpec(
    "dds",
    "srv_wf_settings",
    _SETTINGS_COLUMNS,
    tuple(_SETTINGS_COLUMNS),
    export_name="srv_wf_settings",
    export_filter="NOT startswith(workflow_key, 'stg_')",
)

DM_ORDERS = TableSpec(
    "dds",
    "dm_orders",
    {"order_id_dwh": "bigint", "order_id_source": "string"},
    ("order_id_dwh", "order_id_source"),
    export_name="dm_orders",
    rising=("order_id_dwh",),
    bucket_by="order_id_source",
)
DM_DELIVERIES = TableSpec(
    "dds",
    "dm_deliveries",
    {"delivery_id_dwh": "bigint", "delivery_id_source": "string"},
    ("delivery_id_dwh",),
    export_name="dm_deliveries",
    rising=("delivery_id_dwh",),
    bucket_by="delivery_id_source",
)
DM_COURIERS = TableSpec(
    "dds",
    "dm_couriers",
    {"courier_id_dwh": "bigint", "courier_id_source": "string", "name": "string"},
    ("courier_id_dwh",),
    export_name="dm_couriers",
    rising=("courier_id_dwh",),
)

# The fact table's columns other than its three surrogate keys.
FACT_VALUES = {
    "order_ts": TIME,
    "delivery_ts": TIME,
    "address": "string",
    "rate": "int",
    "tip_sum": MONEY,
    "total_sum": MONEY,
}
FCT_DELIVERIES = TableSpec(
    "dds",
    "fct_deliveries",
    {
        "order_id_dwh": "bigint",
        "delivery_id_dwh": "bigint",
        "courier_id_dwh": "bigint",
        **FACT_VALUES,
    },
    ("order_id_dwh",),
    period=month_partition_expr("order_ts"),
    export_name="fct_deliveries",
    rising=("order_id_dwh", "delivery_id_dwh", "courier_id_dwh"),
)

COURIER_MONTH_KEY = {
    "courier_id_dwh": "bigint",
    "settlement_year": "int",
    "settlement_month": "int",
}

# The ledger's attributes and measures for one courier-month.
LEDGER_VALUE_COLUMNS = {
    "courier_name": "string",
    "settlement_year": "int",
    "settlement_month": "int",
    "orders_count": "int",
    "orders_total_sum": MONEY,
    "rate_avg": "double",
    "order_processing_fee": "decimal(18,4)",
    "courier_order_sum": MONEY,
    "courier_tips_sum": MONEY,
    "courier_reward_sum": MONEY,
}
COURIER_LEDGER = TableSpec(
    "cdm",
    "dm_courier_ledger",
    {"id": "bigint", "courier_id": "bigint", **LEDGER_VALUE_COLUMNS},
    ("id",),
    period="coalesce(settlement_year * 100L + settlement_month, 0)",
    export_name="dm_courier_ledger",
    rising=("id",),
)

# Records rejected by any job, stored as JSON with the rejection reason.
QUARANTINE = TableSpec(
    "ops",
    "quarantine",
    {"job": "string", "batch": "string", "reason": "string", "record": "string"},
    ("job", "reason"),
)

LAYER_TABLES = (
    STG_COURIERS,
    STG_DELIVERIES,
    STG_SETTINGS,
    DM_ORDERS,
    DM_DELIVERIES,
    DM_COURIERS,
    FCT_DELIVERIES,
    DDS_SETTINGS,
    COURIER_LEDGER,
)

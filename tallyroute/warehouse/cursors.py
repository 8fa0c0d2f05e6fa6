"""Cursors (high-water marks) for incremental loads, stored as one JSON document per workflow."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from threading import RLock
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyroute.functions.times import midnight, timestamp_literal
from tallyroute.functions.values import LONG, TIMESTAMP
from tallyroute.runtime import create_literal_df
from tallyroute.schemas import DDS_SETTINGS, STG_SETTINGS, TableSpec
from tallyroute.warehouse.tables import Table

Cursor = datetime | int


@dataclass(frozen=True)
class Workflow:
    """An incremental load. Its cursor is a timestamp if ``look_back_days`` is set, and an integer otherwise."""

    key: str
    settings: TableSpec
    field: str
    look_back_days: int | None = None

    @property
    def tracks_time(self) -> bool:
        return self.look_back_days is not None

    def first_cursor(self, run_date: date) -> Cursor:
        """Return the initial cursor for the workflow's first run."""
        return midnight(run_date, self.look_back_days) if self.tracks_time else 0

    def read_cursor(self, json_column: str) -> Column:
        """Parse the typed cursor from a JSON column, returning null if the field is missing or malformed."""
        field_expr = f"try_variant_get(try_parse_json({json_column}), '$.{self.field}', 'string')"
        return expr((TIMESTAMP if self.tracks_time else LONG).value(field_expr))


# Each workflow's key, settings table, JSON cursor field and first-run lookback in days.
# The courier staging cursor is a feed offset, despite the name of its field.
STAGE_COURIERS = Workflow("stg_couriers", STG_SETTINGS, "last_courier_id")
STAGE_DELIVERIES = Workflow("stg_deliveries", STG_SETTINGS, "last_load_date", 7)
LOAD_ORDERS = Workflow("dds_dm_orders", DDS_SETTINGS, "last_load_date", 100)
LOAD_DELIVERIES = Workflow("dds_dm_deliveries", DDS_SETTINGS, "last_load_date", 100)
LOAD_COURIERS = Workflow("dds_dm_couriers", DDS_SETTINGS, "last_load_id")
LOAD_FACTS = Workflow("dds_fct_deliveries", DDS_SETTINGS, "last_load_date", 100)

# Track the last landed page processed, so that the daily run does not parse pages again.
READ_COURIER_PAGES = Workflow("stg_courier_pages", STG_SETTINGS, "last_page_id")
READ_DELIVERY_PAGES = Workflow("stg_delivery_pages", STG_SETTINGS, "last_page_id")

WORKFLOWS = (
    STAGE_COURIERS,
    STAGE_DELIVERIES,
    LOAD_ORDERS,
    LOAD_DELIVERIES,
    LOAD_COURIERS,
    LOAD_FACTS,
    READ_COURIER_PAGES,
    READ_DELIVERY_PAGES,
)


def serialize_cursor(cursor: Cursor) -> str:
    """Serialize a cursor as a plain integer or a timestamp with microsecond precision."""
    return (
        cursor.isoformat(" ", "microseconds")
        if isinstance(cursor, datetime)
        else str(cursor)
    )


def cursor_literal(cursor: Cursor | None) -> str:
    """Format a cursor as a SQL literal."""
    if cursor is None:
        return "NULL"
    return timestamp_literal(cursor) if isinstance(cursor, datetime) else f"{cursor}L"


class _Setting(NamedTuple):
    id: int
    document: str
    cursor: Cursor | None


class CursorTable:
    """Cursor storage for one layer. The table has only one row per workflow, so it is cached in memory."""

    def __init__(self, table: Table):
        self._table = table
        self._lock = RLock()
        self._settings: dict[str, _Setting] | None = None

    def saved(self, workflow: Workflow) -> Cursor | None:
        setting = self._load().get(workflow.key)
        return setting.cursor if setting else None

    def save(self, cursors: Mapping[Workflow, Cursor]) -> None:
        """Upsert the workflows' cursors in a single write, preserving existing row ids."""
        with self._lock:
            settings = dict(self._load())
            for workflow, cursor in cursors.items():
                next_id = (
                    max((setting.id for setting in settings.values()), default=0) + 1
                )
                row_id = (
                    settings[workflow.key].id if workflow.key in settings else next_id
                )
                settings[workflow.key] = _Setting(
                    row_id,
                    json.dumps({workflow.field: serialize_cursor(cursor)}),
                    cursor,
                )
            rows = [
                (setting.id, key, setting.document) for key, setting in settings.items()
            ]
            self._table.replace(
                create_literal_df(self._table.spark, rows, self._table.spec.columns)
            )
            self._settings = settings

    def _load(self) -> dict[str, _Setting]:
        with self._lock:
            if self._settings is None:
                cursor_columns = {
                    workflow.key: workflow.read_cursor("workflow_settings")
                    for workflow in WORKFLOWS
                    if workflow.settings is self._table.spec
                }
                rows = self._table.read().withColumns(cursor_columns).collect()
                self._settings = {
                    row.workflow_key: _Setting(
                        row.id,
                        row.workflow_settings,
                        row.asDict().get(row.workflow_key),
                    )
                    for row in sorted(rows, key=lambda row: row.id)
                }
            return self._settings

"""Courier and delivery feed definitions and their record schemas."""

from dataclasses import dataclass

from tallyroute.functions.values import (
    AMOUNT,
    INTEGER,
    SOURCE_ID,
    TEXT,
    TIMESTAMP,
    ValueType,
)
from tallyroute.schemas import (
    COURIER_PAGES,
    DELIVERY_PAGES,
    STG_COURIERS,
    STG_DELIVERIES,
    TableSpec,
)


@dataclass(frozen=True)
class Field:
    """A JSON field, its target staging column, and the type used to parse it."""

    name: str
    column: str
    kind: ValueType


@dataclass(frozen=True)
class Feed:
    """A paginated API endpoint. Pagination stops on an empty page or on HTTP status ``end_status``, if set."""

    name: str
    fields: tuple[Field, ...]
    sort_field: str
    end_status: int | None
    pages: TableSpec
    staging: TableSpec

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]


COURIER_FEED = Feed(
    name="couriers",
    fields=(Field("_id", "courier_id", SOURCE_ID), Field("name", "name", TEXT)),
    sort_field="_id",
    end_status=None,
    pages=COURIER_PAGES,
    staging=STG_COURIERS,
)

DELIVERY_FEED = Feed(
    name="deliveries",
    fields=(
        Field("order_id", "order_id", SOURCE_ID),
        Field("order_ts", "order_ts", TIMESTAMP),
        Field("delivery_id", "delivery_id", SOURCE_ID),
        Field("courier_id", "courier_id", SOURCE_ID),
        Field("address", "address", TEXT),
        Field("delivery_ts", "delivery_ts", TIMESTAMP),
        Field("rate", "rate", INTEGER),
        Field("sum", "order_sum", AMOUNT),
        Field("tip_sum", "tip_sum", AMOUNT),
    ),
    sort_field="order_ts",
    end_status=400,
    pages=DELIVERY_PAGES,
    staging=STG_DELIVERIES,
)

FEEDS = (COURIER_FEED, DELIVERY_FEED)

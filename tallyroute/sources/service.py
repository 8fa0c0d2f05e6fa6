"""Read the courier and delivery endpoints, either as typed records or into the landing tables."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyroute.functions.times import midnight, timestamp_literal
from tallyroute.functions.values import SOURCE_ID, TEXT
from tallyroute.operators.numbering import number_rows
from tallyroute.runtime import materialize, run_concurrently
from tallyroute.sources import paged_feed
from tallyroute.sources.feeds import COURIER_FEED, DELIVERY_FEED, Feed, Field
from tallyroute.sources.pages import extract_page_records
from tallyroute.warehouse.cursors import STAGE_COURIERS, STAGE_DELIVERIES
from tallyroute.warehouse.layers import Warehouse

logger = logging.getLogger(__name__)

# A read uses whichever transport is registered at load time, so registering and loading must be atomic.
_REGISTRATION_LOCK = Lock()


@dataclass(frozen=True)
class FeedService:
    """Connection and authentication settings for the feeds. ``options`` are passed to the ``paged_feed`` data source.

    If a feed changes during a read, the read is retried, and fails after ``reads`` attempts in total.
    """

    url: str
    api_key: str | None = field(default=None, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    options: Mapping[str, object] = field(default_factory=dict)
    transport: paged_feed.Transport = paged_feed.http_get
    reads: int = 4


def _fetch_responses(
    spark: SparkSession,
    service: FeedService,
    feed: Feed,
    range_options: Mapping[str, object],
) -> DataFrame:
    options = {
        "url": f"{service.url.rstrip('/')}/{feed.name}",
        "api_key": service.api_key,
        "headers": json.dumps(dict(service.headers)),
        "sort_field": feed.sort_field,
        "end_status": feed.end_status,
        **service.options,
        **range_options,
    }
    non_null_options = {
        name: value for name, value in options.items() if value is not None
    }
    with _REGISTRATION_LOCK:
        paged_feed.register(spark, service.transport)
        source = spark.read.format(paged_feed.FORMAT).options(**non_null_options).load()
    for _ in range(service.reads):
        responses = materialize(source)
        if not (gap_reason := _detect_pagination_gap(responses)):
            return responses
        logger.warning("discarding a read of %s: %s", feed.name, gap_reason)
    raise paged_feed.FeedError(
        f"none of {service.reads} reads of {feed.name} was complete: {gap_reason}"
    )


def _detect_pagination_gap(responses: DataFrame) -> str | None:
    """Return the reason a read may have missed records, or None if its pages are contiguous from start to end."""
    offset_checks = (
        responses.selectExpr(
            "fetch_id", "ends_range", "explode(sightings) AS (place, sighted)"
        )
        .selectExpr(
            "*",
            f"sighted <> '{paged_feed.NOTHING}' AS filled",
            "xxhash64(sighted) AS digest",
        )
        .groupBy("fetch_id", "place", "filled")
        .agg(
            expr("min(digest) <> max(digest) AS disputed"),
            expr("bool_or(ends_range) AS ends_range"),
        )
    )
    fetch_checks = offset_checks.groupBy("fetch_id").agg(
        expr(
            "bool_or(disputed) OR max(if(filled, place, NULL)) >= min(if(filled, NULL, place)) AS moved"
        ),
        expr("bool_or(filled) AS filled"),
        expr("bool_or(ends_range) AS ends_range"),
    )
    reason_expr = """CASE WHEN min(if(ends_range, fetch_id, NULL)) < max(if(filled, fetch_id, NULL))
                      THEN 'a slice was refused although later ones have records'
                      WHEN bool_or(moved) THEN 'records moved between two pages' END"""
    return fetch_checks.selectExpr(reason_expr).first()[0]


def fetch_courier_responses(
    spark: SparkSession, service: FeedService, start_offset: int
) -> DataFrame:
    """Fetch all courier endpoint responses from ``start_offset`` to the end of the feed."""
    return _fetch_responses(
        spark, service, COURIER_FEED, {"start_offset": start_offset}
    )


def fetch_delivery_responses(
    spark: SparkSession, service: FeedService, start: datetime, end: datetime
) -> DataFrame:
    """Fetch all delivery endpoint responses for a range of order times, widened to whole seconds."""
    bounds = {"from": start, "to": end + timedelta(microseconds=999_999)}
    range_options = {
        name: bound.isoformat(" ", "seconds") for name, bound in bounds.items()
    }
    return _fetch_responses(spark, service, DELIVERY_FEED, range_options)


def _build_strict_cast_expr(field: Field) -> str:
    raw_expr = f"record.{field.name}"
    if field.kind in (SOURCE_ID, TEXT):
        return f"{raw_expr} AS {field.column}"
    error_expr = f"raise_error(concat('unreadable {field.name}: ', {raw_expr}))"
    return f"coalesce({field.kind.value(raw_expr)}, if({raw_expr} IS NULL, NULL, {error_expr})) AS {field.column}"


def _records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return typed records, dropping the duplicates caused by page overlap."""
    return (
        extract_page_records(responses, feed)
        .selectExpr(
            "*",
            "page_offset + pos AS feed_position",
            *map(_build_strict_cast_expr, feed.fields),
        )
        .where("feed_position BETWEEN own_from AND own_to")
    )


def read_couriers(
    spark: SparkSession, service: FeedService, start_offset: int = 0
) -> DataFrame:
    """Read each courier from ``start_offset`` onward exactly once, with its position in the feed."""
    records = _records(
        fetch_courier_responses(spark, service, start_offset), COURIER_FEED
    )
    return records.select("feed_position", "courier_id", "name")


def read_deliveries(
    spark: SparkSession, service: FeedService, start: datetime, end: datetime
) -> DataFrame:
    """Read each delivery record with an order time in ``[start, end)`` exactly once.

    A record on the boundary between two slices is returned for both, and kept only in the later one.
    """
    return (
        _records(fetch_delivery_responses(spark, service, start, end), DELIVERY_FEED)
        .where("order_ts >= window_from AND order_ts < window_to")
        .where(
            f"order_ts >= {timestamp_literal(start)} AND order_ts < {timestamp_literal(end)}"
        )
        .select(*(field.column for field in DELIVERY_FEED.fields))
    )


def poll_feeds(
    warehouse: Warehouse, service: FeedService, run_date: date
) -> list[DataFrame]:
    """Land all responses from the staging cursors onward, and return the new courier and delivery pages.

    Failed attempts and page overlaps are landed too; duplicates never reach the fact table. If a page stays
    unreadable, a non-empty slice is rejected or records keep shifting, nothing is landed for that feed, so its
    cursor cannot skip a gap. Cursors advance only when the pages are staged.
    """
    spark = warehouse.spark
    couriers = fetch_courier_responses(
        spark, service, warehouse.cursor(STAGE_COURIERS, run_date)
    )
    deliveries = fetch_delivery_responses(
        spark, service, warehouse.cursor(STAGE_DELIVERIES, run_date), midnight(run_date)
    )
    return run_concurrently(
        spark,
        lambda: _land_responses(warehouse, COURIER_FEED, couriers),
        lambda: _land_responses(warehouse, DELIVERY_FEED, deliveries),
    )


def _land_responses(
    warehouse: Warehouse, feed: Feed, responses: DataFrame
) -> DataFrame:
    landing_table = warehouse.table(feed.pages)
    max_page_id, max_fetch_id = (
        landing_table.largest(column) or 0 for column in ("page_id", "fetch_id")
    )
    pages = number_rows(responses, "page_id", max_page_id + 1)
    return landing_table.append(
        pages.withColumn("fetch_id", expr(f"fetch_id + {max_fetch_id + 1}"))
    ).rows

"""Tests for the paginated feed reader against an in-memory service. The API key, records and failures are synthetic."""

import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tallyroute import Warehouse
from tallyroute.plans.refresh import refresh
from tallyroute.schemas import COURIER_LEDGER, DELIVERY_PAGES
from tallyroute.sources import paged_feed
from tallyroute.sources.paged_feed import FeedError, PagedFeedReader, http_get
from tallyroute.sources.service import (
    FeedService,
    poll_feeds,
    read_couriers,
    read_deliveries,
)
from tests.building import RUN_DATE, record
from tests.comparing import to_multiset

OPTIONS = {"pages_per_reader": "1", "backoff_seconds": "0"}


def make_roster(size: int) -> list[dict]:
    return [
        {"_id": f"c{number:04}", "name": f"Курьер {number}"} for number in range(size)
    ]


def make_fake_transport(couriers=(), deliveries=(), failures=(), page_size=50):
    """Build a transport that returns the responses in ``failures`` first, then pages of the given records."""
    failures = list(failures)

    def handle_request(url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        assert (query["limit"], query["sort_direction"], headers["X-API-KEY"]) == (
            "50",
            "asc",
            "test-key",
        )
        if failures:
            return failures.pop(0)
        offset, records = int(query["offset"]), couriers
        if query["sort_field"] == "order_ts":
            records = [
                item
                for item in deliveries
                if query["from"] <= item["order_ts"][:19] <= query["to"]
            ]
            if offset >= len(records):
                return 400, "no such range"
        return 200, json.dumps(records[offset : offset + page_size])

    return handle_request


def service(**transport_kwargs) -> FeedService:
    return FeedService(
        "test://feeds",
        "test-key",
        options=OPTIONS,
        transport=make_fake_transport(**transport_kwargs),
    )


def reader(transport, **options) -> PagedFeedReader:
    base_options = {
        "url": "test://feeds/couriers",
        "api_key": "test-key",
        "sort_field": "_id",
    }
    return PagedFeedReader({**base_options, **OPTIONS, **options}, transport)


@pytest.mark.parametrize("size", [0, 1, 50, 51, 120, 800])
@pytest.mark.parametrize("readers", ["1", "3", "16"])
@pytest.mark.parametrize("page_size", [50, 33])
def test_partitions_cover_every_offset_exactly_once(size, readers, page_size):
    feed_reader = reader(
        make_fake_transport(make_roster(size), page_size=page_size), readers=readers
    )
    owned_records = [
        (position, item["_id"])
        for partition in feed_reader.partitions()
        for _, _, offset, _, body, _, _, own_from, own_to, *_ in feed_reader.read(
            partition
        )
        for position, item in enumerate(json.loads(body), offset)
        if own_from <= position <= own_to
    ]
    assert sorted(owned_records) == [
        (position, item["_id"]) for position, item in enumerate(make_roster(size))
    ]


def test_partition_planning_sends_no_requests():
    assert len(reader(transport=None, readers="5").partitions()) == 5


def make_changing_service(
    before: dict, after: dict, marker_file: Path | None
) -> FeedService:
    """Build a service that serves ``before`` below offset 100 and ``after`` from there on.

    If ``marker_file`` is given, all offsets serve ``after`` once any offset of 100 or more has been requested.
    """
    old_transport = make_fake_transport(**before)
    new_transport = make_fake_transport(**after)

    def handle_request(url, headers, timeout):
        reached_threshold = int(dict(parse_qsl(urlsplit(url).query))["offset"]) >= 100
        if marker_file and reached_threshold:
            marker_file.touch()
        return (
            new_transport
            if reached_threshold or marker_file and marker_file.exists()
            else old_transport
        )(url, headers, timeout)

    options = {**OPTIONS, "readers": 1 if marker_file else 3}
    return FeedService(
        "test://feeds", "test-key", options=options, transport=handle_request, reads=2
    )


@pytest.mark.parametrize(
    "after",
    [
        [{"_id": "a newcomer", "name": None}] * 70 + make_roster(300),
        make_roster(300)[1:],
        make_roster(300)[200:],
        [
            {**item, "name": "Renamed"} if item["_id"] == "c0147" else item
            for item in make_roster(300)
        ],
    ],
    ids=["insert", "removal", "mass removal", "renamed edge"],
)
def test_read_is_retried_when_roster_changes_mid_read(spark, tmp_path, after):
    feed_service = make_changing_service(
        {"couriers": make_roster(300)}, {"couriers": after}, tmp_path / "changed"
    )
    rows = read_couriers(spark, feed_service).collect()
    assert sorted(rows) == [
        (position, *item.values()) for position, item in enumerate(after)
    ]


def test_read_fails_when_offsets_shift_on_every_attempt(spark):
    deliveries = [record(f"o{i}") for i in range(300)]
    feed_service = make_changing_service(
        {"deliveries": deliveries}, {"deliveries": deliveries[1:]}, None
    )
    with pytest.raises(FeedError, match="records moved"):
        read_deliveries(
            spark, feed_service, datetime(2024, 3, 25), datetime(2024, 3, 26)
        )


@pytest.mark.parametrize("refused", ["from=2024-03-25", "to=2024-03-26"])
def test_poll_writes_no_delivery_pages_when_time_slice_is_rejected(spark, refused):
    base_transport = make_fake_transport(
        deliveries=[record("a"), record("b", "2024-03-27 12:00:00")]
    )

    def handle_request(url, headers, timeout):
        return (
            (400, "not now")
            if refused in url
            else base_transport(url, headers, timeout)
        )

    warehouse = Warehouse.scratch(spark)
    with pytest.raises(Exception, match="slice.* although"):
        poll_feeds(
            warehouse,
            FeedService("test://feeds", "test-key", transport=handle_request, reads=1),
            RUN_DATE,
        )
    assert not warehouse.table(DELIVERY_PAGES).exists()


def test_failed_requests_are_retried_and_recorded():
    failures = [(None, None), (429, "slow down"), (200, '{"error": "busy"}')]
    feed_reader = reader(
        make_fake_transport(make_roster(1), failures=failures), readers="1"
    )
    (partition,) = feed_reader.partitions()
    assert [row[2:4] for row in feed_reader.read(partition)] == [
        (0, None),
        (0, 429),
        (0, 200),
        (0, 200),
        (1, 200),
    ]


@pytest.mark.parametrize("failure", [(500, "[]"), (400, "[]"), (200, '[{"_id": "cut')])
def test_exhausted_retries_raise_without_leaking_api_key(failure):
    feed_reader = reader(
        make_fake_transport(make_roster(1), failures=[failure] * 4), readers="1"
    )
    with pytest.raises(FeedError) as exc_info:
        list(feed_reader.read(*feed_reader.partitions()))
    assert "test-key" not in str(exc_info.value)


@pytest.mark.parametrize(
    "error, expected",
    [
        (HTTPError("url", 503, "busy", {}, io.BytesIO(b"later")), (503, "later")),
        (URLError("no route"), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        assert request.get_header("X-api-key") == "test-key"
        raise error

    monkeypatch.setattr(paged_feed, "urlopen", failing_urlopen)
    assert (
        http_get("https://feeds.invalid/couriers", {"X-API-KEY": "test-key"}, 1)
        == expected
    )


def test_read_couriers_starts_at_given_offset(spark):
    rows = read_couriers(
        spark, service(couriers=make_roster(333)), start_offset=20
    ).collect()
    assert (
        sorted(map(tuple, rows))
        == [
            (position, *item.values()) for position, item in enumerate(make_roster(333))
        ][20:]
    )


def test_read_deliveries_handles_range_boundaries_tied_timestamps_and_duplicates(spark):
    start = datetime(2024, 3, 9)
    end = datetime(2024, 3, 12)
    microsecond = timedelta(microseconds=1)
    boundary_timestamps = [
        start + timedelta(days=day) + microsecond * step
        for day in range(4)
        for step in (-1, 0, 1)
    ]
    timestamps = sorted(boundary_timestamps + [datetime(2024, 3, 10)] * 220)
    deliveries = [
        record(f"o{i // 2}", ts.isoformat(" ")) for i, ts in enumerate(timestamps)
    ]
    rows = (
        read_deliveries(spark, service(deliveries=deliveries), start, end)
        .select("order_id", "order_ts")
        .collect()
    )
    assert to_multiset(rows) == to_multiset(
        (item["order_id"], ts)
        for item, ts in zip(deliveries, timestamps)
        if start <= ts < end
    )


def test_refresh_builds_ledger_from_polled_pages(spark):
    deliveries = [record(f"o{i}") for i in range(130)]
    feed_service = service(
        couriers=[{"_id": "ann", "name": "Ann"}], deliveries=deliveries
    )
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        poll_feeds(warehouse, feed_service, RUN_DATE)
        refresh(warehouse, RUN_DATE)
    assert [
        (row.courier_name, row.orders_count)
        for row in warehouse.read(COURIER_LEDGER).collect()
    ] == [("Ann", 130)]
    page_ids = [row.page_id for row in warehouse.read(DELIVERY_PAGES).collect()]
    assert len(set(page_ids)) == len(page_ids)

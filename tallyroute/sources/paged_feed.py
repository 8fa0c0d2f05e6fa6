"""A Spark data source for offset-paginated JSON APIs that do not report a total record count.

A read consists of one fetch, or one per slice of a time range. Each fetch is split into offset ranges, assigned
round-robin to a fixed number of readers until the feed ends. This parallelizes even a burst within a single second
and requires no requests during planning. Every response becomes a row; decoding is left to the JVM.

Consecutive pages overlap by one record. A page's ``sightings`` column maps its boundary offsets to the records found
there, or to an end marker. If two pages disagree on an offset, records have shifted and some may have been skipped.

Options: ``url`` and ``sort_field`` (required); ``api_key`` and ``headers`` (a JSON object);
``start_offset``; ``from``, ``to`` and ``slice_seconds``; ``end_status``; ``readers`` (maximum concurrent
requests) and ``pages_per_reader`` (pages per offset range); ``attempts``, ``backoff_seconds`` and ``timeout_seconds``.
"""

import json
import time
from collections.abc import Callable, Generator, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "paged_feed"
PAGE_SIZE = 50
# Sentinel in ``sightings`` for an offset past the end of the feed.
NOTHING = ""

# Sends a request (URL, headers, timeout) and returns status and body, both None if there was no response.
Transport = Callable[[str, Mapping[str, str], float], tuple[int | None, str | None]]
TimeRange = tuple[datetime, datetime]


class FeedError(RuntimeError):
    """Raised when a page cannot be read, since skipping it would lose records."""


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Send a GET request (the default transport). Credentials are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass
class Response:
    """The result of one request. ``records`` is empty at the end of the feed, and None if the response is invalid."""

    fetched_at: datetime
    status: int | None
    body: str | None
    records: list | None


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], transport: Transport):
        self._options = options
        self._transport = transport
        self._readers = int(options.get("readers", 8))
        self._first = int(options.get("start_offset", 0))
        self._headers = json.loads(options.get("headers", "{}"))
        if "api_key" in options:
            self._headers["X-API-KEY"] = options["api_key"]

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(reader_index) for reader_index in range(self._readers)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        range_size = int(self._options.get("pages_per_reader", 20)) * (PAGE_SIZE - 1)
        for fetch, window in enumerate(self._windows()):
            start = self._first + (partition.value + fetch) % self._readers * range_size
            while (
                yield from self._read_stripe(fetch, window, start, start + range_size)
            ):
                start += self._readers * range_size

    def _read_stripe(
        self, fetch: int, window: TimeRange | None, offset: int, end_offset: int
    ) -> Generator[tuple, None, bool]:
        """Yield the responses from ``offset`` through ``end_offset``, and return False if the feed has ended."""
        while offset < end_offset:
            *failures, page = self._request(window, offset)
            records, last_offset = page.records, min(
                offset + len(page.records) - 1, end_offset
            )
            boundary_offsets = (offset, last_offset) if records else ()
            boundary_records = {
                pos: json.dumps(records[pos - offset], sort_keys=True)
                for pos in boundary_offsets
            }
            if len(records) < 2:
                boundary_records[offset + len(records)] = NOTHING
            owned_range = (offset + (offset > self._first), last_offset)
            ends_range = (
                page.status != 200
                and offset == self._first
                and self._nothing_follows(window)
            )
            for response in (*failures, page):
                gap_check_fields = (
                    (boundary_records, ends_range) if response is page else ({}, False)
                )
                response_fields = (
                    response.fetched_at,
                    offset,
                    response.status,
                    response.body,
                )
                yield (
                    fetch,
                    *response_fields,
                    *(window or (None, None)),
                    *owned_range,
                    *gap_check_fields,
                )
            if not records:
                return False
            offset = max(last_offset, offset + 1)
        return True

    def _nothing_follows(self, window: TimeRange | None) -> bool:
        """Return whether the rest of the time range is empty after the service rejects a slice.

        A rejected slice may still have records. Querying from its start to the end of the range detects
        that case, which raises ``FeedError``.
        """
        end = window and self._windows()[-1][1]
        remaining = (
            self._request((window[0], end), self._first)[-1].records
            if window and window[1] < end
            else []
        )
        if remaining and str(remaining[0].get(self._options["sort_field"])) < window[
            1
        ].isoformat(" ", "seconds"):
            raise FeedError(
                f"the service refuses the slice from {window[0]}, although it has records"
            )
        return not remaining

    def _windows(self) -> list[TimeRange | None]:
        """Split the time range into slices. They share boundaries because the service's bounds are both inclusive."""
        if "from" not in self._options:
            return [None]
        start, end = (
            datetime.fromisoformat(self._options[bound]) for bound in ("from", "to")
        )
        step = timedelta(seconds=int(self._options.get("slice_seconds", 86_400)))
        starts = [
            start + step * index for index in range(max(1, -((start - end) // step)))
        ]
        return list(zip(starts, [*starts[1:], max(start, end)]))

    def _request(self, window: TimeRange | None, offset: int) -> list[Response]:
        """Request a page, retrying with exponential backoff. Return all attempts, ending with the successful one."""
        query = {
            "limit": PAGE_SIZE,
            "sort_field": self._options["sort_field"],
            "sort_direction": "asc",
        }
        if window:
            query["from"], query["to"] = (
                bound.isoformat(" ", "seconds") for bound in window
            )
        url = f"{self._options['url']}?{urlencode({**query, 'offset': offset})}"

        responses = []
        for attempt in range(int(self._options.get("attempts", 4))):
            if attempt:
                time.sleep(
                    float(self._options.get("backoff_seconds", 1)) * 2 ** (attempt - 1)
                )
            status, body = self._transport(
                url, self._headers, float(self._options.get("timeout_seconds", 30))
            )
            now = datetime.now(UTC).replace(tzinfo=None)
            responses.append(Response(now, status, body, self._records(status, body)))
            if responses[-1].records is not None:
                return responses
        raise FeedError(
            f"no usable answer from {url}; statuses: {[response.status for response in responses]}"
        )

    def _records(self, status: int | None, body: str | None) -> list | None:
        if str(status) == self._options.get("end_status"):
            return []
        try:
            records = json.loads(body or "") if status == 200 else None
        except ValueError:
            return None
        return records if isinstance(records, list) else None


def register(spark: SparkSession, transport: Transport = http_get) -> None:
    """Register the source for ``spark.read.format("paged_feed")``, sending its requests through ``transport``."""

    class PagedFeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return (
                "fetch_id bigint, fetched_at timestamp_ntz, page_offset bigint, http_status int, body string, "
                "window_from timestamp_ntz, window_to timestamp_ntz, own_from bigint, own_to bigint, "
                "sightings map<bigint, string>, ends_range boolean"
            )

        def reader(self, schema) -> PagedFeedReader:
            return PagedFeedReader(dict(self.options), transport)

    spark.dataSource.register(PagedFeedSource)

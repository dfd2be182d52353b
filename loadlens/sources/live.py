"""A live paginated API source. Executors fetch series in parallel and each series' pages sequentially."""

import copy
import hashlib
import http.client
import json
import re
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import count, islice
from typing import Any
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from loadlens import storage
from loadlens.sources.paging import (
    PAGE_SCHEMA,
    RETRY_STATUSES,
    RETRY_WAITS,
    ScanOptions,
)
from loadlens.storage import get_task_filesystem

# The API's maximum records per page, and the timeout for each request attempt.
MAX_PAGE_LENGTH = 5000
TIMEOUT_SECONDS = 90


def http_get(url: str) -> tuple[int | None, bytes | None]:
    """Send a GET request and return its status and body. The status is ``None`` after a network error.

    Error messages are discarded because they may include the URL, which contains the access key.
    """
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as exc:
        return exc.code, None
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Connection:
    """Connection and rate limit settings for the API.

    Attributes:
        endpoint: The URL without a query string.
        access_key: Used only in requests; never appears in plans, rows, logs or errors.
        requests_per_second: Cluster-wide rate limit, split evenly across ``parallelism`` tasks.
        transport: Sends one request. Like ``sleep``, it can be overridden for proxies and tests.
    """

    endpoint: str
    access_key: str = field(repr=False)
    page_length: int = MAX_PAGE_LENGTH
    requests_per_second: float = 3.0
    parallelism: int = 4
    transport: Callable[[str], tuple[int | None, bytes | None]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not 1 <= self.page_length <= MAX_PAGE_LENGTH:
            raise ValueError(f"page_length must lie between 1 and {MAX_PAGE_LENGTH}")
        if self.requests_per_second <= 0 or self.parallelism < 1:
            raise ValueError("requests_per_second and parallelism must be positive")

    def url(self, region: str, kind: str, start: str, offset: int) -> str:
        """Build the request URL for one page."""
        # API query parameters for one region's hourly values, oldest first.
        query = {
            "api_key": self.access_key,
            "frequency": "hourly",
            "data[0]": "value",
            "facets[respondent][]": region,
            "facets[type][]": kind,
            "start": start,
            "sort[0][column]": "period",
            "sort[0][direction]": "asc",
            "offset": offset,
            "length": self.page_length,
        }
        return f"{self.endpoint}?{urlencode(query)}"


class PageJournal:
    """A cache of successfully fetched pages, one file each. A task writes each page before requesting the next."""

    def __init__(self, root_uri: str) -> None:
        self._files = get_task_filesystem(root_uri)

    def page(
        self, cache_key: tuple, fetch: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Return the cached page for ``cache_key``, or call ``fetch`` and cache the page if it succeeds."""
        file_name = f"{hashlib.sha256(json.dumps(cache_key).encode()).hexdigest()}.json"
        if self._files.get_file_info(file_name).is_file:
            with self._files.open_input_stream(file_name) as stream:
                page = json.loads(stream.read())
            return page | {"requested_at": datetime.fromisoformat(page["requested_at"])}
        page = fetch()
        temp_path = f".{uuid.uuid4().hex}.tmp"
        if page["records"] is not None:
            with self._files.open_output_stream(temp_path) as stream:
                stream.write(json.dumps(page, default=datetime.isoformat).encode())
            self._files.move(temp_path, file_name)
        return page


class LiveSource:
    """An API source for one download of ``options.regions``, starting at ``options.start``."""

    def __init__(
        self,
        spark: SparkSession,
        connection: Connection,
        options: ScanOptions,
        download_id: int,
    ) -> None:
        if not options.regions or options.start is None:
            raise ValueError("a live source needs regions and a start period")
        self.name = connection.endpoint
        self.options = options
        self._spark = spark
        self._connection = connection
        self._download_id = download_id
        self._journal_uri: str | None = None

    def series(self) -> DataFrame:
        """Return one series per requested region."""
        rows = [
            (self._download_id, code, self.options.start)
            for code in sorted(set(self.options.regions))
        ]
        return self._spark.createDataFrame(
            rows, "download_id long, respondent string, start_period string"
        )

    def pages(self, cursors: DataFrame) -> DataFrame:
        """Fetch pages starting at ``cursors``. Without a journal, every action on the result calls the API again."""
        fetch = partial(_fetch_task, self._connection, self.options, self._journal_uri)
        start_offsets = cursors.select(
            "download_id", "respondent", "start_period", "next_offset"
        )
        return start_offsets.repartition(self._connection.parallelism).mapInPandas(
            fetch, PAGE_SCHEMA
        )

    def journaled(self, folder: str, resume: bool) -> "LiveSource":
        """Return a copy with a page journal, to avoid refetching pages after a killed run or a lost executor."""
        state_path = f"{folder}/journal-{self._download_id}.json"
        if not (journal := resume and storage.read_state(self._spark, state_path)):
            journal = {"folder": f"journal-{uuid.uuid4().hex}"}
            storage.write_state(self._spark, state_path, journal)
        storage.make_folder(self._spark, f"{folder}/{journal['folder']}")
        source = copy.copy(self)
        source._journal_uri = storage.resolve_physical_uri(
            self._spark, f"{folder}/{journal['folder']}"
        )
        return source


def _fetch_task(
    connection: Connection,
    options: ScanOptions,
    journal_uri: str | None,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    journal = journal_uri and PageJournal(journal_uri)
    for cursors in batches:
        for download_id, region, start, first_offset in cursors.itertuples(index=False):
            for offset in islice(
                count(first_offset, connection.page_length), options.max_pages
            ):
                request = region, options.kind, start, offset
                fetch = partial(
                    _fetch_page, connection, connection.url(*request), offset
                )
                cache_key = connection.endpoint, connection.page_length, *request
                page = journal.page(cache_key, fetch) if journal else fetch()
                yield pd.DataFrame(
                    [{"download_id": download_id, "respondent": region, **page}]
                )
                if page["records"] is None or page["completes"]:
                    break


def _fetch_page(connection: Connection, url: str, offset: int) -> dict[str, Any]:
    min_interval = connection.parallelism / connection.requests_per_second
    requested_at, durations = datetime.now(UTC), []
    for backoff in (0, *RETRY_WAITS):
        connection.sleep(max(backoff, min_interval))
        attempt_start = time.monotonic()
        status, body = connection.transport(url)
        durations.append(time.monotonic() - attempt_start)
        if status is not None and status not in RETRY_STATUSES:
            break
    total, records = _parse_page_body(body) if status == 200 else (None, None)
    return {
        "page_offset": offset,
        "page_length": connection.page_length,
        "tries": len(durations),
        "last_request_id": None,
        "requested_at": requested_at,
        "elapsed_ms": int(sum(durations) * 1000),
        "api_total": total,
        "completes": records is not None
        and (not records or offset + connection.page_length >= total),
        "records": records,
    }


def _parse_page_body(body: bytes | None) -> tuple[int | None, list[str] | None]:
    """Parse a response's total count and records. The rest is dropped, since it may echo the access key."""
    marker = uuid.uuid4().hex

    def wrap_float_literal(literal: str) -> str:
        return f"<{marker}{literal}{marker}>"

    def serialize_record(record: object) -> str:
        return json.dumps(record).replace(f'"<{marker}', "").replace(f'{marker}>"', "")

    # Keep float literals as marker-wrapped strings, because converting to float would lose precision.
    # NaN and Infinity are not valid JSON, and parse_constant=int rejects them.
    try:
        payload = json.loads(
            body or b"", parse_float=wrap_float_literal, parse_constant=int
        )
    except ValueError:
        return None, None
    match payload:
        case {"response": {"total": total, "data": list(data)}} if _is_count(total):
            return int(total), list(map(serialize_record, data))
    return None, None


def _is_count(value: object) -> bool:
    return type(value) is int or (
        isinstance(value, str) and re.fullmatch("[0-9]+", value) is not None
    )

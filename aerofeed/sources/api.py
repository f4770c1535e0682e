"""Fetch the pages of a paged JSON API in parallel with a Python data source.

``spark.read.format("airport_api")`` splits the page range into input
partitions, and every task fetches its pages itself, so the fetch scales
with the cluster and the Spark driver only learns the page count.  Each
attempt becomes one row with its status, timing and body, ready to land as
the raw response log; server errors and timeouts are retried.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = ("page int, url string, requested_at timestamp, attempt int, "
                   "http_status int, duration_ms int, body string")

RETRY_STATUSES = (429, 500, 502, 503, 504)


def fetch(url: str, timeout_s: float) -> tuple[int | None, int | None, str | None]:
    """One request: (status, duration in ms, body); all null on a timeout
    or a connection failure."""
    start = time.monotonic()
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            status = getattr(resp, "status", None) or 200
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace")
        status = err.code
    except (urllib.error.URLError, http.client.HTTPException, TimeoutError, OSError):
        return None, None, None
    return status, int((time.monotonic() - start) * 1000), body


class PageRange(InputPartition):
    """Pages ``first`` to ``last`` inclusive."""

    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


class ApiPagesReader(DataSourceReader):
    def __init__(self, options):
        self.url = options["url"]
        self.timeout_s = float(options.get("timeout", "30"))
        self.max_attempts = int(options.get("maxAttempts", "3"))
        self.backoff_s = float(options.get("backoff", "1"))
        self.pages_per_partition = int(options.get("pagesPerPartition", "10"))
        self.first_page = int(options.get("firstPage", "1"))
        pages = options.get("pages")
        self.pages = int(pages) if pages else None

    def _page_count(self) -> int:
        """From the first page, retried as any page is."""
        status = None
        for _, _, _, _, status, _, body in self.read(PageRange(self.first_page, self.first_page)):
            if status == 200 and body is not None:
                return int(json.loads(body)["totalPages"])
        raise RuntimeError(f"cannot read the page count: status {status}")

    def partitions(self) -> list[PageRange]:
        total = self.pages if self.pages is not None else self._page_count()
        last = self.first_page + total - 1
        step = max(1, self.pages_per_partition)
        return [PageRange(p, min(p + step - 1, last))
                for p in range(self.first_page, last + 1, step)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            url = self.url.format(page=page)
            for attempt in range(1, self.max_attempts + 1):
                at = dt.datetime.now(dt.timezone.utc)
                status, duration, body = fetch(url, self.timeout_s)
                yield page, url, at, attempt, status, duration, body
                if (status is not None and status not in RETRY_STATUSES) \
                        or attempt == self.max_attempts:
                    break
                time.sleep(self.backoff_s * attempt)


class ApiPagesDataSource(DataSource):
    """Options: ``url`` with a ``{page}`` placeholder; ``pages`` (otherwise
    read from the first page's ``totalPages``); ``pagesPerPartition``;
    ``timeout`` seconds; ``maxAttempts``; ``backoff`` seconds."""

    @classmethod
    def name(cls) -> str:
        return "airport_api"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> ApiPagesReader:
        return ApiPagesReader(self.options)


# The reader runs in Python workers; shipping this module's code with the
# job lets workers run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def api_pages(spark: SparkSession, url_template: str, pages: int | None = None,
              pages_per_partition: int = 10, **options: str) -> DataFrame:
    """Every page of the API, fetched in parallel, one row per attempt."""
    spark.dataSource.register(ApiPagesDataSource)
    reader = spark.read.format("airport_api").option("url", url_template) \
        .option("pagesPerPartition", str(pages_per_partition))
    if pages is not None:
        reader = reader.option("pages", str(pages))
    return reader.options(**options).load()

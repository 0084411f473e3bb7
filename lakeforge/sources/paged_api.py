"""Reading an offset/limit REST resource in parallel with the Python Data Source API.

The driver fetches only the first page, to learn the total; the other pages
are spread over at most ``concurrency`` input partitions, and executors fetch
them, retrying failed requests with exponential back-off. Each row is one
page response: ``page_offset, page_limit, requested_at, http_status,
attempts, body``; the records are then extracted with the JSON functions of
:mod:`lakeforge.operators.pages`.

Options: ``url`` (a template with ``{offset}`` and ``{limit}``), ``pageSize``
(default 100), ``concurrency`` (default 8), ``maxOffset`` (exclusive cap on
offsets), ``totalField`` (default ``count``), ``offsets`` (an explicit
comma-separated list, which skips the total), ``maxRetries`` (default 5) and
``timeoutSeconds`` (default 30). Offsets always start at 0.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakeforge.functions.pages import array_length

RESPONSE_SCHEMA = ("page_offset bigint, page_limit int, requested_at timestamp, "
                   "http_status int, attempts int, body string")
RETRY_STATUSES = {429, 500, 502, 503, 504}


def fetch_page(url: str, max_retries: int = 5, timeout: float = 30.0,
               backoff: float = 0.5) -> tuple[int, str | None, int]:
    """(status, body, attempts) for one GET, retrying throttled and failed requests."""
    attempt = 0
    while True:
        attempt += 1
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                return status, resp.read().decode("utf-8"), attempt
        except urllib.error.HTTPError as err:
            status, body = err.code, None
            if status not in RETRY_STATUSES or attempt > max_retries:
                return status, body, attempt
        except urllib.error.URLError as err:
            if isinstance(err.reason, FileNotFoundError):
                return 404, None, attempt
            if attempt > max_retries:
                raise
        time.sleep(backoff * 2 ** (attempt - 1))


class OffsetGroup(InputPartition):
    """The page offsets one task fetches."""

    def __init__(self, offsets: list[int]):
        self.offsets = offsets


def check_page(url: str, status: int, body: str | None) -> None:
    """Stop the load at a page that still fails after its retries: a load is complete or it fails."""
    if status != 200 or not body:
        raise RuntimeError(f"{url} gave status {status} after all retries")


class PagedApiReader(DataSourceReader):
    """Plans the offsets on the driver and fetches the pages in the tasks."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.page_size = int(options.get("pageSize", 100))
        self.concurrency = max(1, int(options.get("concurrency", 8)))
        self.max_offset = int(options["maxOffset"]) if "maxOffset" in options else None
        self.total_field = options.get("totalField", "count")
        self.offsets = options.get("offsets")
        self.max_retries = int(options.get("maxRetries", 5))
        self.timeout = float(options.get("timeoutSeconds", 30))

    def _url(self, offset: int) -> str:
        return self.url.format(offset=offset, limit=self.page_size)

    def _all_offsets(self) -> list[int]:
        if self.offsets:
            return [int(o) for o in self.offsets.split(",") if o.strip()]
        status, body, _ = fetch_page(self._url(0), self.max_retries, self.timeout)
        check_page(self._url(0), status, body)
        total = int(json.loads(body).get(self.total_field) or 0)
        end = total if self.max_offset is None else min(total, self.max_offset)
        return list(range(0, max(end, 1), self.page_size))

    def partitions(self):
        """Offsets dealt over at most ``concurrency`` partitions."""
        offsets = self._all_offsets()
        groups = [offsets[i::self.concurrency] for i in range(self.concurrency)]
        return [OffsetGroup(g) for g in groups if g]

    def read(self, partition: OffsetGroup):
        """One row per page response of this partition's offsets."""
        for offset in partition.offsets:
            requested = dt.datetime.now(dt.timezone.utc)
            status, body, attempts = fetch_page(self._url(offset), self.max_retries, self.timeout)
            # Readers without a total ask beyond the end, where there may be no page.
            if not (self.offsets and status == 404):
                check_page(self._url(offset), status, body)
            yield (offset, self.page_size, requested, status, attempts, body)


class PagedApiDataSource(DataSource):
    """The ``paged_api`` format: page responses of an offset/limit endpoint."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)


def read_paged_api(spark: SparkSession, url: str, resource: str, *, page_size: int = 100,
                   concurrency: int = 8, max_offset: int | None = None,
                   offsets: list[int] | None = None, **options: str) -> DataFrame:
    """Page responses of one resource, with a ``resource`` column, fetched by executors."""
    spark.dataSource.register(PagedApiDataSource)
    reader = (spark.read.format("paged_api").option("url", url)
              .option("pageSize", page_size).option("concurrency", concurrency))
    if max_offset is not None:
        reader = reader.option("maxOffset", max_offset)
    if offsets is not None:
        reader = reader.option("offsets", ",".join(str(o) for o in offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(F.lit(resource).alias("resource"), "*")


def read_paged_api_until_short(spark: SparkSession, url: str, resource: str, staging: str, *,
                               page_size: int = 100, wave_pages: int = 16,
                               concurrency: int = 8) -> DataFrame:
    """Pages of a resource that reports no total: bounded waves of pages are
    fetched in parallel and staged as Parquet until a wave holds a page that
    is not full; pages after the first short one are left out.
    """
    start = 0
    stop_at = None
    while stop_at is None:
        wave = [start + i * page_size for i in range(wave_pages)]
        (read_paged_api(spark, url, resource, page_size=page_size, concurrency=concurrency,
                        offsets=wave)
         .write.mode("append").parquet(staging))
        sizes = (spark.read.parquet(staging).where(F.col("page_offset").isin(wave))
                 .select("page_offset", F.coalesce(array_length(F.from_json(
                     "body", "results array<string>")["results"]), F.lit(0)).alias("n"))
                 .where(F.col("n") < page_size).agg(F.min("page_offset")).first()[0])
        if sizes is not None:
            stop_at = sizes
        start += wave_pages * page_size
    return spark.read.parquet(staging).where(F.col("page_offset") <= stop_at)

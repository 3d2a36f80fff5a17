"""Fetch API pages on the executors with Spark's Python Data Source API.

Two request patterns:

- ``offset_pages``: one query (for example one species and year) fetched in
  fixed-size offset pages. The driver makes one request to learn the
  advertised count, then plans the offsets (capped at ``max_offset``) into at
  most ``max_partitions`` partitions, which bounds the request rate; the
  executors fetch their pages.
- ``region_fanout``: one request per key (for example per region), one
  partition per key, each row tagged with its key.

Both return raw pages (status, payload, fetch time) in the shape of the
``api_pages`` table, so the same validation, quarantine and unnesting steps
apply. Transports are pluggable: HTTP by default; a transport class is named
as ``module:Class`` and imported on the executors. Secrets are read from an
environment variable named in the options, never placed in the plan.

The executors run this module, so the package must be installed there or sent
with ``--py-files``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("request_key string, request_offset long, page_limit long, http_status int, "
               "fetched_at timestamp, payload string")


class HttpTransport:
    """GET with retries and exponential back-off on 429 and 5xx."""

    def __init__(self, retries: int = 4, backoff: float = 1.0, timeout: float = 60.0):
        self.retries, self.backoff, self.timeout = retries, backoff, timeout

    def get(self, url: str, params: dict, headers: dict) -> tuple[int, str]:
        full = url + ("?" + urllib.parse.urlencode(params) if params else "")
        status, body = 0, ""
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(urllib.request.Request(full, headers=headers),
                                            timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", "replace")
                if status != 429 and status < 500:
                    return status, body
            except urllib.error.URLError as err:
                status, body = 0, str(err)
            time.sleep(self.backoff * 2 ** attempt)
        return status, body


def load_transport(spec: str | None, options: dict):
    """Import ``module:Class`` and build it from ``options`` (HTTP if None)."""
    if not spec:
        return HttpTransport()
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(**options)


def _headers(opts: dict) -> dict:
    headers = json.loads(opts.get("headers", "{}"))
    env = opts.get("api_key_env")
    if env and os.environ.get(env):
        headers[opts.get("api_key_header", "X-Api-Key")] = os.environ[env]
    return headers


@dataclass
class _Requests(InputPartition):
    items: list   # (key, offset) pairs


def plan_offsets(count: int | None, page_size: int, max_offset: int) -> list[int]:
    """Offsets 0, page_size, ... below the count and not above the cap.

    Without a count the number of pages is unknown, which is an error: one page
    would pass for the whole result.
    """
    if count is None:
        raise ValueError("the first answer gives no record count, so its pages can't be planned")
    if count <= 0:
        return [0]
    return [o for o in range(0, max_offset + 1, page_size) if o < count]


class _OffsetReader(DataSourceReader):
    def __init__(self, opts: dict):
        self.opts = opts

    def _transport(self):
        return load_transport(self.opts.get("transport"), json.loads(self.opts.get("transport_options", "{}")))

    def partitions(self):
        page_size = int(self.opts.get("page_size", 300))
        max_offset = int(self.opts.get("max_offset", 99_700))
        params = json.loads(self.opts.get("params", "{}"))
        status, body = self._transport().get(self.opts["url"], {**params, "offset": 0, "limit": page_size},
                                             _headers(self.opts))
        count = None
        if status == 200:
            try:
                count = json.loads(body).get("count")
            except (ValueError, AttributeError):
                count = None
        if count is None and self.opts.get("answer_failures") == "true":
            return [_Requests([("", 0)])]  # the answer itself tells what went wrong
        offsets = plan_offsets(count, page_size, max_offset)
        n = max(1, min(int(self.opts.get("max_partitions", 16)), len(offsets)))
        return [_Requests([("", o) for o in offsets[i::n]]) for i in range(n)]

    def read(self, partition: _Requests):
        transport = self._transport()
        page_size = int(self.opts.get("page_size", 300))
        params = json.loads(self.opts.get("params", "{}"))
        headers = _headers(self.opts)
        for _, offset in partition.items:
            request = {**params, "offset": offset, "limit": page_size}
            status, body = transport.get(self.opts["url"], request, headers)
            yield (json.dumps(request, sort_keys=True), offset, page_size, status,
                   dt.datetime.now(dt.timezone.utc), body)


class OffsetPagesSource(DataSource):
    """``spark.read.format("fieldlake_offset_pages")``: offset-paginated fetch."""

    @classmethod
    def name(cls):
        return "fieldlake_offset_pages"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return _OffsetReader(dict(self.options))


class _FanoutReader(DataSourceReader):
    def __init__(self, opts: dict):
        self.opts = opts

    def partitions(self):
        keys = [k for k in self.opts["keys"].split(",") if k]
        return [_Requests([(k, None)]) for k in keys]

    def read(self, partition: _Requests):
        transport = load_transport(self.opts.get("transport"), json.loads(self.opts.get("transport_options", "{}")))
        params = json.loads(self.opts.get("params", "{}"))
        for key, _ in partition.items:
            url = self.opts["url_template"].format(key=key)
            status, body = transport.get(url, params, _headers(self.opts))
            yield (key, None, None, status, dt.datetime.now(dt.timezone.utc), body)


class FanoutSource(DataSource):
    """``spark.read.format("fieldlake_fanout")``: one request per key."""

    @classmethod
    def name(cls):
        return "fieldlake_fanout"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return _FanoutReader(dict(self.options))


def _register(spark: SparkSession) -> None:
    spark.dataSource.register(OffsetPagesSource)
    spark.dataSource.register(FanoutSource)


def read_pages(spark: SparkSession, url: str, params: dict, page_size: int = 300,
               max_offset: int = 99_700, max_partitions: int = 16, transport: str | None = None,
               transport_options: dict | None = None, **extra) -> DataFrame:
    """Raw pages of one offset-paginated query, fetched on the executors."""
    _register(spark)
    reader = (spark.read.format("fieldlake_offset_pages").option("url", url)
              .option("params", json.dumps(params)).option("page_size", page_size)
              .option("max_offset", max_offset).option("max_partitions", max_partitions)
              .option("transport_options", json.dumps(transport_options or {})))
    if transport:
        reader = reader.option("transport", transport)
    for k, v in extra.items():
        reader = reader.option(k, v)
    return reader.load()


def read_fanout(spark: SparkSession, url_template: str, keys: list[str], params: dict,
                transport: str | None = None, transport_options: dict | None = None, **extra) -> DataFrame:
    """Raw pages of one request per key; ``request_key`` holds the key."""
    _register(spark)
    reader = (spark.read.format("fieldlake_fanout").option("url_template", url_template)
              .option("keys", ",".join(keys)).option("params", json.dumps(params))
              .option("transport_options", json.dumps(transport_options or {})))
    if transport:
        reader = reader.option("transport", transport)
    for k, v in extra.items():
        reader = reader.option(k, v)
    return reader.load()


def as_answers(fetched: DataFrame, feed: str, fetch_id: Column, endpoint: Column) -> DataFrame:
    """Fetched pages as answers of a fetch, in the layout of ``api_responses``."""
    return fetched.select(
        fetch_id.cast("long").alias("fetch_id"), F.lit(feed).alias("feed"), endpoint.alias("endpoint"),
        F.col("request_key").alias("request_params"), F.coalesce("request_offset", F.lit(0)).alias("request_offset"),
        F.lit(1).cast("long").alias("attempt"), "http_status", "payload")

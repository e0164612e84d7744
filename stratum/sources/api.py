"""Paged HTTP APIs read as a Spark data source.

Four paging styles, each with its own unit of parallelism (paging inside a unit
is serial because every page depends on the one before it):

* ``offset``: ``$skip``/``$top`` pages up to a declared count, or until a page
  comes back empty. Consecutive pages are grouped into partitions.
* ``link``: follow the next-page link of each seed URL until there is none.
  One partition per seed.
* ``window``: one request per time slice, and one per further page where the
  answer links to a next one. One partition per slice.
* ``keyset``: within each time slice, resume after the last ``(time, id)``
  seen, keeping the caller's filters on every page. The pair (not the time
  alone) is the cursor, so equal time stamps neither repeat nor stall.
  One partition per slice.

Every request is tried up to ``attempts`` times (default four) with growing
pauses; a request that still fails fails the Spark task, and therefore the
job, instead of being logged and skipped.

The result has the page-archive shape used by the HR feed jobs: one row per
fetched page with feed name, load time, page number, URL, declared record
count and the raw JSON text. Responses are not parsed here beyond the paging
fields; records are flattened downstream with Spark's JSON functions.

Transports: ``http`` (``urllib``; headers such as tokens come from the caller
as the ``headers`` option) and ``file:<folder>``, which answers a URL from the
file named by the SHA-256 of the URL (a missing file is a 404). The file
transport replays recorded responses without a network.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from stratum.functions.dates import ntz

FORMAT = "stratum_api"
READ_SCHEMA = ("feed string, request_key string, page_num int, query_url string, object_count int, "
               "record_count int, response_data string, attempts int")
PAGE_BATCH = pa.schema([("feed", pa.string()), ("request_key", pa.string()), ("page_num", pa.int32()),
                        ("query_url", pa.string()), ("object_count", pa.int32()), ("record_count", pa.int32()),
                        ("response_data", pa.string()), ("attempts", pa.int32())])

# Executors unpickle the reader from its code, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ApiError(RuntimeError):
    """A request that failed on every attempt, or answered with a client error."""


def url_file_name(url: str) -> str:
    """File name under which the file transport keeps the response to ``url``."""
    return hashlib.sha256(url.encode("utf-8")).hexdigest() + ".json"


def file_transport(root: str) -> Callable[[str], tuple[int, str]]:
    def get(url: str) -> tuple[int, str]:
        path = os.path.join(root, url_file_name(url))
        if not os.path.exists(path):
            return 404, ""
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()
    return get


def http_transport(headers: Mapping[str, str], timeout: float) -> Callable[[str], tuple[int, str]]:
    def get(url: str) -> tuple[int, str]:
        req = urllib.request.Request(url, headers=dict(headers))
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
    return get


def make_transport(spec: str, headers: Mapping[str, str] | None = None,
                   timeout: float = 120.0) -> Callable[[str], tuple[int, str]]:
    if spec.startswith("file:"):
        return file_transport(spec[len("file:"):])
    if spec == "http":
        return http_transport(headers or {}, timeout)
    raise ValueError(f"unknown transport {spec!r}; use 'http' or 'file:<folder>'")


def fetch_with_retries(get: Callable[[str], tuple[int, str]], url: str, attempts: int = 4,
                       pause: float = 1.0, sleep: Callable[[float], None] = time.sleep) -> tuple[str, int]:
    """The body of ``url`` and the number of attempts it took.

    Connection errors, 429 and 5xx answers are retried with doubling pauses;
    any other non-2xx answer fails at once.
    """
    last = ""
    for attempt in range(1, attempts + 1):
        try:
            status, body = get(url)
        except OSError as err:
            status, body = -1, str(err)
        if 200 <= status < 300:
            return body, attempt
        last = f"status {status}: {body[:200]}"
        if status not in (-1, 429) and status < 500:
            break
        if attempt < attempts:
            sleep(pause * 2 ** (attempt - 1))
    raise ApiError(f"{url}: {last}")


def dig(doc, path: str):
    """The value at a dotted path (``d.results``) of parsed JSON; None when absent."""
    for part in path.split("."):
        if not isinstance(doc, dict):
            return None
        doc = doc.get(part)
    return doc


def with_params(base: str, params: Mapping[str, object]) -> str:
    sep = "&" if "?" in base else "?"
    return base + sep + "&".join(f"{k}={v}" for k, v in params.items())


class ApiPartition(InputPartition):
    def __init__(self, kind: str, spec: dict):
        super().__init__(spec)
        self.kind = kind
        self.spec = spec


class ApiReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.options = dict(options)
        self.mode = self.options["mode"]
        self.feed = self.options.get("feed", "")
        self.attempts = int(self.options.get("attempts", 4))
        self.pause = float(self.options.get("pause", 1.0))
        self.page_size = int(self.options.get("page_size", 1000))
        self.results_path = self.options.get("results_path", "d.results")
        self.count_path = self.options.get("count_path", "d.__count")
        self.next_path = self.options.get("next_path", "d.__next")

    def _get(self):
        headers = json.loads(self.options.get("headers", "{}"))
        return make_transport(self.options.get("transport", "http"), headers,
                              float(self.options.get("timeout", 120)))

    def _fetch(self, get, url: str) -> tuple[str, int]:
        return fetch_with_retries(get, url, self.attempts, self.pause)

    def partitions(self) -> Sequence[InputPartition]:
        if self.mode == "offset":
            return self._offset_partitions()
        if self.mode == "link":
            return [ApiPartition("link", {"seed": s}) for s in json.loads(self.options["seeds"])]
        if self.mode in ("window", "keyset"):
            return [ApiPartition(self.mode, {"start": a, "end": b}) for a, b in json.loads(self.options["windows"])]
        raise ValueError(f"unknown paging mode {self.mode!r}")

    def _offset_partitions(self) -> list[InputPartition]:
        """Page ranges of every endpoint; a missing total is asked from ``<url>/$count`` (one scalar each)."""
        per_part = int(self.options.get("pages_per_partition", 8))
        get = None
        parts = []
        for ep in json.loads(self.options["endpoints"]):
            total = ep.get("total")
            if total is None:
                get = get or self._get()
                body, _ = self._fetch(get, ep["url"].split("?")[0] + "/$count")
                total = int(body.strip())
            n_pages = -(-int(total) // self.page_size)
            for first in range(0, n_pages, per_part):
                parts.append(ApiPartition("offset", {"url": ep["url"], "first": first,
                                                     "last": min(n_pages, first + per_part)}))
        return parts

    def _row(self, key: str, page_num: int, url: str, body: str, attempts: int, doc=None):
        doc = json.loads(body) if doc is None else doc
        recs = dig(doc, self.results_path)
        n = len(recs) if isinstance(recs, list) else 0
        declared = dig(doc, self.count_path)
        try:
            declared = int(declared) if declared not in (None, "") else n
        except (TypeError, ValueError):
            declared = n
        return (self.feed, key, page_num, url, declared, n, body, attempts), doc, recs or []

    def read(self, partition: ApiPartition) -> Iterator[pa.RecordBatch]:
        """One batch per page, so a task holds one page at a time however many its unit has."""
        for row in self._pages(partition):
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, PAGE_BATCH)], schema=PAGE_BATCH)

    def _pages(self, partition: ApiPartition) -> Iterator[tuple]:
        get = self._get()
        spec = partition.spec
        if partition.kind == "offset":
            yield from self._read_offset(get, spec)
        elif partition.kind == "link":
            yield from self._read_link(get, spec["seed"], spec["seed"])
        elif partition.kind == "window":
            url = self.options["url_template"].format(start=_q(spec["start"]), end=_q(spec["end"]))
            yield from self._read_link(get, f"{spec['start']}/{spec['end']}", url)
        else:
            yield from self._read_keyset(get, spec)

    def _read_offset(self, get, spec) -> Iterator[tuple]:
        for page in range(spec["first"], spec["last"]):
            url = with_params(spec["url"], {"$skip": page * self.page_size, "$top": self.page_size})
            body, n = self._fetch(get, url)
            yield self._row(spec["url"], page, url, body, n)[0]

    def _read_link(self, get, key: str, url: str | None) -> Iterator[tuple]:
        page, seen = 0, set()
        while url:
            if url in seen:
                raise ApiError(f"next-page links loop back to {url}")
            seen.add(url)
            body, n = self._fetch(get, url)
            row, doc, _ = self._row(key, page, url, body, n)
            yield row
            url = dig(doc, self.next_path) or None
            page += 1

    def _read_keyset(self, get, spec) -> Iterator[tuple]:
        template = self.options["url_template"]
        time_field, id_field = self.options["time_field"], self.options["id_field"]
        after_time, after_id, page = spec["start"], "", 0
        while True:
            url = template.format(start=_q(spec["start"]), end=_q(spec["end"]), after_time=_q(after_time),
                                  after_id=_q(after_id), page_size=self.page_size)
            body, n = self._fetch(get, url)
            row, _, recs = self._row(f"{spec['start']}/{spec['end']}", page, url, body, n)
            yield row
            if len(recs) < self.page_size:
                return
            last = recs[-1]
            after_time, after_id = str(last[time_field]), str(last[id_field])
            page += 1


def _q(value: str) -> str:
    return urllib.parse.quote_plus(str(value), safe="")


class ApiSource(DataSource):
    """``spark.read.format("stratum_api")``: one row per fetched page."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ApiReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ApiSource)


def fetch_pages(spark: SparkSession, load_time, **options) -> DataFrame:
    """Fetch pages and return them in page-archive shape.

    ``load_time`` (the clock is an argument) becomes ``batch_time``;
    ``page_id`` is a stable hash of feed, URL and load time. Option values
    that are lists or dicts are passed as JSON.
    """
    register(spark)
    opts = {k: (json.dumps(v) if isinstance(v, (list, dict)) else str(v)) for k, v in options.items()}
    raw = spark.read.format(FORMAT).options(**opts).load()
    return raw.select(
        F.xxhash64("feed", "query_url", F.lit(str(load_time))).alias("page_id"), "feed",
        ntz(load_time).alias("batch_time"), "page_num", "query_url", "object_count",
        "response_data", "request_key", "record_count", "attempts")

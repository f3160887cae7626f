"""Requests to the air-quality API, made from the executors.

Requests are rows of a DataFrame. ``fetch_responses`` repartitions them into
``concurrency`` tasks and sends each task's requests from a Pandas batch
function (``mapInPandas``), with a timeout and bounded retries, so the number
of parallel connections is the number of tasks and no response passes
through the driver. The result is the archived-response table every later
operator reads.

The API limits how often it may be asked. ``requests_per_second`` holds for all
tasks together, without any exchange between them: the clock is divided into slots,
and each task sends only in its own. An answer's ``Retry-After`` header is obeyed.

Fetching is a side effect inside a lazy plan: every action on the returned
DataFrame would send the requests again. Jobs therefore store the responses
once (``scan_latest``, ``scan_locations``) and read them back before parsing.
"""

from __future__ import annotations

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Collection, Iterator, Mapping
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators.catalog import PAGE_KEYS, classify_pages, plan_pages
from airlens.operators.payloads import OK
from airlens.operators.readings import classify_latest
from airlens.schemas import LATEST_RESPONSES, LOCATION_PAGES
from airlens.session import stored
from airlens.streaming.ledger import read_or_none

API_KEY_HEADER = "X-API-Key"
DEFAULT_BASE_URL = "https://api.airdata.example/v3"

#: Responses that a task holds before it passes them on.
HELD_RESPONSES = 100

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]

# A transport takes (request, headers, timeout_seconds), where request is the
# request row as a dict with at least "url", and returns (status, body) or
# (status, body, response headers); it raises on a transport failure (no response).
Transport = Callable[[dict, dict, float], tuple]


def urllib_transport(request: dict, headers: dict, timeout: float) -> tuple:
    """Send one GET request with the standard library."""
    req = urllib.request.Request(request["url"], headers=headers, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), resp.headers
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), e.headers


def retry_after(headers: Mapping[str, str]) -> float:
    """Seconds that a ``Retry-After`` header asks to wait, as a number or a date; 0 without one."""
    text = next((value for name, value in headers.items() if name.lower() == "retry-after"), "")
    if text.strip().isdigit():
        return float(text)
    try:
        return max(0.0, parsedate_to_datetime(text).timestamp() - time.time())
    except ValueError:
        return 0.0


class Pace:
    """Waits for this task's next slot of the shared clock before each request.

    Slot ``number`` of every ``tasks`` slots belongs to task ``number``, so all tasks
    together send at most ``per_second`` requests a second.
    """

    def __init__(self, per_second: float | None, tasks: int, number: int):
        self.turn = tasks / per_second if per_second else 0.0
        self.offset = number % tasks / per_second if per_second else 0.0
        self.last = 0

    def wait(self) -> None:
        if self.turn:
            next_turn = math.ceil((time.time() - self.offset) / self.turn)
            self.last = max(next_turn, self.last + 1)
            time.sleep(max(0.0, self.last * self.turn + self.offset - time.time()))


def _fetch_batches(transport: Transport, headers: dict, timeout: float, retries: int,
                   backoff: float, keep: list, per_second: float | None, tasks: int,
                   longest_wait: float):
    retryable = {429, 500, 502, 503, 504}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = Pace(per_second, tasks, TaskContext.get().partitionId())
        for batch in (b[i:i + HELD_RESPONSES] for b in batches for i in range(0, len(b), HELD_RESPONSES)):
            statuses, bodies, errors, times = [], [], [], []
            for request in batch.to_dict("records"):
                status = body = error = None
                for attempt in range(retries + 1):
                    asked = 0.0
                    pace.wait()
                    try:
                        status, body, *rest = transport(request, headers, timeout)
                        asked = retry_after(rest[0]) if rest else 0.0
                        error = None if status == 200 else f"HTTP {status}"
                    except Exception as e:  # the failure is recorded, not raised
                        status, body, error = None, None, f"{type(e).__name__}: {e}"
                    if status is not None and status not in retryable or asked > longest_wait:
                        break
                    if attempt < retries:
                        time.sleep(max(asked, backoff * (2 ** attempt)))
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
                times.append(pd.Timestamp.now(tz="UTC"))
            out = batch.copy()
            out = out[[c for c in out.columns if c in keep]]
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["error"] = errors
            out["fetched_at"] = pd.to_datetime(times, utc=True)
            yield out
    return run


def fetch_responses(requests: DataFrame, api_key: str | None, *,
                    transport: Transport | None = None, concurrency: int = 8,
                    timeout: float = 30.0, retries: int = 2, backoff: float = 1.0,
                    requests_per_second: float | None = None, longest_wait: float = 600.0,
                    keep: list | None = None) -> DataFrame:
    """Send a GET for each request row; add status, body, error, fetched_at
    and a response_id derived from the URL and the fetch time.

    A missing API key fails here, before any request is planned. The key
    only lives inside the task closure, never in a column or an error text.
    ``keep`` lists the request columns to carry into the result (all by
    default). ``requests_per_second`` limits all tasks together, retries included;
    it needs executors whose clocks agree, and speculative execution switched off.
    A request that is told to wait longer than ``longest_wait`` seconds isn't repeated.
    """
    if not api_key:
        raise ValueError("an API key is required to call the air-quality API")
    headers = {API_KEY_HEADER: api_key, "Accept": "application/json"}
    keep = keep or requests.columns
    schema = T.StructType([f for f in requests.schema.fields if f.name in keep] + RESPONSE_FIELDS)
    fn = _fetch_batches(transport or urllib_transport, headers, timeout, retries, backoff, keep,
                        requests_per_second, concurrency, longest_wait)
    fetched = requests.repartition(concurrency).mapInPandas(fn, schema)
    return fetched.withColumn("response_id", F.xxhash64("url", "fetched_at"))


def latest_requests(watchlist: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One "latest" request per distinct watched location."""
    ids = watchlist.select("location_id").filter(F.col("location_id").isNotNull()).distinct()
    return ids.select("location_id", F.format_string(
        f"{base_url.rstrip('/')}/locations/%d/latest", F.col("location_id")).alias("url"))


def page_requests(pages: DataFrame, base_url: str = DEFAULT_BASE_URL,
                  page_size: int = 1000) -> DataFrame:
    """Listing requests for (country_id, page) rows, ordered by id."""
    return pages.withColumn("url", F.format_string(
        f"{base_url.rstrip('/')}/locations?limit={page_size}&page=%d&order_by=id"
        f"&sort_order=asc&countries_id=%d", F.col("page"), F.col("country_id")))


def _fetch(requests: DataFrame, api_key: str | None, add_context, options: dict) -> DataFrame:
    sent = add_context(requests) if add_context else requests
    return fetch_responses(sent, api_key, keep=requests.columns, **options)


def _store(fetched: DataFrame, output: str, partition: str, mode: str) -> None:
    (fetched.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(output))


def _known(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The responses stored so far, perhaps none."""
    known = read_or_none(spark, output, schema)
    return spark.createDataFrame([], schema) if known is None else known


def scan_latest(watchlist: DataFrame, api_key: str | None, run_id: str, output: str, *,
                base_url: str = DEFAULT_BASE_URL,
                add_context: Callable[[DataFrame], DataFrame] | None = None, **options) -> None:
    """Fetch the latest endpoint once per watched location and store the raw
    responses under ``output`` as the ``run_id`` partition (replacing only it).

    ``options`` go to ``fetch_responses``. ``add_context`` may add columns to the
    requests that the transport reads; they are not stored.
    """
    fetched = _fetch(latest_requests(watchlist, base_url), api_key, add_context, options)
    _store(fetched.withColumn("run_id", F.lit(run_id)), output, "run_id", "overwrite")


def resume_latest(watchlist: DataFrame, api_key: str | None, run_ids: Collection[str], output: str, *,
                  base_url: str = DEFAULT_BASE_URL,
                  add_context: Callable[[DataFrame], DataFrame] | None = None, **options) -> DataFrame:
    """Finish scans of the latest endpoint that broke off.

    For each run, only watched locations without a usable response under ``output``
    are requested. The answers are stored beside the earlier responses, and returned.
    Runs are few, as the schedule bounds them.
    """
    usable = (classify_latest(_known(watchlist.sparkSession, output, LATEST_RESPONSES))
              .filter(F.col("kind") == OK).select("run_id", "location_id"))
    runs = F.array(*map(F.lit, run_ids)).cast("array<string>")
    missing = (latest_requests(watchlist, base_url).withColumn("run_id", F.explode(runs))
               .join(usable, ["run_id", "location_id"], "left_anti"))
    answers = stored(_fetch(missing, api_key, add_context, options), "answers")
    _store(answers, output, "run_id", "append")
    return answers


def scan_locations(spark: SparkSession, country_ids: Collection[int], api_key: str | None,
                   crawl_id: str, output: str, *, base_url: str = DEFAULT_BASE_URL,
                   page_size: int = 1000,
                   add_context: Callable[[DataFrame], DataFrame] | None = None, **options) -> None:
    """Page through the location listing of the given countries.

    Page 1 of every country is fetched and stored first; its metadata plans
    the remaining pages, which are fetched and stored next to it. Stored
    responses are read back rather than re-fetched, so page 1 is requested
    once. Everything lands under ``output`` as the ``crawl_id`` partition.
    ``add_context`` and ``options`` work as in ``scan_latest``.
    """
    def store(pages: DataFrame, mode: str) -> None:
        fetched = _fetch(page_requests(pages, base_url, page_size), api_key, add_context, options)
        _store(fetched.withColumn("crawl_id", F.lit(crawl_id)), output, "crawl_id", mode)

    store(spark.createDataFrame([(int(c), 1) for c in country_ids], "country_id BIGINT, page BIGINT"),
          "overwrite")
    crawl = read_stored(spark, output, "crawl_id").filter(F.col("crawl_id") == crawl_id)
    store(plan_pages(crawl).filter(F.col("page") > 1).select("country_id", "page"), "append")


def resume_locations(countries: DataFrame, api_key: str | None, output: str, *,
                     base_url: str = DEFAULT_BASE_URL, page_size: int = 1000,
                     add_context: Callable[[DataFrame], DataFrame] | None = None,
                     **options) -> DataFrame:
    """Finish crawls of the location listing that broke off.

    ``countries`` holds the (crawl_id, country_id) pairs to list. First pages without a
    usable response under ``output`` are requested, then whatever later pages their
    metadata calls for and that aren't stored yet; a country whose first page stays
    unusable gets no further request. Answers are stored beside the earlier pages, and
    returned.
    """
    spark = countries.sparkSession

    def request(pages: DataFrame) -> DataFrame:
        usable = classify_pages(_known(spark, output, LOCATION_PAGES)).filter(F.col("kind") == OK).select(*PAGE_KEYS)
        missing = pages.join(usable, PAGE_KEYS, "left_anti")
        answers = stored(_fetch(page_requests(missing, base_url, page_size), api_key, add_context,
                                options), "answers")
        _store(answers, output, "crawl_id", "append")
        return answers

    wanted = countries.select("crawl_id", "country_id").distinct()
    first = request(wanted.withColumn("page", F.lit(1).cast("bigint")))
    planned = plan_pages(_known(spark, output, LOCATION_PAGES)).filter(F.col("page") > 1)
    return first.unionByName(request(planned.join(wanted, ["crawl_id", "country_id"], "left_semi")))


def read_stored(spark: SparkSession, output: str, partition: str) -> DataFrame:
    """Read stored responses back, keeping the partition column as text."""
    sample = spark.read.parquet(output)
    fields = [f for f in sample.schema.fields if f.name != partition]
    return spark.read.schema(T.StructType(fields + [T.StructField(partition, T.StringType())])) \
        .parquet(output)

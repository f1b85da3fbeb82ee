"""Fetching planned archive requests on the cluster.

The request plan is a DataFrame; ``fetch_responses`` sends its rows from
executors with ``mapInPandas``, so the number of concurrent requests is the
number of plan partitions.  A *transport* turns one request (a dict of the
plan row) into ``(status, body)``; it must be importable on executors.
``http_transport`` calls an archive endpoint with a 30 second timeout;
``replay_transport`` answers from already-landed responses carried in the
plan row, for reruns and offline use.

Repeated actions or task retries repeat requests, so land the result once
(``bronze_land_day``) and read the landed files afterwards.
"""

from __future__ import annotations

import functools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

REQUEST_TIMEOUT_S = 30.0

FETCH_RESULT_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
]


class FetchError(RuntimeError):
    """A request got an HTTP error or a body that is not JSON."""


def http_transport(request: dict, base_url: str, timeout_s: float = REQUEST_TIMEOUT_S) -> tuple[int, str | None]:
    """GET the archive endpoint for one planned request; returns (status, body)."""
    query = urllib.parse.urlencode(
        {
            "latitude": request["latitude"],
            "longitude": request["longitude"],
            "start_date": str(request["start_date"]),
            "end_date": str(request["end_date"]),
            "hourly": ",".join(request["hourly"]),
        }
    )
    try:
        with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout_s) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")


def http(base_url: str, timeout_s: float = REQUEST_TIMEOUT_S) -> Callable[[dict], tuple[int, str | None]]:
    """An HTTP transport bound to one archive endpoint."""
    return functools.partial(http_transport, base_url=base_url, timeout_s=timeout_s)


def replay_transport(request: dict) -> tuple[int, str | None]:
    """Answer from the landed response carried in ``archived_body`` (404 when there is none)."""
    body = request.get("archived_body")
    if body is None:
        return 404, '{"error": true, "reason": "no archived response"}'
    return 200, body


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _is_json(body: str | None) -> bool:
    """True for one valid JSON value; a bare NaN or Infinity is none."""
    if body is None:
        return False
    try:
        json.loads(body, parse_constant=_refuse)
    except ValueError:
        return False
    return True


def fetch_responses(plan: DataFrame, transport: Callable[[dict], tuple[int, str | None]], concurrency: int | None = None,
                    on_error: str = "raise") -> DataFrame:
    """Send every planned request from executors; add status, body, error and elapsed_ms.

    With ``on_error="raise"`` (the pipeline's rule) an HTTP error or a
    non-JSON body fails the task and so the job; with ``"keep"`` failures
    are returned as rows with their error text.  ``concurrency`` is the number
    of tasks, and so the most requests at a time; by default one per core.
    """
    # Ship this module's code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out_schema = T.StructType(list(plan.schema.fields) + FETCH_RESULT_FIELDS)
    source = plan.repartition(concurrency or plan.sparkSession.sparkContext.defaultParallelism)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, errors, elapsed = [], [], [], []
            for request in batch.to_dict("records"):
                start = time.monotonic()
                try:
                    status, body = transport(request)
                    error = None
                except (OSError, TimeoutError) as failure:
                    status, body, error = None, None, f"{type(failure).__name__}: {failure}"
                if error is None and status != 200:
                    error = f"HTTP {status}"
                elif error is None and not _is_json(body):
                    error = "body is not JSON"
                if error is not None and on_error == "raise":
                    raise FetchError(f"{request.get('city')!r} {request.get('start_date')}: {error}")
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
                elapsed.append(int((time.monotonic() - start) * 1000))
            yield batch.assign(status=statuses, body=bodies, error=errors, elapsed_ms=elapsed)

    return source.mapInPandas(send, out_schema)

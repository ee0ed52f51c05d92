"""Collector runs: one forecast request per site and date range, fetched on the executors.

The HTTP client is not part of the library: callers pass a ``fetcher`` that
takes (latitude, longitude, start_date, end_date) and returns
(status_code, body, error). Requests are a DataFrame, so Spark spreads them
over tasks; each task fetches its requests in turn and records a failed one
(an exception or a non-200 answer) with its error, so the rest of the run
goes on. The result has the layout of the stored responses table and feeds
:func:`cerrado.sources.payloads.flatten_hourly` directly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = ("response_id long, location_id string, requested_at timestamp_ntz, start_date date, "
                   "end_date date, status_code int, body string, error string")

# Date ranges of a collector run: recent days, the last two days, or a backfill range.
MODES = {"recent": 7, "today": 2}


def build_requests(sites: DataFrame, as_of: dt.date, mode: str = "recent",
                   backfill: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """One request per site: (location_id, latitude, longitude, start_date, end_date)."""
    if mode == "backfill":
        start, end = backfill
    else:
        start, end = as_of - dt.timedelta(days=MODES[mode]), as_of
    return sites.select("location_id", "latitude", "longitude", F.lit(start).alias("start_date"),
                        F.lit(end).alias("end_date"))


def fetch_payloads(requests: DataFrame, fetcher: Callable, requested_at: dt.datetime,
                   first_response_id: int = 1) -> DataFrame:
    """Run ``fetcher`` for every request on the executors; one response row per request."""
    stamp = requested_at.replace(tzinfo=None)
    numbered = requests.withColumn("response_id", F.monotonically_increasing_id() + F.lit(first_response_id))

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                try:
                    status, body, error = fetcher(r.latitude, r.longitude, r.start_date, r.end_date)
                except Exception as exc:  # one failed request must not stop the run
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                if status is not None and status != 200 and error is None:
                    error = f"HTTP {status}"
                out.append((r.response_id, r.location_id, stamp, r.start_date, r.end_date, status, body, error))
            yield pd.DataFrame(out, columns=["response_id", "location_id", "requested_at", "start_date", "end_date",
                                             "status_code", "body", "error"]).astype({"status_code": "Int32"})

    cols = numbered.select("response_id", "location_id", "latitude", "longitude", "start_date", "end_date")
    return cols.mapInPandas(run, RESPONSE_SCHEMA)

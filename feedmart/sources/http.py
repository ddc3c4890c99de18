"""Fetching JSON from the rate and forecast services, one GET per request row.

Requests are a DataFrame; each partition is fetched by one Python worker,
so the number of partitions caps concurrent connections to the service. The
transport is an argument: the default sends HTTP GETs with a timeout; the
service key is added inside the transport, so it never reaches a column or
a plan. Responses are landed (status and raw body) before any parsing, so
retries and re-executions never parse a half-fetched result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

Transport = Callable[[pd.DataFrame], pd.DataFrame]

RESPONSE_FIELDS = [
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("fetched_at", TimestampNTZType()),
]


TRANSIENT_STATUSES = (429, 502, 503, 504)


def http_transport(base_url: str, key_param: str | None = None, key: str | None = None,
                   timeout: float = 10.0, retries: int = 2, backoff: float = 1.0) -> Transport:
    """A transport that GETs ``base_url + '?' + query`` for each request's ``query`` column.

    Transient answers (429 and 5xx gateway errors) and connection errors are
    retried up to ``retries`` times with growing pauses; the last answer is
    landed as it is.
    """
    def send(batch: pd.DataFrame) -> pd.DataFrame:
        import time

        import requests

        statuses, bodies, errors = [], [], []
        with requests.Session() as session:
            for query in batch["query"]:
                url = f"{base_url}?{query}" + (f"&{key_param}={key}" if key_param and key else "")
                for attempt in range(retries + 1):
                    try:
                        resp = session.get(url, timeout=timeout)
                        status, body, error = resp.status_code, resp.text, None
                    except requests.RequestException as exc:
                        status, body, error = None, None, type(exc).__name__
                    if status not in TRANSIENT_STATUSES and error is None:
                        break
                    if attempt < retries:
                        time.sleep(backoff * (attempt + 1))
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
        return pd.DataFrame({"http_status": statuses, "body": bodies, "error": errors})
    return send


def fetch_json(requests_df: DataFrame, transport: Transport, partitions: int = 4, in_turn: Sequence[str] = ()) -> DataFrame:
    """Send one request per row through ``transport``; returns the rows with status, body, error and fetch time.

    Requests with the same query are sent one after the other, by the columns ``in_turn``, if any are named.
    """
    schema = StructType(list(requests_df.schema.fields) + RESPONSE_FIELDS)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answer = transport(batch).reset_index(drop=True)
            out = batch.reset_index(drop=True).copy()
            out["http_status"] = answer["http_status"].astype("Int32")
            out["body"] = answer["body"]
            out["error"] = answer["error"]
            out["fetched_at"] = pd.Timestamp(dt.datetime.now(dt.UTC).replace(tzinfo=None))
            yield out

    if in_turn:
        dealt = requests_df.repartition(partitions, "query").sortWithinPartitions("query", *in_turn)
    else:
        dealt = requests_df.repartition(partitions)
    return dealt.mapInPandas(fetch, schema)

"""Forecast queries compared with a plain-Python reading of the same rules on the odd tables."""

import datetime as dt
import json
import math
from collections import Counter

import pandas as pd
import pytest

from feedmart.plans import ingest


def status(body, n):
    if body is None:
        return "no_response"
    try:
        v = json.loads(body.strip())
    except ValueError:
        return "not_json"
    if not isinstance(v, dict):
        return "not_json"
    if "error" in v or not isinstance(v.get("location"), dict):
        return "api_error"
    loc = v["location"]
    if any(k not in loc for k in ("name", "country", "localtime")) or v.get("current") is None:
        return "missing_field"
    fc = v.get("forecast")
    days = fc.get("forecastday") if isinstance(fc, dict) else None
    if not isinstance(days, list):
        return "missing_field"
    for e in days[:n]:
        if not isinstance(e, dict) or "date" not in e or not isinstance(e.get("day"), dict) \
                or e["day"].get("condition") is None:
            return "missing_field"
    return "short_forecast" if len(days) < n else "ok"


def minute(text):
    date, time = text.split(" ")
    hour, mins = time.split(":")
    return dt.datetime.fromisoformat(date) + dt.timedelta(hours=int(hour), minutes=int(mins))


def as_float(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else x


def entry_row(v, e):
    day = e["day"]
    return (v["location"]["name"], v["location"]["country"], minute(v["location"]["localtime"]),
            as_float(v["current"].get("temp_c")), dt.date.fromisoformat(e["date"]),
            as_float(day.get("maxtemp_c")), as_float(day.get("maxwind_kph")), day["condition"].get("text"))


def clean(rows):
    return Counter(tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)


@pytest.fixture(scope="module")
def landed(spark, odd):
    path = f"{odd}/forecast_payloads.parquet"
    pdf = pd.read_parquet(path).drop_duplicates("payload_id")
    pdf["status"] = [status(b, n) for b, n in zip(pdf.body, pdf.days_requested)]
    return spark.read.parquet(path), pdf


def test_audit(landed):
    sdf, pdf = landed
    bad_runs = set(pdf.run_id[pdf.status != "ok"])
    expected = {(r.payload_id, r.run_id, r.request_city, r.status, r.run_id not in bad_runs) for r in pdf.itertuples()}
    assert {tuple(r) for r in ingest.forecast_payload_audit(sdf).collect()} == expected


def test_flatten_all(landed):
    sdf, pdf = landed
    rows = []
    for r in pdf[pdf.status == "ok"].itertuples():
        v = json.loads(r.body)
        for k, e in enumerate(v["forecast"]["forecastday"][: r.days_requested]):
            rows.append((r.payload_id, r.run_id, r.request_city, k) + entry_row(v, e))
    assert clean(tuple(r) for r in ingest.forecasts_flatten_all(sdf).collect()) == clean(rows)


def test_ingest_all_runs_and_coverage(landed):
    sdf, pdf = landed
    bad_runs = set(pdf.run_id[pdf.status != "ok"])
    rows, coverage = [], set()
    for run, g in pdf.groupby("run_id"):
        n = int(g.days_requested.max())
        for city, gc in g.groupby("request_city"):
            gc = gc.sort_values(["fetched_at", "payload_id"])
            statuses = list(gc.status)
            for k in range(n):
                coverage.add((run, city, k, statuses[k] if k < len(statuses) else "missing"))
            if run in bad_runs:
                continue
            for k, r in enumerate(gc.itertuples()):
                if k < r.days_requested:
                    v = json.loads(r.body)
                    rows.append((run,) + entry_row(v, v["forecast"]["forecastday"][k]))
    assert clean(tuple(r) for r in ingest.forecast_ingest_all_runs(sdf).collect()) == clean(rows)
    assert {tuple(r) for r in ingest.forecast_coverage(sdf).collect()} == coverage


def test_accuracy(landed):
    sdf, pdf = landed
    rows = [(r.request_city, *entry_row(v, e)) for r in pdf[pdf.status == "ok"].itertuples() for v in [json.loads(r.body)]
            for e in v["forecast"]["forecastday"][: r.days_requested]]
    high, errors = {}, {}
    for city, _, _, local_time, now, *_ in rows:
        if now is not None:
            high[city, local_time.date()] = max(now, high.get((city, local_time.date()), now))
    for city, _, _, local_time, _, day, forecast, *_ in rows:
        if forecast is not None and (city, day) in high:
            errors.setdefault((city, (day - local_time.date()).days), []).append(forecast - high[city, day])
    want = {k: (len(x), sum(e > 0 for e in x), round(sum(map(abs, x)) / len(x), 6)) for k, x in errors.items()}
    got = ingest.forecast_accuracy(sdf).collect()
    assert want and {(r[0], r[1]): (r[2], r[3], round(r[4], 6)) for r in got} == want

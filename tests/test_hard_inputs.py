"""Inputs that look valid at first sight: bodies with more than one document, huge bodies and rates, odd files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmart.operators import payloads

# Made up for the test.
RATE = '{"quotes":{"USDRUB":{"start_rate":96.1},"USDEUR":{"start_rate":0.9}}}'
FORECAST = ('{"location":{"name":"A","country":"B","localtime":"2024-11-01 1:05"},"current":{"temp_c":1},'
            '"forecast":{"forecastday":[{"date":"2024-11-01","day":{"condition":{"text":"x"}}}]}}')


def bodies(good):
    broken = {"twice": good + good, "trailing": good + " oops }", "member": good + ',"a":1', "wrapped": good + ',"end":true} {}',
              "cut": good[:-1], "html": "<html></html>", "list": f"[{good}]", "text": '"x"', "empty": "", "pair": f"{good},{good}",
              "single quotes": good.replace('"', "'"), "one single quote": good.replace('"quotes"', "'quotes'").replace('"current"', "'current'"),
              **{x: '{"other":' + x + "," + good[1:] for x in ("NaN", "Infinity", "-Infinity")}}
    return {"plain": good, "spaced": f" \n{good}\t", "far": " " * 2000 + good, "large": '{"filler":"' + "x" * 17_000_000 + '",' + good[1:]}, broken


@pytest.mark.parametrize("feed", ["rates", "forecasts"])
def test_only_one_whole_object_is_a_response(spark, feed):
    good, broken = bodies(RATE if feed == "rates" else FORECAST)
    rows = [(i, name, body) for i, (name, body) in enumerate({**good, **broken}.items())]
    landed = spark.createDataFrame(rows, "payload_id long, request_city string, body string").select(
        "*", F.lit(1).alias("run_id"), F.lit(1).alias("days_requested"), F.lit(dt.date(2024, 11, 1)).alias("requested_date"),
        F.lit(dt.datetime(2024, 11, 1)).alias("fetched_at"))
    parse = payloads.parse_rates if feed == "rates" else payloads.parse_forecasts
    found = {rows[r.payload_id][1]: r.status for r in parse(landed).select("payload_id", "status").collect()}
    assert found == {**dict.fromkeys(good, "ok"), **dict.fromkeys(broken, "not_json")}

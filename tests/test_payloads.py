import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck, normalize
from feedmart.operators import payloads as P
from feedmart.plans import ingest

RATE_DDL = "payload_id bigint, run_id bigint, requested_date date, fetched_at timestamp_ntz, http_status int, body string"
FC_DDL = ("payload_id bigint, run_id bigint, request_city string, days_requested int, fetched_at timestamp_ntz, "
          "http_status int, body string")
T0 = dt.datetime(2024, 1, 5, 6, 0)


def rate_frame(spark, bodies, run_of=lambda i: 1):
    rows = [(i, run_of(i), dt.date(2024, 1, i), T0 + dt.timedelta(seconds=i), 200, b)
            for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, RATE_DDL)


# Response bodies below, good and broken, are made up for the tests.
GOOD = '{"quotes":{"USDRUB":{"start_rate":96.0},"USDEUR":{"start_rate":0.9},"USDUSD":{"start_rate":1}}}'


@pytest.mark.parametrize("body,status", [
    (GOOD, "ok"),
    ('{"success":false}', "no_quotes"),
    ('{"success":true,"quotes":null}', "no_quotes"),
    ('{"quotes":{}}', "missing_pair"),
    ('{"quotes":{"USDRUB":{"start_rate":96.0}}}', "missing_pair"),
    ('{"quotes":{"USDRUB":{"start_rate":"96.0"},"USDEUR":{"start_rate":0.9}}}', "bad_rate"),
    ('{"quotes":{"USDRUB":{"start_rate":null},"USDEUR":{"start_rate":0.9}}}', "bad_rate"),
    ("<html>502 Bad Gateway</html>", "not_json"),
    ('{"quotes":{"USDRUB":{"start_rate":96', "not_json"),
    ('{"quotes":{}} trailing', "not_json"),
    ("[1, 2]", "not_json"),
    (None, "no_response"),
])
def test_rate_status(spark, body, status):
    got = P.parse_rates(rate_frame(spark, [body])).select("status").first()[0]
    assert got == status


def test_rates_ingest_whole_run_rule(spark):
    good_run = rate_frame(spark, [GOOD, '{"success":false}', GOOD])
    rows = ingest.rates_ingest(good_run, 1).collect()
    assert [(r.date.day, r.currency, r.rate_to_USD) for r in rows] == [
        (1, "EUR", 0.9), (1, "RUB", 96.0), (3, "EUR", 0.9), (3, "RUB", 96.0)]
    bad_run = rate_frame(spark, [GOOD, '{"quotes":{}}'])
    assert ingest.rates_ingest(bad_run, 1).collect() == []
    assert [r.reason for r in ingest.rejected_rates(bad_run, 1).collect()] == ["missing_pair"]


def test_repeated_delivery_counts_once(spark):
    df = rate_frame(spark, [GOOD])
    twice = df.unionByName(df)
    assert len(ingest.rates_flatten_all(twice).collect()) == 2
    assert len(ingest.rate_payload_audit(twice).collect()) == 1


def forecast_body(name, days, localtime="2024-01-05 7:03", extra=""):
    entries = ",".join(
        f'{{"date":"2024-01-0{5 + k}","day":{{"maxtemp_c":{10 + k},"maxwind_kph":5.5,'
        f'"condition":{{"text":"Sunny "}}}}}}' for k in range(days))
    return (f'{{"location":{{"name":"{name}","country":"Estrelia","localtime":"{localtime}"}},'
            f'"current":{{"temp_c":3.5}},"forecast":{{"forecastday":[{entries}]}}{extra}}}')


def fc_frame(spark, rows):
    return spark.createDataFrame(
        [(i, 1, city, n, T0 + dt.timedelta(seconds=i), 200, body) for i, (city, n, body) in enumerate(rows, start=1)],
        FC_DDL)


def test_forecast_flatten_and_minute_time(spark):
    df = fc_frame(spark, [("Valmora", 2, forecast_body("Valmora", 3))])
    rows = ingest.forecasts_flatten_all(df).orderBy("day_offset").collect()
    assert [r.day_offset for r in rows] == [0, 1]
    assert rows[0].local_time == dt.datetime(2024, 1, 5, 7, 3)
    assert rows[0].condition == "Sunny " and rows[1].forecast_temp_c == 11.0


@pytest.mark.parametrize("body,days,status", [
    (forecast_body("A", 2), 2, "ok"),
    (forecast_body("A", 1), 2, "short_forecast"),
    ('{"error":{"code":1006,"message":"No matching location found."}}', 2, "api_error"),
    ('{"location":{"name":"A","country":"B"},"current":{},"forecast":{"forecastday":[]}}', 1, "missing_field"),
    ("upstream error", 2, "not_json"),
    (None, 2, "no_response"),
])
def test_forecast_status(spark, body, days, status):
    got = P.parse_forecasts(fc_frame(spark, [("A", days, body)])).select("status").first()[0]
    assert got == status


def test_forecast_ingest_takes_kth_payload_per_city(spark):
    df = fc_frame(spark, [("B", 2, forecast_body("B", 2)), ("A", 2, forecast_body("A", 2)),
                          ("B", 2, forecast_body("B", 2)), ("A", 2, forecast_body("A", 2))])
    rows = ingest.forecast_ingest(df, 1).collect()
    assert [(r.city, r.forecast_date.day) for r in rows] == [("A", 5), ("A", 6), ("B", 5), ("B", 6)]
    short = fc_frame(spark, [("A", 2, forecast_body("A", 2)), ("B", 2, forecast_body("B", 1))])
    assert ingest.forecast_ingest(short, 1).collect() == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rate_payload_queries_match_reference_sql(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    con = duck(d, ["rate_payloads"])
    rp = spark.read.parquet(f"{d}/rate_payloads.parquet")
    for df, sql in ((ingest.rate_payload_audit(rp), ingest.RATE_PAYLOAD_AUDIT_SQL),
                    (ingest.rates_flatten_all(rp), ingest.RATES_FLATTEN_ALL_SQL),
                    (ingest.rates_ingest_all_runs(rp), ingest.RATES_INGEST_ALL_RUNS_SQL),
                    (ingest.rate_window_coverage(rp), ingest.RATE_WINDOW_COVERAGE_SQL),
                    (ingest.rate_revisions(rp), ingest.RATE_REVISIONS_SQL)):
        assert normalize(df.collect()) == normalize(con.execute(sql).fetchall())


def test_forecast_coverage_grid(spark):
    df = fc_frame(spark, [("A", 2, forecast_body("A", 2)), ("B", 2, "oops")])
    got = sorted(map(tuple, ingest.forecast_coverage(df).collect()))
    assert got == [(1, "A", 0, "ok"), (1, "A", 1, "missing"), (1, "B", 0, "not_json"), (1, "B", 1, "missing")]


def test_weather_check_lengths(spark):
    long_name = "x" * 51
    df = fc_frame(spark, [("A", 1, forecast_body(long_name, 1)), ("B", 1, forecast_body("y" * 50, 1))])
    got = [tuple(r) for r in ingest.weather_constraint_check(df).collect()]
    assert got == [(1, 0, "city", "too_long")]


def test_forecast_latest_matches_brute_force(spark, odd):
    import json

    import pandas as pd

    fp = spark.read.parquet(f"{odd}/forecast_payloads.parquet")
    got = {(r.city, r.forecast_date): (r.fetches, r.forecast_temp_c, r.condition, r.first_forecast_temp_c)
           for r in ingest.forecast_latest(fp).collect()}
    usable = {r.payload_id for r in ingest.forecast_payload_audit(fp).collect() if r.status == "ok"}
    seen, rows = set(), []
    for r in fp.toPandas().itertuples():
        if r.payload_id not in usable or r.payload_id in seen:
            continue
        seen.add(r.payload_id)
        body = json.loads(r.body)
        for e in body["forecast"]["forecastday"][: r.days_requested]:
            rows.append((body["location"]["name"], dt.date.fromisoformat(e["date"]), r.fetched_at, r.payload_id,
                         e["day"].get("maxtemp_c"), e["day"]["condition"].get("text")))
    frame = pd.DataFrame(rows, columns=["city", "day", "fetched", "pid", "temp", "cond"])
    expected = {}
    for (city, day), g in frame.groupby(["city", "day"], dropna=False):
        g = g.sort_values(["fetched", "pid"])
        first, last = g.iloc[0], g.iloc[-1]
        expected[(city, day)] = (len(g), last.temp if pd.notna(last.temp) else None, last.cond,
                                 first.temp if pd.notna(first.temp) else None)
    assert got == expected


def test_first_payloads_ranks_a_crowded_city(spark):
    bodies = [("A", 2, forecast_body("A", 2))] * 6 + [("B", 2, forecast_body("B", 2))]
    df = fc_frame(spark, bodies)
    # Reverse the fetch order of city A so ranks do not follow payload_id.
    df = df.withColumn("fetched_at", F.when(F.col("request_city") == "A",
                                            F.lit(T0) - F.expr("make_interval(0, 0, 0, 0, 0, 0, payload_id)"))
                       .otherwise(F.col("fetched_at")))
    ranks = {r.payload_id: r.k for r in P.first_payloads(P.parse_forecasts(df), 3).collect()}
    assert ranks == {6: 0, 5: 1, 4: 2, 7: 0}


def test_forecast_parse_stays_in_the_jvm_and_out_of_filters(spark, sf001):
    fp = spark.read.parquet(f"{sf001}/forecast_payloads.parquet")
    plan = ingest.forecasts_flatten_all(fp)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("parseJson" in line for line in filters)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast_queries_match_reference_sql(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    con = duck(d, ["forecast_payloads"])
    fp = spark.read.parquet(f"{d}/forecast_payloads.parquet")
    for df, sql in ((ingest.forecast_payload_audit(fp), ingest.FORECAST_PAYLOAD_AUDIT_SQL),
                    (ingest.forecasts_flatten_all(fp), ingest.FORECASTS_FLATTEN_ALL_SQL),
                    (ingest.weather_constraint_check(fp), ingest.WEATHER_CONSTRAINT_CHECK_SQL),
                    (ingest.forecast_ingest_all_runs(fp), ingest.FORECAST_INGEST_ALL_RUNS_SQL),
                    (ingest.forecast_coverage(fp), ingest.FORECAST_COVERAGE_SQL),
                    (ingest.forecast_latest(fp), ingest.FORECAST_LATEST_SQL)):
        assert normalize(df.collect()) == normalize(con.execute(sql).fetchall())


def test_rate_window_names_every_day(spark):
    day = dt.date(2024, 1, 4)
    good = '{"quotes": {"USDRUB": {"start_rate": 90}, "USDEUR": {"start_rate": 0.9}}}'
    # Made-up answers: usable, none at all, and one without quotes; one day was never asked for.
    rows = [(1, 5, day, T0, good), (2, 5, day - dt.timedelta(days=1), T0, None), (3, 5, day - dt.timedelta(days=3), T0, "{}")]
    landed = spark.createDataFrame(rows, "payload_id bigint, run_id bigint, requested_date date, fetched_at timestamp_ntz, body string")
    found = {r.request_date.day: r.status for r in P.rate_window_coverage(P.parse_rates(landed), window_days=4).collect()}
    assert found == {4: "usable", 3: "bad", 2: "missing", 1: "skipped"}

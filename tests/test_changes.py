"""Jobs that do only what is left to do, or say what has changed. All names and bodies are made up."""

import datetime as dt
import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import normalize
from feedmart.operators.shapes import member_types, shape_changes
from feedmart.plans import mart
from feedmart.plans.landing import resume_load_report
from feedmart.session import fresh_path
from feedmart.streaming.ingest import stream_ingest_rates
from test_mart import ORDERS, ORDERS_DDL, dims
from test_payloads import GOOD, rate_frame


def folder_state(path):
    import os
    return {(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path.removeprefix("file:")) for f in names}


def test_refresh_rebuilds_touched_dates_only(spark, dims):
    cities, products, customers = dims
    orders = spark.createDataFrame(ORDERS, ORDERS_DDL)
    path = fresh_path(spark, "dm")
    days = [dt.date(2024, 10, 2), dt.date(2024, 10, 3)]

    def refreshed(*tables):
        done = mart.refresh(spark, *tables, path)
        whole = mart.orders_mart(*tables).where("buy_date is not null")
        assert normalize(mart.read_mart(spark, path).collect()) == normalize(whole.collect())
        return done

    assert refreshed(orders, cities, products, customers) == days
    before = folder_state(path)
    assert refreshed(orders.orderBy("amount"), cities, products.repartition(3), customers) == []
    assert folder_state(path) == before
    # A late copy of an order, a renamed home city that only one date's customer has, and one that stays as it was.
    late = orders.unionByName(orders.where(F.col("amount") == 7))
    assert refreshed(late, cities, products, customers) == days[1:]
    renamed = customers.withColumn("bank_account", F.when(F.col("id") == 101, "ACC-2").otherwise(F.col("bank_account")))
    assert refreshed(late, cities, products, renamed) == days[:1]
    tokyo = cities.withColumn("city_name", F.when(F.col("id") == 2, "Kyoto").otherwise(F.col("city_name")))
    assert refreshed(late, tokyo, products, renamed) == days
    # A date that loses all its orders is cleared.
    assert refreshed(late.where("amount <> 7"), tokyo, products, renamed) == days[1:]
    report = mart.refresh_report(spark, path, days[:1]).collect()
    assert [(r.buy_date, r.refreshed, r.mart_rows) for r in report] == [(days[0], True, 3)]


def test_refresh_finds_new_and_lost_ids(spark, dims):
    cities, products, customers = dims
    orders, path = spark.createDataFrame(ORDERS, ORDERS_DDL), fresh_path(spark, "dm")
    days = [dt.date(2024, 10, 2), dt.date(2024, 10, 3)]
    more = products.unionByName(spark.createDataFrame([(99, "salt"), (98, "not sold")], products.schema))
    for now, want in ((products, days), (more, days[:1]), (more.where("id <> 98"), []),
                      (products.unionByName(products), days)):
        assert mart.refresh(spark, orders, cities, now, customers, path) == want
        assert normalize(mart.read_mart(spark, path).collect()) == normalize(mart.orders_mart(orders, cities, now, customers).collect())


def test_marks_of_dates_need_no_join(spark):
    marks = mart.date_marks(spark.createDataFrame(ORDERS, ORDERS_DDL))
    assert "Join" not in marks._jdf.queryExecution().optimizedPlan().toString() and marks.count() == 2


def test_a_stopped_refresh_is_done_again(spark, dims, monkeypatch):
    orders, path = spark.createDataFrame(ORDERS, ORDERS_DDL), fresh_path(spark, "dm")
    with monkeypatch.context() as stopped:
        stopped.setattr(mart, "append_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mart.refresh(spark, orders, *dims, path)
    assert len(mart.refresh(spark, orders, *dims, path)) == 2
    assert mart.read_mart(spark, path).count() == 4 and mart.refresh(spark, orders, *dims, path) == []


def test_name_variants(spark):
    names = ["Café  Ana", "café ana ", "Cafe ana", None, "", " \t", "Straße", "STRASSE", "one"]
    rows = [(x, None, "one", "One") for x in names] + [("", None, None, None)]
    stored = spark.createDataFrame(rows, "order_city_name string, product_name string, customer_name string, customer_city_name string"
                                   ).withColumn("total_costs", F.when(F.col("order_city_name") != "", 2).cast("decimal(28,2)"))
    got = {(r.column_name, r.spelling): (r.name_key, r.mart_rows, r.total_costs and int(r.total_costs))
           for r in mart.mart_name_variants(stored).collect()}
    assert got == {("order_city_name", names[0]): ("café ana", 1, 2), ("order_city_name", names[1]): ("café ana", 1, 2),
                   ("order_city_name", ""): ("", 2, None), ("order_city_name", " \t"): ("", 1, 2)}


def test_member_types():
    body = '{"a":1,"a":{"b/c":[1,"x",null,{"d":true}]},"e":null,"~[":1e999,"f":[[2]]}'
    assert member_types(body) == {("/a", "object"), ("/a/b~1c", "array"), ("/a/b~1c[]", "number"), ("/a/b~1c[]", "string"),
                                  ("/a/b~1c[]", ""), ("/a/b~1c[]", "object"), ("/a/b~1c[]/d", "boolean"), ("/e", ""), ("/~0~2", "number"),
                                  ("/f", "array"), ("/f[]", "array"), ("/f[][]", "number")}
    assert member_types(" \n{}\t") == set() and member_types('{"n":' + "9" * 6000 + "}") == {("/n", "number")}
    for bad in (None, "", "[1]", "{} {}", '{"a":NaN}', "{'a':1}", '{"a":1', "[" * 10**5):
        assert member_types(bad) is None


def test_shape_changes_compare_with_the_last_week_that_had_responses(spark):
    monday = dt.datetime(2024, 1, 1)
    weeks = {0: ['{"a":1,"b":null}', '{"a":"x"}'], 1: ["oops", None], 3: ['{"a":1,"b":2,"c":[]}'], 4: ["{}"], 5: ["{}"]}
    rows = [(monday + dt.timedelta(days=7 * w + 6, hours=23), x) for w, bodies in weeks.items() for x in bodies]
    got = shape_changes(spark.createDataFrame(rows, "fetched_at timestamp_ntz, body string"))
    week = [(monday + dt.timedelta(days=7 * w)).date() for w in range(6)]
    assert Counter(map(tuple, got.collect())) == Counter([
        (week[3], "/a", "changed", "number,string", "number"), (week[3], "/b", "changed", "", "number"),
        (week[3], "/c", "appeared", None, "array"), (week[4], "/a", "vanished", "number", None),
        (week[4], "/b", "vanished", "number", None), (week[4], "/c", "vanished", "array", None)])


def test_a_copy_delivered_weeks_later_is_dropped(spark):
    payloads = rate_frame(spark, [GOOD, GOOD, "broken"])
    root = fresh_path(spark, "stream")
    later = payloads.where("payload_id = 2").withColumns({"payload_id": F.lit(9).cast("long"), "fetched_at": F.expr("fetched_at + interval 40 days")})
    for wave in (payloads, later, payloads.where("payload_id <> 2")):
        wave.write.mode("append").parquet(root + "/in")
        rows = stream_ingest_rates(spark, root + "/in", root + "/out", root + "/cp", root + "/bad")
    assert Counter(r.payload_id for r in rows.collect()) == {1: 2, 2: 2, 9: 2}
    assert [r.payload_id for r in spark.read.parquet(root + "/bad").collect()] == [3]
    import os
    assert not os.path.exists(root.removeprefix("file:") + "/cp/payloads/state")


def test_a_broken_off_load_asks_for_the_rest_only(spark, tmp_path):
    asked, broken = tmp_path / "asked", tmp_path / "broken"
    broken.touch()

    # Made-up services that note each query. While a file lies there, one of them fails and one request gets no response.
    def service(body):
        def send(batch: pd.DataFrame) -> pd.DataFrame:
            silent = [broken.exists() and "2024-01-07" in q for q in batch["query"]]
            if broken.exists() and any("Tokyo" in q for q in batch["query"]):
                raise OSError("made-up failure")
            with open(asked, "a") as notes:
                notes.writelines(q + "\n" for q in batch["query"])
            return pd.DataFrame({"http_status": pd.array([None if x else 200 for x in silent], "Int32"),
                                 "body": [None if x else json.dumps(body) for x in silent], "error": [None] * len(batch)})
        return send

    rates = service({"quotes": {"USDRUB": {"start_rate": 90.5}, "USDEUR": {"start_rate": 0.9}}})
    days = [{"date": f"2024-01-{d}", "day": {"maxtemp_c": 3.5, "maxwind_kph": 9.0, "condition": {"text": "Rain"}}} for d in (30, 31)]
    forecasts = service({"location": {"name": "A", "country": "B", "localtime": "2024-01-30 7:03"}, "current": {"temp_c": 2.0},
                         "forecast": {"forecastday": days}})
    cities, root = spark.createDataFrame([("Tokyo",)], "city string"), fresh_path(spark, "landing")

    def load():
        return resume_load_report(spark, 7, dt.date(2024, 1, 30), cities, rates, forecasts, root, root + "/currency", root + "/weather").collect()

    with pytest.raises(Exception, match="made-up failure"):
        load()
    broken.unlink()
    asked.write_text("")
    report = load()
    assert sorted(asked.read_text().split()) == sorted(r.query for r in report if r.sent_on_resume)
    assert Counter((r.feed, r.sent_on_resume, r.http_status, r.rows_appended) for r in report) == {
        ("rates", False, 200, 2): 30, ("rates", True, 200, 2): 1, ("forecasts", True, 200, 1): 2}
    # Run once more, it sends and appends nothing.
    asked.write_text("")
    assert not any(r.sent_on_resume for r in load()) and not asked.read_text()
    assert spark.read.parquet(root + "/currency").count() == 62 and spark.read.parquet(root + "/weather").count() == 2

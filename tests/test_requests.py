import datetime as dt
import json
import sys
import types
from collections import Counter

import pandas as pd

from feedmart.plans.landing import fetch_and_load
from feedmart.plans.requests import forecast_requests_for, rate_requests
from feedmart.session import fresh_path
from feedmart.sources.http import fetch_json, http_transport


def test_rate_window_includes_the_run_date(spark):
    rows = rate_requests(spark, dt.date(2024, 1, 30)).orderBy("requested_date").collect()
    assert len(rows) == 31
    assert rows[0].requested_date == dt.date(2023, 12, 31) and rows[-1].requested_date == dt.date(2024, 1, 30)
    assert rows[-1].query == "currencies=USD,RUB,EUR&start_date=2024-01-30&end_date=2024-01-30"


def test_fetch_sends_one_request_per_row(spark):
    cities = spark.createDataFrame([("Lisbon",), ("Tokyo",), ("Lisbon",), ("Kazan",)], "city string")
    requests = forecast_requests_for(cities, days=2)

    # A made-up service: answers every query with a small JSON body echoing it.
    def fake_service(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"http_status": [200] * len(batch),
                             "body": [f'{{"q": "{q}"}}' for q in batch["query"]],
                             "error": [None] * len(batch)})

    got = fetch_json(requests, fake_service, partitions=2).collect()
    assert Counter(r.city for r in got) == Counter({"Lisbon": 1, "Tokyo": 1, "Kazan": 1})
    assert all(r.http_status == 200 and r.fetched_at is not None for r in got)
    assert {r.body for r in got} == {'{"q": "q=Lisbon&days=2"}', '{"q": "q=Tokyo&days=2"}', '{"q": "q=Kazan&days=2"}'}


def test_a_whole_load_asks_the_services_once(spark, tmp_path):
    asked = str(tmp_path / "asked")

    # Made-up services, which note every query they get.
    def service(body):
        def send(batch: pd.DataFrame) -> pd.DataFrame:
            with open(asked, "a") as notes:
                notes.writelines(q + "\n" for q in batch["query"])
            return pd.DataFrame({"http_status": [200] * len(batch), "body": [json.dumps(body)] * len(batch),
                                 "error": [None] * len(batch)})
        return send

    rates = service({"quotes": {"USDRUB": {"start_rate": 90.5}, "USDEUR": {"start_rate": 0.9}}})
    days = [{"date": f"2024-01-{d}", "day": {"maxtemp_c": 3.5, "maxwind_kph": 9.0, "condition": {"text": "Rain"}}}
            for d in (30, 31)]
    forecasts = service({"location": {"name": "Lisbon", "country": "Portugal", "localtime": "2024-01-30 7:03"},
                         "current": {"temp_c": 2.0}, "forecast": {"forecastday": days}})
    cities = spark.createDataFrame([("Lisbon",), ("Tokyo",)], "city string")
    root = fresh_path(spark, "landing")

    def load():
        got = fetch_and_load(spark, 7, dt.date(2024, 1, 30), cities, rates, forecasts, root, root + "/currency_data",
                             root + "/weather_data", root + "/quarantine")
        return dict(map(tuple, got.collect()))

    assert load() == {"currency_data": 62, "weather_data": 4}
    want = Counter(r.query for r in rate_requests(spark, dt.date(2024, 1, 30)).collect())
    want |= Counter({"q=Lisbon&days=2": 2, "q=Tokyo&days=2": 2})
    with open(asked) as notes:
        assert Counter(notes.read().splitlines()) == want
    # A second load of the run appends again, from what has landed.
    assert load() == {"currency_data": 62, "weather_data": 4}
    with open(asked) as notes:
        assert Counter(notes.read().splitlines()) == want


def test_transport_tries_transient_answers_again(monkeypatch):
    # A made-up connection: two gateway errors, then a failure, then an answer.
    answers, urls = [(503, "busy"), (200, "one"), OSError(), (404, "none")], []

    class Session:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

        def get(self, url, timeout):
            urls.append(url)
            answer = answers.pop(0)
            if isinstance(answer, OSError):
                raise answer
            return types.SimpleNamespace(status_code=answer[0], text=answer[1])

    monkeypatch.setitem(sys.modules, "requests", types.SimpleNamespace(Session=Session, RequestException=OSError))
    send = http_transport("http://example.invalid/rates", "key", "k1", backoff=0)
    got = send(pd.DataFrame({"query": ["a=1", "a=2"]}))
    assert got["http_status"].tolist() == [200, 404] and got["body"].tolist() == ["one", "none"]
    assert urls == ["http://example.invalid/rates?a=1&key=k1"] * 2 + ["http://example.invalid/rates?a=2&key=k1"] * 2

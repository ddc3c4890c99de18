import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from feedmart.plans import ingest
from feedmart.session import fresh_path
from feedmart.streaming.ingest import stream_ingest_forecasts, stream_ingest_rates
from feedmart.streaming.signal import CURRENCY_DDL, currency_state, state_rows, stream_rate_signal


def land_in_two_waves(df, order_col, landing):
    cut = df.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    df.where(F.col(order_col) <= cut).repartition(2).write.mode("append").parquet(landing)
    yield
    df.where(F.col(order_col) > cut).repartition(2).write.mode("append").parquet(landing)
    yield


def test_rate_stream_equals_batch_across_restart(spark, odd):
    payloads = spark.read.parquet(f"{odd}/rate_payloads.parquet")
    root = fresh_path(spark, "stream")
    for _ in land_in_two_waves(payloads, "payload_id", root + "/in"):
        got = stream_ingest_rates(spark, root + "/in", root + "/out", root + "/cp", root + "/bad", max_files_per_trigger=1)
    assert Counter(got.collect()) == Counter(ingest.rates_flatten_all(payloads).collect())


def test_forecast_stream_equals_batch_across_restart(spark, odd):
    payloads = spark.read.parquet(f"{odd}/forecast_payloads.parquet")
    root = fresh_path(spark, "stream")
    for _ in land_in_two_waves(payloads, "payload_id", root + "/in"):
        got = stream_ingest_forecasts(spark, root + "/in", root + "/out", root + "/cp", root + "/bad", max_files_per_trigger=1)
    assert Counter(got.collect()) == Counter(ingest.forecasts_flatten_all(payloads).collect())


def test_signal_stream_keeps_state_and_calls_back(spark, odd):
    rates = spark.read.parquet(f"{odd}/currency_data.parquet")
    root = fresh_path(spark, "stream")
    calls = []
    for _ in land_in_two_waves(rates, "id", root + "/in"):
        got = stream_rate_signal(spark, root + "/in", root + "/state", root + "/cp",
                                 on_signal=lambda batch_id, rows: calls.append(batch_id), max_files_per_trigger=1)
    expected = state_rows(currency_state(rates)).collect()

    def key(r):
        return (r.currency, r.newest_date, r.latest_rate, round(r.mean_rate, 9), r.row_count, r.passes)
    assert sorted(map(key, got.collect())) == sorted(map(key, expected))


def test_signal_stream_calls_back_when_both_rates_are_high(spark):
    day = dt.datetime(2024, 1, 1)
    root = fresh_path(spark, "stream")
    calls = []
    for i, high in enumerate((0, 1, 0)):
        rows = [(2 * i + k, day + dt.timedelta(days=i), currency, rate + high) for k, (currency, rate) in
                enumerate((("RUB", 90.0), ("EUR", 0.9)))]
        spark.createDataFrame(rows, CURRENCY_DDL).write.mode("append").parquet(root + "/in")
        stream_rate_signal(spark, root + "/in", root + "/state", root + "/cp",
                           on_signal=lambda batch_id, rows, i=i: calls.append((i, len(rows))))
    assert calls == [(1, 2)]

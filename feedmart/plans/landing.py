"""Fetching a load run's responses, landing them, and loading what was landed.

Responses land in portions. All later steps read the landing table, so neither a
retry of the load nor a second action on its result asks the services again. A
load that broke off sends only the requests that have no answer yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.keys import validate_days
from feedmart.operators.payloads import parse_rates, rate_rows
from feedmart.plans.loads import load_feeds, read_stored
from feedmart.plans.requests import forecast_requests_for, rate_requests
from feedmart.session import configure, fresh_path
from feedmart.sinks.appends import append_rows, finish_appends
from feedmart.sources.http import Transport, fetch_json
from feedmart.streaming.ingest import FORECAST_PAYLOAD_DDL, RATE_PAYLOAD_DDL


def numbered(requests: DataFrame, run_id: int) -> DataFrame:
    """``requests`` (``query``, ``turn``, ...) with ``run_id`` and ``payload_id``.

    The id follows from the request, so a task that is run again gives its rows
    the same ids. Ids of the same query grow with its turn.
    """
    of_query = F.shiftleft(F.shiftright(F.xxhash64(F.lit(run_id).cast("bigint"), "query"), 8), 8)
    return requests.withColumn("run_id", F.lit(run_id).cast("bigint")).withColumn("payload_id", of_query + F.col("turn"))


#: Requests that land together.
PORTION = 1000


def landed_answers(spark: SparkSession, path: str, ddl: str, run_id: int) -> DataFrame | None:
    """One landed row for each of the run's requests, with its answer if one ever came; None without a landing table."""
    landed = read_stored(spark, path, ddl)
    if landed is None:
        return None
    answered = F.col("http_status").isNotNull() | F.col("body").isNotNull()
    row = F.struct(*landed.columns)
    return (landed.where(F.col("run_id") == run_id).groupBy("payload_id")
            .agg(F.max_by(row, F.struct(answered, "fetched_at")).alias("row")).select("row.*"))


def unanswered(spark: SparkSession, requests: DataFrame, path: str, ddl: str, run_id: int) -> DataFrame:
    """The ``numbered`` requests without a landed answer. An error response is an answer."""
    landed = landed_answers(spark, path, ddl, run_id)
    if landed is None:
        return requests
    return requests.join(landed.where("http_status is not null or body is not null").select("payload_id"), "payload_id", "left_anti")


def land(spark: SparkSession, requests: DataFrame, transport: Transport, run_id: int, path: str, ddl: str,
         connections: int = 4, portion: int = PORTION) -> DataFrame:
    """Send the ``requests`` that have no answer yet, landing the responses portion by portion; returns the run's answers.

    The landing table at ``path`` is also the record of what was answered: a
    stop costs the responses of one portion. Requests that got no response at
    all are sent again by the next call.
    """
    finish_appends(spark, path)
    columns = [part.split()[0] for part in ddl.split(", ")]
    asked = numbered(requests, run_id)
    # Requests with the same query stay together, as they are sent in turn.
    parts = -(-asked.count() // portion)
    waiting = unanswered(spark, asked, path, ddl, run_id).withColumn("part", F.pmod(F.xxhash64("query"), F.lit(max(1, parts))))
    for (part,) in waiting.select("part").distinct().orderBy("part").collect():
        answers = fetch_json(waiting.where(F.col("part") == part).drop("part"), transport, connections, ["turn"])
        append_rows(answers.select(*columns), path)
    return landed_answers(spark, path, ddl, run_id)


def run_requests(spark: SparkSession, as_of: dt.date, cities: DataFrame, days: int = 2) -> tuple[DataFrame, DataFrame]:
    """The rate and forecast requests of one load, each with its ``turn`` among those with the same query."""
    days = validate_days(days)
    forecasts = forecast_requests_for(cities, days).select(
        F.col("city").alias("request_city"), F.lit(days).alias("days_requested"), "query",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("turn"))
    return rate_requests(spark, as_of).withColumn("turn", F.lit(0)), forecasts


def fetch_and_load(spark: SparkSession, run_id: int, as_of: dt.date, cities: DataFrame, rate_transport: Transport,
                   forecast_transport: Transport, landing_path: str, currency_path: str, weather_path: str,
                   quarantine_path: str | None = None, days: int = 2, load: str | None = None) -> DataFrame:
    """One scheduled load: ask both services, land the answers, then check and append them.

    Rates are asked for each of the 31 days up to ``as_of``. Each city (column
    ``city``) is asked ``days`` times, as the k-th answer supplies forecast day
    k. Returns ``table_name, rows_appended``. A load with a name (``load``) is appended once, however often it is run.
    """
    configure(spark)
    rates, forecasts = run_requests(spark, as_of, cities, days)
    rate_payloads = land(spark, rates, rate_transport, run_id, landing_path + "/rate_payloads", RATE_PAYLOAD_DDL)
    forecast_payloads = land(spark, forecasts, forecast_transport, run_id, landing_path + "/forecast_payloads",
                             FORECAST_PAYLOAD_DDL)
    return load_feeds(spark, rate_payloads, forecast_payloads, run_id, currency_path, weather_path, quarantine_path, load)


def fetch_load_report(spark: SparkSession, run_id: int, as_of: dt.date, cities: DataFrame, rate_transport: Transport,
                      forecast_transport: Transport, landing_path: str, currency_path: str, weather_path: str,
                      quarantine_path: str | None = None, days: int = 2, load: str | None = None) -> DataFrame:
    """``fetch_and_load``, then what became of every request: ``feed, query, day_offset, http_status, rows_appended``."""
    loaded = {x["table_name"]: x["rows_appended"] for x in fetch_and_load(
        spark, run_id, as_of, cities, rate_transport, forecast_transport, landing_path, currency_path, weather_path,
        quarantine_path, days, load).collect()}
    rates, forecasts = (numbered(x, run_id) for x in run_requests(spark, as_of, cities, days))
    rate_payloads = landed_answers(spark, landing_path + "/rate_payloads", RATE_PAYLOAD_DDL, run_id)
    statuses = landed_answers(spark, landing_path + "/forecast_payloads", FORECAST_PAYLOAD_DDL, run_id).select("payload_id", "http_status")
    # A table takes all rows of a run or none. A forecast response gives the one row of its turn.
    quoted = rate_rows(parse_rates(rate_payloads)).groupBy("payload_id").agg(F.count("*").alias("quotes"))
    added = F.coalesce("quotes", F.lit(0)) if loaded["currency_data"] else F.lit(0)
    asked = (rates.join(rate_payloads.select("payload_id", "http_status"), "payload_id").join(quoted, "payload_id", "left")
             .select(F.lit("rates").alias("feed"), "query", F.datediff(F.lit(as_of), "requested_date").alias("day_offset"),
                     "http_status", added.cast("bigint").alias("rows_appended")))
    return asked.unionByName(forecasts.join(statuses, "payload_id").select(
        F.lit("forecasts").alias("feed"), "query", F.col("turn").alias("day_offset"), "http_status",
        F.lit(int(loaded["weather_data"] > 0)).cast("bigint").alias("rows_appended")))


def resume_load_report(spark: SparkSession, run_id: int, as_of: dt.date, cities: DataFrame, rate_transport: Transport,
                       forecast_transport: Transport, landing_path: str, currency_path: str, weather_path: str,
                       quarantine_path: str | None = None, days: int = 2) -> DataFrame:
    """Finish a load that broke off anywhere, and report on every request, with ``sent_on_resume``.

    Only requests without a landed answer are sent. What the first attempt has
    appended is not appended again, provided that it was started by this
    function too; so it also serves to start a load.
    """
    configure(spark)
    rates, forecasts = (numbered(x, run_id) for x in run_requests(spark, as_of, cities, days))
    sent_path = fresh_path(spark, "sent")
    for feed, requests, ddl in (("rates", rates, RATE_PAYLOAD_DDL), ("forecasts", forecasts, FORECAST_PAYLOAD_DDL)):
        finish_appends(spark, f"{landing_path}/{feed[:-1]}_payloads")
        unanswered(spark, requests, f"{landing_path}/{feed[:-1]}_payloads", ddl, run_id).select(
            F.lit(feed).alias("feed"), "query", F.col("turn") if feed == "forecasts" else F.datediff(F.lit(as_of), "requested_date")
            .alias("turn"), F.lit(True).alias("sent")).write.mode("append").parquet(sent_path)
    report = fetch_load_report(spark, run_id, as_of, cities, rate_transport, forecast_transport, landing_path, currency_path, weather_path,
                               quarantine_path, days, f"run-{run_id}")
    sent = spark.read.schema("feed string, query string, turn int, sent boolean").parquet(sent_path).withColumnRenamed("turn", "day_offset")
    return report.join(sent, ["feed", "query", "day_offset"], "left").select(
        "feed", "query", "day_offset", F.coalesce("sent", F.lit(False)).alias("sent_on_resume"), "http_status", "rows_appended")

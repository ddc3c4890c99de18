"""Feed ingest jobs over landed responses: one run, every run, audits and coverage.

The landed tables (``rate_payloads``, ``forecast_payloads``) hold one row per
request with the raw body; these jobs reprocess them without calling the
services again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.time import cast_date
from feedmart.operators import payloads as P
from feedmart.operators.quality import WEATHER_COLUMNS, flag_rows, quarantine, weather_violations


def rates_flatten_all(rate_payloads: DataFrame) -> DataFrame:
    """Every usable rate response as one row per payload and currency."""
    return P.rate_rows(P.parse_rates(rate_payloads))


def forecasts_flatten_all(forecast_payloads: DataFrame) -> DataFrame:
    """Every usable forecast response as one row per payload and requested forecast day."""
    return P.forecast_rows(P.parse_forecasts(forecast_payloads))


def rate_payload_audit(rate_payloads: DataFrame) -> DataFrame:
    return P.rate_audit(P.parse_rates(rate_payloads))


def forecast_payload_audit(forecast_payloads: DataFrame) -> DataFrame:
    return P.forecast_audit(P.parse_forecasts(forecast_payloads))


def set_aside(spark: SparkSession, parsed: DataFrame, rejected, quarantine_path: str | None) -> DataFrame:
    """With a quarantine folder: stage the parsed compact rows, write the rejected payloads with their
    reason below the folder, and return the staged rows (so bodies are parsed once). Without one,
    return ``parsed`` unchanged."""
    if quarantine_path is None:
        return parsed
    parsed.write.mode("overwrite").parquet(quarantine_path + "/parsed")
    staged = spark.read.parquet(quarantine_path + "/parsed")
    rejected(staged).write.mode("overwrite").parquet(quarantine_path + "/rejected")
    return staged


def rates_ingest_all_runs(rate_payloads: DataFrame, spark: SparkSession | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """The one-run rate ingest applied to every run at once, each run tagged.

    With ``quarantine_path`` the bad payloads that discard their runs are set
    aside there with their reason.
    """
    parsed = set_aside(spark, P.parse_rates(rate_payloads), P.rejected_rate_payloads, quarantine_path)
    return P.rate_rows_of_usable_runs(parsed)


def forecast_ingest_all_runs(forecast_payloads: DataFrame, spark: SparkSession | None = None,
                             quarantine_path: str | None = None) -> DataFrame:
    """The one-run forecast ingest applied to every run at once, each run tagged.

    With ``quarantine_path`` the payloads that discard their runs are set
    aside there with their reason.
    """
    parsed = set_aside(spark, P.parse_forecasts(forecast_payloads), P.rejected_forecast_payloads, quarantine_path)
    return P.forecast_rows_of_usable_runs(parsed)


def rates_ingest(rate_payloads: DataFrame, run_id: int, spark: SparkSession | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """One run's daily RUB and EUR rates, sorted by date; empty when the run holds a bad payload.

    The run filter reaches the Parquet scan, so only that run's bodies are parsed.
    """
    one_run = rate_payloads.where(F.col("run_id") == F.lit(run_id))
    rows = rates_ingest_all_runs(one_run, spark, quarantine_path)
    return rows.select("date", "currency", "rate_to_USD").orderBy("date", "currency")


def forecast_ingest(forecast_payloads: DataFrame, run_id: int, spark: SparkSession | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """One run's forecasts, one row per watched city and forecast day, sorted by city (NULL names last).

    With ``quarantine_path`` the cities and day offsets that no response
    answers are written to its folder ``missing``.
    """
    one_run = forecast_payloads.where(F.col("run_id") == F.lit(run_id))
    rows = forecast_ingest_all_runs(one_run, spark, quarantine_path)
    if quarantine_path is not None:
        staged = spark.read.parquet(quarantine_path + "/parsed")
        P.forecast_coverage(staged).where(F.col("status") == "missing").drop("status").write.mode("overwrite").parquet(
            quarantine_path + "/missing")
    return rows.select(*P.FORECAST_ROW_COLUMNS).orderBy(F.col("city").asc_nulls_last(), F.col("forecast_date").asc_nulls_last())


def rejected_rates(rate_payloads: DataFrame, run_id: int | None = None) -> DataFrame:
    """Bad rate payloads with their reason (of one run, or of all runs)."""
    if run_id is not None:
        rate_payloads = rate_payloads.where(F.col("run_id") == F.lit(run_id))
    return P.rejected_rate_payloads(P.parse_rates(rate_payloads))


def rejected_forecasts(forecast_payloads: DataFrame, run_id: int | None = None) -> DataFrame:
    """Forecast payloads that discard their run, with their reason."""
    if run_id is not None:
        forecast_payloads = forecast_payloads.where(F.col("run_id") == F.lit(run_id))
    return P.rejected_forecast_payloads(P.parse_forecasts(forecast_payloads))


def rate_window_coverage(rate_payloads: DataFrame) -> DataFrame:
    return P.rate_window_coverage(P.parse_rates(rate_payloads))


def forecast_coverage(forecast_payloads: DataFrame) -> DataFrame:
    return P.forecast_coverage(P.parse_forecasts(forecast_payloads))


def weather_constraint_check(forecast_payloads: DataFrame, spark: SparkSession | None = None,
                             quarantine_path: str | None = None) -> DataFrame:
    """Rule violations of every flattened forecast row, before it would be appended.

    With ``quarantine_path`` the flattened rows are staged once there and the
    offending rows are written below it with the rules they break.
    """
    rows = forecasts_flatten_all(forecast_payloads)
    if quarantine_path is not None:
        rows.write.mode("overwrite").parquet(quarantine_path + "/rows")
        rows = spark.read.parquet(quarantine_path + "/rows")
        flagged = flag_rows(rows, WEATHER_COLUMNS, ["current_temp_c", "forecast_temp_c", "wind_speed_kph"],
                            ["city", "country", "condition"])
        quarantine(flagged, quarantine_path + "/rejected")
    return weather_violations(rows).select("payload_id", F.col("day_offset").cast("int"), "column_name", "rule")


def forecast_accuracy(forecast_payloads: DataFrame) -> DataFrame:
    """Per request city and days ahead: how far forecast highs lay from the highest temperature observed.

    The temperatures that responses report as current stand for the weather
    of their day. Observations and forecasts are put under the day they speak
    of and counted by value first, so bodies are parsed once and a city that is
    asked very often leaves few rows per day.
    """
    seen_on = cast_date(F.col("local_time"))
    told = F.array(
        F.struct(seen_on.alias("day"), F.lit(None).cast("int").alias("lead_days"), F.col("current_temp_c").alias("seen"),
                 F.lit(None).cast("double").alias("forecast")),
        F.struct(F.col("forecast_date").alias("day"), F.datediff("forecast_date", seen_on).alias("lead_days"),
                 F.lit(None).cast("double").alias("seen"), F.col("forecast_temp_c").alias("forecast")))
    values = (forecasts_flatten_all(forecast_payloads).select("request_city", F.inline(told)).where("day is not null")
              .groupBy("request_city", "day", "lead_days", "forecast").agg(F.max("seen").alias("seen"), F.count("*").alias("n")))
    high = F.max("seen").over(Window.partitionBy("request_city", "day"))
    scored = values.withColumn("high", high).where("high is not null and forecast is not null and lead_days is not null")
    return scored.groupBy("request_city", "lead_days").agg(
        F.sum("n").alias("forecasts"),
        F.sum(F.when(F.col("forecast") > F.col("high"), F.col("n")).otherwise(0)).alias("too_high"),
        (F.sum(F.abs(F.col("forecast") - F.col("high")) * F.col("n")) / F.sum("n")).alias("mean_abs_error"))


# Reference SQL (DuckDB JSON functions, an independent parser) for the rate
# payload classification and flattening.
RATE_STATUS_SQL = """
WITH p AS (SELECT DISTINCT payload_id, run_id, requested_date, fetched_at, body FROM rate_payloads),
c AS (
  SELECT *, CASE
    WHEN body IS NULL THEN 'no_response'
    WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
    WHEN json_extract(body, '$.quotes') IS NULL OR json_type(body, '$.quotes') = 'NULL' THEN 'no_quotes'
    WHEN json_extract(body, '$.quotes.USDRUB') IS NULL OR json_type(body, '$.quotes.USDRUB') = 'NULL'
      OR json_extract(body, '$.quotes.USDEUR') IS NULL OR json_type(body, '$.quotes.USDEUR') = 'NULL' THEN 'missing_pair'
    WHEN coalesce(json_type(body, '$.quotes.USDRUB.start_rate'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      OR coalesce(json_type(body, '$.quotes.USDEUR.start_rate'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_rate'
    ELSE 'ok' END AS status
  FROM p)
"""

RATE_PAYLOAD_AUDIT_SQL = RATE_STATUS_SQL + """
SELECT payload_id, run_id, requested_date, status,
       bool_and(status NOT IN ('no_response', 'not_json', 'missing_pair', 'bad_rate')) OVER (PARTITION BY run_id) AS run_usable
FROM c
"""

RATES_FLATTEN_ALL_SQL = RATE_STATUS_SQL + """
SELECT payload_id, run_id, requested_date AS currency_date, cur AS currency,
       CAST(json_extract(body, '$.quotes.USD' || cur || '.start_rate') AS DOUBLE) AS rate_to_USD, fetched_at
FROM c, (VALUES ('RUB'), ('EUR')) v(cur)
WHERE status = 'ok'
"""

RATES_INGEST_ALL_RUNS_SQL = RATE_STATUS_SQL + """
, r AS (SELECT *, bool_and(status NOT IN ('no_response', 'not_json', 'missing_pair', 'bad_rate'))
                  OVER (PARTITION BY run_id) AS run_usable FROM c)
SELECT run_id, requested_date AS date, cur AS currency,
       CAST(json_extract(body, '$.quotes.USD' || cur || '.start_rate') AS DOUBLE) AS rate_to_USD
FROM r, (VALUES ('RUB'), ('EUR')) v(cur)
WHERE status = 'ok' AND run_usable
"""

RATE_WINDOW_COVERAGE_SQL = RATE_STATUS_SQL + """
, runs AS (SELECT run_id, MAX(requested_date) AS as_of FROM c GROUP BY run_id),
grid AS (SELECT run_id, CAST(unnest(generate_series(as_of - INTERVAL 30 DAY, as_of, INTERVAL 1 DAY)) AS DATE) AS request_date FROM runs),
best AS (SELECT run_id, requested_date, MAX(CASE WHEN status = 'ok' THEN 3
          WHEN status IN ('no_response', 'not_json', 'missing_pair', 'bad_rate') THEN 2 ELSE 1 END) AS r
         FROM c GROUP BY ALL)
SELECT g.run_id, g.request_date,
       CASE r WHEN 3 THEN 'usable' WHEN 2 THEN 'bad' WHEN 1 THEN 'skipped' ELSE 'missing' END AS status
FROM grid g LEFT JOIN best b ON b.run_id = g.run_id AND b.requested_date = g.request_date
"""


def rate_revisions(rate_payloads: DataFrame) -> DataFrame:
    """Per day and currency: how often its rate was fetched, how many values it took, first and latest.

    Every load refetches its whole 31-day window, so a day's rate is fetched
    many times and the service sometimes revises it. One grouped aggregate
    over the flattened rows (partial aggregation map-side); first and latest
    follow fetch time, then payload_id.
    """
    rows = rates_flatten_all(rate_payloads)
    order = F.struct("fetched_at", "payload_id")
    return rows.groupBy("currency_date", "currency").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("rate_to_USD").alias("distinct_rates"),
        F.min_by("rate_to_USD", order).alias("first_rate"),
        F.max_by("rate_to_USD", order).alias("latest_rate"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("latest_fetched_at"),
    ).select("currency_date", "currency", "fetches", "distinct_rates", "first_rate", "latest_rate",
             "first_fetched_at", "latest_fetched_at", (F.col("distinct_rates") > 1).alias("revised"))


# Reference SQL (DuckDB) for the per-day rate revision summary.
RATE_REVISIONS_SQL = "WITH flat AS (" + RATES_FLATTEN_ALL_SQL + """)
SELECT currency_date, currency, COUNT(*) AS fetches, COUNT(DISTINCT rate_to_USD) AS distinct_rates,
       arg_min_null(rate_to_USD, (fetched_at, payload_id)) AS first_rate,
       arg_max_null(rate_to_USD, (fetched_at, payload_id)) AS latest_rate,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS latest_fetched_at,
       COUNT(DISTINCT rate_to_USD) > 1 AS revised
FROM flat GROUP BY currency_date, currency
"""


def forecast_latest(forecast_payloads: DataFrame) -> DataFrame:
    """Per responding city and forecast date: the newest forecast among all usable landed payloads.

    A city's day is forecast again by every later run, so the newest fetch
    (then the highest payload_id) gives the current view; the first fetch
    shows how far the forecast moved. One grouped aggregate with map-side
    partial aggregation; a heavily watched city is combined before the shuffle.
    """
    parsed = P.distinct_payloads(P.parse_forecasts(forecast_payloads))
    rows = parsed.select(
        "payload_id", "fetched_at", "city", "country",
        F.explode(P.usable_only("entries")).alias("e"),
    )
    order = F.struct("fetched_at", "payload_id")
    values = F.struct("country", F.col("e.forecast_temp_c").alias("temp"),
                      F.col("e.wind_speed_kph").alias("wind"), F.col("e.condition").alias("condition"))
    latest = rows.groupBy("city", F.col("e.forecast_date").alias("forecast_date")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max("fetched_at").alias("latest_fetched_at"),
        F.max_by(values, order).alias("last"),
        F.min_by(F.col("e.forecast_temp_c"), order).alias("first_forecast_temp_c"),
    )
    return latest.select(
        "city", "forecast_date", "fetches", "latest_fetched_at",
        F.col("last.country").alias("country"), F.col("last.temp").alias("forecast_temp_c"),
        F.col("last.wind").alias("wind_speed_kph"), F.col("last.condition").alias("condition"),
        "first_forecast_temp_c",
    )


# Reference SQL (DuckDB JSON functions) for the forecast payload classification and flattening.
FORECAST_STATUS_SQL = """
WITH p AS (SELECT DISTINCT payload_id, run_id, request_city, days_requested, fetched_at, body FROM forecast_payloads),
c AS (
  SELECT *, CASE
    WHEN body IS NULL THEN 'no_response'
    WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
    WHEN json_extract(body, '$.error') IS NOT NULL OR json_extract(body, '$.location') IS NULL
      OR json_type(body, '$.location') = 'NULL' THEN 'api_error'
    WHEN json_extract(body, '$.location.name') IS NULL OR json_extract(body, '$.location.country') IS NULL
      OR json_extract(body, '$.location.localtime') IS NULL
      OR json_extract(body, '$.current') IS NULL OR json_type(body, '$.current') = 'NULL'
      OR coalesce(json_type(body, '$.forecast.forecastday'), 'NULL') <> 'ARRAY'
      OR list_bool_or(list_transform(range(CAST(least(days_requested, json_array_length(body, '$.forecast.forecastday')) AS BIGINT)),
           lambda k: json_extract(body, '$.forecast.forecastday[' || k || '].date') IS NULL
             OR coalesce(json_type(body, '$.forecast.forecastday[' || k || '].day'), 'NULL') = 'NULL'
             OR coalesce(json_type(body, '$.forecast.forecastday[' || k || '].day.condition'), 'NULL') = 'NULL'))
      THEN 'missing_field'
    WHEN json_array_length(body, '$.forecast.forecastday') < days_requested THEN 'short_forecast'
    ELSE 'ok' END AS status
  FROM p)
"""

FORECAST_PAYLOAD_AUDIT_SQL = FORECAST_STATUS_SQL + """
SELECT payload_id, run_id, request_city, status, bool_and(status = 'ok') OVER (PARTITION BY run_id) AS run_usable FROM c
"""

FORECASTS_FLATTEN_ALL_SQL = FORECAST_STATUS_SQL + """
, e AS (SELECT c.*, unnest(range(CAST(days_requested AS BIGINT))) AS k FROM c WHERE status = 'ok')
SELECT payload_id, run_id, request_city, CAST(k AS INTEGER) AS day_offset,
  json_extract_string(body, '$.location.name') AS city, json_extract_string(body, '$.location.country') AS country,
  strptime(json_extract_string(body, '$.location.localtime'), '%Y-%m-%d %-H:%M') AS local_time,
  TRY_CAST(json_extract(body, '$.current.temp_c') AS DOUBLE) AS current_temp_c,
  TRY_CAST(json_extract_string(body, '$.forecast.forecastday[' || k || '].date') AS DATE) AS forecast_date,
  TRY_CAST(json_extract(body, '$.forecast.forecastday[' || k || '].day.maxtemp_c') AS DOUBLE) AS forecast_temp_c,
  TRY_CAST(json_extract(body, '$.forecast.forecastday[' || k || '].day.maxwind_kph') AS DOUBLE) AS wind_speed_kph,
  json_extract_string(body, '$.forecast.forecastday[' || k || '].day.condition.text') AS condition
FROM e
"""

WEATHER_CONSTRAINT_CHECK_SQL = "WITH f AS (" + FORECASTS_FLATTEN_ALL_SQL + """)
SELECT DISTINCT payload_id, day_offset, column_name, rule FROM (
  SELECT payload_id, day_offset, unnest(['city', 'country', 'local_time', 'current_temp_c', 'forecast_date',
         'forecast_temp_c', 'wind_speed_kph', 'condition']) AS column_name,
         unnest([city IS NULL, country IS NULL, local_time IS NULL, current_temp_c IS NULL, forecast_date IS NULL,
                 forecast_temp_c IS NULL, wind_speed_kph IS NULL, condition IS NULL]) AS hit, 'null' AS rule FROM f
  UNION ALL
  SELECT payload_id, day_offset, unnest(['current_temp_c', 'forecast_temp_c', 'wind_speed_kph']),
         unnest([isnan(current_temp_c), isnan(forecast_temp_c), isnan(wind_speed_kph)]), 'nan' FROM f
  UNION ALL
  SELECT payload_id, day_offset, unnest(['city', 'country', 'condition']),
         unnest([length(city) > 50, length(country) > 50, length(condition) > 50]), 'too_long' FROM f)
WHERE hit
"""

FORECAST_RANKED_SQL = FORECAST_STATUS_SQL + """
, r AS (SELECT c.*, row_number() OVER (PARTITION BY run_id, request_city ORDER BY fetched_at, payload_id) - 1 AS k,
               bool_and(status = 'ok') OVER (PARTITION BY run_id) AS run_ok FROM c)
"""

FORECAST_INGEST_ALL_RUNS_SQL = FORECAST_RANKED_SQL + """
SELECT run_id,
  json_extract_string(body, '$.location.name') AS city, json_extract_string(body, '$.location.country') AS country,
  strptime(json_extract_string(body, '$.location.localtime'), '%Y-%m-%d %-H:%M') AS local_time,
  TRY_CAST(json_extract(body, '$.current.temp_c') AS DOUBLE) AS current_temp_c,
  TRY_CAST(json_extract_string(body, '$.forecast.forecastday[' || k || '].date') AS DATE) AS forecast_date,
  TRY_CAST(json_extract(body, '$.forecast.forecastday[' || k || '].day.maxtemp_c') AS DOUBLE) AS forecast_temp_c,
  TRY_CAST(json_extract(body, '$.forecast.forecastday[' || k || '].day.maxwind_kph') AS DOUBLE) AS wind_speed_kph,
  json_extract_string(body, '$.forecast.forecastday[' || k || '].day.condition.text') AS condition
FROM r WHERE run_ok AND k < days_requested
"""

FORECAST_COVERAGE_SQL = FORECAST_RANKED_SQL + """
, runs AS (SELECT run_id, MAX(days_requested) AS n FROM c GROUP BY run_id),
grid AS (SELECT DISTINCT c.run_id, c.request_city, unnest(range(CAST(runs.n AS BIGINT))) AS k
         FROM c JOIN runs USING (run_id))
SELECT g.run_id, g.request_city, CAST(g.k AS INTEGER) AS day_offset, coalesce(r.status, 'missing') AS status
FROM grid g LEFT JOIN r ON r.run_id = g.run_id AND r.request_city = g.request_city AND r.k = g.k
"""

FORECAST_LATEST_SQL = FORECAST_STATUS_SQL + """
, e AS (SELECT c.*, unnest(range(CAST(days_requested AS BIGINT))) AS k FROM c WHERE status = 'ok'),
f AS (
  SELECT payload_id, fetched_at, json_extract_string(body, '$.location.name') AS city,
    json_extract_string(body, '$.location.country') AS country,
    TRY_CAST(json_extract_string(body, '$.forecast.forecastday[' || k || '].date') AS DATE) AS forecast_date,
    TRY_CAST(json_extract(body, '$.forecast.forecastday[' || k || '].day.maxtemp_c') AS DOUBLE) AS temp,
    TRY_CAST(json_extract(body, '$.forecast.forecastday[' || k || '].day.maxwind_kph') AS DOUBLE) AS wind,
    json_extract_string(body, '$.forecast.forecastday[' || k || '].day.condition.text') AS condition
  FROM e)
SELECT city, forecast_date, COUNT(*) AS fetches, MAX(fetched_at) AS latest_fetched_at,
  arg_max_null(country, (fetched_at, payload_id)) AS country, arg_max_null(temp, (fetched_at, payload_id)) AS forecast_temp_c,
  arg_max_null(wind, (fetched_at, payload_id)) AS wind_speed_kph, arg_max_null(condition, (fetched_at, payload_id)) AS condition,
  arg_min_null(temp, (fetched_at, payload_id)) AS first_forecast_temp_c
FROM f GROUP BY city, forecast_date
"""

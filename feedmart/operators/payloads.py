"""Turning landed API responses into rows: classification, flattening and run-level discards.

Every body is parsed once, map-side, into a compact row (status plus the few
fields used); repeated deliveries of a payload are removed afterwards on these
compact rows, so raw bodies never cross a shuffle. A load run is all or
nothing: one bad response discards every row of its run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.json import as_type, is_number, member, parse_json_object, present
from feedmart.functions.time import cast_date, minute_timestamp

WATCHED_CURRENCIES = ("RUB", "EUR")
RATE_BAD_STATUSES = ("no_response", "not_json", "missing_pair", "bad_rate")

# ---------------------------------------------------------------- rates


def rate_status(body: Column, v: Column, currencies: Sequence[str] = WATCHED_CURRENCIES) -> Column:
    """Classify a rate response (``v`` is its parsed body): no_response, not_json, no_quotes, missing_pair,
    bad_rate or ok."""
    quotes = v["quotes"]
    pairs = [member(quotes, f"$.USD{c}") for c in currencies]
    rates = [member(quotes, f"$.USD{c}.start_rate") for c in currencies]
    any_missing_pair = F.lit(False)
    for p in pairs:
        any_missing_pair = any_missing_pair | ~F.coalesce(present(p), F.lit(False))
    any_bad_rate = F.lit(False)
    for r in rates:
        any_bad_rate = any_bad_rate | ~F.coalesce(is_number(r), F.lit(False))
    return (
        F.when(body.isNull(), "no_response")
        .when(v.isNull(), "not_json")
        .when(~F.coalesce(present(quotes), F.lit(False)), "no_quotes")
        .when(any_missing_pair, "missing_pair")
        .when(any_bad_rate, "bad_rate")
        .otherwise("ok")
    )


def parse_rates(payloads: DataFrame, currencies: Sequence[str] = WATCHED_CURRENCIES) -> DataFrame:
    """One compact row per landed rate row: ids, dates, status and the quoted rates (for 'ok' ones).

    The body is parsed once, in its own projection, and every field is read
    from the parsed value.
    """
    parsed = payloads.select("payload_id", "run_id", "requested_date", "fetched_at", "body",
                             parse_json_object(F.col("body"), "quotes variant").alias("v"))
    v = F.col("v")
    quoted = F.array(*[
        F.struct(F.lit(c).alias("currency"), as_type(v["quotes"], f"$.USD{c}.start_rate", "double").alias("rate"))
        for c in currencies
    ])
    return parsed.select(
        "payload_id", "run_id", "requested_date", "fetched_at",
        rate_status(F.col("body"), v, currencies).alias("status"),
        quoted.alias("quotes"),
    )


def distinct_payloads(parsed: DataFrame) -> DataFrame:
    """One row per payload_id.

    Repeated deliveries are identical copies, so their parsed rows are equal
    and a hash-based distinct on the compact row removes them (map-side first).
    """
    return parsed.distinct()


def usable_only(values: str) -> Column:
    """The array column ``values`` for 'ok' payloads, NULL otherwise, so exploding it keeps usable rows only.

    Used instead of a filter on ``status``: a filter would be pushed below the
    projection that parses the body and re-evaluate the parse inside it.
    """
    return F.when(F.col("status") == "ok", F.col(values))


def with_run_usable(rows: DataFrame, bad: Column) -> DataFrame:
    """Add ``run_usable``: no row of the same run satisfies ``bad``.

    The per-run flag is a grouped aggregate (one row per run); adaptive
    execution broadcasts it back when small and splits a hot run otherwise.
    Both sides carry the same (always true) ``run_id`` filter, so their plans
    are identical below the shuffle and Spark reuses it: bodies are parsed once.
    """
    rows = rows.where(F.col("run_id").isNotNull())
    runs = rows.groupBy("run_id").agg((F.sum(bad.cast("int")) == 0).alias("run_usable"))
    return rows.join(runs, "run_id", "left")


def rate_audit(parsed: DataFrame) -> DataFrame:
    """Per distinct payload: its status and whether its run survives the whole-run discard rule."""
    once = distinct_payloads(parsed.drop("quotes"))
    return with_run_usable(once, F.col("status").isin(list(RATE_BAD_STATUSES))).select(
        "payload_id", "run_id", "requested_date", "status", "run_usable")


def rate_rows(parsed: DataFrame) -> DataFrame:
    """One row per usable payload and currency, whatever the rest of its run holds."""
    return (
        parsed.select("payload_id", "run_id", "requested_date", "fetched_at", F.explode(usable_only("quotes")).alias("q"))
        .select("payload_id", "run_id", F.col("requested_date").alias("currency_date"),
                F.col("q.currency").alias("currency"), F.col("q.rate").alias("rate_to_USD"), "fetched_at")
        .dropDuplicates(["payload_id", "currency"])
    )


def rate_rows_of_usable_runs(parsed: DataFrame) -> DataFrame:
    """Rate rows of runs holding no bad payload, tagged with their run (the whole-run discard rule)."""
    once = distinct_payloads(parsed)
    flagged = with_run_usable(once, F.col("status").isin(list(RATE_BAD_STATUSES)))
    quotes = F.when(F.col("run_usable"), usable_only("quotes"))
    return flagged.select("run_id", "requested_date", F.explode(quotes).alias("q")).select(
        "run_id", F.col("requested_date").alias("date"), F.col("q.currency").alias("currency"),
        F.col("q.rate").alias("rate_to_USD"))


def rejected_rate_payloads(parsed: DataFrame) -> DataFrame:
    """The bad payloads (with their reason) that make their run be discarded."""
    once = distinct_payloads(parsed.drop("quotes"))
    return once.where(F.col("status").isin(list(RATE_BAD_STATUSES))).select(
        "payload_id", "run_id", "requested_date", F.col("status").alias("reason"))


def rate_window_coverage(parsed: DataFrame, window_days: int = 31) -> DataFrame:
    """Per run and day of its trailing window: usable, bad, skipped or missing.

    A run's date is its latest requested date; the grid of days is generated
    per run (bounded by the window length) and matched to the run's payloads.
    """
    once = distinct_payloads(parsed.drop("quotes"))
    rank = (
        F.when(F.col("status") == "ok", 3)
        .when(F.col("status").isin(list(RATE_BAD_STATUSES)), 2)
        .when(F.col("status") == "no_quotes", 1)
    )
    per_day = once.groupBy("run_id", F.col("requested_date").alias("request_date")).agg(F.max(rank).alias("rank"))
    runs = once.groupBy("run_id").agg(F.max("requested_date").alias("as_of"))
    grid = runs.select("run_id", F.explode(F.sequence(F.date_sub("as_of", window_days - 1), F.col("as_of")))
                       .alias("request_date"))
    return grid.join(per_day, ["run_id", "request_date"], "left").select(
        "run_id", "request_date",
        F.when(F.col("rank") == 3, "usable").when(F.col("rank") == 2, "bad")
        .when(F.col("rank") == 1, "skipped").otherwise("missing").alias("status"),
    )

# ---------------------------------------------------------------- forecasts


def forecast_status(body: Column, v: Column, entries: Column, days: Column) -> Column:
    """Classify a forecast response (``v`` its parsed body, ``entries`` its forecast days):
    no_response, not_json, api_error, missing_field, short_forecast or ok."""
    location = v["location"]
    first_n = F.slice(F.coalesce(entries, F.array().cast("array<variant>")), 1, F.greatest(days, F.lit(1)))

    def lacks(e: Column) -> Column:
        return (
            member(e, "$.date").isNull()
            | ~F.coalesce(present(member(e, "$.day")), F.lit(False))
            | ~F.coalesce(present(member(e, "$.day.condition")), F.lit(False))
        )

    missing = (
        member(location, "$.name").isNull()
        | member(location, "$.country").isNull()
        | member(location, "$.localtime").isNull()
        | ~F.coalesce(present(v["current"]), F.lit(False))
        | entries.isNull()
        | F.exists(first_n, lacks)
    )
    return (
        F.when(body.isNull(), "no_response")
        .when(v.isNull(), "not_json")
        .when(v["error"].isNotNull() | ~F.coalesce(present(location), F.lit(False)), "api_error")
        .when(missing, "missing_field")
        .when(F.size(entries) < days, "short_forecast")
        .otherwise("ok")
    )


def parse_forecasts(payloads: DataFrame) -> DataFrame:
    """One compact row per landed forecast row: ids, status, location fields and its first N entries.

    The body is parsed once, in its own projection; later projections read
    fields from the parsed value.
    """
    ids = ["payload_id", "run_id", "request_city", "days_requested", "fetched_at"]
    parsed = payloads.select(*ids, "body", parse_json_object(
        F.col("body"), "location variant, current variant, error variant, forecast struct<forecastday: array<variant>>")
        .alias("v")).select(*ids, "body", "v", F.col("v.forecast.forecastday").alias("days"))
    v, entries = F.col("v"), F.col("days")
    first_n = F.slice(F.coalesce(entries, F.array().cast("array<variant>")), 1,
                      F.greatest(F.col("days_requested"), F.lit(1)))
    entry = F.transform(first_n, lambda e: F.struct(
        cast_date(as_type(e, "$.date", "string")).alias("forecast_date"),
        as_type(e, "$.day.maxtemp_c", "double").alias("forecast_temp_c"),
        as_type(e, "$.day.maxwind_kph", "double").alias("wind_speed_kph"),
        as_type(e, "$.day.condition.text", "string").alias("condition"),
    ))
    return parsed.select(
        *ids,
        forecast_status(F.col("body"), v, entries, F.col("days_requested")).alias("status"),
        as_type(v["location"], "$.name", "string").alias("city"),
        as_type(v["location"], "$.country", "string").alias("country"),
        minute_timestamp(as_type(v["location"], "$.localtime", "string")).alias("local_time"),
        as_type(v["current"], "$.temp_c", "double").alias("current_temp_c"),
        entry.alias("entries"),
    )


FORECAST_ROW_COLUMNS = ["city", "country", "local_time", "current_temp_c", "forecast_date",
                        "forecast_temp_c", "wind_speed_kph", "condition"]


def _entry_columns(entry: Column) -> list[Column]:
    return [
        "city", "country", "local_time", "current_temp_c",
        entry["forecast_date"].alias("forecast_date"),
        entry["forecast_temp_c"].alias("forecast_temp_c"),
        entry["wind_speed_kph"].alias("wind_speed_kph"),
        entry["condition"].alias("condition"),
    ]


def forecast_audit(parsed: DataFrame) -> DataFrame:
    """Per distinct payload: its status and whether every payload of its run is 'ok'."""
    once = distinct_payloads(parsed.drop("entries"))
    return with_run_usable(once, F.col("status") != "ok").select(
        "payload_id", "run_id", "request_city", "status", "run_usable")


def forecast_rows(parsed: DataFrame) -> DataFrame:
    """One row per usable payload and requested forecast day (day_offset 0..N-1)."""
    exploded = distinct_payloads(parsed).select(
        "payload_id", "run_id", "request_city", "city", "country", "local_time", "current_temp_c",
        F.posexplode(usable_only("entries")).alias("day_offset", "e"),
    )
    return exploded.select("payload_id", "run_id", "request_city", F.col("day_offset").cast("int"),
                           *_entry_columns(F.col("e")))


def first_payloads(parsed: DataFrame, depth: int) -> DataFrame:
    """``(payload_id, k)`` for the first ``depth`` distinct payloads of each run and request city.

    Payloads are ordered by fetch time, then payload_id. Ranks are limited, so
    Spark keeps only the first ones of each run and city before it shuffles.
    """
    keys = parsed.select("run_id", "request_city", "fetched_at", "payload_id").distinct()
    rank = F.row_number().over(Window.partitionBy("run_id", "request_city").orderBy("fetched_at", "payload_id"))
    return keys.withColumn("rank", rank).where(F.col("rank") <= depth).select("payload_id", (F.col("rank") - 1).alias("k"))


def request_depth(parsed: DataFrame) -> int:
    """The largest number of forecast days any payload asks for (a one-column aggregate)."""
    row = parsed.agg(F.max("days_requested").alias("n")).first()
    return int(row["n"]) if row and row["n"] is not None else 0


def ranked_forecast_payloads(parsed: DataFrame, depth: int | None = None) -> DataFrame:
    """Distinct payloads with ``k``: 0, 1, ... for the first ``depth`` payloads of each run and request city.

    The k-th payload of a city supplies its forecast day k; payloads beyond
    ``depth`` (the largest days_requested by default) get no ``k``.
    """
    once = distinct_payloads(parsed)
    depth = request_depth(parsed) if depth is None else depth
    if depth <= 0:
        return once.withColumn("k", F.lit(None).cast("int"))
    return once.join(first_payloads(parsed, depth), "payload_id", "left").withColumn("k", F.col("k").cast("int"))


def forecast_rows_of_usable_runs(parsed: DataFrame) -> DataFrame:
    """Per run whose payloads are all 'ok': each city's k-th payload gives its entry k, k below N."""
    ranked = with_run_usable(ranked_forecast_payloads(parsed), F.col("status") != "ok")
    picked = ranked.where(F.col("run_usable") & (F.col("k") < F.col("days_requested")))
    return picked.select("run_id", *_entry_columns(F.get(F.col("entries"), F.col("k"))))


def rejected_forecast_payloads(parsed: DataFrame) -> DataFrame:
    """The payloads (with their reason) that make their run be discarded."""
    once = distinct_payloads(parsed.drop("entries"))
    return once.where(F.col("status") != "ok").select(
        "payload_id", "run_id", "request_city", F.col("status").alias("reason"))


def forecast_coverage(parsed: DataFrame) -> DataFrame:
    """Per run, request city and day offset below N: the status of the payload that decides it, or 'missing'."""
    ranked = ranked_forecast_payloads(parsed.drop("entries"))
    runs = ranked.groupBy("run_id").agg(F.max("days_requested").alias("n"))
    cities = ranked.select("run_id", "request_city").distinct()
    grid = cities.join(runs, "run_id").select(
        "run_id", "request_city", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("day_offset"))
    picked = ranked.select("run_id", "request_city", F.col("k").alias("day_offset"), "status")
    return grid.join(picked, ["run_id", "request_city", "day_offset"], "left").select(
        "run_id", "request_city", F.col("day_offset").cast("int"),
        F.coalesce(F.col("status"), F.lit("missing")).alias("status"))

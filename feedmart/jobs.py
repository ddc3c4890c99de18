"""Runnable jobs: each takes a session and the folder holding the stored tables.

These wire the stored tables to the library's operators with the schedule's
default parameters, write their outputs below the session's shared folder
(``spark.checkpoint.dir``), and return the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import keys as key_ops
from feedmart.operators import quality as quality_ops
from feedmart.operators import signals as signal_ops
from feedmart.operators.shapes import payload_shape_changes as payload_shapes
from feedmart.plans import files as file_plans
from feedmart.plans import ingest as ingest_plans
from feedmart.plans import loads as load_plans
from feedmart.plans import mart as mart_plans
from feedmart.session import configure, fresh_path
from feedmart.sources import files as file_sources
from feedmart.sources.tables import read_table

# Default parameters of the scheduled jobs.
MART_DAY = dt.date(2024, 11, 29)
MART_RANGE = (dt.date(2024, 11, 1), dt.date(2024, 11, 30))


def _mart_inputs(spark: SparkSession, tables_dir: str):
    return tuple(read_table(spark, tables_dir, n) for n in ("f_orders", "d_cities", "d_products", "d_customers"))


def orders_mart_day(spark: SparkSession, tables_dir: str, day: dt.date = MART_DAY) -> DataFrame:
    """Rebuild one date of dm_orders in a fresh table folder and return that date's rows."""
    configure(spark)
    return mart_plans.rebuild_day(spark, *_mart_inputs(spark, tables_dir), day, fresh_path(spark, "dm_orders"))


def orders_mart_backfill(spark: SparkSession, tables_dir: str,
                         first: dt.date = MART_RANGE[0], last: dt.date = MART_RANGE[1]) -> DataFrame:
    """Rebuild every date of an inclusive range of dm_orders in one job."""
    configure(spark)
    return mart_plans.backfill(spark, *_mart_inputs(spark, tables_dir), first, last, fresh_path(spark, "dm_orders"))


def orders_mart_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole dm_orders mart from scratch."""
    configure(spark)
    return mart_plans.full_rebuild(spark, *_mart_inputs(spark, tables_dir), fresh_path(spark, "dm_orders"))


def mart_day_diff(spark: SparkSession, tables_dir: str, day: dt.date = MART_DAY) -> DataFrame:
    """What a rebuild of one date would change in the stored dm_orders."""
    configure(spark)
    return mart_plans.mart_day_diff(read_table(spark, tables_dir, "dm_orders"), *_mart_inputs(spark, tables_dir), day)


def mart_costs_usd(spark: SparkSession, tables_dir: str, currency: str = "RUB") -> DataFrame:
    """The stored mart's costs per date and order city in US dollars."""
    configure(spark)
    return mart_plans.mart_costs_usd(read_table(spark, tables_dir, "dm_orders"),
                                     read_table(spark, tables_dir, "currency_data"), currency)


def mart_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that the stored dm_orders splits over several spellings."""
    configure(spark)
    return mart_plans.mart_name_variants(read_table(spark, tables_dir, "dm_orders"))


def mart_fact_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date fact totals beside mart totals."""
    configure(spark)
    return mart_plans.mart_fact_reconcile(*_mart_inputs(spark, tables_dir))


def orders_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date counts of NULL and unmatched foreign keys."""
    configure(spark)
    return mart_plans.orders_orphan_keys(*_mart_inputs(spark, tables_dir))


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated dimension ids."""
    configure(spark)
    _, cities, products, customers = _mart_inputs(spark, tables_dir)
    return mart_plans.dimension_key_check(cities, products, customers)


# ---------------------------------------------------------------- signals and checks


def rate_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the newest distinct RUB and EUR rates both lie above their all-time means."""
    configure(spark)
    return signal_ops.rate_signal(read_table(spark, tables_dir, "currency_data"))


def rate_signal_per_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when each watched currency's newest rate lies above its all-time mean."""
    configure(spark)
    return signal_ops.rate_signal_per_currency(read_table(spark, tables_dir, "currency_data"))


def rate_signal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-currency signal as of every date."""
    configure(spark)
    return signal_ops.rate_signal_history(read_table(spark, tables_dir, "currency_data"))


def rate_snapshot_load(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """The current rates as appended to a new snapshot table, stamped with the load's time."""
    configure(spark)
    return load_plans.snapshot_rates(spark, read_table(spark, tables_dir, "currency_data"), fresh_path(spark, "currency2"), at)


def currency_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the stored rate table; offending rows are set aside in a quarantine folder."""
    configure(spark)
    rates = read_table(spark, tables_dir, "currency_data")
    quality_ops.quarantine_currency_rows(rates, fresh_path(spark, "quarantine"))
    return quality_ops.currency_violations(rates)


# ---------------------------------------------------------------- landed payloads


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_payloads")


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_payloads")


def latest_complete_run(spark: SparkSession, tables_dir: str) -> int:
    """The newest load run (by first fetch) whose rate and forecast payloads all survive the discard rules.

    Falls back to the newest run when none does. Runs are put in order by their
    fetch times alone; bodies are parsed for the newest day of runs first, then
    for ever more days until a complete run turns up.
    """
    rates, forecasts = _rates(spark, tables_dir), _forecasts(spark, tables_dir)
    runs = forecasts.where("run_id is not null").groupBy("run_id").agg(F.min("fetched_at").alias("first_fetch"))
    newest_first = (F.col("first_fetch").desc_nulls_last(), F.col("run_id").desc())
    day = F.coalesce(F.to_date("first_fetch"), F.lit(dt.date(1970, 1, 1)))
    days = sorted((r[0] for r in runs.select(day).distinct().collect()), reverse=True)
    start, span = 0, 1
    while start < len(days):
        part = days[start:start + span]
        whole = runs.where(day.between(part[-1], part[0]))
        of_days = whole.select("run_id")
        for payloads, audit in ((rates, ingest_plans.rate_payload_audit), (forecasts, ingest_plans.forecast_payload_audit)):
            audited = audit(payloads.join(of_days, "run_id", "left_semi"))
            whole = whole.join(audited.where("run_usable").select("run_id").distinct(), "run_id", "left_semi")
        best = whole.orderBy(*newest_first).first()
        if best is not None:
            return int(best["run_id"])
        start, span = start + span, span * 4
    best = runs.unionByName(rates.select("run_id", F.lit(None).cast("timestamp_ntz").alias("first_fetch"))).where(
        "run_id is not null").orderBy(*newest_first).first()
    if best is None:
        raise ValueError("no landed load runs")
    return int(best["run_id"])


def rates_flatten_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable landed rate response as one row per payload and currency."""
    configure(spark)
    return ingest_plans.rates_flatten_all(_rates(spark, tables_dir))


def forecasts_flatten_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable landed forecast response as one row per payload and forecast day."""
    configure(spark)
    return ingest_plans.forecasts_flatten_all(_forecasts(spark, tables_dir))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecast highs lay from the observed ones, per city and days ahead."""
    configure(spark)
    return ingest_plans.forecast_accuracy(_forecasts(spark, tables_dir))


def rate_payload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every landed rate response and whether its run survives."""
    configure(spark)
    return ingest_plans.rate_payload_audit(_rates(spark, tables_dir))


def forecast_payload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every landed forecast response and whether its run survives."""
    configure(spark)
    return ingest_plans.forecast_payload_audit(_forecasts(spark, tables_dir))


def payload_shape_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and week, members of the services' responses that appeared, vanished or changed type."""
    configure(spark)
    return payload_shapes(rates=_rates(spark, tables_dir), forecasts=_forecasts(spark, tables_dir))


def rates_ingest_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's rates under the whole-run discard rule; bad payloads are quarantined."""
    configure(spark)
    return ingest_plans.rates_ingest_all_runs(_rates(spark, tables_dir), spark, fresh_path(spark, "quarantine"))


def forecast_ingest_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's forecasts under the whole-run discard rule; bad payloads are quarantined."""
    configure(spark)
    return ingest_plans.forecast_ingest_all_runs(_forecasts(spark, tables_dir), spark, fresh_path(spark, "quarantine"))


def rates_ingest(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's rates (by default the newest complete run), sorted by date."""
    configure(spark)
    run = run_id if run_id is not None else latest_complete_run(spark, tables_dir)
    return ingest_plans.rates_ingest(_rates(spark, tables_dir), run, spark, fresh_path(spark, "quarantine"))


def forecast_ingest(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's forecasts (by default the newest complete run), sorted by city."""
    configure(spark)
    run = run_id if run_id is not None else latest_complete_run(spark, tables_dir)
    return ingest_plans.forecast_ingest(_forecasts(spark, tables_dir), run, spark, fresh_path(spark, "quarantine"))


def rate_window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and day of its 31-day window: usable, bad, skipped or missing."""
    configure(spark)
    return ingest_plans.rate_window_coverage(_rates(spark, tables_dir))


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, request city and day offset: the deciding payload's status or missing."""
    configure(spark)
    return ingest_plans.forecast_coverage(_forecasts(spark, tables_dir))


def weather_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of every flattened forecast row; offending rows are set aside in a quarantine folder."""
    configure(spark)
    return ingest_plans.weather_constraint_check(_forecasts(spark, tables_dir), spark, fresh_path(spark, "quarantine"))


# ---------------------------------------------------------------- landed files and city lists

# Names appended by the list-editing job when none are given (a number is
# included to show that non-strings are skipped).
DEFAULT_ADDED_NAMES = ("Lisbon", "Tokyo", 7, "Lisbon")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def _readable(spark: SparkSession, tables_dir: str, file_format: str, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Read the files of one format; those that do not parse are written to quarantine with their id and reason."""
    files = _files(spark, tables_dir).where(F.lower("file_format") == file_format)
    file_sources.unreadable_files(files).write.parquet(fresh_path(spark, f"unreadable-{file_format}"))
    return read(files)


def read_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files as one row per record and column."""
    configure(spark)
    return _readable(spark, tables_dir, "csv", file_sources.read_csv_files)


def read_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON files as one row per item."""
    configure(spark)
    return _readable(spark, tables_dir, "json", file_sources.read_json_files)


def read_yaml_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed YAML files as one row per list item with its YAML type."""
    configure(spark)
    return _readable(spark, tables_dir, "yaml", file_sources.read_yaml_files)


def first_stored_list(spark: SparkSession, tables_dir: str, with_repeat: bool = False) -> tuple[int, str | None]:
    """The lowest file_id holding a readable city list (optionally one with a repeated name) and that name."""
    items = file_sources.list_items(_files(spark, tables_dir)).where(F.col("kind") == "string")
    if with_repeat:
        counts = items.groupBy("file_id", "value").count().where(F.col("count") > 1)
        row = counts.orderBy("file_id", "value").first()
    else:
        row = items.orderBy("file_id", "item_no").first()
    if row is None:
        raise ValueError("no readable stored city list")
    return int(row["file_id"]), row["value"]


def forecast_requests(spark: SparkSession, tables_dir: str, file_id: int | None = None, days: int = 2) -> DataFrame:
    """Forecast requests built from a stored city list (by default the first one)."""
    configure(spark)
    f = file_id if file_id is not None else first_stored_list(spark, tables_dir)[0]
    return key_ops.forecast_requests(_files(spark, tables_dir), f, days)


def add_keys(spark: SparkSession, tables_dir: str, file_id: int | None = None,
             names=DEFAULT_ADDED_NAMES) -> DataFrame:
    """A stored city list with names appended."""
    configure(spark)
    f = file_id if file_id is not None else first_stored_list(spark, tables_dir)[0]
    return key_ops.add_keys(spark, _files(spark, tables_dir), f, names)


def remove_keys(spark: SparkSession, tables_dir: str, file_id: int | None = None, names=None) -> DataFrame:
    """A stored city list with names removed (by default one occurrence of a repeated name)."""
    configure(spark)
    if file_id is None or names is None:
        f, repeated = first_stored_list(spark, tables_dir, with_repeat=True)
        file_id = f if file_id is None else file_id
        names = [repeated] if names is None else names
    return key_ops.remove_keys(spark, _files(spark, tables_dir), file_id, names)


def write_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flattened forecast rows exported as CSV and read back."""
    configure(spark)
    rows = ingest_plans.forecasts_flatten_all(_forecasts(spark, tables_dir))
    return file_plans.write_csv_export(spark, rows, fresh_path(spark, "forecast-csv"))


def write_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flattened forecast rows exported as JSON lines and read back."""
    configure(spark)
    rows = ingest_plans.forecasts_flatten_all(_forecasts(spark, tables_dir))
    return file_plans.write_json_export(spark, rows, fresh_path(spark, "forecast-json"))


def write_yaml_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable stored city list rewritten as YAML and read back."""
    configure(spark)
    return file_plans.write_yaml_export(spark, _files(spark, tables_dir), fresh_path(spark, "city-lists"))


def rate_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and currency, how often the landed rate was fetched and revised."""
    configure(spark)
    return ingest_plans.rate_revisions(_rates(spark, tables_dir))


def forecast_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usable forecast per responding city and forecast date."""
    configure(spark)
    return ingest_plans.forecast_latest(_forecasts(spark, tables_dir))


def stored_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day and currency, how often the rate was stored and its latest value."""
    configure(spark)
    return signal_ops.stored_rate_daily(read_table(spark, tables_dir, "currency_data"))


# ---------------------------------------------------------------- loads into the folder's own tables


def load_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Load one run (by default the newest complete one) into the folder's currency_data and weather_data.

    Appends to ``<tables_dir>/currency_data.parquet`` and
    ``<tables_dir>/weather_data.parquet`` (created if absent); rejected rows
    go to a quarantine folder below the shared folder.
    """
    configure(spark)
    run = run_id if run_id is not None else latest_complete_run(spark, tables_dir)
    return load_plans.load_feeds(spark, _rates(spark, tables_dir), _forecasts(spark, tables_dir), run,
                                 f"{tables_dir}/currency_data.parquet", f"{tables_dir}/weather_data.parquet",
                                 fresh_path(spark, "quarantine"))


def replay_runs(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Replay every landed run in schedule order into the folder's currency_data and weather_data.

    The replay's plan and staged rows live below the shared folder; rerunning
    with the same state folder resumes, but each call here starts a new one.
    """
    configure(spark)
    return load_plans.load_feeds_replay(spark, _rates(spark, tables_dir), _forecasts(spark, tables_dir),
                                        f"{tables_dir}/currency_data.parquet", f"{tables_dir}/weather_data.parquet",
                                        state_path or fresh_path(spark, "replay"))

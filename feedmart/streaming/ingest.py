"""Continuous ingest of landed responses with Structured Streaming.

Newly landed payload files are parsed with the same column expressions as
the batch jobs, repeated deliveries are dropped with streaming state keyed by
payload, and rows go to a Parquet sink whose checkpoint makes each file's
rows land exactly once across restarts. Bad payloads go to a second sink with
their reason. ``availableNow`` processes everything landed so far and stops,
which suits a scheduled run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import payloads as P
from feedmart.plans.loads import read_stored

RATE_PAYLOAD_DDL = ("payload_id BIGINT, run_id BIGINT, requested_date DATE, fetched_at TIMESTAMP_NTZ, "
                    "http_status INT, body STRING")
FORECAST_PAYLOAD_DDL = ("payload_id BIGINT, run_id BIGINT, request_city STRING, days_requested INT, "
                        "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING")
RATE_ROW_DDL = ("payload_id BIGINT, run_id BIGINT, currency_date DATE, currency STRING, rate_to_USD DOUBLE, "
                "fetched_at TIMESTAMP_NTZ")
FORECAST_ROW_DDL = ("payload_id BIGINT, run_id BIGINT, request_city STRING, day_offset INT, city STRING, "
                    "country STRING, local_time TIMESTAMP_NTZ, current_temp_c DOUBLE, forecast_date DATE, "
                    "forecast_temp_c DOUBLE, wind_speed_kph DOUBLE, condition STRING")


def landed_stream(spark: SparkSession, landing_dir: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed Parquet files as a stream; a batch takes all of them unless their number is limited."""
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def append_new_payloads(rows: DataFrame, path: str) -> None:
    """Append the ``rows`` whose payload is not stored yet, one partition per day of fetching.

    A payload's rows go into one file, so a write that stops halfway leaves whole payloads only.
    """
    days = [r[0] for r in rows.select("fetched_on").distinct().collect()]  # at most the days of the calendar
    stored = read_stored(rows.sparkSession, path, "payload_id BIGINT, fetched_on DATE")
    if stored is not None:
        known = stored.where(F.col("fetched_on").isin(days)).select("fetched_on", "payload_id").distinct()
        rows = rows.join(known, ["fetched_on", "payload_id"], "left_anti")
    rows.repartition("fetched_on", "payload_id").write.mode("append").partitionBy("fetched_on").parquet(path)


def _ingest(payloads: DataFrame, parse: Callable[[DataFrame], DataFrame], rows: Callable[[DataFrame], DataFrame], is_bad: Column,
            about: str, sink_path: str, checkpoint_dir: str, quarantine_path: str) -> None:
    """Run a stream that parses each batch once and appends its rows and its bad payloads."""

    def batch(landed: DataFrame, _: int) -> None:
        parsed = parse(landed).dropDuplicates(["payload_id"]).persist()
        # Without a fetch time there is still a day to look for copies in.
        day = F.coalesce(F.to_date("fetched_at"), F.lit("1970-01-01").cast("date")).alias("fetched_on")
        try:
            append_new_payloads(rows(parsed).join(parsed.select("payload_id", day), "payload_id"), sink_path)
            append_new_payloads(parsed.where(is_bad).select(
                "payload_id", "run_id", about, F.col("status").alias("reason"), day), quarantine_path)
        finally:
            parsed.unpersist()

    query = (payloads.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir + "/payloads")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_ingest_rates(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint_dir: str,
                        quarantine_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn every newly landed rate payload file into rate rows; returns the sink table.

    Each usable payload gives one row per currency, once even when it is
    delivered twice or across a restart.
    """
    _ingest(landed_stream(spark, landing_dir, RATE_PAYLOAD_DDL, max_files_per_trigger), P.parse_rates, P.rate_rows,
            F.col("status").isin(list(P.RATE_BAD_STATUSES)), "requested_date", sink_path, checkpoint_dir, quarantine_path)
    return spark.read.schema(RATE_ROW_DDL).parquet(sink_path).drop("fetched_on")


def stream_ingest_forecasts(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint_dir: str,
                            quarantine_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn every newly landed forecast payload file into forecast rows; returns the sink table."""
    _ingest(landed_stream(spark, landing_dir, FORECAST_PAYLOAD_DDL, max_files_per_trigger), P.parse_forecasts, P.forecast_rows,
            F.col("status") != "ok", "request_city", sink_path, checkpoint_dir, quarantine_path)
    return spark.read.schema(FORECAST_ROW_DDL).parquet(sink_path).drop("fetched_on")

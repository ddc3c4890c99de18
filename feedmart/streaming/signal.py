"""The rate signal kept up to date by Structured Streaming as stored rates arrive.

State is one row per currency (newest date and its largest rate, count,
sums, NaN rows), so it stays tiny however many rates arrive. The mean is
all-time, so there is no watermark: late rows must still count. Each
micro-batch writes the complete state table and calls back, with the batch
id, when every watched currency passes; a replayed batch writes the same
state again, and the batch id lets the callback ignore repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.signals import WATCHED_CURRENCIES, above_mean, rounded
from feedmart.streaming.ingest import landed_stream

CURRENCY_DDL = "id BIGINT, currency_date TIMESTAMP_NTZ, currency STRING, rate_USD DOUBLE"
STATE_DDL = ("currency STRING, newest_date DATE, latest_rate DOUBLE, mean_rate DOUBLE, row_count BIGINT, "
             "passes INT")


def currency_state(rates: DataFrame) -> DataFrame:
    """The per-currency running aggregate (works on a stream or a table)."""
    newest = F.max(F.struct(F.to_date("currency_date").alias("d"), F.col("rate_USD").alias("r")))
    return rates.groupBy("currency").agg(
        newest.alias("newest"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("rate_USD").alias("rate_sum"),
        F.sum(rounded(F.col("rate_USD"))).alias("exact_sum"),
        F.sum(F.isnan("rate_USD").cast("int")).alias("nan_rows"),
    )


def state_rows(state: DataFrame) -> DataFrame:
    """The reported state: newest date, latest rate, mean, count and whether the currency passes."""
    passes = above_mean(F.col("newest.r"), F.col("row_count"), F.col("exact_sum"), F.col("nan_rows"))
    return state.select(
        "currency", F.col("newest.d").alias("newest_date"), F.col("newest.r").alias("latest_rate"),
        (F.col("rate_sum") / F.col("row_count")).alias("mean_rate"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.coalesce(passes, F.lit(False)).cast("int").alias("passes"),
    )


def stream_rate_signal(spark: SparkSession, landing_dir: str, state_path: str, checkpoint_dir: str,
                       on_signal: Callable[[int, list], None] | None = None,
                       currencies: Sequence[str] = WATCHED_CURRENCIES,
                       max_files_per_trigger: int | None = None, fired_path: str | None = None) -> DataFrame:
    """Process every newly landed rate file, keep the per-currency state, call back when the signal is 1.

    ``on_signal(batch_id, state_rows)`` is called for each batch where every
    watched currency passes; with ``fired_path`` each such batch id is also
    appended there (a replayed batch may append its id again, so readers
    take distinct ids). Returns the state table after all available input.
    """
    stream = landed_stream(spark, landing_dir, CURRENCY_DDL, max_files_per_trigger)
    watched = list(currencies)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = state_rows(batch)
        rows.write.mode("overwrite").parquet(state_path)
        current = spark.read.schema(STATE_DDL).parquet(state_path)
        passing = current.where(F.col("currency").isin(watched) & (F.col("passes") == 1)).count()
        if passing == len(watched):
            if fired_path is not None:
                spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(fired_path)
            if on_signal is not None:
                on_signal(batch_id, current.collect())

    query = (currency_state(stream).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
             .foreachBatch(publish).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(STATE_DDL).parquet(state_path)

"""Saving load runs that were discarded for a few bad rate responses.

A run with one bad response loses its whole window of days. Here only the bad
days are asked for again. Runs that are complete then are appended to the stored
rates; the others are set aside with the days that are still open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.time import midnight
from feedmart.operators import payloads as P
from feedmart.plans.ingest import RATE_STATUS_SQL
from feedmart.plans.loads import CURRENCY_DDL, RATE_ORDER, assign_ids, max_id, read_stored
from feedmart.plans.requests import rate_query
from feedmart.session import configure, fresh_path
from feedmart.sinks.appends import append_rows, finish_appends, is_appended, reserve_ids
from feedmart.sources.http import Transport, fetch_json

#: Takes bad payloads (``payload_id, requested_date, fetched_at``), gives ``payload_id, answer`` for those with a usable answer.
Ask = Callable[[DataFrame], DataFrame]

RECOVERED_DDL = ("id BIGINT, run_id BIGINT, payload_id BIGINT, currency STRING, currency_date DATE, rate_USD DOUBLE, "
                 "source_payload_id BIGINT, recovery STRING")


def _answer():
    return F.struct("fetched_at", "payload_id", "quotes")


def ask_service(transport: Transport, connections: int = 4) -> Ask:
    """Ask the rate service, once for each day however many runs miss it."""
    def ask(bad: DataFrame) -> DataFrame:
        spark = bad.sparkSession
        days = bad.select("requested_date").distinct().withColumn("query", rate_query(F.col("requested_date")))
        # Written first, so that no later step sends the requests again.
        path = fresh_path(spark, "rates-asked-again")
        fetch_json(days, transport, connections).write.parquet(path)
        landed = (spark.read.parquet(path).withColumn("run_id", F.lit(None).cast("bigint"))
                  .withColumn("payload_id", F.xxhash64("query", "fetched_at")))
        usable = P.parse_rates(landed).select("requested_date", F.when(F.col("status") == "ok", _answer()).alias("answer"))
        return bad.select("payload_id", "requested_date").join(usable, "requested_date").select("payload_id", "answer")
    return ask


def ask_landings(parsed: DataFrame) -> Ask:
    """Answer with what other runs got: the first usable response for the same day that was fetched later.

    ``parsed`` has one row per payload (``distinct_payloads``). Responses are
    ordered within the day they were fetched on; of the days after, only the first
    response counts. So no task orders all responses for a day that every run asks for.
    """
    def ask(bad: DataFrame) -> DataFrame:
        usable = parsed.where("status = 'ok'").select("requested_date", "fetched_at", _answer().alias("answer"))
        rows = (usable.unionByName(bad.select("requested_date", "fetched_at", F.col("payload_id").alias("asks")), True)
                .where("requested_date is not null").withColumn("fetched_on", F.to_date("fetched_at")))
        # Latest first: what comes before a row was fetched after it.
        newer = (Window.partitionBy("requested_date", "fetched_on").orderBy(F.unix_micros(F.col("fetched_at").cast("timestamp")).desc())
                 .rangeBetween(Window.unboundedPreceding, -1))
        newer_days = Window.partitionBy("requested_date").orderBy(F.desc("fetched_on")).rowsBetween(Window.unboundedPreceding, -1)
        days = (rows.groupBy("requested_date", "fetched_on").agg(F.min("answer").alias("first"))
                .select("requested_date", "fetched_on", F.min("first").over(newer_days).alias("on_later_day")))
        return (rows.withColumn("on_same_day", F.min("answer").over(newer)).where("asks is not null")
                .join(days, ["requested_date", "fetched_on"])
                .select(F.col("asks").alias("payload_id"), F.coalesce("on_same_day", "on_later_day").alias("answer")))
    return ask


def _store(spark: SparkSession, recovered: DataFrame, recovery: str, currency_path: str) -> None:
    rows = recovered.where(F.col("recovery") == recovery)
    append_rows(rows.select("id", midnight(F.col("currency_date")).alias("currency_date"), "currency", "rate_USD"), currency_path, recovery)


def recover_discarded_rates(spark: SparkSession, rate_payloads: DataFrame, currency_path: str, state_path: str,
                            ask: Ask | None = None) -> DataFrame:
    """Ask again for the bad days of discarded runs, and append the rates of runs that are complete then.

    Returns one row per appended rate: ``run_id, payload_id, currency,
    currency_date, rate_USD, source_payload_id``; the last names the response that
    supplied the rate. ``ask`` is ``ask_service(transport)``, or by default
    ``ask_landings``, which needs no request. Responses without quotes give no
    rows, as in a normal load.

    ``state_path`` keeps the recovered rows, so a run is recovered once and a job
    that stopped before storing them is finished by the next one. Runs that stay
    incomplete go to ``aside`` there, with a reason and the open days.
    """
    configure(spark)
    ledger = state_path + "/recovered"
    finish_appends(spark, ledger)
    before = read_stored(spark, ledger, RECOVERED_DDL)
    if before is not None:
        last = before.agg(F.max_by("recovery", "id")).first()[0]
        if last is not None and not is_appended(spark, currency_path, last):
            _store(spark, before, last, currency_path)

    # Bodies are parsed once; the steps below read the compact rows.
    parsed_path, taken_path = fresh_path(spark, "parsed-rates"), fresh_path(spark, "completed-runs")
    bad = F.col("status").isin(list(P.RATE_BAD_STATUSES))
    P.with_run_usable(P.distinct_payloads(P.parse_rates(rate_payloads)), bad).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    discarded = parsed.where("not run_usable")
    if before is not None:
        discarded = discarded.join(before.select("run_id").distinct(), "run_id", "left_anti")
    answers = (ask or ask_landings(parsed))(discarded.where(bad).select("payload_id", "requested_date", "fetched_at"))
    own = F.when((F.col("status") == "ok") & F.col("requested_date").isNotNull(), _answer())
    (discarded.where("status <> 'no_quotes'").withColumn("own", own).join(answers, "payload_id", "left")
     .select("run_id", "payload_id", "requested_date", "status", F.coalesce("own", "answer").alias("source")).write.parquet(taken_path))
    taken = spark.read.parquet(taken_path)

    still_open = taken.where("source is null").groupBy("run_id").agg(F.array_sort(F.collect_set("requested_date")).alias("days"))
    append_rows(still_open.select("run_id", F.lit("no usable answer yet").alias("reason"), "days"), state_path + "/aside")
    rows = (taken.join(still_open, "run_id", "left_anti")
            .select("run_id", "payload_id", F.col("requested_date").alias("currency_date"),
                    F.col("source.payload_id").alias("source_payload_id"), F.explode("source.quotes").alias("quote"))
            .select("*", "quote.currency", F.col("quote.rate").alias("rate_USD")).drop("quote"))
    count = rows.count()
    base = reserve_ids(spark, currency_path, count, max_id(spark, currency_path, CURRENCY_DDL))
    recovery = f"recovery-{base}"
    names = [x.split()[0] for x in RECOVERED_DDL.split(", ")]
    append_rows(assign_ids(rows, base, [*RATE_ORDER, "payload_id"]).withColumn("recovery", F.lit(recovery)).select(names), ledger)
    recovered = read_stored(spark, ledger, RECOVERED_DDL).where(F.col("recovery") == recovery)
    if count:
        _store(spark, recovered, recovery, currency_path)
    return recovered.select("run_id", "payload_id", "currency", "currency_date", "rate_USD", "source_payload_id")


# Reference SQL (DuckDB).
RECOVER_DISCARDED_RATES_SQL = RATE_STATUS_SQL + """
, r AS (SELECT *, status NOT IN ('ok', 'no_quotes') AS bad, bool_or(status NOT IN ('ok', 'no_quotes')) OVER (PARTITION BY run_id) AS discarded
        FROM c),
s AS (
  SELECT r.run_id, r.payload_id, r.requested_date, CASE WHEN r.bad THEN
    (SELECT arg_min(o.payload_id, (o.fetched_at, o.payload_id)) FROM c o
     WHERE o.status = 'ok' AND o.requested_date = r.requested_date AND o.fetched_at > r.fetched_at)
    ELSE r.payload_id END AS source
  FROM r WHERE discarded AND status <> 'no_quotes'),
w AS (SELECT *, bool_and(source IS NOT NULL) OVER (PARTITION BY run_id) AS complete FROM s)
SELECT w.run_id, w.payload_id, cur AS currency, w.requested_date AS currency_date,
       CAST(json_extract(c.body, '$.quotes.USD' || cur || '.start_rate') AS DOUBLE) AS rate_USD, w.source AS source_payload_id
FROM w JOIN c ON c.payload_id = w.source, (VALUES ('RUB'), ('EUR')) v(cur)
WHERE complete
"""

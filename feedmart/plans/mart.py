"""Jobs of the dm_orders mart: daily rebuild, range backfill, full rebuild and checks.

Each job takes the four input DataFrames (``f_orders``, ``d_cities``,
``d_products``, ``d_customers``) and, where it writes, the folder of the
``dm_orders`` Parquet table, partitioned by ``buy_date``.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.time import cast_date
from feedmart.operators.mart import MART_COLUMNS, MART_DDL, MART_GROUP_KEYS, buy_date, filter_days, orders_mart, pre_aggregate
from feedmart.plans.loads import read_stored
from feedmart.session import fresh_path
from feedmart.sinks.appends import append_rows
from feedmart.sinks.partitioned import overwrite_table, replace_partitions


#: Orders of a date that one task sums and writes to one file.
PART_ORDERS = 1_000_000


def _dates_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def order_dates(orders: DataFrame) -> dict[dt.date, int]:
    """Dates holding at least one order, with their number of orders (a scan of ``buy_time`` only)."""
    return dict(map(tuple, orders.where("buy_time is not null").groupBy(buy_date()).count().collect()))


def date_parts(orders_of: Iterable[int]) -> int:
    """In how many parts to write each date, from their numbers of orders."""
    return max(1, -(-max(orders_of, default=0) // PART_ORDERS))


def read_mart(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Read dm_orders back, pruned to the partitions of ``first..last`` when given."""
    mart = spark.read.schema(MART_DDL).parquet(path)
    if first is not None:
        mart = mart.where(F.col("buy_date").between(F.lit(first), F.lit(last if last is not None else first)))
    return mart.select(*MART_COLUMNS)


def backfill(spark: SparkSession, orders: DataFrame, cities: DataFrame, products: DataFrame,
             customers: DataFrame, first: dt.date, last: dt.date, path: str) -> DataFrame:
    """Rebuild every date of ``first..last`` in one job and return those partitions.

    Equal to running the daily rebuild once per date: dates with orders are
    replaced, dates without orders are cleared, other dates stay as they were.
    """
    with_orders = order_dates(filter_days(orders, first, last))
    mart = orders_mart(orders, cities, products, customers, first, last, date_parts(with_orders.values()))
    emptied = [d for d in _dates_between(first, last) if d not in with_orders]
    replace_partitions(spark, mart, path, MART_DDL, "buy_date", emptied)
    return read_mart(spark, path, first, last)


def rebuild_day(spark: SparkSession, orders: DataFrame, cities: DataFrame, products: DataFrame,
                customers: DataFrame, day: dt.date, path: str) -> DataFrame:
    """Rebuild one date of dm_orders; the result is that date's partition after the run."""
    return backfill(spark, orders, cities, products, customers, day, day, path)


def full_rebuild(spark: SparkSession, orders: DataFrame, cities: DataFrame, products: DataFrame,
                 customers: DataFrame, path: str) -> DataFrame:
    """Build dm_orders from scratch for every date with orders, replacing the whole table."""
    parts = date_parts(order_dates(orders).values())
    overwrite_table(orders_mart(orders, cities, products, customers, parts=parts), path, "buy_date")
    return read_mart(spark, path)


def _mark(*columns: str) -> Column:
    """A checksum of columns that tells NULLs from values and from each other; sums of it don't overflow."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(20,0)")


def date_marks(orders: DataFrame) -> DataFrame:
    """``buy_date, mark, lines``: a checksum of each date's orders, whatever their order, and their number."""
    return orders.where("buy_time is not null").groupBy(buy_date().alias("buy_date")).agg(
        F.sum(_mark("city_id", "product_id", "customer_id", "amount", "costs")).cast("string").alias("mark"), F.count("*").alias("lines"))


def dimension_marks(cities: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``key, id, mark``: a checksum of all that an order joins by an id in its column ``key``, whatever the order of rows."""
    def marks(rows: DataFrame, *columns: str) -> DataFrame:
        return (rows.where("id is not null").groupBy("id").agg(F.sum(_mark(*columns)).alias("marks"), F.count("*").alias("rows"))
                .select("id", F.xxhash64("marks", "rows").alias("mark")))

    of_city = marks(cities, "city_name")
    at_home = customers.join(of_city.toDF("home", "home_mark"), F.col("city_id") == F.col("home"), "left")
    found = {"city_id": of_city, "product_id": marks(products, "product_name"),
             "customer_id": marks(at_home, "customer_name", "bank_account", "home_mark")}
    city, product, customer = (x.select(F.lit(key).alias("key"), "id", "mark") for key, x in found.items())
    return city.unionByName(product).unionByName(customer)


def changed_ids(now: DataFrame, stored: DataFrame | None, version: int) -> DataFrame:
    """``version, key, id, mark`` of the ids whose mark isn't the last ``stored`` one; NULL for ids that are gone."""
    if stored is not None:
        last = stored.groupBy("key", "id").agg(F.max(F.struct("version", "mark"))["mark"].alias("last"))
        now = now.join(last, ["key", "id"], "full").where(~F.col("mark").eqNullSafe(F.col("last")))
    return now.select(F.lit(version).cast("bigint").alias("version"), "key", "id", "mark")


def refresh(spark: SparkSession, orders: DataFrame, cities: DataFrame, products: DataFrame, customers: DataFrame,
            path: str) -> list[dt.date]:
    """Rebuild just the dates of dm_orders whose inputs have changed since the last refresh; returns those dates.

    Checksums of each date's orders and of each dimension id are kept beside
    the table, in ``_marks`` and ``_id_marks``. Orders are only searched for
    ids that have changed. The checksums are written after the dates, so a
    refresh that was stopped is done again, with the same result. The first
    refresh builds every date; dates that have lost all orders are cleared.
    """
    marks_path, ids_path = f"{path}/_marks", f"{path}/_id_marks"
    found = date_marks(orders).collect()  # one row per calendar date
    now = {r.buy_date: r.mark for r in found}
    stored = read_stored(spark, marks_path, "version BIGINT, buy_date DATE, mark STRING")
    known, version = {}, 0
    if stored is not None:
        last = stored.groupBy("buy_date").agg(F.max(F.struct("version", "mark")).alias("last")).collect()
        known, version = {r.buy_date: r.last.mark for r in last}, max([0, *(r.last.version for r in last)])
    # Kept as they are now: names that change while dates are rebuilt are found by the next refresh.
    ids_ddl, now_path = "version BIGINT, key STRING, id BIGINT, mark BIGINT", fresh_path(spark, "changed-ids")
    changed_ids(dimension_marks(cities, products, customers), read_stored(spark, ids_path, ids_ddl), version + 1).write.parquet(now_path)
    ids = spark.read.schema(ids_ddl).parquet(now_path)
    renamed = [r.key for r in ids.select("key").distinct().collect()]
    touched = {day for day, mark in now.items() if known.get(day) != mark}
    for key in renamed if len(touched) < len(now) else []:
        of_key = ids.where(F.col("key") == key).select(F.col("id").alias(key))
        dates = orders.where("buy_time is not null").select(key, buy_date().alias("buy_date")).join(of_key, key, "left_semi")
        touched |= {r.buy_date for r in dates.select("buy_date").distinct().collect()}
    changed = sorted(touched)
    emptied = sorted(day for day, mark in known.items() if mark is not None and day not in now)
    if changed or emptied:
        days = changed or emptied
        late = filter_days(orders, days[0], days[-1]).where(buy_date().isin(days))
        parts = date_parts(r.lines for r in found if r.buy_date in touched)
        replace_partitions(spark, orders_mart(late, cities, products, customers, parts=parts), path, MART_DDL, "buy_date", emptied)
    if renamed:
        append_rows(ids, ids_path)
    if changed or emptied:
        rows = [(version + 1, day, now.get(day)) for day in [*changed, *emptied]]
        append_rows(spark.createDataFrame(rows, "version bigint, buy_date date, mark string").coalesce(1), marks_path)
    return sorted([*changed, *emptied])


def refresh_report(spark: SparkSession, path: str, refreshed: list[dt.date]) -> DataFrame:
    """Per date of dm_orders: whether it was ``refreshed``, its number of rows and its totals."""
    return read_mart(spark, path).groupBy("buy_date").agg(
        F.count("*").alias("mart_rows"), F.sum("total_amount").alias("total_amount"),
        F.sum("total_costs").cast("decimal(28,2)").alias("total_costs")).select(
        "buy_date", F.col("buy_date").isin(refreshed).alias("refreshed"), "mart_rows", "total_amount", "total_costs")


NAME_COLUMNS = ("order_city_name", "product_name", "customer_name", "customer_city_name")


def mart_name_variants(stored: DataFrame, columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Names that the ``stored`` dm_orders holds in several spellings, with the rows and costs booked under each.

    Spellings belong together if they are equal in composed Unicode, lower case
    and single inner spaces. NULL names are left out.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns]))
    spellings = (stored.select(named.alias("name"), "total_costs").where("name.spelling is not null")
                 .groupBy("name.column_name", "name.spelling")
                 .agg(F.count("*").alias("mart_rows"), F.sum("total_costs").cast("decimal(38,2)").alias("total_costs")))

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda x: unicodedata.normalize("NFC", x))

    # Spark has no function for composed Unicode; plain ASCII doesn't need one.
    plain = F.when(F.col("spelling").rlike(r"\A\p{ASCII}*\z"), F.col("spelling")).otherwise(composed("spelling"))
    key = F.regexp_replace(F.regexp_replace(F.lower(plain), r"(?U)\A\s+|\s+\z", ""), r"(?U)\s+", " ")
    spellings = spellings.withColumn("name_key", key)
    shared = spellings.groupBy("column_name", "name_key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return spellings.join(shared, ["column_name", "name_key"]).select(
        "column_name", "spelling", "name_key", "mart_rows", "total_costs")


def mart_fact_reconcile(orders: DataFrame, cities: DataFrame, products: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Per date: fact rows and totals beside the totals the mart reports.

    The sides differ exactly where a matched dimension id is held by several
    rows, which multiplies that order's contribution to the mart. So only the
    number of rows per dimension id is joined, and both sides are summed
    together: the fact table is scanned once.
    """
    facts = pre_aggregate(orders.select("buy_time", "city_id", "product_id", "customer_id", "amount", "costs"))
    homes = cities.groupBy(F.col("id").alias("home_id")).agg(F.count(F.lit(1)).alias("homes"))
    copies = {
        "city_id": cities.groupBy("id").agg(F.count(F.lit(1))),
        "product_id": products.groupBy("id").agg(F.count(F.lit(1))),
        # A customer row counts once for each row of its own city.
        "customer_id": customers.join(homes, F.col("city_id") == F.col("home_id"), "left")
        .groupBy("id").agg(F.sum(F.coalesce("homes", F.lit(1)))),
    }
    times = F.lit(1)
    for key, found in copies.items():
        facts = facts.join(found.toDF(f"{key}_known", f"{key}_copies"), F.col(key) == F.col(f"{key}_known"), "left")
        times = times * F.coalesce(f"{key}_copies", F.lit(1))
    return facts.groupBy("buy_date").agg(
        F.sum("lines").cast("bigint").alias("fact_rows"),
        F.sum("amount_sum").cast("bigint").alias("fact_amount"),
        F.sum("costs_sum").cast("decimal(28,2)").alias("fact_costs"),
        F.sum(F.col("amount_sum") * times).cast("bigint").alias("mart_amount"),
        F.sum(F.col("costs_sum") * times).cast("decimal(28,2)").alias("mart_costs"),
    )


def orders_orphan_keys(orders: DataFrame, cities: DataFrame, products: DataFrame,
                       customers: DataFrame) -> DataFrame:
    """Per date and foreign key: orders whose key is NULL or matches no dimension id.

    Orders are first counted per date and key combination (map-side
    combining), each key is flagged against the distinct ids of its
    dimension (so repeated ids do not inflate counts), and one aggregate per
    date produces all three keys' counts, unpivoted into one row per key.
    """
    counted = (
        orders.where(F.col("buy_time").isNotNull())
        .groupBy(buy_date().alias("buy_date"), "city_id", "product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = (("city_id", cities), ("product_id", products), ("customer_id", customers))
    flagged = counted
    for key_name, dim in keys:
        ids = dim.select(F.col("id").alias(f"{key_name}_known")).where(F.col(f"{key_name}_known").isNotNull()).distinct()
        flagged = flagged.join(ids, flagged[key_name] == ids[f"{key_name}_known"], "left")

    def count_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    sums = [F.sum("n").cast("bigint").alias("total_rows")]
    for key_name, _ in keys:
        sums.append(count_where(F.col(key_name).isNull()).alias(f"{key_name}_null"))
        sums.append(count_where(F.col(key_name).isNotNull() & F.col(f"{key_name}_known").isNull())
                    .alias(f"{key_name}_unmatched"))
    per_date = flagged.groupBy("buy_date").agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(k).alias("key_name"), F.col(f"{k}_null").alias("null_rows"),
                 F.col(f"{k}_unmatched").alias("unmatched_rows"))
        for k, _ in keys
    ])
    return per_date.select("buy_date", "total_rows", F.explode(rows).alias("r")).select(
        "buy_date", "r.key_name", "total_rows", "r.null_rows", "r.unmatched_rows")


def dimension_key_check(cities: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Dimension ids that are NULL or held by several rows, with how many rows are distinct."""
    parts = []
    for table_name, dim in (("d_cities", cities), ("d_products", products), ("d_customers", customers)):
        whole_row = F.struct(*[F.col(c) for c in dim.columns])
        parts.append(
            dim.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(whole_row).alias("distinct_rows"))
            .where((F.col("copies") > 1) | F.col("id").isNull())
            .select(F.lit(table_name).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                    F.col("copies").cast("bigint").alias("copies"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def mart_day_diff(stored: DataFrame, orders: DataFrame, cities: DataFrame, products: DataFrame,
                  customers: DataFrame, day: dt.date) -> DataFrame:
    """The groups of ``day`` that a rebuild would add to, remove from or change in the ``stored`` dm_orders.

    A group stored in several rows counts as changed, as a rebuild makes one
    row of it. Both sides meet in one aggregate, where NULL names equal each
    other; nothing is written.
    """
    old = stored.where(F.col("buy_date") == F.lit(day)).select(
        *MART_GROUP_KEYS, F.lit(1).alias("old"), F.lit(0).alias("new"), F.col("total_amount").alias("old_amount"),
        F.col("total_costs").alias("old_costs"), F.lit(None).cast("bigint").alias("amount"),
        F.lit(None).cast("decimal(28,2)").alias("costs"))
    new = orders_mart(orders, cities, products, customers, day, day).select(
        *MART_GROUP_KEYS, F.lit(0), F.lit(1), F.lit(None).cast("bigint"), F.lit(None).cast("decimal(28,2)"),
        "total_amount", "total_costs")
    groups = old.union(new).groupBy(*MART_GROUP_KEYS).agg(
        F.sum("old").alias("stored_rows"), F.sum("new").alias("new_rows"),
        F.sum("old_amount").alias("stored_amount"), F.sum("old_costs").cast("decimal(28,2)").alias("stored_costs"),
        F.sum("amount").alias("new_amount"), F.sum("costs").cast("decimal(28,2)").alias("new_costs"))
    same = (F.col("stored_amount").eqNullSafe(F.col("new_amount")) & F.col("stored_costs").eqNullSafe(F.col("new_costs")))
    change = (F.when(F.col("stored_rows") == 0, "added").when(F.col("new_rows") == 0, "removed")
              .when((F.col("stored_rows") > 1) | ~same, "changed"))
    return groups.withColumn("change", change).where("change is not null").select(
        F.lit(day).alias("buy_date"), *MART_GROUP_KEYS, "change", "stored_rows", "stored_amount", "stored_costs",
        "new_amount", "new_costs")


def mart_costs_usd(stored: DataFrame, rates: DataFrame, currency: str = "RUB") -> DataFrame:
    """Costs per date and order city of the ``stored`` dm_orders, also in US dollars.

    Each date takes the newest usable rate of ``currency`` on or before it; of
    a day's rates the last one stored counts. Only one row per calendar day
    takes part in the search for the rate.
    """
    costs = stored.groupBy("buy_date", "order_city_name").agg(F.sum("total_costs").cast("decimal(28,2)").alias("total_costs"))
    usable = (F.col("currency") == currency) & (F.col("rate_USD") > 0) & (F.col("rate_USD") < float("inf"))
    daily = (rates.where(usable).groupBy("currency", cast_date(F.col("currency_date")).alias("day"))
             .agg(F.max(F.struct("id", "rate_USD"))["rate_USD"].alias("rate")))
    days = stored.select(F.lit(currency).alias("currency"), F.col("buy_date").alias("day")).distinct()
    so_far = Window.partitionBy("currency").orderBy("day")
    known = F.when(F.col("rate").isNotNull(), F.struct(F.col("day").alias("rate_date"), "rate"))
    valid = days.join(daily, ["currency", "day"], "full").select(
        F.col("day").alias("buy_date"), F.last(known, ignorenulls=True).over(so_far).alias("valid"))
    return costs.join(valid, "buy_date", "left").select(
        "buy_date", "order_city_name", "total_costs", "valid.rate_date", "valid.rate",
        (F.col("total_costs").cast("double") / F.col("valid.rate")).alias("costs_usd"))


# Reference SQL (DuckDB dialect, tables registered as views) stating what the checks return.
ORDERS_ORPHAN_KEYS_SQL = """
WITH o AS (SELECT CAST(buy_time AS DATE) AS buy_date, city_id, product_id, customer_id
           FROM f_orders WHERE buy_time IS NOT NULL)
SELECT buy_date, 'city_id' AS key_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE city_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM d_cities WHERE id IS NOT NULL)) AS unmatched_rows
FROM o GROUP BY buy_date
UNION ALL
SELECT buy_date, 'product_id', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL),
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM d_products WHERE id IS NOT NULL))
FROM o GROUP BY buy_date
UNION ALL
SELECT buy_date, 'customer_id', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL),
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM d_customers WHERE id IS NOT NULL))
FROM o GROUP BY buy_date
"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'd_cities' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT (id, city_name)) AS distinct_rows
FROM d_cities GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
UNION ALL
SELECT 'd_products', id, COUNT(*), COUNT(DISTINCT (id, product_name))
FROM d_products GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
UNION ALL
SELECT 'd_customers', id, COUNT(*), COUNT(DISTINCT (id, customer_name, bank_account, city_id))
FROM d_customers GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
"""

MART_COSTS_USD_SQL = """
WITH costs AS (SELECT buy_date, order_city_name, CAST(SUM(total_costs) AS DECIMAL(28,2)) AS total_costs
               FROM dm_orders GROUP BY ALL),
rates AS (SELECT CAST(currency_date AS DATE) AS rate_date, arg_max(rate_USD, id) AS rate FROM currency_data
          WHERE currency = 'RUB' AND isfinite(rate_USD) AND rate_USD > 0 GROUP BY ALL)
SELECT buy_date, order_city_name, total_costs, rate_date, rate, CAST(total_costs AS DOUBLE) / rate AS costs_usd
FROM costs ASOF LEFT JOIN rates ON buy_date >= rate_date
"""

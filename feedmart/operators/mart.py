"""Operators of the dm_orders mart: day filter, star and snowflake left joins, grouped sums.

The mart groups orders by names, not ids: two cities that share a name merge,
unmatched dimension rows give NULL names that group together, and a dimension
id listed k times multiplies the sums of its orders by k. ``total_costs`` is
the plain sum of ``costs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MART_GROUP_KEYS = [
    "order_city_name",
    "product_name",
    "customer_name",
    "customer_city_name",
    "bank_account",
]
MART_COLUMNS = ["buy_date", *MART_GROUP_KEYS, "total_amount", "total_costs"]
#: Dimensions of up to so many rows are sent to every task.
SENT_WHOLE = 3_000_000
MART_DDL = (
    "buy_date DATE, order_city_name STRING, product_name STRING, customer_name STRING, "
    "customer_city_name STRING, bank_account STRING, total_amount BIGINT, total_costs DECIMAL(28,2)"
)


def buy_date(col: str = "buy_time") -> Column:
    """The wall-clock date of a zone-free timestamp."""
    return F.to_date(F.col(col))


def filter_days(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders whose ``buy_time`` falls on a date in ``first..last`` (inclusive).

    Written as a half-open timestamp range so the bounds reach the Parquet
    scan as pushed filters; NULL ``buy_time`` never qualifies.
    """
    start = dt.datetime.combine(first, dt.time())
    stop = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    ts = F.col("buy_time")
    return orders.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(stop).cast("timestamp_ntz")))


def pre_aggregate(orders: DataFrame) -> DataFrame:
    """Sum order lines per date and foreign-key combination before any join.

    Exact where later joins match on these ids only: a joined group's sum is
    then the sum of these partial sums, multiplicities included.
    """
    return (
        orders.where(F.col("buy_time").isNotNull())
        .groupBy(buy_date().alias("buy_date"), "city_id", "product_id", "customer_id")
        .agg(F.sum("amount").alias("amount_sum"), F.sum("costs").alias("costs_sum"),
             F.count(F.lit(1)).alias("lines"))
    )


def customer_dimension(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Customers with their own city's name (the snowflake branch of the schema)."""
    home = cities.select(F.col("id").alias("home_city_id"), F.col("city_name").alias("customer_city_name"))
    return customers.join(home, customers["city_id"] == home["home_city_id"], "left").select(
        "id", "customer_name", "bank_account", "customer_city_name"
    )


def star_left_join(lines: DataFrame, cities: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach city, product and customer (with the customer's city) to each order line.

    Left joins keep unmatched lines with NULL names. Cities and products are
    sent to every task if they have at most ``SENT_WHOLE`` rows, after the
    customers have been joined: so the lines are moved once, by customer, while
    they hold nothing but numbers. Adaptive execution splits a customer with a
    large share of them.
    """
    small, large = [], []
    for key, names in (("city_id", cities.select("id", F.col("city_name").alias("order_city_name"))),
                       ("product_id", products.select("id", "product_name"))):
        if names.count() <= SENT_WHOLE:
            small.append((key, F.broadcast(names)))
        else:
            large.append((key, names))
    for key, names in [*large, ("customer_id", customer_dimension(customers, cities)), *small]:
        lines = lines.join(names.withColumnRenamed("id", f"of_{key}"), F.col(key) == F.col(f"of_{key}"), "left")
    return lines


def grouped_sums(joined: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per date and name combination with the two plain sums.

    With ``parts``, each date's rows end up in at most so many tasks, ready to
    be written by date: the one move of the rows serves both the sums and the files.
    """
    keys = ["buy_date", *MART_GROUP_KEYS]
    if parts is not None:
        joined = joined.withColumn("part", F.pmod(F.xxhash64(*MART_GROUP_KEYS), F.lit(parts))).repartition("buy_date", "part")
        keys.append("part")
    return joined.groupBy(*keys).agg(
        F.sum("amount").cast("bigint").alias("total_amount"),
        F.sum("costs").cast("decimal(28,2)").alias("total_costs"),
    ).select(*MART_COLUMNS)


def orders_mart(orders: DataFrame, cities: DataFrame, products: DataFrame, customers: DataFrame,
                first: dt.date | None = None, last: dt.date | None = None, parts: int | None = None) -> DataFrame:
    """The dm_orders rows for dates ``first..last``, or for every date when no range is given.

    To write them, give the number of ``parts`` that each date is to have.
    """
    if first is not None:
        orders = filter_days(orders, first, last if last is not None else first)
    lines = orders.where(F.col("buy_time").isNotNull()).select(
        buy_date().alias("buy_date"), "city_id", "product_id", "customer_id", "amount", "costs")
    return grouped_sums(star_left_join(lines, cities, products, customers), parts)

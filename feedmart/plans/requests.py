"""Building the service requests of a load run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.flags import forecast_query
from feedmart.functions.time import days_before

#: The base currency and those whose rates are stored.
CURRENCIES = ("USD", "RUB", "EUR")


def rate_query(day: Column, currencies: Sequence[str] = CURRENCIES) -> Column:
    """The rate service's query string for one day."""
    text = day.cast("string")
    return F.concat(F.lit(f"currencies={','.join(currencies)}&start_date="), text, F.lit("&end_date="), text)


def rate_requests(spark: SparkSession, as_of: dt.date, days: int = 31, currencies: Sequence[str] = CURRENCIES) -> DataFrame:
    """One request per day of the ``days`` days ending on ``as_of`` (as_of included)."""
    day = F.explode(F.sequence(days_before(F.lit(as_of), days - 1), F.lit(as_of))).alias("requested_date")
    return spark.range(1).select(day).select("requested_date", rate_query(F.col("requested_date"), currencies).alias("query"))


def forecast_requests_for(cities: DataFrame, days: int = 2) -> DataFrame:
    """One request per distinct city (column ``city``) asking for ``days`` forecast days."""
    return cities.select("city").distinct().select("city", forecast_query(F.col("city"), days).alias("query"))

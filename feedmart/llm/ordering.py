"""Running totals over a global order, without bringing a group or the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.tables import stored


def running_total(df: DataFrame, order: list[str | Column], value: str | Column, name: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are dealt into ranges of the order, each range is summed, and the few
    range totals are added up first. ``order`` should tell rows apart, so that
    ranges stay even; rows that tie come in any order, which the written table fixes.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
                    .withColumn("amount", F.col(value) if isinstance(value, str) else value), name)
    # One row per range: as many as partitions, whatever the number of rows.
    starts = (ranged.groupBy("range").agg(F.sum("amount").alias("total"))
              .select("range", (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("start")))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
            .join(F.broadcast(starts), "range")
            .withColumn("before", F.col("inside") + F.col("start")).drop("range", "amount", "inside", "start"))

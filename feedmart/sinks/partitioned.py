"""Replacing whole date partitions of a Parquet table.

A day is the unit of replacement: rebuilding it removes its old rows, writes
the new ones, and leaves other days untouched, so a rerun changes nothing.
Dates that end up with no rows must be emptied explicitly, because a dynamic
partition overwrite never touches partitions absent from the new data.

Every task writes a file for each date that it holds, so callers bring a
date's rows together in few tasks first.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _table_name(path: str) -> str:
    return "feedmart_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def ensure_partitioned_table(spark: SparkSession, path: str, ddl: str, partition_col: str) -> str:
    """Register the Parquet folder at ``path`` as a catalog table partitioned by ``partition_col``.

    Returns the table name. Existing partitions under the folder are kept.
    """
    name = _table_name(path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
        f"PARTITIONED BY ({partition_col}) LOCATION '{path}'"
    )
    return name


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, ddl: str, partition_col: str,
                       emptied: Iterable[dt.date] = ()) -> None:
    """Overwrite the partitions present in ``rows``, then clear each date in ``emptied``.

    New rows go in first with a dynamic overwrite, so a failure keeps the
    previous rows of every date; the emptied dates are then cleared by a static
    overwrite with no rows. Rerunning after a failure repairs the table.
    """
    name = ensure_partitioned_table(spark, path, ddl, partition_col)
    columns = [f.name for f in spark.table(name).schema.fields]
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.select(*columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    emptied = sorted(set(emptied))
    if emptied:
        # Most of these dates never had rows; only partitions that still hold some are overwritten.
        left = (spark.read.schema(ddl).parquet(path).where(F.col(partition_col).isin(emptied))
                .select(partition_col).distinct().collect())
        data_fields = [f for f in spark.table(name).schema.fields if f.name != partition_col]
        no_rows = name + "_no_rows"
        spark.createDataFrame([], StructType(data_fields)).createOrReplaceTempView(no_rows)
        for (day,) in left:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = DATE'{day.isoformat()}') "
                f"SELECT * FROM {no_rows}"
            )
        spark.catalog.dropTempView(no_rows)
    spark.catalog.refreshByPath(path)
    # The catalog entry served these statements alone; the folder is the table.
    spark.sql(f"DROP TABLE {name}")


def overwrite_table(rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace the whole table at ``path`` with ``rows``, partitioned by ``partition_col``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path)

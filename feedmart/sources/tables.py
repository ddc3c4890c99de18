"""Reading the stored tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedmart.sinks.appends import read_files


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Timestamps without a zone read as TIMESTAMP_NTZ; column pruning and
    filters applied later are pushed into the Parquet scan. Small files that
    were merged are read from the merged ones.
    """
    return read_files(spark, os.path.join(tables_dir, f"{name}.parquet"))

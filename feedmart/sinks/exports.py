"""File exports that read back exactly what was written: CSV, JSON lines and YAML city lists.

Each export replaces the previous content of its output folder and returns
the folder read back with the written column names and types.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from feedmart.sources.files import parse_yaml_text

# CSV options that keep text exactly: doubled quotes inside quoted fields,
# no whitespace trimming, an explicit NULL marker so NULL and '' stay
# distinct, and microsecond timestamps.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _texts(rows: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return rows.select(*[(change(F.col(f"`{f.name}`")) if f.dataType == StringType() else F.col(f"`{f.name}`")).alias(f.name)
                         for f in rows.schema.fields])


def write_csv(rows: DataFrame, path: str) -> None:
    r"""Replace the CSV folder at ``path`` with ``rows`` (header line, parts written in parallel).

    NULL is written as ``\N``. A text that reads like that marker gets one more
    backslash in front, which ``read_csv`` takes off again.
    """
    marked = _texts(rows, lambda text: F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text))
    marked.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``write_csv`` with the given schema; quoted line breaks are kept."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return _texts(rows, lambda text: F.when(text.rlike(r"\A\\{2,}N\z"), F.substr(text, F.lit(2))).otherwise(text))


def write_json(rows: DataFrame, path: str) -> None:
    """Replace the JSON-lines folder at ``path``; NULL fields are written as null."""
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def csv_round_trip(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


def json_round_trip(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    write_json(rows, path)
    return read_json(spark, path, rows.schema)


def dump_yaml_list(names: list[str]) -> str:
    """One YAML list document; names that YAML would read as other types are quoted."""
    return yaml.safe_dump(list(names), allow_unicode=True, default_flow_style=False, width=2**31 - 1)


@pandas_udf(StringType())
def yaml_list_text(lists: pd.Series) -> pd.Series:
    return pd.Series([dump_yaml_list(list(x)) for x in lists])


def write_yaml_lists(lists: DataFrame, path: str) -> None:
    """Write one YAML list file per ``file_id`` (column ``cities``: array of names) below ``path``.

    Each list is one row, so each file is written whole by one task; the
    folder is partitioned by file_id and replaced as a whole.
    """
    docs = lists.select("file_id", yaml_list_text("cities").alias("value"))
    docs.write.mode("overwrite").partitionBy("file_id").text(path)


def read_yaml_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by ``write_yaml_lists``: file_id, position and city."""
    docs = spark.read.text(path, wholetext=True)
    parsed = docs.select(F.col("file_id").cast("bigint").alias("file_id"), parse_yaml_text("value").alias("p"))
    return parsed.select("file_id", F.posexplode("p.items").alias("i", "item")).select(
        "file_id", (F.col("i") + 1).cast("int").alias("position"), F.col("item.value").alias("city"))

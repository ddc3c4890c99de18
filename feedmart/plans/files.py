"""Jobs over landed feed files: readers, stored city lists and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sinks import exports
from feedmart.sources.files import list_files, list_items


def city_lists(files: DataFrame) -> DataFrame:
    """Per readable stored list: file_id and its string items in order (``cities``).

    Each list came from one file row, so gathering it back into one array is
    bounded by that file's size.
    """
    items = list_items(files).where(F.col("kind") == "string").groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("item_no", "value"))).alias("pairs"))
    lists = list_files(files).join(items, "file_id", "left")
    return lists.select("file_id", F.coalesce(F.transform("pairs", lambda p: p["value"]),
                                              F.array().cast("array<string>")).alias("cities"))


def write_yaml_export(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Rewrite every readable stored list as a YAML list file and return the files read back."""
    exports.write_yaml_lists(city_lists(files), path)
    return exports.read_yaml_lists(spark, path)


def write_csv_export(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Export rows as CSV with a header (replacing the folder) and return them read back."""
    return exports.csv_round_trip(spark, rows, path)


def write_json_export(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Export rows as JSON lines with explicit nulls (replacing the folder) and return them read back."""
    return exports.json_round_trip(spark, rows, path)

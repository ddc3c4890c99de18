"""The members of the services' responses and their types, week by week."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NAMES = str.maketrans({"~": "~0", "/": "~1", "[": "~2"})


def _refuse(constant: str):
    raise ValueError(constant)


# Numbers are told apart from other types only, so their digits are not read.
_DECODER = json.JSONDecoder(parse_constant=_refuse, parse_int=lambda _: 0, parse_float=lambda _: 0)


def member_types(body: str | None) -> set[tuple[str, str]] | None:
    """Each path of a JSON object with each type of its values; None unless the text is one whole object.

    A path has a '/' and the name for each level and '[]' for the items of an
    array. A null has the type ''. Of a repeated name the last value counts.
    """
    try:
        top = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found, left = set(), [("", top)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            items = [(f"{path}/{name.translate(NAMES)}", x) for name, x in value.items()]
        else:
            items = [(path + "[]", x) for x in value]
        for at, x in items:
            kind = ("" if x is None else "boolean" if isinstance(x, bool) else "string" if isinstance(x, str) else
                    "object" if isinstance(x, dict) else "array" if isinstance(x, list) else "number")
            found.add((at, kind))
            if kind in ("object", "array"):
                left.append((at, x))
    return found


def weekly_shapes(payloads: DataFrame) -> DataFrame:
    """``week_start, path, types`` of all responses (``fetched_at, body``); types are sorted and joined with commas.

    Each week has one more row, with path NULL, if it has any response that is a JSON object.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Responses hardly differ in shape, so a task has few rows to hand on.
        found: set[tuple[dt.date, str | None, str]] = set()
        for batch in batches:
            for week, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                types = member_types(body.as_py())
                if types is not None:
                    found.add((week, None, ""))
                    found.update((week, path.encode("utf-8", "replace").decode(), kind) for path, kind in types)
        rows = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_pydict({"week_start": pa.array(rows[0], pa.date32()), "path": pa.array(rows[1], pa.string()),
                                          "kind": pa.array(rows[2], pa.string())})

    kinds = payloads.select(F.date_trunc("week", "fetched_at").cast("date").alias("week_start"), "body").mapInArrow(
        run, "week_start date, path string, kind string")
    return kinds.groupBy("week_start", "path").agg(
        F.array_join(F.array_sort(F.array_remove(F.collect_set("kind"), "")), ",").alias("types"))


def shape_changes(payloads: DataFrame) -> DataFrame:
    """Members that appeared, vanished or changed type against the previous week with responses.

    ``week_start, path, change, types_before, types_after``. The first week gives no rows.
    """
    shapes = weekly_shapes(payloads)
    # One row per calendar week.
    weeks = shapes.where("path is null").select("week_start", F.lag("week_start").over(Window.orderBy("week_start")).alias("before"))
    members = shapes.where("path is not null")
    now = members.join(weeks.where("before is not null"), "week_start").select("week_start", "path", F.col("types").alias("types_after"))
    then = members.withColumnRenamed("week_start", "before").join(weeks, "before").select(
        "week_start", "path", F.col("types").alias("types_before"))
    change = (F.when(F.col("types_before").isNull(), "appeared").when(F.col("types_after").isNull(), "vanished")
              .when(F.col("types_before") != F.col("types_after"), "changed"))
    return (then.join(now, ["week_start", "path"], "full").withColumn("change", change).where("change is not null")
            .select("week_start", "path", "change", "types_before", "types_after"))


def payload_shape_changes(**feeds: DataFrame) -> DataFrame:
    """``shape_changes`` of each feed, with its name in ``feed``."""
    parts = [shape_changes(payloads).select(F.lit(feed).alias("feed"), "*") for feed, payloads in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

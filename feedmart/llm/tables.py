"""Small shared steps: reading the corpus tables, storing a step's rows, Arrow maps and fixed-size counts."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedmart.session import fresh_path, ship_package

#: One word: anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps restart from the written table, so a lost executor costs one
    step's work and a random or hash-dependent choice is made only once.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    _STORED.add(path.rpartition("/")[2])
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Names of the folders that this process has written.
_STORED: set[str] = set()


def discard(*tables: DataFrame) -> None:
    """Delete what ``stored`` has written for these tables, once a later written table has replaced them."""
    for table in tables:
        spark = table.sparkSession
        for folder in {x.rpartition("/")[0] for x in table.inputFiles()}:
            if folder.rpartition("/")[2] in _STORED:
                place = spark._jvm.org.apache.hadoop.fs.Path(folder)
                place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files that no step needs any more.

    It does so when the driver's memory is collected, which a driver with little to do puts off until disks are full.
    """
    gc.collect()
    spark._jvm.System.gc()


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], dict | Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``rows`` (a batch to a dict of columns, or to several such dicts in turn) to every Arrow batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = rows(batch)
                for part in [made] if isinstance(made, dict) else made:
                    yield pa.RecordBatch.from_pydict(part)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def lists(items: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list per array, without a Python object per value."""
    ends = np.cumsum([0, *map(len, items)])
    flat = np.concatenate(items) if items else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def counted(df: DataFrame, slots: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width: int) -> np.ndarray:
    """How often each of ``width`` slots was hit over all rows; the size of the result is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for hits in slots(batch):
                np.add.at(total, hits.astype(np.int64, copy=False), 1)
        yield total

    return added_up(df, count, np.zeros(width, np.int64))


def added_up(df: DataFrame, arrays: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], out: np.ndarray,
             block: int = 1 << 14) -> np.ndarray:
    """``out`` with the sum of the arrays that ``arrays`` makes of each task's batches, all of its length and type.

    A task sends its arrays in blocks, without those that are all 0, and they are added up
    per block, so neither a task nor the caller holds more than an array's values.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for total in arrays(batches):
            parts = [(i, total[i:i + block]) for i in range(0, len(total), block) if total[i:i + block].any()]
            if parts:
                yield pa.RecordBatch.from_pydict({
                    "start": pa.array([i for i, _ in parts], pa.int64()), "values": lists([x for _, x in parts], number)})

    def add(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One block comes from every task, so they are added up as they arrive.
        start, total = None, 0
        for batch in group:
            for start, values in zip(batch.column(0), batch.column(1)):
                total = total + values.values.to_numpy()
        yield pa.RecordBatch.from_pydict({"start": pa.array([start.as_py()], pa.int64()), "values": lists([total], number)})

    ship_package(df.sparkSession)
    number = pa.from_numpy_dtype(out.dtype)
    kind = f"start bigint, values array<{'bigint' if out.dtype == np.int64 else 'float'}>"
    found = df.mapInArrow(cut, kind).groupBy("start").applyInArrow(add, kind).toArrow()
    for start, values in zip(found["start"].to_pylist(), found["values"]):
        part = values.values.to_numpy()
        out[start:start + len(part)] += part
    return out

"""Tables that are appended to, merged and read at the same time."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from feedmart.session import fresh_path
from feedmart.sinks import appends
from test_payloads import GOOD

DDL = "id BIGINT, rate DOUBLE"


def rows(spark, first, last):
    return spark.range(first, last).select("id", F.when(F.col("id") % 5 == 0, float("nan")).otherwise(1.5).alias("rate"))


def content(df):
    return Counter(map(str, df.collect()))


def small_files(spark, n=12):
    path = fresh_path(spark, "hourly")
    for i in range(n // 2):
        rows(spark, 10 * i, 10 * i + 10).repartition(2).write.mode("append").parquet(path)
    rows(spark, 0, 3).coalesce(1).write.mode("append").parquet(path)  # repeated rows
    return path


def test_merged_tables_have_the_same_rows_in_few_files(spark):
    path = small_files(spark)
    before = content(spark.read.parquet(path))
    done = appends.merge_small_files(spark, path, DDL, 1 << 20)
    assert (done.files_before, done.files_after, done.replaced) == (13, 1, 13)
    merged = appends.read_files(spark, path, DDL)
    assert content(merged) == before and len(merged.inputFiles()) == 1
    assert content(spark.read.parquet(path)) == before  # a reader that still lists the old files
    assert len(appends.replaced_files(spark, path)) == 13
    # Rows that arrive later are read beside the merged ones, and merged next time.
    appends.append_rows(rows(spark, 1000, 1004).coalesce(1), path)
    before += content(rows(spark, 1000, 1004))
    assert content(appends.read_files(spark, path, DDL)) == before
    assert appends.merge_small_files(spark, path, DDL, 1 << 20).replaced == 2
    assert content(appends.read_files(spark, path, DDL)) == before and len(appends.read_files(spark, path).inputFiles()) == 1
    assert appends.merge_small_files(spark, path, DDL, 1 << 20).replaced == 0
    assert appends.merge_small_files(spark, path, DDL, 10).replaced == 0


def test_a_merge_that_stops_or_loses_changes_nothing(spark, monkeypatch):
    path = small_files(spark)
    before = content(spark.read.parquet(path))
    with monkeypatch.context() as stopped:
        stopped.setattr(appends.Folder, "add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            appends.merge_small_files(spark, path, DDL, 1 << 20)
    assert content(appends.read_files(spark, path, DDL)) == before == content(spark.read.parquet(path))
    with monkeypatch.context() as late:
        late.setattr(appends.Folder, "add", lambda *_: False)
        assert appends.merge_small_files(spark, path, DDL, 1 << 20).replaced == 0
    assert appends.merge_small_files(spark, path, DDL, 1 << 20).files_after == 1
    assert content(appends.read_files(spark, path, DDL)) == before


def test_records_and_ids_are_given_once(spark):
    path = fresh_path(spark, "ids")
    folder = appends.Folder(spark, path)
    with ThreadPoolExecutor(8) as pool:
        assert sorted(pool.map(lambda i: folder.add("_records", 1, str(i)), range(16))) == [False] * 15 + [True]
        bases = sorted(pool.map(lambda i: appends.reserve_ids(spark, path, 10, 7), range(16)))
    assert bases == list(range(7, 167, 10)) and folder.newest("_records")[0] == 1
    assert [x for x in folder.sizes("_records") if not x.endswith(".crc")] == ["000000001"]


def test_a_stopped_append_is_finished_once(spark, monkeypatch):
    path = fresh_path(spark, "stopped")
    with monkeypatch.context() as stopped:
        # Stops after the first of three files has been moved.
        move, moved = appends.Folder.move, []
        stopped.setattr(appends.Folder, "move", lambda *a: move(*a) if moved.append(1) or len(moved) < 2 else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            appends.append_rows(rows(spark, 0, 30).repartition(3), path, "run-1")
    assert not appends.append_rows(rows(spark, 0, 30).repartition(3), path, "run-1")
    assert appends.append_rows(rows(spark, 30, 31), path, "run-10")
    assert content(spark.read.parquet(path)) == content(rows(spark, 0, 31))
    # One that fails while it writes leaves no rows.
    with pytest.raises(Exception, match="broken"):
        appends.append_rows(rows(spark, 50, 60).withColumn("rate", F.expr("if(id = 57, raise_error('broken'), 1.5)")), path)
    assert content(spark.read.parquet(path)) == content(rows(spark, 0, 31))

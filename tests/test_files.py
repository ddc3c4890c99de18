import pytest
from feedmart.plans import files as file_plans
from feedmart.session import fresh_path

FILES_DDL = "file_id bigint, path string, file_format string, landed_at timestamp_ntz, content string"


def feed(spark, items):
    import datetime as dt

    return spark.createDataFrame(
        [(i, f"f{i}.{fmt}", fmt, dt.datetime(2024, 1, 1), text) for i, (fmt, text) in enumerate(items, start=1)],
        FILES_DDL)


def test_exports_round_trip_awkward_values(spark):
    import datetime as dt

    # Made-up rows with the characters an export must survive.
    rows = spark.createDataFrame(
        [(1, 'Rain, "heavy"', "  padded ", "", dt.datetime(2024, 1, 5, 7, 3), float("nan")),
         (2, "line\nbreak", None, "Brändholm", None, 1.5), (3, "\\N", "\\\\N", "\\Nord", None, None)],
        "id bigint, a string, b string, c string, t timestamp_ntz, x double")
    for trip in (file_plans.write_csv_export, file_plans.write_json_export):
        back = trip(spark, rows, fresh_path(spark, "export"))
        assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))


def test_yaml_export_round_trip(spark):
    df = feed(spark, [("json", '["Yes", "1999", "Null", " lead", "a: b", "it\'s", "#x", "Brändholm", 5]'),
                      ("yaml", "[]\n")])
    back = file_plans.write_yaml_export(spark, df, fresh_path(spark, "yaml"))
    got = [(r.file_id, r.position, r.city) for r in back.orderBy("file_id", "position").collect()]
    names = ["Yes", "1999", "Null", " lead", "a: b", "it's", "#x", "Brändholm"]
    assert got == [(1, i + 1, n) for i, n in enumerate(names)]

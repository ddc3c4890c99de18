import datetime as dt

from feedmart.__main__ import JOBS, job_kwargs, parse_args


def test_every_folder_job_is_runnable_by_name():
    assert {"orders_mart_day", "rates_ingest", "read_csv_files", "forecast_latest"} <= set(JOBS)
    assert "latest_complete_run" not in JOBS


def test_options_map_to_job_parameters(sf001):
    args = parse_args(["orders_mart_backfill", sf001, "--first", "2024-11-01", "--last", "2024-11-03",
                       "--run-id", "4"])
    kwargs = job_kwargs(JOBS[args.job], args)
    assert kwargs == {"first": dt.date(2024, 11, 1), "last": dt.date(2024, 11, 3)}


def test_run_writes_output(spark, sf001):
    from feedmart.__main__ import main
    from feedmart.session import fresh_path

    out = fresh_path(spark, "cli")
    main(["orders_mart_day", sf001, "--day", "2024-11-29", "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_load_run_appends_into_a_folder_copy(spark, sf001):
    from feedmart import jobs
    from feedmart.session import fresh_path

    folder = fresh_path(spark, "tables")
    for name in ("currency_data", "rate_payloads", "forecast_payloads"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = spark.read.parquet(f"{folder}/currency_data.parquet").count()
    got = {r.table_name: r.rows_appended for r in jobs.load_run(spark, folder).collect()}
    assert spark.read.parquet(f"{folder}/currency_data.parquet").count() == before + got["currency_data"]

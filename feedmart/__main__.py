"""Run one job on a folder of stored tables: ``python -m feedmart JOB TABLES_DIR [options]``.

The result is written as Parquet to ``--output`` (replacing it) or shown.
Examples::

    python -m feedmart orders_mart_day /data/tables --day 2024-11-29
    python -m feedmart orders_mart_backfill /data/tables --first 2024-11-01 --last 2024-11-30
    python -m feedmart rates_ingest /data/tables --run-id 57 --output /data/out/rates_57
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from feedmart import jobs
from feedmart.session import build_session

JOBS = {
    name: fn for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and name not in ("latest_complete_run", "first_stored_list")
}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m feedmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--day", type=dt.date.fromisoformat)
    parser.add_argument("--first", type=dt.date.fromisoformat)
    parser.add_argument("--last", type=dt.date.fromisoformat)
    parser.add_argument("--run-id", type=int)
    parser.add_argument("--file-id", type=int)
    parser.add_argument("--days", type=int)
    parser.add_argument("--output")
    parser.add_argument("--master")
    return parser.parse_args(argv)


def job_kwargs(job, args: argparse.Namespace) -> dict:
    """The options the chosen job accepts, under its parameter names."""
    given = {"day": args.day, "first": args.first, "last": args.last, "run_id": args.run_id,
             "file_id": args.file_id, "days": args.days}
    accepted = inspect.signature(job).parameters
    return {k: v for k, v in given.items() if v is not None and k in accepted}


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(f"feedmart-{args.job}", master=args.master)
    job = JOBS[args.job]
    result = job(spark, args.tables_dir, **job_kwargs(job, args))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

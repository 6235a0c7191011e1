"""Run one named job from the command line.

    python -m runlens <job> <table_root> [--out PATH] [--rows N]
    python -m runlens compare_sql_runs <table_root> --runs RUN_A,RUN_B --threshold 50
    python -m runlens archive_run_logs <table_root> --archive <folder>
    python -m runlens compare_archive <folder> --runs RUN_A,RUN_B --threshold 50

Without --out the first rows are printed; with it the result is written as
parquet. ``python -m runlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from runlens.operators.compare import parse_run_list
from runlens.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] in (["spark", "root"], ["spark", "archive_path"]))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runlens", description="Run one runlens job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--out", help="write the result as parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--archive", help="folder of the lasting run archive, for jobs that load logs")
    parser.add_argument("--runs", default="", help="the runs to compare, as A,B, for jobs that compare runs")
    parser.add_argument("--threshold", type=float, help="percent of latency change to report, for jobs that compare latency")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            print(f"{name}: {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in job_names() or not args.root:
        parser.error("give a job from --list and a table folder")
    job = getattr(jobs, args.job)
    taken, runs = inspect.signature(job).parameters, parse_run_list(args.runs)
    given = {"runs": args.runs} if "runs" in taken and runs else dict(zip(("run_a", "run_b"), runs))
    given |= {k: v for k, v in (("threshold", args.threshold), ("archive_path", args.archive)) if v is not None}
    needed = {name for name, p in list(taken.items())[2:] if p.default is p.empty}
    if len(runs) > 2 or "runs" in given and len(runs) != 2 or not needed <= given.keys() <= set(list(taken)[2:]):
        parser.error(f"{args.job} does not take these runs, this threshold or this archive, or needs them")
    spark = SparkSession.builder.appName(f"runlens-{args.job}").getOrCreate()
    df = job(spark, args.root, **given)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

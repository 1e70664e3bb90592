"""Run one job from the command line, as a scheduler would.

    python -m feedlab daily_dimension_rollup --data s3a://bucket/logs \\
        --param as_of=2025-04-15 --param target=s3a://bucket/tables/daily_dims

    python -m feedlab weekly_kpi_report --data /data/logs --param as_of=2025-04-15 \\
        --output /data/reports/weekly --format parquet

Jobs are the functions of ``feedlab.plans`` and ``feedlab.streaming.jobs``;
``--list`` prints them.  ``--param key=value`` passes keyword parameters
(true/false, integers and decimals are converted; anything else stays
text); streaming jobs run until stopped with ``--param live=true``.  Without
``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from feedlab.plans import activity_jobs, audience_jobs, experiment_jobs, kpi_jobs, monitoring_jobs, quality_jobs
from feedlab.streaming import jobs as stream_jobs

MODULES = (activity_jobs, audience_jobs, kpi_jobs, experiment_jobs, monitoring_jobs, quality_jobs, stream_jobs)


def jobs() -> dict:
    """Public functions taking ``(spark, data_dir, ...)`` and returning a DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedlab", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--data", help="folder holding feed_actions, message_actions and experiments")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter as key=value")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.data:
        parser.error("give a known job and --data")
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _value(value)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedlab-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data, **params)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

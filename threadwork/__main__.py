"""Run one job from the command line.

    python -m threadwork <job> <folder> [--output PATH] [--show N] [--master URL]

The job's result is written as Parquet to ``--output`` when given, otherwise
its first ``--show`` rows are printed. ``spark-submit -m threadwork`` works the
same way on a cluster, where the session's own settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from threadwork.plans import jobs
from threadwork.session import build_session


def available_jobs() -> dict:
    """Public functions of :mod:`threadwork.plans.jobs` taking ``(spark, folder)``."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]):
            found[name] = fn
    found["read_legacy"] = jobs.read_legacy_job
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m threadwork", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

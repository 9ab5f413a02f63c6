"""Run one job from the command line and write its result as Parquet.

    python -m tickerlake.run history.bollinger_4d /data/landed /data/out/bollinger_4d

The job is ``tickerlake.plans.<module>.<function>``, called with the session
and the folder holding the landed tables. The result replaces the output
folder. Session settings (master, shuffle partitions, checkpoint folder)
come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tickerlake.session import ensure_utc


def resolve(job: str):
    module, _, function = job.rpartition(".")
    if not module or not function:
        raise SystemExit(f"job must look like <module>.<function>, got {job!r}")
    plans = importlib.import_module(f"tickerlake.plans.{module}")
    fn = getattr(plans, function, None)
    if not callable(fn):
        raise SystemExit(f"no job {function!r} in tickerlake.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, for example history.refresh_indicators")
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="Parquet folder to write (replaced)")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = ensure_utc(SparkSession.builder.appName(f"tickerlake {args.job}").getOrCreate())
    fn(spark, args.root).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

"""Run one job from the command line.

    python -m kestrel ratings.movie_popularity /data/tables --show 20
    python -m kestrel heroes.hero_bfs_distances /data/tables --out /data/out/bfs

The job is ``<module>.<function>`` from ``kestrel.plans``; its result is shown or
written as Parquet.  The session comes from ``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kestrel")
    parser.add_argument("job", help="<module>.<function> in kestrel.plans, e.g. ratings.movie_popularity")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"kestrel.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"kestrel {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

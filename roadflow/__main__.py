"""Run one job from the command line and store its result as Parquet.

    python -m roadflow traffic_profile /data/tables /data/out/traffic_profile

On a cluster, ship the package with ``--py-files roadflow.zip`` and submit this
file: ``spark-submit --py-files roadflow.zip roadflow/__main__.py hourly_audience
<tables> <output>``.  The session is the one ``spark-submit`` provides (or a local
one); the output is replaced on each run.

A scheduled refresh keeps its tables and progress in a lake folder:

    python -m roadflow load_staged_history /data/tables /data/out/history --lake /data/lake
    python -m roadflow refresh_all /data/tables /data/out/refresh --lake /data/lake
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from roadflow import jobs
from roadflow.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master when run with python -m")
    parser.add_argument("--lake", help="folder in which refresh_all and load_staged_history continue")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.lake and "lake" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps nothing in a lake")
    spark = SparkSession.getActiveSession() or build_session(args.master or "local[*]")
    result = job(spark, args.tables_dir, **({"lake": args.lake} if args.lake else {}))
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

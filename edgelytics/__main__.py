"""Run one job over the tables in a folder.

    python -m edgelytics JOB DATA_DIR [--output PATH] [--format parquet] [--show N]
    python -m edgelytics --list

``DATA_DIR`` holds the input tables as ``<name>.parquet``. Without
``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from edgelytics.plans import capacity, clustering, delivery, detectors, enrichment, ingest, records, storage, traffic
from edgelytics.streaming import alerts, bandwidth, reports
from edgelytics.streaming import ingest as ingest_streams

JOB_MODULES = [
    ingest, traffic, enrichment, records, delivery, capacity, storage, clustering, detectors,
    alerts, bandwidth, reports, ingest_streams,
]


def job_names() -> list[str]:
    """Every job: the public ``(spark, data_dir)`` functions of the job modules."""
    import inspect

    names = []
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            returns_frame = str(sig.return_annotation) in ("DataFrame", "<class 'pyspark.sql.dataframe.DataFrame'>")
            if fn.__module__ == module.__name__ and not name.startswith("_") and required == ["spark", "root"] and returns_frame:
                names.append(name)
    return sorted(names)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="edgelytics", description=__doc__.splitlines()[0])
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return 0
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"edgelytics-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.data_dir)
    if args.output:
        df.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

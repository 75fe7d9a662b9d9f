"""Command line: run the scorecard or any job on a folder of export tables.

    python -m webkpi scorecard --input /data/exports --output /data/reports
    python -m webkpi job retention_by_year --input /data/exports --output /data/retention

On a cluster, submit the same file: ``spark-submit webkpi/__main__.py
scorecard ...`` with the package importable on the Spark driver (the Python
steps ship their own code to the executors). ``scorecard`` saves the
nine CSV reports under ``--output``, where they replace those of earlier runs,
and prints the manifest and their folder; ``job`` saves the job's result as
Parquet (or CSV with ``--csv``) in ``--output``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from webkpi import jobs
from webkpi.plans.scorecard import run_scorecard
from webkpi.sources.batches import batch_paths, load_batches
from webkpi.sources.reports import write_report_csv
from webkpi.sources.store import VersionedFolder


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty] == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation == "DataFrame" and name not in ("raw_sessions", "facts", "all_batches")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="webkpi", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    card = sub.add_parser("scorecard", help="save the nine scorecard reports as CSV")
    card.add_argument("--input", required=True, help="folder with visit_batch_01 and visit_batch_02")
    card.add_argument("--output", required=True, help="folder for the reports")
    card.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the exports")
    one = sub.add_parser("job", help="run one job and save its result")
    one.add_argument("name", choices=_job_names())
    one.add_argument("--input", required=True)
    one.add_argument("--output", required=True)
    one.add_argument("--csv", action="store_true", help="save as CSV instead of Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"webkpi {args.command}").getOrCreate()
    if args.command == "scorecard":
        paths = batch_paths(args.input)
        if args.format == "csv":
            paths = [p.removesuffix(".parquet") + ".csv" for p in paths]
        raw = load_batches(spark, paths, fmt=args.format, with_batch=False)
        run_scorecard(spark, raw, args.output).show(truncate=False)
        print(VersionedFolder(spark, args.output).path())
    else:
        result = getattr(jobs, args.name)(spark, args.input)
        if args.csv:
            write_report_csv(result, args.output)
        else:
            result.write.parquet(args.output)


if __name__ == "__main__":
    main()

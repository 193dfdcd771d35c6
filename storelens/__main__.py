"""Command line: run the report suite or any job over a tables folder.

    python -m storelens report-suite --tables /data/catalog --out /reports/2024-07-01
    python -m storelens run apps_per_genre --tables /data/catalog --out /tables/apps_per_genre
    python -m storelens load --tables /data/2024-07 --catalog /tables/catalog
    python -m storelens report apps_per_genre --catalog /tables/catalog --out /tables/apps_per_genre
    python -m storelens stream clean-events --source /landing/listing_updates --out /tables/clean_events
    python -m storelens list

``run`` and ``report`` write the result as Parquet to ``--out`` (or show the first
rows with ``--show N``); nothing is collected to the driver beyond that. ``run``
prepares the catalog from the raw tables each time; ``report`` reads the one that
``load`` keeps.
"""

from __future__ import annotations

import argparse
import inspect

from storelens import jobs
from storelens.plans import reports, stats
from storelens.plans.loads import load_listings, read_prepared_catalog

_HELPERS = {"raw_listings", "prepared", "latest", "updates", "start_snapshot", "read_table", "run_dir",
            "write_table", "shared_dir", "read_lines", "write_key_value", "grouped", "reduce"}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name not in _HELPERS
    )


def report_names() -> list[str]:
    """Reports that read nothing but the prepared catalog."""
    return sorted(
        name for module in (reports, stats) for name, fn in vars(module).items()
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:1] == ["prepared"]
    )


STREAMS = {"clean-events", "hourly-changes", "sliding-activity", "catalog-upserts", "genre-counts"}


def run_stream(spark, args):
    from storelens.streaming import catalog as catalog_stream
    from storelens.streaming import feed

    n = args.files_per_batch
    if args.job == "clean-events":
        return feed.land_clean_events(spark, args.source, args.out, n)
    if args.job == "hourly-changes":
        return feed.hourly_change_counts(spark, args.source, args.out, n)
    if args.job == "sliding-activity":
        return feed.sliding_change_activity(spark, args.source, args.out, n)
    if args.job == "genre-counts":
        return catalog_stream.stream_genre_counts(spark, args.source, args.out, n)
    if not args.tables:
        raise SystemExit("catalog-upserts needs --tables for the start snapshot")
    return feed.stream_listing_upserts(spark, jobs.start_snapshot(spark, args.tables), args.source, args.out, n)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="storelens")
    sub = parser.add_subparsers(dest="command", required=True)
    suite = sub.add_parser("report-suite", help="write the twelve coded reports as key=value text")
    suite.add_argument("--tables", required=True)
    suite.add_argument("--out", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    load = sub.add_parser("load", help="add a raw export of whole months to the lasting prepared catalog")
    load.add_argument("--tables", required=True)
    load.add_argument("--catalog", required=True, help="folder of the lasting catalog")
    report = sub.add_parser("report", help="run one report on the lasting prepared catalog")
    report.add_argument("job", choices=report_names())
    report.add_argument("--catalog", required=True)
    report.add_argument("--out")
    report.add_argument("--show", type=int, default=0)
    stream = sub.add_parser("stream", help="run a streaming job until the landed files are processed")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder where Parquet files land")
    stream.add_argument("--out", required=True, help="output, state and checkpoint folder")
    stream.add_argument("--tables", help="tables folder for the start snapshot (catalog-upserts)")
    stream.add_argument("--files-per-batch", type=int, default=None)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"storelens-{args.command}").getOrCreate()
    if args.command == "stream":
        result = run_stream(spark, args)
        result.show(20, truncate=False)
        return
    if args.command == "report-suite":
        from storelens.plans.suite import run_report_suite

        for name in run_report_suite(jobs.raw_listings(spark, args.tables), args.out):
            print(name)
    elif args.command == "load":
        load_listings(jobs.raw_listings(spark, args.tables), args.catalog).show(100, truncate=False)
    else:
        if args.command == "report":
            report = getattr(reports, args.job, None) or getattr(stats, args.job)
            df = report(read_prepared_catalog(spark, args.catalog))
        else:
            df = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        if args.show or not args.out:
            df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()

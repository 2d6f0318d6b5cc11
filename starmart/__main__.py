"""Command line: run warehouse jobs with the active Spark configuration.

    python -m starmart build SOURCE_DIR
    python -m starmart job NAME SOURCE_DIR [--rows N]
    python -m starmart pipeline EVENTS_CSV ITEMS_CSV USERS_CSV
    python -m starmart stream SOURCE_DIR FEED_GLOB [--interval '1 minute']

SOURCE_DIR holds site_events.parquet, catalog_items.parquet and
site_users.parquet. Tables go to the catalog database ``starmart`` under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starmart.plans import queries


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn)
        and fn.__module__ == queries.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="run the whole batch build")
    build.add_argument("source_dir")
    job = sub.add_parser("job", help="run one job and show its result")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("source_dir")
    job.add_argument("--rows", type=int, default=20)
    pipe = sub.add_parser("pipeline", help="run the whole job from CSV exports")
    pipe.add_argument("events_csv")
    pipe.add_argument("items_csv")
    pipe.add_argument("users_csv")
    stream = sub.add_parser("stream", help="build, then keep the star current from a feed")
    stream.add_argument("source_dir")
    stream.add_argument("feed")
    stream.add_argument("--interval", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("starmart").getOrCreate()
    if args.command == "build":
        queries.star_schema_build(spark, args.source_dir).show(truncate=False)
    elif args.command == "job":
        _jobs()[args.name](spark, args.source_dir).show(args.rows, truncate=False)
    elif args.command == "pipeline":
        queries.run_pipeline(spark, args.events_csv, args.items_csv, args.users_csv).show(truncate=False)
    else:
        from starmart.streaming import StarRefresh

        refresh = StarRefresh.initialize(queries.open_build(spark, args.source_dir))
        refresh.start(args.feed, trigger_interval=args.interval).awaitTermination()


if __name__ == "__main__":
    main()

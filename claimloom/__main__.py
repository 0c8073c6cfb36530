"""Command-line entry point. Run ``python -m claimloom COMMAND ROOT``, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from claimloom.feeds import FEEDS, parse_feeds
from claimloom.plans.bronze import load_bronze, reload_bronze
from claimloom.plans.daily import run_daily
from claimloom.plans.gold import publish_report, refresh_gold
from claimloom.plans.live import run_live
from claimloom.plans.quality import audit_lakehouse, validate_claims
from claimloom.plans.silver import load_silver, update_silver
from claimloom.session import build_session
from claimloom.sources.catalog import register_lakehouse, register_views
from claimloom.sources.lakehouse import Lakehouse
from claimloom.sources.landing import list_landed_files


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Run a job on a claims lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("root", help="the lakehouse's folder, as a path or URI")
        subparser.add_argument(
            "--landing-zone",
            help="where the feeds' folders are; by default ROOT/landing",
        )
        subparser.add_argument(
            "--feed-file",
            type=Path,
            help="a JSON list of the feeds; by default the four standard ones",
        )
        return subparser

    daily = add_command("daily", "run Bronze, Silver, Gold and the report in turn")
    bronze = add_command("bronze", "load the files that have landed since the last run")
    reload = add_command("reload", "rebuild Bronze from all landed files")
    silver = add_command("silver", "merge what is new in Bronze into Silver")
    gold = add_command("gold", "replace both Gold tables from Silver")
    add_command("report", "put the latest day's report in the outbox")
    add_command(
        "live",
        "stream what is new in Bronze into the claims and daily summary in ROOT/live",
    )
    audit = add_command(
        "audit", "print the row counts, the load history and the checks of Silver"
    )
    validate = add_command(
        "validate",
        "store the problems of all Bronze rows, and print how often each occurs",
    )
    inventory = add_command("inventory", "list the landed files with their sizes")
    register = add_command("register", "enter every table in the catalog")
    sql = add_command(
        "sql", "run a statement over the tables, which it finds under their names"
    )
    superseded = add_command(
        "superseded", "list the folders of old table versions, which may be removed"
    )

    for subparser in (daily, bronze, reload, silver, gold):
        subparser.add_argument(
            "--clock",
            type=datetime.fromisoformat,
            help="the run's time in UTC; by default the present",
        )
    for subparser in (daily, bronze, reload):
        subparser.add_argument(
            "--quarantine",
            action="store_true",
            help="set broken lines aside instead of failing",
        )
    for subparser in (bronze, reload):
        subparser.add_argument("--feed", help="only the feed of this name")
    for subparser in (daily, silver):
        subparser.add_argument(
            "--strict-values",
            action="store_true",
            help="fail on an unreadable date or amount",
        )
    for subparser in (audit, validate, inventory, sql):
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
    silver.add_argument("--all", action="store_true", help="merge all of Bronze again")
    register.add_argument("namespace", help="created if it is missing")
    sql.add_argument("statement")
    superseded.add_argument(
        "--keep", type=int, default=2, help="how many versions of each table to spare"
    )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lakehouse(spark, args.root, args.landing_zone)
    feeds = parse_feeds(args.feed_file.read_text()) if args.feed_file else FEEDS
    match args.command:
        case "daily":
            strict_options = {
                "strict_lines": not args.quarantine,
                "strict_values": args.strict_values,
            }
            run_daily(
                spark,
                args.root,
                args.clock,
                feeds=feeds,
                landing_zone=args.landing_zone,
                **strict_options,
            )
        case "bronze" | "reload":
            load_fn = load_bronze if args.command == "bronze" else reload_bronze
            load_fn(
                lake,
                feeds,
                only=args.feed,
                clock=args.clock,
                strict=not args.quarantine,
            )
        case "silver" if args.all:
            load_silver(
                lake,
                lake.read_bronze(feeds),
                clock=args.clock,
                strict=args.strict_values,
            )
        case "silver":
            update_silver(lake, feeds, clock=args.clock, strict=args.strict_values)
        case "gold":
            refresh_gold(lake, clock=args.clock)
        case "report":
            publish_report(lake)
        case "live":
            run_live(lake, feeds)
        case "audit":
            for title, df in audit_lakehouse(lake).items():
                print(title)
                df.show(args.rows, truncate=False)
        case "validate":
            problem_counts_df = (
                validate_claims(lake, lake.read_bronze(feeds))
                .groupBy("feed", "problem")
                .count()
            )
            problem_counts_df.orderBy("feed", "problem").show(args.rows, truncate=False)
        case "inventory":
            list_landed_files(lake.landing_zone, (feed.folder for feed in feeds)).show(
                args.rows, truncate=False
            )
        case "register":
            register_lakehouse(lake, args.namespace)
        case "sql":
            register_views(lake.read_all())
            spark.sql(args.statement).show(args.rows, truncate=False)
        case "superseded":
            for folder in lake.superseded_folders(args.keep):
                print(folder.path)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    run_command(build_session(), args)


if __name__ == "__main__":
    main()

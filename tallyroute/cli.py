"""Load, maintain and query a courier-settlement warehouse."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyroute.catalog import discover_queries
from tallyroute.plans import upkeep
from tallyroute.plans.ledger import LOOKBACK_MONTHS
from tallyroute.plans.quarantine import summarize_rejections
from tallyroute.plans.rebuild import rebuild
from tallyroute.plans.refresh import refresh
from tallyroute.plans.restore import restore_dimensions
from tallyroute.plans.settle import settle
from tallyroute.plans.setup import create_tables, describe_tables
from tallyroute.runtime import build_session
from tallyroute.schemas import (
    DELIVERY_PAGES,
    FCT_DELIVERIES,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_SETTINGS,
)
from tallyroute.sources.service import FeedService, poll_feeds
from tallyroute.streaming import couriers, ingest, star, totals
from tallyroute.warehouse.layers import Warehouse

API_KEY_ENV_VAR = "TALLYROUTE_API_KEY"

MAINTENANCE_JOBS = {
    "compact-staging": upkeep.compact_deliveries,
    "merge-corrections": upkeep.merge_corrections,
    "repair-keys": upkeep.repair_keys,
    "restore-dimensions": restore_dimensions,
    "update-names": upkeep.upsert_couriers,
    "dedupe-ledger": upkeep.dedupe_mart,
}

# Job name -> (job function, table spec for each of its landing directories).
STREAMING_JOBS = {
    "ingest": (ingest.ingest_pages, [DELIVERY_PAGES]),
    "dedupe": (ingest.dedupe_deliveries, [STG_DELIVERIES]),
    "star": (star.feed_star, [STG_DELIVERIES]),
    "hourly-orders": (totals.track_hourly_orders, [STG_DELIVERIES]),
    "await-couriers": (couriers.await_couriers, [STG_DELIVERIES, STG_COURIERS]),
    "ledger": (totals.track_ledger, [FCT_DELIVERIES]),
    "shifts": (couriers.track_shifts, [FCT_DELIVERIES]),
    "band-changes": (couriers.track_band_changes, [FCT_DELIVERIES]),
}


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.mode("errorifexists").parquet(output_path)
    else:
        df.show(truncate=40)


def _cmd_init(args: argparse.Namespace) -> None:
    """Create missing tables, either empty or seeded from an existing warehouse or export."""
    warehouse = Warehouse(_get_or_create_session(), args.warehouse)
    create_tables(
        warehouse, Warehouse(warehouse.spark, args.source) if args.source else None
    )
    describe_tables(warehouse).show()


def _cmd_refresh(args: argparse.Namespace) -> None:
    """Run the daily refresh: stage the feeds, load the star schema and publish the ledger."""
    warehouse = Warehouse(_get_or_create_session(), args.warehouse)
    if args.service:
        service = FeedService(
            args.service, os.environ.get(API_KEY_ENV_VAR), dict(args.header)
        )
        poll_feeds(warehouse, service, args.run_date)
    refresh(
        warehouse,
        args.run_date,
        landed=Warehouse(warehouse.spark, args.pages) if args.pages else None,
        strict=args.strict,
        load_late=args.load_late,
        months_back=args.months_back,
    )


def _cmd_settle(args: argparse.Namespace) -> None:
    """Run the daily refresh on the landed pages, then settle late-arriving orders, including closed months."""
    _, settled_df = settle(
        Warehouse(_get_or_create_session(), args.warehouse), args.run_date
    )
    settled_df.show(truncate=40)


def _cmd_quarantine_summary(args: argparse.Namespace) -> None:
    """Summarize quarantined records and their unsettled amounts by job and reason."""
    summarize_rejections(Warehouse(_get_or_create_session(), args.warehouse)).orderBy(
        "job", "reason"
    ).show(100, truncate=False)


def _cmd_rebuild(args: argparse.Namespace) -> None:
    """Backfill a new warehouse with the full history from another warehouse's staging tables."""
    warehouse = Warehouse(_get_or_create_session(), args.warehouse)
    create_tables(
        warehouse,
        Warehouse(warehouse.spark, args.source),
        (STG_COURIERS, STG_DELIVERIES, STG_SETTINGS),
    )
    rebuild(warehouse, warehouse.read(STG_DELIVERIES), warehouse.read(STG_COURIERS))


def _cmd_maintenance(args: argparse.Namespace) -> None:
    """Run a maintenance job to clean up or repair warehouse tables."""
    MAINTENANCE_JOBS[args.job](Warehouse(_get_or_create_session(), args.warehouse))


def _cmd_stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that have landed since its last run."""
    job, specs = STREAMING_JOBS[args.job]
    if len(args.landing) != len(specs):
        raise SystemExit(
            f"{args.job} needs one folder each for: {', '.join(spec.full_name for spec in specs)}"
        )
    spark = _get_or_create_session()
    streams = (
        spark.readStream.schema(spec.ddl).parquet(path)
        for spec, path in zip(specs, args.landing)
    )
    job(Warehouse(spark, args.warehouse), *streams)


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a named query without modifying the warehouse."""
    query = discover_queries()[args.name]
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    query_kwargs = {"run_date": date.today()} if "run_date" in parameters else {}
    for name, text in args.set:
        if name not in parameters:
            raise SystemExit(
                f"{args.name} has no parameter {name}; it takes: {', '.join(parameters) or 'none'}"
            )
        param_type = parameters[name].annotation
        query_kwargs[name] = (
            date.fromisoformat(text) if param_type is date else param_type(text)
        )
    _write_or_show(
        query(_get_or_create_session(), args.warehouse, **query_kwargs), args.output
    )


def _cmd_sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over views such as dds_fct_deliveries and cdm_dm_courier_ledger."""
    warehouse = Warehouse(_get_or_create_session(), args.warehouse)
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _cmd_list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyroute", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if handler is not _cmd_list:
            subparser.add_argument("warehouse", help="the warehouse's root folder")
        return subparser

    add_command("list", _cmd_list)
    add_command("init", _cmd_init).add_argument("--from", dest="source")
    add_command("rebuild", _cmd_rebuild).add_argument(
        "--from", dest="source", required=True
    )
    add_command("settle", _cmd_settle).add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    add_command("refusals", _cmd_quarantine_summary)
    add_command("upkeep", _cmd_maintenance).add_argument(
        "job", choices=MAINTENANCE_JOBS
    )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "landing",
        nargs="+",
        help="a folder of Parquet files for each of the job's inputs",
    )

    refresh_parser = add_command("refresh", _cmd_refresh)
    refresh_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    feed_group = refresh_parser.add_mutually_exclusive_group()
    feed_group.add_argument(
        "--service",
        metavar="URL",
        help=f"poll this service first, with the key in {API_KEY_ENV_VAR}",
    )
    feed_group.add_argument(
        "--pages",
        metavar="FOLDER",
        help="take the landed pages from another warehouse or export",
    )
    refresh_parser.add_argument(
        "--header",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    refresh_parser.add_argument(
        "--months-back",
        type=int,
        default=LOOKBACK_MONTHS,
        help="earlier months to recompute",
    )
    refresh_parser.add_argument(
        "--load-late",
        action="store_true",
        help="also load orders that the cursor has passed",
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop if any pending order breaks a constraint",
    )

    query_parser = add_command("query", _cmd_query)
    sql_parser = add_command("sql", _cmd_sql)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write Parquet here instead of a preview"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyroute").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.handler(args)

"""Command-line interface with one subcommand per job, plus one to run any named query."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linemetrics import schemas
from linemetrics.jobs import ingest, publish, summary
from linemetrics.jobs.bootstrap import bootstrap
from linemetrics.jobs.full_run import run_batch_pipeline
from linemetrics.plans.catalog import named_queries
from linemetrics.session import build_session, cached
from linemetrics.sources.dataset import EVENT_TABLE, Dataset
from linemetrics.sources.jdbc import JdbcTable
from linemetrics.sources.store import Store
from linemetrics.streaming import (
    activity,
    drift,
    live_state,
    monitor,
    periodic,
    recovery,
    totals,
)
from linemetrics.streaming.ingest import start_feed_append, start_message_ingest
from linemetrics.streaming.runner import MAX_ATTEMPTS, run_with_retries

logger = logging.getLogger("linemetrics")

# Maps each streaming job name to its start function and input schema.
STREAM_JOBS = {
    "ingest": (start_message_ingest, schemas.INBOX_SCHEMA),
    "feed-append": (start_feed_append, schemas.FEED_SCHEMA),
    "feed-monitor": (monitor.start_feed_monitor, schemas.FEED_SCHEMA),
    "enrich": (live_state.start_enrichment, schemas.FEED_SCHEMA),
    "machine-state": (live_state.start_machine_state, schemas.FEED_SCHEMA),
    "silences": (activity.start_silence_alerts, schemas.FEED_SCHEMA),
    "monitor": (monitor.start_monitor, schemas.EVENT_SCHEMA),
    "monitor-from-latest": (
        partial(monitor.start_monitor, start="latest"),
        schemas.EVENT_SCHEMA,
    ),
    "breakdowns": (monitor.start_breakdown_alerts, schemas.EVENT_SCHEMA),
    "hourly-oee": (totals.start_hourly_oee, schemas.EVENT_SCHEMA),
    "defect-rate": (totals.start_sliding_defect_rate, schemas.EVENT_SCHEMA),
    "sessions": (activity.start_sessions, schemas.EVENT_SCHEMA),
    "recoveries": (recovery.start_recovery_matching, schemas.EVENT_SCHEMA),
    "drift": (drift.start_drift_alerts, schemas.EVENT_SCHEMA),
}


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("linemetrics")


def _store(args: Namespace) -> Store:
    store = Store(_get_spark_session(), args.store)
    store.create_tables()
    return store


def _show(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        df.show(truncate=False)


def _cmd_list(args: Namespace) -> None:
    """list the named queries"""
    for name, query in named_queries().items():
        print(f"{name:28} {query.__doc__}")


def _cmd_query(args: Namespace) -> None:
    """run a named query on a folder of tables"""
    result = named_queries()[args.name](_get_spark_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show({args.name: result})


def _cmd_bootstrap(args: Namespace) -> None:
    """create the tables and the standard statuses"""
    bootstrap(_store(args))


def _cmd_ingest(args: Namespace) -> None:
    """store the valid gateway messages as events"""
    store = _store(args)
    messages = store.spark.read.schema(schemas.INBOX_SCHEMA).parquet(args.messages)
    logger.info("stored %d events", ingest.ingest_messages(store, messages).count())


def _cmd_insert(args: Namespace) -> None:
    """store typed readings under new ids, with defaults for the columns that they lack"""
    store = _store(args)
    readings = store.spark.read.parquet(args.readings)
    logger.info("stored %d events", ingest.append_readings(store, readings).count())


def _cmd_backfill(args: Namespace) -> None:
    """insert a bulk export of events"""
    store = _store(args)
    staging = store.spark.read.schema(schemas.STAGING_SCHEMA).parquet(args.export)
    logger.info("stored %d events", ingest.backfill(store, staging, args.name).count())


def _load(args: Namespace) -> None:
    """recompute the hourly summary once"""
    summary.load_summary(_store(args))


def _cmd_schedule(args: Namespace) -> None:
    """load the hourly summary now and then at an interval"""
    periodic.start_summary_loads(_store(args), args.every).awaitTermination()


def _cmd_report(args: Namespace) -> None:
    """publish the KPI reports and print their first rows"""
    _show(publish.publish_reports(_store(args)))


def _cmd_dashboard(args: Namespace) -> None:
    """publish the dashboard's panels, once or at an interval"""
    if args.every is None:
        _show(publish.refresh_dashboard(_store(args)))
    else:
        periodic.start_dashboard_refresh(_store(args), args.every).awaitTermination()


def _cmd_stream(args: Namespace) -> None:
    """start or resume a streaming job"""
    start_job, schema = STREAM_JOBS[args.job]
    if args.source is None and schema != schemas.EVENT_SCHEMA:
        raise SystemExit(
            f"{args.job} does not read the event table, so it needs --source"
        )
    store = _store(args)
    if args.source is None:
        stream = store.events.stream()
    else:
        reader = store.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        stream = reader.parquet(args.source)
    trigger_kwargs = (
        {"every": args.every} if args.once or args.every is not None else {}
    )
    run_with_retries(partial(start_job, store, stream, **trigger_kwargs), args.attempts)


def _cmd_run_all(args: Namespace) -> None:
    """run every batch job, from a folder of tables to the reports"""
    store = _store(args)
    _show(run_batch_pipeline(Dataset(store.spark, args.data), store))


def _get_database_table(args: Namespace) -> JdbcTable:
    options = {"column_names": dict(args.column), "connections": args.connections}
    return JdbcTable(
        _get_spark_session(), args.url, args.table, schemas.EVENT_SCHEMA, **options
    )


def _cmd_to_database(args: Namespace) -> None:
    """append the stored events to a relational table"""
    jdbc_table = _get_database_table(args)
    jdbc_table.create()
    jdbc_table.append(_store(args).events.read())


def _cmd_from_database(args: Namespace) -> None:
    """store the new events of a relational table"""
    store = _store(args)
    cursor = (
        (store.events.highest_id("event_id") or None)
        if args.after is None
        else args.after
    )
    with cached(_get_database_table(args).read(cursor)) as events:
        logger.info("stored %d events", ingest.append_events(store, events).count())


def _parse_column_mapping(text: str) -> tuple[str, str]:
    store_column, database_column = text.split("=")
    return store_column, database_column


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="linemetrics", description="Analytics for machine telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], needs_store: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_store:
            subparser.add_argument(
                "--store", required=True, help="root folder of the store"
            )
        return subparser

    data_kwargs = {"required": True, "help": "folder of input tables"}
    interval_kwargs = {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "time between runs",
    }

    add_command("list", _cmd_list, needs_store=False)
    subparser = add_command("query", _cmd_query, needs_store=False)
    subparser.add_argument("name", choices=named_queries(), metavar="NAME")
    subparser.add_argument("--data", **data_kwargs)
    subparser.add_argument("--output", help="new Parquet folder for the whole result")

    add_command("bootstrap", _cmd_bootstrap)
    add_command("ingest", _cmd_ingest).add_argument(
        "messages", help="Parquet data of gateway messages"
    )
    add_command("insert", _cmd_insert).add_argument(
        "readings", help="Parquet data of typed readings"
    )
    subparser = add_command("backfill", _cmd_backfill)
    subparser.add_argument("export", help="Parquet data of the export")
    subparser.add_argument(
        "--name", required=True, help="a name that no other export has"
    )
    add_command("load", _load)
    add_command("schedule", _cmd_schedule).add_argument(
        "--every", default=periodic.LOAD_INTERVAL, **interval_kwargs
    )
    add_command("report", _cmd_report)
    add_command("dashboard", _cmd_dashboard).add_argument("--every", **interval_kwargs)
    add_command("run-all", _cmd_run_all).add_argument("--data", **data_kwargs)

    subparser = add_command("stream", _cmd_stream)
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument(
        "--source", help="folder where files arrive; by default the event table"
    )
    subparser.add_argument(
        "--attempts", type=int, default=MAX_ATTEMPTS, help="tries per micro-batch"
    )
    trigger_group = subparser.add_mutually_exclusive_group()
    trigger_group.add_argument("--every", **interval_kwargs)
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )

    for name, handler in [
        ("to-database", _cmd_to_database),
        ("from-database", _cmd_from_database),
    ]:
        subparser = add_command(name, handler)
        subparser.add_argument("--url", required=True, help="JDBC address")
        subparser.add_argument("--table", default=EVENT_TABLE)
        subparser.add_argument("--connections", type=int, default=JdbcTable.connections)
        subparser.add_argument(
            "--column",
            type=_parse_column_mapping,
            action="append",
            default=[],
            metavar="OURS=THEIRS",
            help="a column that has another name in the database",
        )
    subparser.add_argument(
        "--after", type=int, help="an id; by default the highest stored one"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(args)
    except (summary.LoadRejectedError, ingest.ConstraintError) as error:
        logger.error("%s", error)
        return 1
    return 0

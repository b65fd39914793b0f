"""Command-line interface. Run with ``python -m loadbay <command>`` or ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from loadbay import streaming
from loadbay.analytics import queries as analytics
from loadbay.audits import queries as audits
from loadbay.config import RunConfig
from loadbay.exchange import queries as exchange
from loadbay.exchange.exports import export_run
from loadbay.exchange.remote import RemoteTable, with_remote_tables
from loadbay.exchange.waves import write_upload
from loadbay.functions.comparison import Comparison
from loadbay.matching import queries as matching
from loadbay.models import queries as models
from loadbay.plans import daily
from loadbay.plans import queries as plans
from loadbay.registers import queries as registers
from loadbay.session import build_session
from loadbay.sources.catalog import Sources
from loadbay.sources.jdbc import Connection, Slicing
from loadbay.sources.stored import StoredTable

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, audits, registers, exchange, analytics, matching, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
STREAMS = {
    "shipments": streaming.ShipmentIngest,
    "accounts": streaming.AccountUpsert,
    "orders": streaming.OrderRefresh,
    "assets": streaming.AssetEnrich,
    "headers": streaming.HeaderUpsert,
    "monitor": streaming.LoadMonitor,
    "waves": streaming.OrderWaves,
    "returns": streaming.ReturnMatches,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _daily(arguments: argparse.Namespace) -> None:
    """Stage and publish the eight tables for a run date."""
    config = _build_config(arguments)
    sources = _load_sources(arguments, config)
    resume_options = {
        "resume": arguments.resume,
        "keep_extract": arguments.keep_extract,
    }
    _show_report(daily.run_daily(sources, config, arguments.target, **resume_options))


def _full_load(arguments: argparse.Namespace) -> None:
    """Stage the full shipment history to seed an empty CRM."""
    config = _build_config(arguments)
    sources = _load_sources(
        arguments, replace(config, lookback_days=daily.WHOLE_HISTORY_DAYS)
    )
    _show_report(
        daily.load_history(sources, config, arguments.target, resume=arguments.resume)
    )


def _backfill(arguments: argparse.Namespace) -> None:
    """Backfill each run date from --since to --run-date, as of that date."""
    config = _build_config(arguments)
    sources = _load_sources(
        arguments, config.covering(arguments.since, config.run_date)
    )
    for run in daily.backfill(
        sources, config, arguments.target, arguments.since, config.run_date
    ):
        _show_report(run)


def _export(arguments: argparse.Namespace) -> None:
    """Write the tables of a published run as CSV files for the CRM's loader."""
    run = daily.StagedRun(build_session(), arguments.staged, arguments.run_date)
    for name, folder in export_run(run, arguments.target).items():
        print(name, folder)


def _waves(arguments: argparse.Namespace) -> None:
    """Split a published run into upload waves (parents first) and quarantined rows."""
    run = daily.StagedRun(build_session(), arguments.staged, arguments.run_date)
    counts = (
        write_upload(run.tables(), arguments.target)
        .groupBy("table_name", "status")
        .count()
    )
    counts.orderBy("table_name", "status").show(100)


def _unused(arguments: argparse.Namespace) -> None:
    """List the folders of a run date that a retention job may remove."""
    run = daily.StagedRun(build_session(), arguments.target, arguments.run_date)
    for folder in run.unused_folders():
        print(folder)


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a folder."""
    config = _build_config(arguments)
    job = STREAMS[arguments.job](
        _load_sources(arguments, config), config, arguments.target
    )
    input_stream = streaming.read_arrivals(
        job.sources.spark,
        arguments.inbox,
        job.arriving_table,
        arguments.files_per_batch,
    )
    job.start(input_stream, arguments.every, arguments.compact_every).awaitTermination()


def _query(arguments: argparse.Namespace) -> None:
    """Run a named query and write its result to <target>/result."""
    spark = build_session()
    query = QUERIES[arguments.name]
    available_kwargs = {
        "config": _build_config(arguments),
        "target": f"{arguments.target}/tables",
    }
    query_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    result = query(spark, arguments.source, **query_kwargs)
    StoredTable(spark, f"{arguments.target}/result").replace(result).show()


def _list(_: argparse.Namespace) -> None:
    """List the available queries."""
    print(
        "\n".join(
            f"{name:27} {inspect.getdoc(query)}" for name, query in QUERIES.items()
        )
    )


def _load_sources(arguments: argparse.Namespace, config: RunConfig) -> Sources:
    if arguments.database:
        sources = Sources.from_database(build_session(), arguments.database)
    else:
        sources = Sources.from_folder(build_session(), arguments.source)
    if not arguments.remote:
        return sources
    remote_specs = json.loads(arguments.remote.read_text("utf-8"))
    tables = {
        name: RemoteTable(
            Connection(spec["url"], spec.get("options", {})),
            spec.get("table", name),
            Slicing(**spec["slicing"]) if "slicing" in spec else None,
            spec.get("prefixes", {}),
        )
        for name, spec in remote_specs.items()
    }
    return with_remote_tables(sources, tables, config)


def _build_config(arguments: argparse.Namespace) -> RunConfig:
    settings = (
        json.loads(arguments.settings.read_text("utf-8")) if arguments.settings else {}
    )
    for name in ("lookback_days", "comparison", "consistent_job_keys", "strict_widths"):
        if getattr(arguments, name) is not None:
            settings[name] = getattr(arguments, name)
    comparison = Comparison(settings.pop("comparison", Comparison.EXACT))
    return RunConfig(arguments.run_date, comparison=comparison, **settings)


def _show_report(run: daily.StagedRun) -> None:
    run.report().orderBy("table_name").show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--target", required=True, help="folder to write to")
    output_parser.add_argument(
        "--run-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    settings_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    settings_parser.add_argument(
        "--settings", type=Path, help="JSON file with fields of RunConfig"
    )
    settings_parser.add_argument("--lookback-days", type=int)
    settings_parser.add_argument(
        "--comparison", choices=[mode.value for mode in Comparison]
    )
    settings_parser.add_argument(
        "--consistent-job-keys", action="store_true", default=None
    )
    settings_parser.add_argument("--strict-widths", action="store_true", default=None)

    folder_help = "folder with <table>.parquet for each source"
    run_parser = argparse.ArgumentParser(add_help=False, parents=[settings_parser])
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help=folder_help)
    source_group.add_argument(
        "--database", help="database in Spark's catalog that holds the sources"
    )
    run_parser.add_argument(
        "--remote", type=Path, help="JSON file with the sources to fetch over JDBC"
    )

    parser = argparse.ArgumentParser(
        "loadbay", description="Stage warehouse data for a CRM."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_daily_argument = add_command("daily", _daily, run_parser)
    add_daily_argument(
        "--keep-extract", action="store_true", help="store what was read, for --resume"
    )
    for add_argument in (
        add_daily_argument,
        add_command("full-load", _full_load, run_parser),
    ):
        add_argument(
            "--resume",
            action="store_true",
            help="keep the tables that were finished before",
        )
    add_argument = add_command("backfill", _backfill, run_parser)
    add_argument(
        "--since", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    for add_argument in (
        add_command("export", _export, output_parser),
        add_command("waves", _waves, output_parser),
    ):
        add_argument(
            "--staged", required=True, help="the target folder of the daily run"
        )
    add_command("unused", _unused, output_parser)
    add_argument = add_command("stream", _stream, run_parser)
    add_argument("job", choices=STREAMS)
    add_argument("--inbox", required=True, help="folder in which the files arrive")
    add_argument(
        "--every", help="an interval such as '5 minutes'; by default, catch up and stop"
    )
    add_argument("--files-per-batch", type=int)
    add_argument(
        "--compact-every",
        type=int,
        metavar="BATCHES",
        help="merge small folders this often",
    )
    add_argument = add_command("query", _query, settings_parser)
    add_argument("--source", required=True, help=folder_help)
    add_argument("name", choices=QUERIES, metavar="name")
    add_command("list", _list)
    return parser

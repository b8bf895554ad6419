"""Command-line interface to load, maintain, read and export a warehouse, or query a dataset."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tickvault import schemas
from tickvault.functions.times import instant_or_now
from tickvault.jobs import assets as asset_jobs
from tickvault.jobs import exports, imports, ingestion, reports
from tickvault.jobs import points as point_jobs
from tickvault.jobs.deliveries import publish_new_points, new_deliveries
from tickvault.jobs.update import update_warehouse
from tickvault.operators import comparisons, lookups, tool_calls
from tickvault.operators.series import between, filter_series
from tickvault.plans.catalog import QUERIES
from tickvault.session import build_session
from tickvault.sources.dataset import bootstrap_tables
from tickvault.sources.landing import Landing
from tickvault.sources.tables import (
    ASSETS,
    BY_NAME,
    CORE_TABLES,
    DATASOURCES,
    TIMESERIES,
)
from tickvault.sources.warehouse import Warehouse
from tickvault.streaming import loads, views
from tickvault.streaming.runner import Route

STREAMS = {
    "payloads": loads.follow_payloads,
    "points": loads.follow_points,
    "asset-changes": loads.follow_asset_changes,
    "trends": views.follow_trends,
    "daily-bars": views.follow_daily_bars,
    "quotes": views.follow_quotes,
    "labelled-points": views.follow_labelled_points,
}
EXPORTS = {
    "assets": (exports.export_assets, ASSETS),
    "points": (exports.export_points, TIMESERIES),
    "sources": (exports.export_sources, DATASOURCES),
}
COMMANDS: dict[str, Callable] = {}

_NUMBER_TYPES = {int: int, int | None: int, float: float}


def command(function: Callable) -> Callable:
    """Register a function as a CLI command. Parameters with a default become options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def setup(warehouse: Warehouse, dataset: str | None = None) -> None:
    """Create the core tables, either empty or referencing a dataset's Parquet files in place."""
    if dataset:
        bootstrap_tables(warehouse, dataset, *CORE_TABLES)
    warehouse.set_up()


@command
def ingest(
    landing: Landing, warehouse: Warehouse, batch_time: str | None = None
) -> DataFrame:
    """Register providers, version assets from snapshots and append points from charts."""
    return ingestion.run_ingestion(landing, warehouse, instant_or_now(batch_time))


@command
def update(
    landing: Landing, warehouse: Warehouse, batch_time: str | None = None
) -> DataFrame:
    """Apply the new deliveries of all feeds in one commit."""
    return update_warehouse(landing, warehouse, instant_or_now(batch_time))


@command
def apply_changes(
    landing: Landing, warehouse: Warehouse, batch_time: str | None = None
) -> DataFrame:
    """Merge upserts and deletes from the landing zone into the version history."""
    with new_deliveries(landing, warehouse, "asset_changes") as (changes,):
        return asset_jobs.apply_changes(warehouse, changes, instant_or_now(batch_time))


@command
def append_points(
    landing: Landing,
    warehouse: Warehouse,
    batch_time: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Append points from the landing zone. Pass --schema if the feed has additional measures."""
    with new_deliveries(landing, warehouse, "new_points", schema=schema) as (batch,):
        appended = point_jobs.append_points(
            warehouse, batch, instant_or_now(batch_time)
        )
    publish_new_points(warehouse, landing)
    return appended


@command
def retract_points(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Soft-delete the points that match retractions in the landing zone."""
    with new_deliveries(landing, warehouse, "retractions") as (retractions,):
        return point_jobs.retract_points(warehouse, retractions)


@command
def stream(
    name: Literal[*STREAMS],
    landing: Landing,
    warehouse: Warehouse,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Run a stream at a trigger interval such as '1 minute', or once over the available data."""
    STREAMS[name](Route(landing, warehouse, interval, max_files)).awaitTermination()


@command
def rebuild_history(
    landing: Landing,
    warehouse: Warehouse,
    batch_time: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Rebuild the history with all landed changes, including late ones, into assets_rebuilt or in place."""
    return asset_jobs.rebuild_history(
        warehouse, landing.read("asset_changes"), instant_or_now(batch_time), in_place
    )


@command
def assets(warehouse: Warehouse, instrument_class: str | None = None) -> DataFrame:
    """List the available instruments."""
    available = lookups.get_available_assets(warehouse.read(ASSETS), instrument_class)
    return available.select("asset_id", "symbol", "instrument_class")


@command
def asset(
    warehouse: Warehouse,
    asset_id: str,
    as_of: str | None = None,
    tombstone: bool = False,
) -> DataFrame:
    """Show one instrument, now or as of an ISO 8601 instant. Pass --tombstone to show it even if deleted."""
    history = filter_series(warehouse.read(ASSETS), asset_id)
    version = (
        lookups.get_versions_as_of(history, as_of)
        if as_of
        else lookups.get_current_versions(history)
    )
    return version if tombstone else version.where(~version.is_deleted)


@command
def call_tool(
    tool: Literal[*tool_calls.TOOLS],
    warehouse: Warehouse,
    asset_id: str,
    data_source_id: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Run one assistant tool call and show its JSON response documents."""
    request = warehouse.spark.createDataFrame(
        [(tool, asset_id, data_source_id)], schemas.TOOL_CALLS
    )
    return tool_calls.build_tool_responses(
        request, warehouse.read(ASSETS), warehouse.read(TIMESERIES), page_size
    )


@command
def sources(warehouse: Warehouse, data_source_id: str | None = None) -> DataFrame:
    """Show the provider registry, or one provider's entry."""
    return filter_series(warehouse.read(DATASOURCES), data_source_id=data_source_id)


@command
def series(
    warehouse: Warehouse,
    asset_id: str,
    data_source_id: str,
    from_date: str | None = None,
    to_date: str | None = None,
) -> DataFrame:
    """Show one series, oldest first, optionally between two inclusive ISO 8601 bounds."""
    points = filter_series(warehouse.read(TIMESERIES), asset_id, data_source_id)
    return between(points, from_date, to_date).orderBy(*schemas.POINT_ORDER)


@command
def compare(
    warehouse: Warehouse, asset_id_a: str, asset_id_b: str, data_source_id: str
) -> DataFrame:
    """Compare the trends of two assets from the same provider."""
    pair = warehouse.spark.createDataFrame(
        [(1, asset_id_a, asset_id_b, data_source_id)], schemas.PAIRS
    )
    return comparisons.compare_assets(pair, warehouse.read(TIMESERIES)).drop("pair_id")


@command
def table(
    warehouse: Warehouse, name: Literal[*BY_NAME], commit: int | None = None
) -> DataFrame:
    """Show any table, such as quarantine/payloads, as of the latest or an earlier commit."""
    snapshot = warehouse.snapshot(commit)
    if name not in snapshot.table_names:
        raise ValueError(
            f"no table {name} yet; there are: {', '.join(snapshot.table_names)}"
        )
    return snapshot.read(BY_NAME[name])


@command
def consolidate(
    warehouse: Warehouse, name: Literal[*BY_NAME], max_folders: int = 4
) -> None:
    """Compact table partitions fragmented by many small appends."""
    with warehouse.transaction() as tx:
        tx.consolidate(BY_NAME[name], max_folders)


@command
def expired(
    warehouse: Warehouse, keep_commits: int = 100, after_commit: int = 0
) -> None:
    """Print the folders referenced only by older commits. Deleting them expires those snapshots."""
    for folder in warehouse.expired_folders(keep_commits, after_commit):
        print(folder)


@command
def export_listings(
    warehouse: Warehouse, folder: str, instrument_class: str | None = None
) -> None:
    """Export the listings of providers and available instruments, optionally for one instrument class."""
    snapshot = warehouse.snapshot()
    exports.export_asset_listings(snapshot.read(ASSETS), folder, instrument_class)
    exports.export_source_listings(snapshot.read(DATASOURCES), folder)


@command
def export(what: Literal[*EXPORTS], warehouse: Warehouse, folder: str) -> None:
    """Write a core table to a new folder as JSON Lines."""
    export_fn, source_table = EXPORTS[what]
    export_fn(warehouse.read(source_table), folder)


COMMANDS |= {
    "trend": reports.publish_trends,
    "forecast": reports.publish_forecasts,
    "daily-prices": reports.publish_daily_prices,
    "import-dump": imports.import_dump,
    "predict-direction": reports.publish_directions,
    "refresh-trends": reports.refresh_trends,
    "repair-history": asset_jobs.repair_history,
    "compact": point_jobs.compact_points,
}


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        annotation = parameter.annotation
        options = (
            {"action": "store_true"}
            if annotation is bool
            else {"type": _NUMBER_TYPES.get(annotation, str)}
        )
        if get_origin(annotation) is Literal:
            options["choices"] = get_args(annotation)
        if parameter.default is not parameter.empty:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(flag, default=parameter.default, **options)
        elif annotation is not SparkSession:
            parser.add_argument(parameter.name, **options)
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickvault", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in COMMANDS.items():
        _add_command(subparsers, name, function)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a dataset."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in QUERIES.items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tickvault").setLevel(logging.INFO)
    spark = build_session()

    def resolve_argument(parameter: inspect.Parameter):
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(args, parameter.name)
        is_folder = parameter.annotation in (Warehouse, Landing)
        return parameter.annotation(spark, value) if is_folder else value

    try:
        result = args.function(
            *map(resolve_argument, inspect.signature(args.function).parameters.values())
        )
    except ValueError as error:
        parser.exit(2, f"tickvault: {error}\n")
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)

"""Loads power-outage and weather files into a warehouse and reports on them."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.catalog import TOPICS, Query, get_read_only_queries
from stormledger.errors import StormledgerError
from stormledger.plans import load_outages, load_weather, merge, publish, rebuild
from stormledger.session import start_session
from stormledger.sources import municipality_lists
from stormledger.sources.outage_files import CALLS, INTERRUPTIONS, read_yearly_file
from stormledger.storage.files import SharedPath
from stormledger.streaming.calls import stream_first_calls, stream_hourly_call_load
from stormledger.streaming.matching import stream_interruption_matching
from stormledger.streaming.runner import Pace
from stormledger.streaming.weather import stream_daily_weather
from stormledger.study import Study
from stormledger.warehouse.store import Warehouse

STREAMS = {
    "daily_weather": stream_daily_weather,
    "first_calls": stream_first_calls,
    "hourly_call_load": stream_hourly_call_load,
    "interruption_matching": stream_interruption_matching,
}

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or save its result, and return the exit code."""
    args = _parse_args(argv)
    if args.command == "list":
        _list_reports()
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stormledger").setLevel(logging.INFO)
    try:
        result_df = args.run(start_session(), args)
    except StormledgerError as error:
        print(error, *getattr(error, "__notes__", ()), sep="\n", file=sys.stderr)
        return 1
    if args.output:
        output_df = (
            result_df.orderBy(*_parse_sort_order(args.sort)) if args.sort else result_df
        )
        output_df.write.option("header", "true").save(args.output, args.format)
    else:
        _show(result_df, args.rows, args.sort)
    return 0


def _show(df: DataFrame, num_rows: int, sort_keys: Sequence[str] = ()) -> None:
    """Print the first rows, ordered by ``sort_keys``, then rank columns, then all columns."""
    rank_cols = [
        name for name in df.columns if name == "rank_no" or name.endswith("_rank")
    ]
    df.orderBy(*_parse_sort_order([*sort_keys, *rank_cols, *df.columns])).show(
        num_rows, truncate=False
    )


def _parse_sort_order(sort_keys: Sequence[str]) -> list[Column]:
    return [
        (
            F.desc(key.removesuffix(":desc"))
            if key.endswith(":desc")
            else F.asc_nulls_last(key)
        )
        for key in sort_keys
    ]


def _list_reports() -> None:
    for topic, queries in TOPICS.items():
        print(topic)
        for query in queries:
            print(f"  {query.__name__}: {_get_doc_summary(query)}")
            for name, default in _get_report_options(query).items():
                print(f"      --set {name}={json.dumps(default)}")


def _create(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create an empty warehouse, for another study than the default if a file describes one."""
    study = (
        Study.from_json(SharedPath(spark, args.study).read_text())
        if args.study
        else None
    )
    return rebuild.count_table_rows(Warehouse.create(spark, args.warehouse, study))


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of raw deliveries and build the outage and weather models."""
    return rebuild.run_warehouse_end_to_end(
        spark, args.folder, args.warehouse, args.years
    )


def _load_outages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one year of calls and interruptions from the published Parquet files."""
    warehouse = Warehouse.create(spark, args.warehouse)
    return load_outages.load_outage_year(
        warehouse, args.year, args.calls, args.interruptions
    )


def _load_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one year of weather data from the published ZIP files."""
    warehouse = Warehouse.create(spark, args.warehouse)
    return load_weather.load_weather_year(warehouse, args.year, args.zip, args.strict)


def _rebuild_outages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the outage model from staging and a list of municipalities."""
    warehouse = Warehouse.open(spark, args.warehouse)
    state = warehouse.study.state
    municipalities_df = municipality_lists.read_municipality_file(
        spark, args.municipalities, state
    )
    rebuild.build_outage_tables(warehouse, municipalities_df)
    return rebuild.count_outage_model_rows(warehouse)


def _rebuild_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the weather model from staging and municipality coordinates."""
    warehouse = Warehouse.open(spark, args.warehouse)
    coordinates_df = municipality_lists.read_coordinates_file(spark, args.coordinates)
    rebuild.build_weather_tables(warehouse, coordinates_df)
    return rebuild.count_weather_model_rows(warehouse)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge late-arriving calls or interruptions into the facts and return changed occurrences."""
    paths = {CALLS: args.calls, INTERRUPTIONS: args.interruptions}
    files = {
        dataset: [read_yearly_file(spark, path, args.year)]
        for dataset, path in paths.items()
        if path
    }
    warehouse = Warehouse.open(spark, args.warehouse)
    changes_df = merge.merge_delivery(warehouse, args.delivery, files, [args.year])
    return changes_df.filter(F.col("change_type") != "unchanged")


def _publish_overview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the overview panels table in the warehouse."""
    return publish.publish_overview_panels(spark, args.warehouse, args.warehouse)


def _publish_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the warehouse table that backs the duty manager's dashboard."""
    return publish.publish_duty_dashboard(spark, args.warehouse)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a streaming table, either once or at a fixed trigger interval."""
    return STREAMS[args.name](
        spark, args.folder, args.warehouse, Pace(interval=args.interval)
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a warehouse or on a folder of raw deliveries."""
    return get_read_only_queries()[args.name](spark, args.folder, **dict(args.options))


def _profile_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarize durations by cause group for a CSV extract of calls and warn about missing data."""
    return publish.profile_extract(spark, args.path, args.warehouse, args.multi_line)


def _publish_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on missing data, causes, channels, months and durations in a CSV extract of calls."""
    return publish.publish_extract_report(
        spark, args.path, args.warehouse, args.multi_line
    )


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_report_options(query: Query) -> dict[str, object]:
    """Return a report's keyword-only options and their default values."""
    return inspect.getfullargspec(query).kwonlydefaults or {}


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError as error:
        raise ArgumentTypeError(
            f"{text!r} is not like limit=5 or years=[2024,2025]"
        ) from error


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "report":
        valid_options = _get_report_options(get_read_only_queries()[args.name])
        for name in dict(args.options).keys() - valid_options.keys():
            parser.error(
                f"{args.name} has no option {name}; its options are {sorted(valid_options)}"
            )
    if args.command == "merge" and not (args.calls or args.interruptions):
        parser.error("merge needs --calls, --interruptions or both")
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stormledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def add_command(name: str, handler: Command, *positionals: str) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        sub.set_defaults(run=handler)
        for positional in positionals:
            sub.add_argument(positional)
        sub.add_argument(
            "--rows", type=int, default=100, help="how many result rows to show"
        )
        sub.add_argument("--sort", action="append", default=[], metavar="COLUMN[:desc]")
        sub.add_argument(
            "--output", help="save the whole result in this new folder instead"
        )
        sub.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        return sub

    sub = add_command("create", _create, "warehouse")
    sub.add_argument(
        "--study", help="JSON file with utility, state, first_day and last_day"
    )

    sub = add_command("build", _build, "folder", "warehouse")
    sub.add_argument("--years", type=int, nargs="+")

    sub = add_command("load-outages", _load_outages, "warehouse")
    sub.add_argument("--year", type=int, required=True)
    sub.add_argument("--calls", required=True)
    sub.add_argument("--interruptions", required=True)

    sub = add_command("load-weather", _load_weather, "warehouse")
    sub.add_argument("--year", type=int, required=True)
    sub.add_argument("--zip", nargs="+", required=True)
    sub.add_argument("--strict", action="store_true", help="stop at a changed header")

    sub = add_command("rebuild-outages", _rebuild_outages, "warehouse")
    sub.add_argument("--municipalities", required=True)

    sub = add_command("rebuild-weather", _rebuild_weather, "warehouse")
    sub.add_argument("--coordinates", required=True)

    sub = add_command("merge", _merge, "warehouse")
    sub.add_argument(
        "delivery", help="a name; it replaces what this year already has under it"
    )
    sub.add_argument("--year", type=int, required=True)
    sub.add_argument("--calls")
    sub.add_argument("--interruptions")

    add_command("publish-overview", _publish_overview, "warehouse")
    add_command("publish-dashboard", _publish_dashboard, "warehouse")

    sub = add_command("stream", _stream, "folder", "warehouse")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes", say'
    )

    sub = add_command("report", _report, "folder")
    sub.add_argument("name", choices=get_read_only_queries(), metavar="name")
    sub.add_argument(
        "--set",
        dest="options",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    for name, handler in [
        ("profile-extract", _profile_extract),
        ("publish-extract", _publish_extract),
    ]:
        sub = add_command(name, handler, "path")
        sub.add_argument("--warehouse", help="keep the report in this warehouse")
        sub.add_argument(
            "--multi-line", action="store_true", help="values may hold line breaks"
        )
    return parser

"""Command-line interface: ``python -m tallyhouse <command> --source DIR [options]``.

Every report, job, load and stream is exposed as a subcommand, with options derived from its function signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.assets import loads as asset_loads
from tallyhouse.plans.o2c import loads as o2c_loads
from tallyhouse.session import build_session
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.warehouse import Run, Warehouse
from tallyhouse.streaming import (
    cashflows,
    events,
    monitor,
    recent_events,
    reconciliation,
    sliding_load,
)
from tallyhouse.streaming.runner import Landing

SUBJECTS = ("o2c", "customers", "receivables", "assets", "quality", "monitoring")
LOAD_AND_STREAM_JOBS = (
    o2c_loads.merge_reconciliation,
    o2c_loads.append_events,
    o2c_loads.reload_daily_fact,
    o2c_loads.reload_orders,
    asset_loads.merge_aum,
    asset_loads.reload_cashflows,
    asset_loads.append_client_events,
    events.stream_events,
    recent_events.stream_recent_events,
    recent_events.event_outcomes,
    recent_events.unlogged_events,
    reconciliation.stream_payments,
    cashflows.stream_cashflows,
    cashflows.awaiting_backfill,
    monitor.stream_warehouse_load,
    sliding_load.stream_sliding_load,
    sliding_load.close_sliding_load,
    sliding_load.sliding_load_windows,
    sliding_load.revised_load_windows,
)
_SHARED_PARAMETERS = {
    "spark",
    "source_dir",
    "target_dir",
    "feeds",
    "warehouse",
    "run",
    "landing",
}


def sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables."""
    return warehouse.sql(query)


def commands() -> dict[str, Callable]:
    """Map command names to functions.

    Includes the loads, the streams, ``sql``, and the public functions in each subject area's ``reports`` and ``jobs``
    modules that return a DataFrame.
    """
    modules = [
        import_module(f"tallyhouse.plans.{name}.{kind}")
        for name in SUBJECTS
        for kind in ("reports", "jobs")
    ]
    entry_points = [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    ]
    return {
        function.__name__: function
        for function in (*entry_points, *LOAD_AND_STREAM_JOBS, sql)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Finance, fund reporting and monitoring on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, inspect.signature(function).parameters)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    parameters = inspect.signature(args.function).parameters
    result = args.function(
        **{name: _resolve_argument(name, spark, args) for name in parameters}
    )
    if not isinstance(result, DataFrame):
        result.awaitTermination()
    elif args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(truncate=40)


def _add_options(
    parser: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    if parameters.keys() & {"source_dir", "feeds"}:
        parser.add_argument(
            "--source", dest="source_dir", required=True, help="folder of the feeds"
        )
    if parameters.keys() & {"target_dir", "warehouse"}:
        parser.add_argument(
            "--target",
            dest="target_dir",
            required=True,
            help="folder of the stored tables",
        )
        parser.add_argument(
            "--run-id",
            default=Run().run_id,
            help="stamped on rows and logs; random by default",
        )
        parser.add_argument("--environment", default=Run().environment)
    if "landing" in parameters:
        parser.add_argument(
            "--landing",
            required=True,
            help="folder with one subfolder of arriving files per feed",
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=Landing.files_per_batch
        )
        parser.add_argument(
            "--interval",
            help="such as '1 minute'; without it the stream stops when it has caught up",
        )
    else:
        parser.add_argument(
            "--output",
            help="new folder to write the result to; without it the first rows are shown",
        )
        parser.add_argument(
            "--format", default="parquet", choices=("parquet", "orc", "csv", "json")
        )
    for name, parameter in parameters.items():
        if name not in _SHARED_PARAMETERS:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **kwargs,
                **_get_argparse_kwargs(parameter),
            )


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    origin = get_origin(parameter.annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if origin is Literal:
        return {"choices": get_args(annotation)}
    if origin is Mapping or Mapping in map(get_origin, get_args(annotation)):
        return {"type": _pairs, "metavar": "NAME=VALUE,..."}
    types = (annotation, *get_args(annotation))
    converter = date.fromisoformat if date in types else int if int in types else str
    return {
        "type": converter,
        "nargs": "*" if origin is Sequence else None,
        "help": "default: %(default)s",
    }


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(",") if pair)


def _resolve_argument(name: str, spark: SparkSession, args: argparse.Namespace):
    match name:
        case "spark":
            return spark
        case "feeds":
            return Feeds(spark, args.source_dir)
        case "run":
            return Run(args.run_id, args.environment)
        case "warehouse":
            return Warehouse(
                spark, args.target_dir, _resolve_argument("run", spark, args)
            )
        case "landing":
            return Landing(args.landing, args.files_per_batch, args.interval)
    return getattr(args, name)

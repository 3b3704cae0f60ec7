"""Run a job or predefined query. Use ``python -m starloom <command> --help`` to list its options.

Each command's options are generated from the signature of the function it calls.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starloom import steps
from starloom.bikes import loads as bike_loads
from starloom.months import MonthRange
from starloom.music import (
    activity,
    exports,
    incremental_star,
    lake_star,
    raw_files,
    scheduled_star,
    sessions,
    upsert_star,
    warehouse_star,
)
from starloom.operators.checks import SqlCheck
from starloom.orders import bulk_load, reviews, star_reports
from starloom.orders import star as order_star
from starloom.probes import daily, lookups
from starloom.probes import keys as probe_keys
from starloom.probes import star as probe_star
from starloom.rentals import files as rental_files
from starloom.rentals import normalized
from starloom.session import build_session
from starloom.sources.database import Database
from starloom.storage.lake import write_table
from starloom.storage.warehouse import Warehouse
from starloom.weblogs import parsing, traffic

JOBS: dict[str, Callable] = {
    "stage_json": steps.stage_json,
    "load_csv_inferred": steps.load_csv_inferred,
    "import_raw_music_files": raw_files.import_raw_files,
    "build_keyed_star": upsert_star.build_star,
    "reset_warehouse_star": warehouse_star.reset_tables,
    "load_warehouse_star": warehouse_star.load_tables,
    "build_lake_star": lake_star.build_lake,
    "query_lake_star": lake_star.plays_with_songs,
    "preview_lake_star": lake_star.preview,
    "run_scheduled_star": scheduled_star.run,
    "audit_scheduled_star": scheduled_star.run_with_checks,
    "update_incremental_star": incremental_star.update_star,
    "update_sessions": sessions.update_sessions_from_files,
    "consolidate_event_csv": exports.consolidate_event_csv,
    "export_events_as_csv": exports.export_events_as_csv,
    "count_titles_in_files": activity.count_titles_in_files,
    "load_film_features": rental_files.load_film_features,
    "build_rental_star_from_normalized": normalized.build_star_from_normalized,
    "load_order_star": order_star.load_star,
    "compare_order_layouts": star_reports.compare_layouts,
    "load_orders": bulk_load.load_orders,
    "convert_reviews": reviews.convert_to_columnar,
    "rebuild_station_traffic": bike_loads.rebuild_station_traffic,
    "rebuild_duration_facts": bike_loads.rebuild_duration_facts,
    "backfill_trips": bike_loads.backfill_trips,
    "parse_access_logs": parsing.parse_log_files,
    "update_access_traffic": traffic.update_traffic_from_files,
    "write_probe_manifest": probe_keys.write_store_manifest,
    "index_probe_store": probe_keys.index_store,
    "build_probe_star": probe_star.build_star_from_store,
    "update_probe_tests": daily.update_tests_from_store,
    "load_indicator_files": lookups.load_indicator_files,
}

_QUERY_PACKAGES = [
    "music",
    "rentals",
    "orders",
    "bikes",
    "weblogs",
    "probes",
    "texts",
    "audits",
]


def get_commands() -> dict[str, Callable]:
    """Return all commands by name: the jobs, followed by the predefined queries."""
    commands = dict(JOBS)
    for package in _QUERY_PACKAGES:
        commands |= discover_queries(import_module(f"starloom.{package}.queries"))
    return commands


def discover_queries(module: ModuleType) -> dict[str, Callable]:
    """Map names to the module's public functions that take ``data_dir`` and return a DataFrame."""
    return {
        name: query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(query).parameters
        if get_type_hints(query)["return"] is DataFrame
    }


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or query, using its docstring as help text."""
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, function in (offered or get_commands()).items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--save-to", help="replace this Parquet folder with the result"
        )
        type_hints = get_type_hints(function)
        for parameter in inspect.signature(function).parameters.values():
            _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run a command, then save its result or show the first rows."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    arguments = vars(build_parser(offered).parse_args(argv))
    function = arguments.pop("function")
    save_to = arguments.pop("save_to")
    if "spark" in inspect.signature(function).parameters:
        arguments["spark"] = _get_session()

    result = function(**arguments)
    df = result[0] if isinstance(result, tuple) else result
    if not isinstance(df, DataFrame):
        return
    if save_to:
        write_table(df, save_to)
    else:
        df.show()


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _parse_warehouse(text: str) -> Warehouse:
    namespace, folder = text.split("=", 1)
    return Warehouse(_get_session(), namespace, folder)


# Maps each supported parameter type to its argparse converter and metavar.
_OPTION_TYPES: dict[type, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    Decimal: (Decimal, "AMOUNT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "ISO_TIME"),
    MonthRange: (MonthRange.parse, "YYYY-MM..YYYY-MM"),
    Warehouse: (_parse_warehouse, "NAMESPACE=FOLDER"),
    Database: (Database, "JDBC_URL"),
    SqlCheck: (SqlCheck.parse, "NAME=NUMBER=SQL"),
}


class _StoreDictAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


def _first_non_none_type(hint: Any) -> Any:
    if get_origin(hint) is not UnionType:
        return hint
    return next(member for member in get_args(hint) if member is not NoneType)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: Any
) -> None:
    """Add a CLI option for a parameter, skipping types that can only be passed from Python."""
    hint = _first_non_none_type(hint)
    container = get_origin(hint)
    item_type = _first_non_none_type(get_args(hint)[-1]) if container else hint
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    kwargs: dict[str, Any] = {"required": required, "default": argparse.SUPPRESS}
    if not required and parameter.default is not None:
        kwargs["help"] = f"default: {parameter.default}"

    if hint is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif item_type in _OPTION_TYPES:
        converter, metavar = _OPTION_TYPES[item_type]

        def parse_pair(text: str) -> tuple[str, Any]:
            name, value = text.split("=", 1)
            return name, converter(value)

        kwargs |= {
            "type": converter,
            "metavar": metavar,
            "nargs": "+" if container else None,
        }
        if container is Mapping:
            kwargs |= {
                "type": parse_pair,
                "metavar": f"NAME={metavar}",
                "action": _StoreDictAction,
            }
        parser.add_argument(flag, **kwargs)

"""The ``query`` command, which runs a named query and exposes its parameters as CLI options."""

import inspect
from argparse import Action, ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession

from wirefold.cli import options
from wirefold.functions.times import as_utc
from wirefold.plans.index import named_queries
from wirefold.plans.packets import MASK_SECRET_SETTING, mask_packets

# Secrets and credentials come from Spark's settings, which keeps them off the command line.
_NOT_OPTIONS = ("spark", "data_dir", "secret", "warehouse")
_PARSERS = {int: int, int | None: int, float: float, timedelta: options.seconds}


def _settings(plan: Callable) -> list[inspect.Parameter]:
    return [
        param
        for name, param in inspect.signature(plan).parameters.items()
        if name not in _NOT_OPTIONS
    ]


def _add_option(parser: ArgumentParser, param: inspect.Parameter) -> None:
    if param.name == "now":
        options.clock_options(parser)
    elif param.name == "work_dir":
        parser.add_argument(
            "--work-dir",
            help="shared folder for what the query writes; name it again to resume",
        )
    else:
        option = "--" + param.name.replace("_", "-")
        arg_type = _PARSERS.get(param.annotation, str)
        unit = "seconds; " if param.annotation is timedelta else ""
        parser.add_argument(
            option,
            type=arg_type,
            default=param.default,
            help=unit + "default: %(default)s",
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory or a live database."""
    if args.plan is mask_packets and not spark.conf.get(MASK_SECRET_SETTING, None):
        raise SystemExit(f"Set {MASK_SECRET_SETTING} in Spark's properties file")
    plan_kwargs = {
        param.name: getattr(args, param.name) for param in _settings(args.plan)
    }
    if "now" in plan_kwargs:
        plan_kwargs["now"] = as_utc(args.now)
    options.deliver(args.plan(spark, args.data_dir, **plan_kwargs), args)


def register(subparsers: Action) -> None:
    """Register the ``query`` command with one subcommand per plan, using each plan's docstring as help text."""
    query_subparsers = options.add_command(
        subparsers, "query", _run_query
    ).add_subparsers(required=True, metavar="NAME")
    for name, plan in named_queries().items():
        description = inspect.getdoc(plan)
        summary = description.partition("\n")[0].replace("%", "%%")
        parser = query_subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        parser.set_defaults(plan=plan)
        parser.add_argument(
            "data_dir", help="a folder of Parquet tables, or catalog:DATABASE"
        )
        for param in _settings(plan):
            _add_option(parser, param)
        options.output_options(parser)

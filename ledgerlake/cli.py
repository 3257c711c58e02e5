"""CLI with one subcommand per function in ``commands`` and one option per parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import commands
from ledgerlake.functions.text import now
from ledgerlake.session import build_session
from ledgerlake.sources.store import Store

_STORES = {
    "raw": "root of the raw store",
    "clean": "root of the clean store",
    "drive": "root of the external drive",
    "outbox": "root of the outbox folders",
    "store": "root of any store",
    "uploads": "root of the store that other tools upload to",
    "target": "root of the store that takes the merged files",
    "output": "folder to write the extracts to",
}
_OPTIONS = {
    **{name: {"metavar": "URI", "help": text} for name, text in _STORES.items()},
    "registry": {"help": "Parquet table of client_id, source_system and export_root"},
    "tenants": {"nargs": "+", "metavar": "ID", "help": "only these tenants"},
    "tenant": {"metavar": "ID", "help": "whose data it is"},
    "source_system": {"help": "name of the tenant's source system"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "UTC unless it has a zone; default now",
    },
    "as_of": {"type": datetime.fromisoformat, "help": "the time to go back to"},
    "extracts": {
        "nargs": "+",
        "metavar": "NAME[:SPLIT_COLUMN][=SOURCE]",
        "help": "what to extract: a table, a SELECT, or 'TABLE LEFT JOIN TABLE USING KEY,...'",
    },
    "columns": {
        "nargs": "+",
        "metavar": "RAW=SOURCE",
        "help": "raw columns of other names",
    },
    "database": {"help": "database in Spark's catalog"},
    "table": {"help": "name of the table"},
    "key": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the columns that identify a row",
    },
    "split_by": {
        "metavar": "COLUMN",
        "help": "integer column by which readers share the table",
    },
    "amount_type": {"choices": ["float", "decimal"], "help": "how money is stored"},
    "skip_rows": {"type": int, "help": "leading junk rows per tenant"},
    "append": {"action": "store_true", "help": "keep the rows of other days"},
    "resume": {
        "action": "store_true",
        "help": "send only what hasn't been delivered yet",
    },
    "own_only": {
        "action": "store_true",
        "help": "withhold others' files in a shared folder",
    },
    "side_by_side": {
        "action": "store_true",
        "help": "give each tenant a run of its own",
    },
    "days": {"type": int, "help": "how long history is kept"},
    "requests": {
        "metavar": "URI",
        "help": "folder of the upload request log, as Parquet",
    },
    "checkpoint": {"metavar": "URI", "help": "where the stream keeps its progress"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "name": {"help": "name of the query"},
    "data_dir": {"help": "folder of Parquet tables"},
}


def _add_subcommand(subparsers, command: Callable[..., DataFrame]) -> None:
    summary = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=summary, description=summary
    )
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        default = now() if name == "run_time" else parameter.default
        kwargs = (
            {"required": True} if default is parameter.empty else {"default": default}
        )
        parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name], **kwargs)
    parser.add_argument(
        "--report", metavar="URI", help="new folder for the whole result as Parquet"
    )
    parser.set_defaults(command=command)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerlake", description="Run a job on a data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.ALL_COMMANDS:
        _add_subcommand(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show its first rows, or write the full result to ``--report``."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    report_path = options.pop("report")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)

    spark = spark or build_session()
    stores = {
        name: Store(spark, options[name]) for name in _STORES if options.get(name)
    }
    result_df = command(spark, **{**options, **stores})
    if report_path:
        result_df.write.parquet(report_path)
    else:
        result_df.show(50, truncate=60)

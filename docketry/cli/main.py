"""CLI entry point: parse the arguments, dispatch to a function in ``commands`` and print the result."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.cli import commands
from docketry.operators.payloads import RECORDS_PER_PAYLOAD
from docketry.queries.catalog import QUERIES
from docketry.schema import COURTROOMS
from docketry.session import get_session
from docketry.sources.store import Snapshot
from docketry.sources.workbook import IGNORED_TITLES

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# An option without a default is required.
_OPTIONS = {
    "tables": {"help": "folder of the input tables, each as NAME.parquet"},
    "store": {"help": "location of the published tables"},
    "table": {"help": "name of a published table, such as all_cases"},
    "first_date": {"help": "first hearing day", **_DATE_OPTION},
    "last_date": {"help": "last hearing day, included", **_DATE_OPTION},
    "run_date": {"help": "scrape day for files that lack one", **_DATE_OPTION},
    "as_of": {"help": "first day that counts as coming", **_DATE_OPTION},
    "rooms": {"help": "courtrooms", "nargs": "+", "default": COURTROOMS},
    "batch_id": {"help": "name of this delivery; a store takes each name once"},
    "csv": {
        "help": "CSV file with a header, or a folder of files with the same header"
    },
    "handed_out": {"help": "the sheet as it was before the edits, as CSV"},
    "backups": {
        "help": "folder of CSV backups, or a store that has some",
        "default": None,
    },
    "workbook": {
        "help": "folder of old_tabs.parquet and old_tab_rows.parquet",
        "default": None,
    },
    "folder": {
        "help": "folder of CSV files, each with a header of its own, or one such file"
    },
    "pattern": {"help": "pattern of the file names to read", "default": "*.csv"},
    "skip": {"help": "names of files to leave out", "nargs": "*", "default": ()},
    "keep_saved_flags": {
        "help": "trust the flags of files that have them",
        "action": "store_true",
        "default": False,
    },
    "ignore_titles": {
        "help": "words that mark a tab as a report",
        "nargs": "*",
        "default": IGNORED_TITLES,
    },
    "county": {"help": "only this county", "default": None},
    "size": {
        "help": "most records in one body",
        "type": int,
        "default": RECORDS_PER_PAYLOAD,
    },
    "model": {"help": "folder of the risk model"},
    "job": {"help": "what to keep current", "choices": commands.STREAMS},
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; else catch up and stop",
        "default": None,
    },
    "files_per_increment": {
        "help": "most files to take at a time",
        "type": int,
        "default": None,
    },
    "name": {"help": "one of: %(choices)s", "choices": QUERIES, "metavar": "NAME"},
    "output": {
        "help": "new folder to write the whole result to as Parquet; else show its first rows",
        "default": None,
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per public function in ``commands``."""
    parser = argparse.ArgumentParser(
        prog="docketry", description="Eviction court records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(commands).items():
        if (
            not inspect.isfunction(command)
            or command.__module__ != commands.__name__
            or name.startswith("_")
        ):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        options = list(signature.parameters)[1:] + (
            ["output"] if signature.return_annotation is DataFrame else []
        )
        for option in options:
            settings = _OPTIONS[option]
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                required="default" not in settings,
                **settings,
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("docketry").setLevel(logging.INFO)

    command = options.pop("command")
    output_path = options.pop("output", None)
    result = command(spark or get_session(), **options)
    if isinstance(result, Snapshot):
        print(f"{result.location} is at version {result.version}.")
        for table in result:
            print(f"{table}: {', '.join(result.folders(table))}")
    elif isinstance(result, str):
        print(result)
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show()

"""Command-line interface with one subcommand per entry point and options from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from tenderlake.catalog import PACKAGES, discover_entry_points, sort_for_display
from tenderlake.functions.calendar import to_local_date
from tenderlake.session import build_session
from tenderlake.sources.published import list_superseded_folders

_ARG_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Run a job or report, then print the result or write it as Parquet."""
    options = vars(build_parser(datetime.now(timezone.utc), packages).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenderlake").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(f"tenderlake {command}")

    if command == "superseded":
        for folder in list_superseded_folders(spark, options["warehouse_dir"]):
            print(folder)
        return
    output_path = options.pop("output")
    num_rows = options.pop("show")
    result_df = discover_entry_points(packages)[command](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        sort_for_display(command, result_df).show(num_rows, truncate=40)


def build_parser(
    now: datetime, packages: Sequence[str] = PACKAGES
) -> argparse.ArgumentParser:
    """Build the parser for all subcommands. `run_time` and `today` default to `now`."""
    parser = argparse.ArgumentParser(
        "tenderlake", description="Run a job or a report on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, entry_point in discover_entry_points(packages).items():
        description = inspect.getdoc(entry_point)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the export or warehouse to read")
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        _add_options(
            subparser, entry_point, {"run_time": now, "today": to_local_date(now)}
        )
    superseded_parser = subparsers.add_parser(
        "superseded", help="List the folders that no table uses now."
    )
    superseded_parser.add_argument("warehouse_dir")
    return parser


def _add_options(
    parser: argparse.ArgumentParser, entry_point: Callable, defaults: dict
) -> None:
    for name, parameter in list(inspect.signature(entry_point).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        if annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_ARG_PARSERS[next(iter(get_args(annotation)), annotation)],
                nargs="+" if annotation == Sequence[str] else None,
                default=defaults.get(name, parameter.default),
                help="default: %(default)s",
            )

"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from valuesieve.functions.criteria import Criterion
from valuesieve.jobs import all_jobs
from valuesieve.operators.open_items import Item, ItemFilter
from valuesieve.plans.builds import export_folders
from valuesieve.plans.folder_runs import index_folders, pack_folders, update_and_screen
from valuesieve.plans.item_screens import screen_item_store
from valuesieve.plans.landing import store_ticker_list
from valuesieve.plans.publishing import bands_from_stores
from valuesieve.plans.rebuilds import rebuild_from_downloads
from valuesieve.plans.screens import screen_by
from valuesieve.session import create_session, tune_shuffle_partitions
from valuesieve.sources.database import Database
from valuesieve.sources.outputs import Outputs
from valuesieve.streaming.folders import build_landed_files

_PRIMARY_INPUT_PARAMS = (
    "data_dir",
    "document_folder",
    "csv_path",
    "store_dir",
    "store_path",
)
# By default, the CLI extends calendars to the latest report and runs a single update pass.
_CLI_DEFAULTS = {"last_year": None, "passes": 1}
_CONVERTERS = {int: int, float: float, str: str, dt.date: dt.date.fromisoformat}


def _get_commands() -> dict[str, Callable[..., DataFrame]]:
    file_jobs = (
        export_folders,
        index_folders,
        pack_folders,
        update_and_screen,
        store_ticker_list,
    )
    store_jobs = (bands_from_stores, screen_item_store, screen_by)
    custom_input_jobs = (
        *file_jobs,
        rebuild_from_downloads,
        build_landed_files,
        *store_jobs,
    )
    return {job.__name__: job for job in custom_input_jobs} | all_jobs()


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name == "database":
            parser.add_argument(
                "--jdbc-url", help="default: an embedded database in memory"
            )
            parser.add_argument(
                "--jdbc-properties", type=Path, help="JSON file with the login"
            )
        elif name == "criteria":
            metavars = ("METRIC", "COMPARISON", "THRESHOLD")
            parser.add_argument(
                "--where", nargs=3, metavar=metavars, action="append", required=True
            )
        elif name == "filters":
            parser.add_argument(
                "--item",
                nargs="+",
                action="append",
                required=parameter.default is parameter.empty,
                help="STATEMENT NAME [STATEMENT NAME] COMPARISON THRESHOLD; two items are a ratio",
            )
        elif name != "spark":
            required = parameter.default is parameter.empty
            default = None if required else _CLI_DEFAULTS.get(name, parameter.default)
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_CONVERTERS[(typing.get_args(hints[name]) or [hints[name]])[0]],
                required=required,
                default=default,
                help=None if default is None else "default: %(default)s",
            )
    if "out_dir" not in parameters:
        parser.add_argument(
            "--out-dir", dest="save_to", metavar="OUT_DIR", help="save the result"
        )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print; default: 20"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "valuesieve", description="Fundamentals and value screens."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in _get_commands().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _item_filter(words: Sequence[str]) -> ItemFilter:
    if len(words) not in (4, 6):
        raise ValueError("--item takes one or two items, a comparison and a threshold.")
    divisor = Item(*words[2:4]) if len(words) == 6 else None
    return ItemFilter(Item(*words[:2]), words[-2], float(words[-1]), per=divisor)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, then print a result preview and the output paths."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    show_rows = options.pop("show")
    save_to = options.pop("save_to", None)
    try:
        if conditions := options.pop("where", None):
            options["criteria"] = [
                Criterion(metric, op, float(x)) for metric, op, x in conditions
            ]
        if filters := options.pop("item", None):
            options["filters"] = list(map(_item_filter, filters))
    except ValueError as error:
        parser.error(str(error))

    spark = create_session()
    tune_shuffle_partitions(
        spark, next(options[name] for name in _PRIMARY_INPUT_PARAMS if name in options)
    )
    url = options.pop("jdbc_url", None)
    properties_path = options.pop("jdbc_properties", None)
    if url:
        options["database"] = Database(
            spark,
            url,
            json.loads(properties_path.read_text()) if properties_path else {},
        )

    result_df = job(spark, **options)
    if save_to:
        result_df = Outputs(spark, save_to).publish(job.__name__, result_df)
    if show_rows:
        result_df.show(show_rows, truncate=False)
    if out_dir := save_to or options.get("out_dir"):
        outputs = Outputs(spark, out_dir)
        for name, folders in outputs.live_folders().items():
            print(f"{name}: {' '.join(folders)}")
        if report := outputs.last_report():
            print(f"last build: {json.dumps(report)}")

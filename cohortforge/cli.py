"""Command-line interface: ``python -m cohortforge segment | features | job``."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import Field, fields, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cohortforge.config import OUTPUT_FORMATS, RECIPES, RunOptions
from cohortforge.operators.retail import Retail
from cohortforge.plans import (
    cleaning,
    clustering,
    deliveries,
    embedding,
    evaluation,
    features,
    preparation,
    pricing,
    recipes,
    resumable,
    scoring,
    updates,
)
from cohortforge.plans.run import run_segmentation
from cohortforge.session import LOCAL_DIR_ENV_VAR, build_session
from cohortforge.sources.deliveries import read_lines
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.tables import read_path
from cohortforge.streaming import invoices, segments

JOB_MODULES = (
    recipes,
    resumable,
    scoring,
    deliveries,
    cleaning,
    features,
    pricing,
    preparation,
    embedding,
    clustering,
    evaluation,
    updates,
    invoices,
    segments,
)
# Maps each input flag to the table that defines its Parquet schema.
INPUTS = {"sales": "invoices", "customers": "shoppers", "products": "products"}

# Keyword arguments to add_argument for each option type.
_ARGUMENTS = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int, "metavar": "N"},
    "float": {"type": float, "metavar": "X"},
    "str": {},
    "tuple[str, ...]": {"type": lambda text: tuple(text.split(",")), "metavar": "A,B"},
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function that requires only ``spark`` and ``data_dir``."""

    def is_job(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def _flag(option: Field) -> str:
    return option.metadata.get("flag") or option.name


def _iter_leaf_options(options: object) -> Iterator[tuple[Field, object]]:
    for option in fields(options):
        value = getattr(options, option.name)
        yield from (
            _iter_leaf_options(value) if is_dataclass(value) else [(option, value)]
        )


def _apply_overrides(options, flags: dict):
    """Return a copy of ``options`` with the command-line flag values applied recursively."""
    changes = {}
    for option in fields(options):
        value = getattr(options, option.name)
        changes[option.name] = (
            _apply_overrides(value, flags)
            if is_dataclass(value)
            else flags.get(_flag(option), value)
        )
    return replace(options, **changes)


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    for name in INPUTS:
        parser.add_argument(
            f"--{name}",
            required=True,
            metavar="PATH",
            help=f"file, folder or glob of the {name}",
        )
    parser.add_argument("--input-format", choices=OUTPUT_FORMATS, default="csv")
    parser.add_argument("--out-dir", default="output", metavar="PATH")
    parser.add_argument(
        "--recipe",
        choices=RECIPES,
        help="start from these options instead of the defaults",
    )
    for option, default in _iter_leaf_options(RunOptions()):
        choices = (
            {"choices": option.metadata["choices"]}
            if option.metadata["choices"]
            else {}
        )
        parser.add_argument(
            f"--{_flag(option).replace('_', '-')}",
            default=argparse.SUPPRESS,
            help=f"{option.metadata['help']} (default: {default})",
            **_ARGUMENTS[option.type.removesuffix(" | None")],
            **choices,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cohortforge", description="Customer segmentation for retail sales data."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    segment = commands.add_parser(
        "segment", help="segment the customers and publish labels, profiles and scores"
    )
    _add_run_arguments(segment)
    segment.add_argument(
        "--resume",
        action="store_true",
        help="keep finished work, and reuse that of a stopped run",
    )
    _add_run_arguments(
        commands.add_parser(
            "features", help="write only the features that a run would model"
        )
    )
    job = commands.add_parser(
        "job",
        help="run one job on a folder of Parquet tables and write what it returns",
    )
    job.add_argument("name", choices=jobs(), metavar="name", help="one of: %(choices)s")
    job.add_argument("data_dir")
    job.add_argument("--out-dir", default="output", metavar="PATH")
    return parser


def run_options(arguments: argparse.Namespace) -> RunOptions:
    return _apply_overrides(
        RECIPES.get(arguments.recipe, RunOptions()), vars(arguments)
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = jobs()[arguments.name]
    kwargs = (
        {"out_dir": arguments.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    ResultFolder(spark, arguments.out_dir).write_table(
        "result", job(spark, arguments.data_dir, **kwargs)
    ).show()


def _run_on_retail(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = run_options(arguments)
    results = ResultFolder(spark, arguments.out_dir, options.output_format)
    paths = {name: getattr(arguments, name) for name in INPUTS}
    payment_per_sale = options.features.payment_per_sale
    if arguments.input_format == "csv":
        lines = {name: read_lines(spark, path) for name, path in paths.items()}
        retail = deliveries.retail_from_lines(lines, results, payment_per_sale)
    else:
        retail = Retail(
            *(
                read_path(spark, path, INPUTS[name], payment_per_sale)
                for name, path in paths.items()
            )
        )

    if arguments.command == "features":
        prepared = preparation.export_features(retail, results, options)
        print(
            f"Wrote {len(prepared.table.names)} features of {prepared.table.rows} customers to {results.root}"
        )
        return
    if arguments.resume:
        resumable.Attempt.begin(retail, paths.values(), results, options).finish()
    else:
        run_segmentation(retail, results, options)
    published = results.latest_run()
    run = published.read_document("run")
    print(f"Segmented {run['kept_customers']} customers into {published.root}")
    print(
        f"  algorithm: {options.clustering.algorithm}, embedding: {options.embedding.method}"
    )
    print(f"  best K: {run['clustering']['best_k']}")
    print(
        f"  silhouette: {run['silhouette_clustering']} where clustered, {run['silhouette_scaled']} in the features"
    )


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    command = _run_job if arguments.command == "job" else _run_on_retail
    os.environ.setdefault(LOCAL_DIR_ENV_VAR, f"{arguments.out_dir}/scratch")
    command(build_session(), arguments)

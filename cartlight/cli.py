"""The command line. Every job is a subcommand, and its arguments and settings are the options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from cartlight.errors import MissingInputError
from cartlight.plans import (
    baselines,
    chain,
    deliveries,
    estimates,
    evaluation,
    exploration,
    factors,
    features,
    ingest,
    interactions,
    monitoring,
    preprocess,
    production,
    representations,
    serving,
    splitting,
    training,
    versions,
)
from cartlight.session import build_session
from cartlight.sources.scratch import release_scratch
from cartlight.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOB_MODULES = (
    chain,
    ingest,
    exploration,
    estimates,
    preprocess,
    representations,
    interactions,
    deliveries,
    features,
    splitting,
    baselines,
    training,
    factors,
    evaluation,
    versions,
    serving,
    production,
    monitoring,
    streaming,
)

SHOWN_ROWS = 50


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` that take ``spark, data_dir`` first, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser. Options can also be read from ``@file``, one per line."""
    parser = argparse.ArgumentParser(
        "cartlight", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=job)
        for option, hint, default in _get_job_parameters(job):
            _add_option(subparser, "" if is_dataclass(hint) else option, hint, default)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed ``options``."""
    job, values = options.function, vars(options)
    kwargs = {
        name: _read_option(values, "" if is_dataclass(hint) else name, hint)
        for name, hint, _ in _get_job_parameters(job)
    }
    result_df = job(spark, **kwargs)
    if not options.save:
        return result_df
    result_df.write.parquet(options.save, mode="errorifexists")
    return spark.read.parquet(options.save)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job, show the first rows of its result, and clean up its scratch space."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartlight").setLevel(logging.INFO)
    spark = build_session()
    try:
        run_job(spark, options).show(SHOWN_ROWS, truncate=40)
    except (MissingInputError, LookupError, ValueError) as error:
        print(f"cartlight {options.job}: {error}", file=sys.stderr)
        return 1
    finally:
        release_scratch(spark)
        spark.stop()
    return 0


def _get_job_parameters(job: Job) -> list[tuple[str, Any, Any]]:
    """Return (name, type, default) for each parameter after ``spark``, except keyword-only ones."""
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        (p.name, hints[p.name], p.default)
        for p in parameters
        if p.kind != p.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    if is_dataclass(hint):
        for field, field_hint in get_type_hints(hint).items():
            _add_option(
                parser,
                f"{name}_{field}".lstrip("_"),
                field_hint,
                getattr(default, field),
            )
        return
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": f"default: {default}"}
    if hint is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = (get_args(hint) or [hint])[0]
        kwargs["nargs"] = "*" if get_origin(hint) is tuple else None
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _read_option(values: dict[str, Any], name: str, hint: Any) -> Any:
    if not is_dataclass(hint):
        return tuple(values[name]) if get_origin(hint) is tuple else values[name]
    return hint(
        **{
            field: _read_option(values, f"{name}_{field}".lstrip("_"), field_hint)
            for field, field_hint in get_type_hints(hint).items()
        }
    )

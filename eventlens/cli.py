"""Command-line interface. Each job's options are generated from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import SparkSession

from eventlens.operators.windows import Sliding
from eventlens.plans import index
from eventlens.sources import FileSource, Source, source_at
from eventlens.streaming import StreamRun, Until


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job or query specified on the command line."""
    options = vars(build_parser().parse_args(argv))
    launch = options.pop("launch")
    function = options.pop("function")
    logging.basicConfig()
    logging.getLogger("eventlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"eventlens {function.__name__}").getOrCreate()
    launch(spark, function, options)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``eventlens {stream,batch,query} NAME [options]``."""
    parser = argparse.ArgumentParser(
        prog="eventlens", description="Event analytics on Spark."
    )
    kind_parsers = parser.add_subparsers(required=True, metavar="KIND")
    for kind, summary, functions, add_options, launch in (
        (
            "stream",
            "Run a streaming job.",
            index.discover_streaming_jobs(),
            _stream_options,
            _launch_stream,
        ),
        (
            "batch",
            "Run a batch job.",
            index.discover_batch_jobs(),
            _job_options,
            _launch_batch,
        ),
        (
            "query",
            "Query the stored feeds.",
            index.discover_queries(),
            _query_options,
            _launch_query,
        ),
    ):
        job_parsers = kind_parsers.add_parser(kind, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, function in sorted(functions.items()):
            doc = inspect.getdoc(function).replace("``", "")
            command = job_parsers.add_parser(
                name, help=doc.partition("\n")[0], description=doc
            )
            command.set_defaults(function=function, launch=launch)
            add_options(command, function)
    return parser


def _window(text: str) -> Sliding:
    size_s, _, slide_s = text.partition("/")
    try:
        return Sliding(int(size_s), int(slide_s or size_s))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTION_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    tuple[str, ...]: {"nargs": "+"},
    Sliding: {"type": _window, "metavar": "SIZE_S/SLIDE_S"},
    FileSource: {"help": "a file, a folder or a glob"},
    Source: {"help": "a path, socket://host:port or kafka://brokers/topic?group=name"},
}


def _job_options(command: argparse.ArgumentParser, function: Callable) -> None:
    type_hints = get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        kwargs |= _OPTION_BY_TYPE.get(type_hints[name], {})
        command.add_argument(f"--{name.replace('_', '-')}", **kwargs)
    if _source_param_names(function):
        command.add_argument(
            "--format", default="parquet", help="of files: parquet, text, csv..."
        )


def _stream_options(command: argparse.ArgumentParser, function: Callable) -> None:
    _job_options(command, function)
    command.add_argument(
        "--output", required=True, help="the job's own folder for results"
    )
    command.add_argument(
        "--checkpoint", required=True, help="the folder to resume from"
    )
    stop_modes = [until.value for until in Until]
    command.add_argument(
        "--until", choices=stop_modes, default=stop_modes[0], help="when the run ends"
    )
    command.add_argument(
        "--strict",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="stop at a malformed line (the default), or go on without it",
    )
    command.add_argument("--delay-s", type=int, help="how long to wait for stragglers")
    command.add_argument(
        "--trigger-s", type=int, default=5, help="the time between micro-batches"
    )
    command.add_argument(
        "--batch-size", type=int, help="the most files or records per micro-batch"
    )
    command.add_argument(
        "--echo", action="store_true", help="also print every row that is written"
    )


def _query_options(command: argparse.ArgumentParser, function: Callable) -> None:
    _job_options(command, function)
    command.add_argument(
        "--output", help="a new folder for the result, which is otherwise printed"
    )
    command.add_argument(
        "--max-rows", type=int, help="keep only so many rows of the result"
    )


def _launch_stream(spark: SparkSession, function: Callable, options: dict) -> None:
    option_names = (
        "output",
        "checkpoint",
        "strict",
        "delay_s",
        "trigger_s",
        "batch_size",
        "echo",
    )
    run_options = {name: options.pop(name) for name in option_names}
    run = StreamRun(spark, until=Until(options.pop("until")), **run_options)
    function(run, **_resolve_sources(function, options)).awaitTermination()


def _launch_batch(spark: SparkSession, function: Callable, options: dict) -> None:
    function(spark, **_resolve_sources(function, options))


def _launch_query(spark: SparkSession, function: Callable, options: dict) -> None:
    result = function(spark, options["data_dir"])
    if options["max_rows"] is not None:
        result = result.limit(options["max_rows"])
    if options["output"]:
        result.write.parquet(options["output"])
    else:
        print(*result.columns, sep="\t")
        for row in result.toLocalIterator():
            print(*row, sep="\t")


def _source_param_names(function: Callable) -> list[str]:
    return [
        name
        for name, hint in get_type_hints(function).items()
        if hint in (Source, FileSource)
    ]


def _resolve_sources(function: Callable, options: dict) -> dict:
    file_format = options.pop("format", None)
    return options | {
        name: source_at(options[name], file_format)
        for name in _source_param_names(function)
    }

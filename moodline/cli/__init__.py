"""CLI that exposes `batch` and `streams` functions as commands and their parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from moodline.cli import batch, streams
from moodline.session import build_session
from moodline.streaming.classifier import START_POSITIONS
from moodline.streaming.producer import SINK_FORMATS
from moodline.streaming.runner import Runner


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "checkpoint": {"help": "folder in which the job records its progress"},
    "clock": {"choices": ("arrival", "wall"), "help": "the time that windows follow"},
    "corpus": {"help": "folder of XML corpus files, or an output of convert-corpus"},
    "data": {"help": "folder with the input tables"},
    "documents": {"help": "Parquet files of labelled documents"},
    "encoding": {"help": "character set of the delimited files"},
    "first_hour": {
        "type": _instant,
        "help": "first hour to load, such as 2024-01-01T05, in UTC",
    },
    "last_hour": {"type": _instant, "help": "last hour to load; by default the first"},
    "lines": {"help": "delimited corpus file, or folder of them"},
    "live": {
        "action": "store_true",
        "help": "keep running, rather than catch up and end",
    },
    "messages": {"help": "Parquet files of archived messages"},
    "min_df": {
        "type": int,
        "help": "documents that must hold a term for it to be kept",
    },
    "model": {"help": "location of the model"},
    "name": {"help": "name of the query"},
    "output": {"help": "location of the result"},
    "output_format": {
        "choices": SINK_FORMATS,
        "help": "stream records, keys and values, or lines",
    },
    "quarantine": {"help": "location for input that cannot be used"},
    "records": {"help": "Parquet files of stored stream records"},
    "retention": {
        "help": "how long windows stay open, such as '7 days'; by default for ever"
    },
    "smoothing": {"type": float, "help": "weight added to every term and label"},
    "snapshots": {"help": "folder with SITE/sentiment/no_MILLIS/part-N files"},
    "start": {
        "choices": START_POSITIONS,
        "help": "where the first start begins to read",
    },
    "status_format": {
        "choices": ("text", "parquet"),
        "help": "format of the status files",
    },
    "statuses": {"help": "folder in which files of raw statuses arrive"},
    "stream": {"nargs": "+", "help": "folders in which files of messages arrive"},
    "stream_format": {
        "choices": ("records", "text"),
        "help": "Parquet records, or lines of JSON",
    },
    "with_content": {"action": "store_true", "help": "store each message's text too"},
    "words": {"choices": ("simple", "unicode"), "help": "the rule for word boundaries"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session()
    if command in streams.COMMANDS:
        runner = Runner(spark, options.pop("checkpoint"), options.pop("live"))
        command(runner, **options)
        runner.wait()
    else:
        command(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodline", description="Sentiment of short messages."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if command in streams.COMMANDS:
        defaults |= {"checkpoint": inspect.Parameter.empty, "live": False}
    for name, default in defaults.items():
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty
            else {"default": default}
        )
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name])

"""Command-line interface: `python -m frayscan <command> --help`.

Each command is a function in `frayscan.commands`, and its options are generated from the function's parameters.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import get_type_hints
from urllib.parse import parse_qsl, urlsplit

from frayscan.commands import COMMANDS, RECIPES
from frayscan.defaults import ALLOWED_LATENESS_MS, TRIGGER_INTERVAL
from frayscan.functions.pictures import Decoder, decode_with_opencv, python_decoder
from frayscan.operators.highlights import ClipSpan
from frayscan.session import create_session
from frayscan.sources.archives import Archive
from frayscan.sources.endpoints import Database, Files, Sink, Topic
from frayscan.streaming.runs import Run
from frayscan.streaming.tables import Compacting


def endpoint(text: str) -> Sink | Compacting:
    """A Parquet path, `kafka://host:port/topic?option=value`, or `@file.json` with a connector's format and options.

    Databases are configured in a file to keep passwords off the command line. A sink specified as
    `compacted:path` compacts its small files while the stream runs.
    """
    if text.startswith("compacted:"):
        return Compacting.at(text.removeprefix("compacted:"))
    if text.startswith("@"):
        return Database(**json.loads(Path(text[1:]).read_text()))
    if text.startswith("kafka://"):
        url = urlsplit(text)
        return Topic(url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query)))
    return Files(text)


def picture_format(name: str) -> Decoder | None:
    if name not in ("pnm", "jpeg"):
        raise ValueError(name)
    return python_decoder(decode_with_opencv) if name == "jpeg" else None


def seconds(text: str) -> int:
    return round(float(text) * 1000)


_OPTIONS = {
    "alerts": (endpoint, "alert messages"),
    "archive": (Archive, "the frame archive"),
    "batch_limit": (
        int,
        "most messages of a topic, or files of a folder, in one batch",
    ),
    "catalog": (Files, "table with file_name, camera_id and taken_at of each still"),
    "clip_frames": (endpoint, "the frames of each clip path"),
    "codec": (
        str,
        "how frames are stored: png, compressed without loss, or h264, uncompressed, for web browsers",
    ),
    "cutoff": (date.fromisoformat, "first UTC date that is kept whole, as YYYY-MM-DD"),
    "data": (Files, "table of feature clips or of labelled videos"),
    "data_dir": (str, "folder of the input tables"),
    "dead_letters": (endpoint, "messages that cannot be handled"),
    "decoder": (
        picture_format,
        "format of the pictures: pnm, or jpeg, which needs OpenCV",
    ),
    "documents": (endpoint, "highlight documents"),
    "events": (endpoint, "the event table"),
    "features": (Files, "feature vectors of frames"),
    "file_bytes": (int, "size that merged files should have"),
    "folder": (str, "folder of media files"),
    "fps": (float, "frame rate of recordings that state none"),
    "frames": (endpoint, "frame messages"),
    "late_by": (str, "whose newest frame a frame is late against: camera or partition"),
    "model": (str, "name of the model in the weights table"),
    "name": (str, "a function of frayscan.plans, such as dashboard.kpi_counts"),
    "out": (Files, "folder to write to"),
    "outcomes": (endpoint, "what became of each frame"),
    "recipe": (str, f"one of {', '.join(RECIPES)}"),
    "recordings": (Files, "table of recorded camera files"),
    "rejected": (endpoint, "rows that are set aside"),
    "since": (date.fromisoformat, "first UTC date, as YYYY-MM-DD"),
    "sink": (endpoint, "where the results go"),
    "start": (
        str,
        "where a new job starts on a topic: latest (if live) or earliest (on a backlog)",
    ),
    "threshold": (float, "least confidence of an alert"),
    "time_source": (
        str,
        "a frame's time: record, when it was sent, or capture, when it was taken",
    ),
    "until": (date.fromisoformat, "last UTC date, as YYYY-MM-DD"),
    "weights": (Files, "a weights table, or an .onnx file"),
    "window": (
        int,
        "frames per window, if not the number that the model was saved with",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="frayscan", epilog=f"Sources and sinks: {endpoint.__doc__}"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    kwargs = vars(build_parser().parse_args(argv))
    command = kwargs.pop("command")
    if "trigger" in kwargs:
        live_runner = Run.live(
            kwargs.pop("checkpoint"), kwargs.pop("trigger"), kwargs.pop("delay")
        )
        backlog_runner = Run(
            live_runner.checkpoint, expects_more=kwargs.pop("more_to_come")
        )
        kwargs["run"] = (
            backlog_runner
            if kwargs.pop("backlog") or backlog_runner.expects_more
            else live_runner
        )
        kwargs |= {
            name: kwargs["run"].receipted(kwargs[name], name)
            for name in _get_sink_param_names(command)
        }
    if "before" in kwargs:
        kwargs["span"] = ClipSpan(kwargs.pop("before"), kwargs.pop("after"))
    command(create_session(), **kwargs)


def _get_sink_param_names(command: Callable[..., None]) -> list[str]:
    return [
        name
        for name, type_hint in get_type_hints(command).items()
        if type_hint in (Sink, Sink | None)
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "run":
        parser.add_argument(
            "--checkpoint",
            required=True,
            help="shared folder for the stream's progress",
        )
        parser.add_argument(
            "--trigger",
            default=TRIGGER_INTERVAL,
            help="time between batches (default: %(default)s)",
        )
        parser.add_argument(
            "--delay",
            type=seconds,
            default=ALLOWED_LATENESS_MS,
            help="seconds to wait for rows out of order",
        )
        parser.add_argument(
            "--backlog",
            action="store_true",
            help="handle what is there, drop nothing as late, stop",
        )
        parser.add_argument(
            "--more-to-come",
            action="store_true",
            help="a backlog whose undecided rows keep waiting",
        )
    elif parameter.name == "span":
        parser.add_argument(
            "--before",
            type=seconds,
            default=ClipSpan.before_ms,
            help="seconds kept before an alert",
        )
        parser.add_argument(
            "--after",
            type=seconds,
            default=ClipSpan.after_ms,
            help="seconds kept after an alert",
        )
    else:
        converter, help_text = _OPTIONS[parameter.name]
        is_required = parameter.default is parameter.empty
        if not is_required and parameter.default is not None:
            help_text += " (default: %(default)s)"
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            type=converter,
            required=is_required,
            default=parameter.default,
            help=help_text,
        )

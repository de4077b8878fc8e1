"""Map job and analysis parameters to CLI flags and build their values from parsed arguments."""

from __future__ import annotations

import inspect
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from changeloom.sources.database import Database
from changeloom.sources.files import read_archive, read_captures, stream_captures
from changeloom.sources.topics import Topic, open_topic
from changeloom.streaming.runner import EVERY_MINUTE, UNTIL_DRAINED, TriggerPolicy


@dataclass(frozen=True)
class Parameter:
    """A function parameter exposed on the command line.

    ``flags`` maps each flag to its ``add_argument`` keyword arguments, and ``value`` builds the
    parameter's value from the parsed arguments.
    """

    flags: Mapping[str, Mapping[str, Any]]
    value: Callable[[SparkSession, Namespace], Any]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_non_blank(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("must not be empty")
    return text


def _required_arg(
    help_text: str, arg_type: Callable[[str], object] = _parse_non_blank
) -> dict[str, Any]:
    return {"required": True, "type": arg_type, "help": help_text}


def _key_value_arg(help_text: str) -> dict[str, Any]:
    return {
        "action": "append",
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
        "help": help_text,
    }


def _flag_name(name: str) -> str:
    return "--" + name.replace("_", "-")


def _passthrough_parameter(name: str, arg_spec: Mapping[str, Any]) -> Parameter:
    return Parameter(
        {_flag_name(name): arg_spec}, lambda _, given: getattr(given, name)
    )


def _table_parameter(name: str, help_text: str) -> Parameter:
    def read_table(spark: SparkSession, given: Namespace) -> DataFrame:
        return _build_database(spark, given).read(getattr(given, name))

    return Parameter(
        {**_DATABASE_FLAGS, _flag_name(name): _required_arg(help_text)}, read_table
    )


def _build_database(spark: SparkSession, given: Namespace) -> Database:
    return Database(spark, given.database, given.warehouse, given.table_format)


def _build_topic(spark: SparkSession, given: Namespace) -> Topic:
    return open_topic(spark, given.source, given.topic, dict(given.option or ()))


def _build_trigger(_: SparkSession, given: Namespace) -> TriggerPolicy:
    return UNTIL_DRAINED if given.drain else TriggerPolicy(given.interval)


def _build_capture_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    return stream_captures(
        spark, given.captures, given.layout, _LINE_ENDINGS.get(given.line_end)
    )


_LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n"}
_LAYOUT_ARG = {
    "choices": ["text", "bundle"],
    "default": "text",
    "help": "text files or Parquet rows",
}
_DATABASE_FLAGS = {
    "--database": _required_arg("catalog database, optionally as catalog.database"),
    "--warehouse": {
        "help": "folder of the Parquet tables; by default the database's own"
    },
    "--table-format": {"default": "parquet", "help": "parquet, or for example iceberg"},
}
_TOPIC_FLAGS = {
    "--source": _required_arg("kafka://host:port,... or a folder of topics"),
    "--topic": _required_arg("name of the topic"),
    "--option": _key_value_arg(
        "option for the topic's connector, such as for authentication"
    ),
}
_CADENCE_FLAGS = {
    "--interval": {
        "type": float,
        "default": EVERY_MINUTE.interval_seconds,
        "help": "seconds",
    },
    "--drain": {"action": "store_true", "help": "end once the input is worked off"},
}
_CAPTURE_FLAGS = {
    "--captures": _required_arg("folder of Server-Sent Events captures"),
    "--layout": _LAYOUT_ARG,
    "--line-end": {
        "choices": _LINE_ENDINGS,
        "help": "if all captures have the same; saves shuffles",
    },
}

# Parameters whose value is built from one or more flags.
_DERIVED_PARAMETERS = {
    "database": Parameter(_DATABASE_FLAGS, _build_database),
    "topic": Parameter(_TOPIC_FLAGS, _build_topic),
    "records": Parameter(
        _TOPIC_FLAGS, lambda spark, given: _build_topic(spark, given).read()
    ),
    "cadence": Parameter(_CADENCE_FLAGS, _build_trigger),
    "captures": Parameter(_CAPTURE_FLAGS, _build_capture_stream),
    "capture_bundle": Parameter(
        {"--captures": _required_arg("Parquet table with one capture per row")},
        lambda spark, given: read_captures(spark, given.captures),
    ),
    "files": Parameter(
        {"--archive": _required_arg("Parquet table with one raw JSON file per row")},
        lambda spark, given: read_archive(spark, given.archive),
    ),
    "producer_settings": Parameter(
        {"--producer": _key_value_arg("producer setting, such as linger_ms=5")},
        lambda _, given: dict(given.producer or ()),
    ),
    "events": _table_parameter("source_table", "table of events"),
    "history": _table_parameter("history_table", "table of the events seen so far"),
    "stream": _table_parameter("stream_table", "table of the events from the topic"),
    "batch": _table_parameter("batch_table", "table of the events from files"),
    "summary": _table_parameter("source_table", "table with the stored summary"),
    "sketches": _table_parameter("source_table", "table of daily sketches"),
    "seen": _table_parameter("filter_table", "table with the filter of seen ids"),
}

# Parameters that map directly to a flag of the same name.
_PASSTHROUGH_ARGS = {
    "location": _required_arg("where the raw JSON files are"),
    "layout": _LAYOUT_ARG,
    "start": {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "at a first run",
    },
    "checkpoint": _required_arg("folder that keeps the stream's position"),
    "checkpoint_base": _required_arg("folder with a checkpoint per target"),
    "table": _required_arg("table to work on"),
    "source_table": _required_arg("table to read"),
    "target_table": _required_arg("table to write"),
    "raw_table": _required_arg("table of raw events"),
    "batch_table": _required_arg("table of the events from files"),
    "summary_table": _required_arg("table of hourly edit counts"),
    "side_table": _required_arg("table for rows without an event id"),
    "quarantine_table": _required_arg("table for rejected records"),
    "ledger_table": _required_arg("table of the files loaded so far"),
    "run_no": _required_arg("number of this run; a retry keeps it", int),
    "batch_no": _required_arg("number of this batch; a retry keeps it", int),
    "batch_name": _required_arg("name of this batch; a retry keeps it"),
    "origin": _required_arg("label for the route that the events took"),
    "export_folder": _required_arg("folder for the JSON-lines files"),
    "model_path": _required_arg("folder of the model"),
    "cutoff": _required_arg("ISO-8601 time, UTC by default", datetime.fromisoformat),
}


def resolve_parameter(
    name: str, default: object = inspect.Parameter.empty
) -> Parameter | None:
    """Return the CLI definition for the parameter ``name``.

    Numeric and duration flags are inferred from the type of ``default``. Other unregistered
    parameters with a default are not exposed: they keep their default and this returns ``None``.
    """
    if name in _DERIVED_PARAMETERS:
        return _DERIVED_PARAMETERS[name]
    if name in _PASSTHROUGH_ARGS or default is inspect.Parameter.empty:
        return _passthrough_parameter(name, _PASSTHROUGH_ARGS[name])
    if isinstance(default, timedelta):
        help_text = f"seconds, {default.total_seconds():g} by default"
        return _passthrough_parameter(
            name, {"type": _parse_seconds, "default": default, "help": help_text}
        )
    if type(default) in (int, float, Fraction):
        help_text = f"{default} by default"
        return _passthrough_parameter(
            name, {"type": type(default), "default": default, "help": help_text}
        )
    return None


def get_cli_parameters(function: Callable[..., object]) -> dict[str, Parameter]:
    """Return the parameters of ``function`` that can be set from the command line."""
    parameters = inspect.signature(function).parameters.values()
    return {
        param.name: resolved
        for param in parameters
        if (resolved := resolve_parameter(param.name, param.default))
    }

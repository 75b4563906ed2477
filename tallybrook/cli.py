"""Command-line interface: ``tallybrook run JOB ...`` for streaming jobs, ``tallybrook query NAME ...`` for queries.

Commands and their options are generated from the functions in :mod:`tallybrook.plans`, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook import plans
from tallybrook.session import build_session
from tallybrook.sources.files import read_lines, stream_files
from tallybrook.sources.tables import SCHEMAS
from tallybrook.sources.topics import stream_topic
from tallybrook.streaming.job import Job

PASSWORD_VARIABLE = "TALLYBROOK_DATABASE_PASSWORD"

# Map each DataFrame parameter name of a job to the table whose schema is used to read its Parquet files.
_STREAM_INPUT_TABLES = {
    "readings": "sensor_readings",
    "lines": "socket_lines",
    "people": "person_records",
    "changes": "stats_changes",
}
_BATCH_INPUT_TABLES = {"stored": "stored_sensor_stats", "commits": "offset_commits"}

_TABLE_TYPES = ("DataFrame", "OrderedStream")
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "list[str]": {"nargs": "+"},
    "Column": {"metavar": "SQL_EXPRESSION"},
    **dict.fromkeys(_TABLE_TYPES, {"metavar": "PATH"}),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = build_session(options.function.__name__, options.master, dict(options.conf))
    options.command(spark, options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybrook", description="Continuously updated per-key figures on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs = commands.add_parser("run", help="run a job on live inputs").add_subparsers(
        required=True, metavar="JOB"
    )
    queries = commands.add_parser("query", help="query a data folder").add_subparsers(
        required=True, metavar="NAME"
    )
    for function in plans.discover_queries().values():
        command = _add_command(queries, function, _run_query)
        command.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet files"
        )
        command.add_argument(
            "--output", help="new folder for the result as Parquet; default: show it"
        )
    for function in plans.discover_jobs().values():
        if all(map(_can_be_given, _get_job_parameters(function))):
            _add_job_options(_add_command(jobs, function, _run_job), function)
    return parser


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "job"
    ]


def _get_type_name(parameter: inspect.Parameter) -> str:
    return str(parameter.annotation).removesuffix(" | None")


def _can_be_given(parameter: inspect.Parameter) -> bool:
    if _get_type_name(parameter) in _TABLE_TYPES:
        return parameter.name in (
            "messages",
            "history",
            *_STREAM_INPUT_TABLES,
            *_BATCH_INPUT_TABLES,
        )
    return _get_type_name(parameter) in _ARGPARSE_KWARGS_BY_TYPE


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_command(
    subparsers, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace(":func:", "").replace("`", "")
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    command.add_argument("--master", help="Spark master; default: that of spark-submit")
    command.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    command.set_defaults(function=function, command=handler)
    return command


def _add_job_options(command: argparse.ArgumentParser, function: Callable) -> None:
    command.add_argument(
        "--folder",
        required=True,
        help="checkpoints, state and outputs; reuse it to resume",
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '10 seconds'; default: catch up and end",
    )
    for parameter in _get_job_parameters(function):
        if parameter.name == "password":
            command.epilog = f"The password is read from the environment variable {PASSWORD_VARIABLE}."
            continue
        required = parameter.default is inspect.Parameter.empty
        kwargs = (
            {"required": True}
            if required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **kwargs,
            **_ARGPARSE_KWARGS_BY_TYPE[_get_type_name(parameter)],
        )
        if parameter.name == "messages":
            command.add_argument(
                "--brokers", help="makes --messages the name of a Kafka topic"
            )
            command.add_argument("--group", help="prefix of the Kafka consumer group")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = options.function(spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: _resolve_argument(spark, parameter, options)
        for parameter in _get_job_parameters(options.function)
    }
    with Job(spark, options.folder, options.every) as job:
        options.function(job, **job_kwargs)


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    if parameter.name == "password":
        return os.environ.get(PASSWORD_VARIABLE)
    if _get_type_name(parameter) in _TABLE_TYPES:
        return _open_input_stream(
            spark,
            parameter.name,
            options,
            limited=_get_type_name(parameter) != "OrderedStream",
        )
    value = getattr(options, parameter.name)
    return F.expr(value) if _get_type_name(parameter) == "Column" else value


def _open_input_stream(
    spark: SparkSession, name: str, options: argparse.Namespace, limited: bool
) -> DataFrame:
    path = getattr(options, name)
    if name == "messages":
        return stream_topic(spark, path, options.brokers, options.group, limited)
    if name == "history":
        return read_lines(spark, path)
    if name in _BATCH_INPUT_TABLES:
        return spark.read.schema(SCHEMAS[_BATCH_INPUT_TABLES[name]]).parquet(path)
    return stream_files(
        spark, path, "parquet", SCHEMAS[_STREAM_INPUT_TABLES[name]], limited
    )

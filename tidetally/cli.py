"""Command-line interface. Arguments are validated before Spark starts or any input is read."""

from __future__ import annotations

import argparse
import contextlib
import inspect
import signal
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tidetally.functions.clock import BATCH_MS
from tidetally.functions.keywords import parse_keywords
from tidetally.operators.ranking import TOP_SIZE
from tidetally.plans.catalog import QUERIES
from tidetally.session import build_session
from tidetally.sources import streams
from tidetally.sources.tables import SCHEMAS
from tidetally.streaming.catalog import JOBS
from tidetally.streaming.job import FolderMismatchError, StreamJob
from tidetally.streaming.landing import TextArchiveJob
from tidetally.streaming.numbers import (
    DistinctCountJob,
    EstimatedCountJob,
    SortedNumbersJob,
)
from tidetally.streaming.top_words import PayloadTopWordsJob, TopWordsJob

_SOCKET_PREFIX = "tcp://"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid arguments, print a usage message and exit with status 2."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if (
        arguments.close_after_seconds is not None
        and not JOBS[arguments.name].has_windows
    ):
        parser.error(f"the job {arguments.name} has no windows to close")
    try:
        arguments.command(arguments)
    except FolderMismatchError as exc:
        parser.error(str(exc))


def _count_numbers(arguments: argparse.Namespace) -> None:
    spark = build_session("tidetally numbers")
    job_dirs = (arguments.output, arguments.checkpoint)
    if arguments.estimate:
        job = EstimatedCountJob(spark, *job_dirs)
    elif arguments.sorted:
        job = SortedNumbersJob(spark, *job_dirs)
    else:
        job = DistinctCountJob(spark, *job_dirs, strict=arguments.strict)
    _run(job, [_open_source(spark, arguments, "feed_lines", "value")], arguments)


def _rank_words(arguments: argparse.Namespace) -> None:
    spark = build_session("tidetally words")
    if arguments.raw:
        job_type = PayloadTopWordsJob
        table = "post_payloads"
        line_column = "payload"
    else:
        job_type = TopWordsJob
        table = "posts"
        line_column = "text"
    options = {"keywords": arguments.keywords, "size": arguments.top}
    job = job_type(spark, arguments.output, arguments.checkpoint, **options)
    _run(job, [_open_source(spark, arguments, table, line_column)], arguments)


def _archive_lines(arguments: argparse.Namespace) -> None:
    spark = build_session("tidetally archive")
    job = TextArchiveJob(spark, arguments.output, arguments.checkpoint)
    _run(job, [_open_source(spark, arguments, "feed_lines", "value")], arguments)


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session(f"tidetally {arguments.name}")
    job_spec = JOBS[arguments.name]
    options = (
        {"close_after_seconds": arguments.close_after_seconds}
        if job_spec.has_windows
        else {}
    )
    job = job_spec.build(
        spark, arguments.data, arguments.output, arguments.checkpoint, **options
    )
    _run(job, job_spec.sources(spark, arguments.data), arguments)


def _run_query(arguments: argparse.Namespace) -> None:
    result = QUERIES[arguments.name](
        build_session(f"tidetally {arguments.name}"), arguments.data
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _list_all(_: argparse.Namespace) -> None:
    for name, job_spec in JOBS.items():
        print(f"job {name}: {job_spec.purpose}")
    for name, query in QUERIES.items():
        print(f"query {name}: {inspect.getdoc(query).splitlines()[0]}")


def _open_source(
    spark: SparkSession, arguments: argparse.Namespace, table: str, line_column: str
) -> DataFrame:
    """Return a streaming DataFrame with the schema of `table`.

    Text and socket sources populate only `line_column` and the timestamp.
    """
    if arguments.source.startswith(_SOCKET_PREFIX):
        address = urlsplit(arguments.source)
        lines = streams.read_socket_stream(spark, address.hostname, address.port)
    elif arguments.format == "text":
        lines = streams.read_text_stream(spark, arguments.source)
    else:
        return streams.read_file_stream(
            spark, arguments.source, SCHEMAS[table], arguments.format
        )
    return streams.lines_to_records(lines, SCHEMAS[table], line_column)


def _run(
    job: StreamJob, sources: Sequence[DataFrame], arguments: argparse.Namespace
) -> None:
    if arguments.catch_up:
        job.catch_up(*sources)
        return
    # Replace PySpark's signal handler: it calls into the JVM, which fails while awaiting a query.
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, signal.default_int_handler)
    with contextlib.suppress(KeyboardInterrupt):
        job.follow(*sources, batch_ms=arguments.batch_ms, restarts=arguments.restarts)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidetally",
        description="Running counts and rankings over streams of lines and posts.",
    )
    parser.set_defaults(close_after_seconds=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    numbers = commands.add_parser(
        "numbers", help="count the different integers in text lines"
    )
    numbers.set_defaults(command=_count_numbers)
    _add_source_arguments(numbers, default_format="text")
    _add_job_arguments(numbers)
    mode_group = numbers.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--sorted", action="store_true", help="also publish the sorted set"
    )
    mode_group.add_argument(
        "--strict", action="store_true", help="fail at the first bad token"
    )
    mode_group.add_argument(
        "--estimate", action="store_true", help="estimate in constant memory"
    )

    words = commands.add_parser("words", help="rank the most frequent words of posts")
    words.set_defaults(command=_rank_words)
    _add_source_arguments(words, default_format="parquet")
    _add_job_arguments(words)
    words.add_argument(
        "--keywords", type=parse_keywords, default=[], help="comma-separated"
    )
    words.add_argument(
        "--top", type=_int_at_least(1), default=TOP_SIZE, help="words per report"
    )
    words.add_argument(
        "--raw", action="store_true", help="the source has undecoded JSON messages"
    )

    archive = commands.add_parser(
        "archive", help="store text lines with their time of arrival"
    )
    archive.set_defaults(command=_archive_lines)
    _add_source_arguments(archive, default_format="text")
    _add_job_arguments(archive)

    job = commands.add_parser("job", help="run another streaming job on a data folder")
    job.set_defaults(command=_run_job)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--data", required=True, type=_folder, help="the folder with the tables"
    )
    _add_job_arguments(job)
    close_help = "drop a window from the state, and ignore its late rows, this long after its end"
    job.add_argument("--close-after-seconds", type=_int_at_least(0), help=close_help)

    query = commands.add_parser("query", help="run a ready-made query on a data folder")
    query.set_defaults(command=_run_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--data", required=True, type=_folder, help="the folder with the tables"
    )
    query.add_argument(
        "--output", type=_folder, help="a new folder; without it, show some rows"
    )

    commands.add_parser("list", help="describe jobs and queries").set_defaults(
        command=_list_all
    )
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser, default_format: str) -> None:
    parser.add_argument(
        "--source",
        required=True,
        type=_parse_source,
        help="a folder or tcp://HOST:PORT",
    )
    parser.add_argument(
        "--format", choices=("text", "parquet", "json"), default=default_format
    )


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, type=_folder, help="the folder for results"
    )
    parser.add_argument(
        "--checkpoint", required=True, type=_folder, help="the folder for state"
    )
    parser.add_argument(
        "--batch-ms", type=_int_at_least(1), default=BATCH_MS, help="batch interval"
    )
    parser.add_argument(
        "--restarts", type=_int_at_least(0), default=0, help="resumptions on failure"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop when no input is left"
    )


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def _folder(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _parse_source(text: str) -> str:
    if text.startswith(_SOCKET_PREFIX):
        host, _, port = text.removeprefix(_SOCKET_PREFIX).rpartition(":")
        if not (host and port.isdecimal() and 0 < int(port) < 2**16):
            raise argparse.ArgumentTypeError("a socket is written as tcp://HOST:PORT")
    return _folder(text)

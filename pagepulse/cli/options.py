"""Shared CLI options and the run context that resolves them to sources, stores and settings."""

import argparse
from collections.abc import Iterable
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pagepulse.cli.tables import STORED_TABLES
from pagepulse.operators.reports import REPORT_ROWS
from pagepulse.plans.catalog import QUERIES
from pagepulse.settings import Period, Thresholds
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.locations import (
    open_existing_log,
    open_log,
    open_source,
    open_store,
)
from pagepulse.sources.message_log import MessageLog
from pagepulse.sources.store import Store, TableSource
from pagepulse.streaming.runner import StreamConfig
from pagepulse.tables import EVENTS_BASE, Table


def parse_seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def parse_datetime(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_key_value(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, value = text.split("=", 1)
    return key, value


def validate_table_name(name: str) -> str:
    """Return ``name``, or raise ``ValueError`` if it is not a known table."""
    if name not in STORED_TABLES:
        raise ValueError(name)
    return name


_OPTIONS = {
    "query": dict(choices=QUERIES, metavar="QUERY", help="one of: %(choices)s"),
    "table": dict(choices=STORED_TABLES, metavar="TABLE", help="one of: %(choices)s"),
    "tables": dict(
        nargs="*", type=validate_table_name, metavar="TABLE", help="default: all tables"
    ),
    "--feed": dict(
        required=True, help="tables holding feed_lines, or with --text, saved text"
    ),
    "--text": dict(
        action="store_true", help="the feed is a text file or a folder of them"
    ),
    "--log": dict(required=True, help="message log: a folder or kafka://servers/topic"),
    "--source": dict(required=True, help="tables to read: a store or a Parquet export"),
    "--store": dict(
        required=True, help="tables to write: a folder or cassandra://host/keyspace"
    ),
    "--model": dict(required=True, help="folder of the user model"),
    "--progress": dict(required=True, help="shared folder in which progress is saved"),
    "--every": dict(
        type=parse_seconds, help="keep running, with this many seconds between batches"
    ),
    "--batch-bytes": dict(
        type=int, help="bytes of files in a micro-batch; default: 1 GiB"
    ),
    "--batch-messages": dict(
        type=int, help="Kafka messages in a micro-batch; default: a million"
    ),
    "--read-option": dict(
        type=parse_key_value,
        action="append",
        metavar="KEY=VALUE",
        help="option for the stream reader, such as maxFilesPerTrigger",
    ),
    "--from-latest": dict(
        action="store_true", help="on the first start, skip the backlog"
    ),
    "--change-time": dict(
        action="store_true", help="date events by when the change was made"
    ),
    "--keep-earlier": dict(
        action="store_true", help="write over the stored results by key"
    ),
    "--without-ids": dict(action="store_true", help="the edit table has no id column"),
    "--keep-days": dict(
        type=int, required=True, help="days to keep before the latest event's"
    ),
    "--lateness": dict(
        type=parse_seconds, default="600", help="seconds to wait for late messages"
    ),
    "--clock-skew": dict(
        type=parse_seconds, default="300", help="seconds a message may be dated ahead"
    ),
    "--since": dict(
        type=parse_datetime, help="first instant to take, as an ISO date or time"
    ),
    "--until": dict(type=parse_datetime, help="first instant not to take"),
    "--last-days": dict(
        type=int, help="take this many full days before the latest event's"
    ),
    "--day": dict(type=date.fromisoformat, help="replace this UTC day only"),
    "--run": dict(type=int, required=True, help="number to mark this run's rows with"),
    "--limit": dict(
        type=int, default=REPORT_ROWS, help="rows per ranking or printed result"
    ),
    "--output": dict(help="new folder to write all rows to, instead of printing some"),
    "--format": dict(default="parquet", help="Spark format of --output"),
} | {
    f"--{field.name.replace('_', '-')}": dict(
        type=parse_seconds if field.type is timedelta else field.type,
        metavar="SECONDS" if field.type is timedelta else "N",
        default=field.default,
        help="default: %(default)s",
    )
    for field in fields(Thresholds)
}

FEED_OPTIONS = ("--feed", "--text")
BATCH_OPTIONS = ("--batch-bytes", "--batch-messages")
STREAM_OPTIONS = ("--progress", "--every", *BATCH_OPTIONS, "--read-option")
PERIOD_OPTIONS = ("--since", "--until")
OUTPUT_OPTIONS = ("--output", "--format", "--limit")
SIZE_THRESHOLDS = ("--suspicious-bytes", "--anomaly-z")
TRENDING_THRESHOLDS = ("--trending-window", "--trending-events")
WAR_THRESHOLDS = ("--war-window", "--war-users", "--war-edits")
THRESHOLDS = (
    *SIZE_THRESHOLDS,
    *TRENDING_THRESHOLDS,
    *WAR_THRESHOLDS,
    "--revert-tolerance",
    "--user-clusters",
)


def add_options(parser: argparse.ArgumentParser, names: Iterable[str]) -> None:
    """Add the named options to a subcommand's parser."""
    for name in names:
        parser.add_argument(name, **_OPTIONS[name])


@dataclass(frozen=True)
class RunContext:
    """The Spark session, parsed ``options`` and resources for one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def source(self) -> TableSource:
        """The source to read tables from."""
        return open_source(self.spark, self.options.source)

    @property
    def filled_source(self) -> TableSource:
        """The source, validated so that a mistyped path cannot cause a job to empty the store."""
        source = self.source
        if isinstance(source, FileStore) and not source.exists(EVENTS_BASE):
            raise SystemExit(f"{source.root} holds no {EVENTS_BASE.name}")
        return source

    @property
    def store(self) -> Store:
        """The store to write tables to."""
        return open_store(self.spark, self.options.store)

    @property
    def file_store(self) -> FileStore:
        """The target store, for jobs that only support a ``FileStore``."""
        store = self.store
        if not isinstance(store, FileStore):
            raise SystemExit(f"{self.options.command} needs a folder as its --store")
        return store

    @property
    def read_options(self) -> dict[str, str]:
        """Options for the stream reader."""
        args = vars(self.options)
        size_args = {
            "maxBytesPerTrigger": "batch_bytes",
            "maxOffsetsPerTrigger": "batch_messages",
        }
        limits = {
            option: str(args[name])
            for option, name in size_args.items()
            if args.get(name)
        }
        return limits | dict(args.get("read_option") or [])

    def source_stream(self, table: Table) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return self.source.stream(table, self.options.progress, **self.read_options)

    @property
    def messages(self) -> DataFrame:
        """The message log as a streaming DataFrame."""
        return self.log_to_read.stream(self.options.progress)

    @property
    def log_to_read(self) -> MessageLog:
        """The message log to consume, which must exist."""
        return open_existing_log(self.spark, self.options.log, **self.read_options)

    @property
    def log_to_write(self) -> MessageLog:
        """The message log to publish to."""
        return open_log(self.spark, self.options.log)

    @property
    def progress(self) -> StreamConfig:
        """The checkpoint location and trigger interval for a streaming query."""
        return StreamConfig(self.options.progress, self.options.every)

    @property
    def period(self) -> Period:
        """The time range to process."""
        return Period(self.options.since, self.options.until)

    @property
    def thresholds(self) -> Thresholds:
        """The configured thresholds, with defaults for those the subcommand does not expose."""
        args = vars(self.options)
        return Thresholds(
            **{f.name: args[f.name] for f in fields(Thresholds) if f.name in args}
        )

    def emit(self, df: DataFrame) -> None:
        """Write all rows to ``--output`` if set; otherwise print up to ``--limit`` rows."""
        if self.options.output:
            df.write.format(self.options.format).option("header", True).save(
                self.options.output
            )
        else:
            df.show(self.options.limit, truncate=False)

"""Message log of keyless UTF-8 JSON between capture and ingest, backed by Kafka or files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pagepulse.sources.export import ParquetExport
from pagepulse.sources.file_store import FileStore
from pagepulse.tables import MESSAGES

DEFAULT_BATCH_MESSAGES = 1_000_000


class MessageLog(Protocol):
    """Interface for publishing and consuming ``tables.MESSAGES`` rows."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages to the log."""

    def read(self) -> DataFrame:
        """Return all messages currently in the log."""

    def stream(self, progress: str | None = None) -> DataFrame:
        """Stream messages for the consumer whose checkpoint directory is ``progress``."""


@dataclass(frozen=True)
class FileLog:
    """Table-backed log. The publisher assigns partitions and offsets, so replays are idempotent.

    An exported log is read-only. ``options`` are passed to the file stream, for example
    ``maxBytesPerTrigger``.
    """

    store: FileStore | ParquetExport
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Insert the messages whose partition and offset are not already in the log."""
        self.store.insert_missing(MESSAGES, messages)

    def read(self) -> DataFrame:
        """Return all messages currently in the log."""
        return self.store.read(MESSAGES)

    def stream(self, progress: str | None = None) -> DataFrame:
        """Stream messages from the beginning of the log."""
        return self.store.stream(MESSAGES, progress, **self.options)


@dataclass(frozen=True)
class KafkaLog:
    """Log backed by a Kafka topic, accessed through Spark's Kafka connector.

    The broker assigns offsets and timestamps, so a batch republished after a failure appears as
    resent changes. ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    topic: str = "wiki_edits"
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def publish(self, messages: DataFrame) -> None:
        """Publish each message's value without a key."""
        writer = messages.select("value").write.format(self.format).mode("append")
        writer.options(**self._options(topic=self.topic)).save()

    def read(self) -> DataFrame:
        """Return all messages that the topic still retains."""
        options = self._options(subscribe=self.topic)
        return MESSAGES.conform(
            self.spark.read.format(self.format).options(**options).load()
        )

    def stream(self, progress: str | None = None) -> DataFrame:
        """Stream messages; by default a new consumer starts at the latest offsets."""
        options = self._options(
            subscribe=self.topic,
            startingOffsets="latest",
            maxOffsetsPerTrigger=str(DEFAULT_BATCH_MESSAGES),
        )
        return MESSAGES.conform(
            self.spark.readStream.format(self.format).options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

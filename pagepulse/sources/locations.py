"""Factory functions that open a source, store or log from a location string.

A location is a path on any file system that Spark can read, ``cassandra://host[:port]/keyspace``
for tables, or ``kafka://host:port[,host:port]/topic`` for a message log.
"""

from pyspark.sql import SparkSession

from pagepulse.sources.cassandra import CassandraStore
from pagepulse.sources.export import ParquetExport
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.filesystem import FileSystem
from pagepulse.sources.message_log import FileLog, KafkaLog, MessageLog
from pagepulse.sources.store import Store, TableSource

_CASSANDRA = "cassandra://"
_KAFKA = "kafka://"


def open_store(spark: SparkSession, location: str) -> Store:
    """Open a writable table store. A file store's folder does not need to exist yet."""
    if location.startswith(_CASSANDRA):
        hosts, keyspace = _parse_location(location, _CASSANDRA)
        return CassandraStore(
            spark, keyspace, {"spark.cassandra.connection.host": hosts}
        )
    return FileStore(spark, location)


def open_source(spark: SparkSession, location: str) -> TableSource:
    """Open an existing store or a folder of ``<table>.parquet`` exports for reading."""
    if not location.startswith(_CASSANDRA):
        names = FileSystem(spark, location).names_in(location)
        if not names:
            raise FileNotFoundError(f"there are no tables in {location}")
        if any(name.endswith(".parquet") for name in names):
            return ParquetExport(spark, location)
    return open_store(spark, location)


def open_log(spark: SparkSession, location: str, **options: str) -> MessageLog:
    """Open a message log for publishing. A file log's folder does not need to exist yet."""
    if location.startswith(_KAFKA):
        return KafkaLog(spark, *_parse_location(location, _KAFKA), options)
    return FileLog(FileStore(spark, location), options)


def open_existing_log(spark: SparkSession, location: str, **options: str) -> MessageLog:
    """Open an existing message log, or a Parquet export of one, for reading."""
    if location.startswith(_KAFKA):
        return open_log(spark, location, **options)
    return FileLog(open_source(spark, location), options)


def _parse_location(location: str, scheme: str) -> tuple[str, str]:
    hosts, _, name = location.removeprefix(scheme).partition("/")
    if not hosts or not name:
        raise ValueError(f"expected {scheme}<hosts>/<name>, not {location}")
    return hosts, name

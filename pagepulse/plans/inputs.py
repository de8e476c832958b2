"""Input table readers for the queries, and scratch storage for the jobs they run."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.runtime import create_scratch_folder
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.locations import open_source
from pagepulse.streaming.runner import StreamConfig
from pagepulse.tables import Table


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a full table from an export or store."""
    return open_source(spark, data_dir).read(table)


def stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a full table from an export or store as a stream for a new consumer."""
    return open_source(spark, data_dir).stream(table, create_scratch_folder(spark))


def create_scratch_store(spark: SparkSession) -> FileStore:
    """Create an empty store in the shared directory, retained until the application exits."""
    return FileStore(spark, create_scratch_folder(spark))


def create_stream_config(store: FileStore) -> StreamConfig:
    """Configure a stream to checkpoint inside ``store`` and stop after the available data."""
    return StreamConfig(f"{store.root}/progress")

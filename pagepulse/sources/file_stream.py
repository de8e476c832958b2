"""Stream files in micro-batches of bounded size."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

DEFAULT_BATCH_BYTES = 1 << 30

_BATCH_LIMIT_OPTIONS = {"maxbytespertrigger", "maxfilespertrigger"}


def file_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    """Create a rate-limited stream reader that splits a backlog across micro-batches.

    Set ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` in ``options`` to override the default.
    """
    reader = spark.readStream.options(**options)
    if _BATCH_LIMIT_OPTIONS.isdisjoint(name.lower() for name in options):
        reader.option("maxBytesPerTrigger", DEFAULT_BATCH_BYTES)
    return reader

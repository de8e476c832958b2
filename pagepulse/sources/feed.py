"""Read a server-sent events (SSE) feed saved as plain text files.

Plain text has no line numbers or arrival times, so both are derived deterministically to keep them
stable when a batch is replayed. A line's timestamp comes from its payload, falling back to the file
modification time. Lines are numbered consecutively across files in arrival order, and a small
metadata table tracks each file's first line number.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get_json_object,
    monotonically_increasing_id,
)

from pagepulse.functions.payload import parse_utc_timestamp
from pagepulse.operators.feed import line_payload
from pagepulse.runtime import scratch_tables
from pagepulse.sources.file_stream import file_stream_reader
from pagepulse.sources.filesystem import to_exact_glob
from pagepulse.sources.store import Store
from pagepulse.tables import FEED_LINES, Table, keep_last_write

FEED_FILES = Table(
    "feed_files",
    "file string, modified timestamp, first_line bigint, lines bigint",
    key=("file", "modified"),
    combine=keep_last_write,
)


def stream_text_feed(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from a text file or folder, with the metadata ``assign_line_numbers`` needs."""
    lines_df = file_stream_reader(spark, options).text(to_exact_glob(path))
    event_time = parse_utc_timestamp(get_json_object(line_payload(), "$.meta.dt"))
    file_modified_at = col("_metadata.file_modification_time")
    return lines_df.select(
        col("_metadata.file_path").alias("file"),
        file_modified_at.alias("modified"),
        col("_metadata.file_block_start").alias("block"),
        coalesce(event_time, file_modified_at).alias("received_at"),
        "value",
    )


@contextmanager
def assign_line_numbers(batch: DataFrame, store: Store) -> Iterator[DataFrame]:
    """Yield a micro-batch in the ``FEED_LINES`` schema, adding 1-based line numbers if missing."""
    if "line_no" in batch.columns:
        yield batch
        return
    file_key = list(FEED_FILES.key)
    with scratch_tables(batch.sparkSession) as materialize:
        # Each file block is read in order by a single task, so its lines get consecutive IDs.
        lines_df = materialize(batch.withColumn("row", monotonically_increasing_id()))
        block_aggs = F.min("row").alias("first_row"), count("*").alias("lines")
        blocks_df = materialize(lines_df.groupBy(*file_key, "block").agg(*block_aggs))
        _register_new_files(
            blocks_df.groupBy(*file_key).agg(F.sum("lines").alias("lines")), store
        )

        preceding_lines = F.sum("lines").over(
            Window.partitionBy(*file_key).orderBy("block")
        ) - col("lines")
        offsets_df = blocks_df.join(
            store.read(FEED_FILES).drop("lines"), file_key
        ).select(
            *file_key,
            "block",
            (col("first_line") + preceding_lines - col("first_row")).alias("shift")
        )
        joined_df = lines_df.join(materialize(offsets_df), [*file_key, "block"])
        yield FEED_LINES.conform(
            joined_df.withColumn("line_no", col("row") + col("shift"))
        )


def _register_new_files(files_df: DataFrame, store: Store) -> None:
    """Register new files in ``FEED_FILES``, allocating the next line number range to each."""
    registered_df = store.read(FEED_FILES)
    line_count = col("lines")
    next_line_no = (
        registered_df.agg(F.max(col("first_line") + line_count)).first()[0] or 1
    )
    first_line = (
        next_line_no
        + F.sum(line_count).over(Window.orderBy("modified", "file"))
        - line_count
    )
    new_files_df = files_df.join(registered_df, list(FEED_FILES.key), "left_anti")
    store.upsert(FEED_FILES, new_files_df.withColumn("first_line", first_line))

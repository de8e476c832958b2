"""Start streams and write their micro-batches to stored tables with exactly-once semantics.

The streaming jobs guarantee that late rows are never dropped. Spark's state store would then grow
without bound, so they keep their state in tables instead. These are partitioned by day and sorted;
each batch reads only the time ranges and keys it affects, and writes only its own rows.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagepulse.functions.clock import to_interval_string, utc_day
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import cached, run_concurrently
from pagepulse.settings import Period
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.filesystem import FileSystem
from pagepulse.tables import Table

_NUM_BUCKETS = 1024
_MAX_RANGES = 16


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval.

    If ``every`` is not set, the stream processes all available input and then stops.
    """

    location: str
    every: timedelta | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream, or resume it if ``location`` contains a checkpoint."""
        writer = writer.option("checkpointLocation", self.location)
        if self.every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=to_interval_string(self.every)).start()


@dataclass(frozen=True)
class Batch:
    """A micro-batch, with access to the table state written by previous batches.

    Attributes:
        rows: The batch's rows.
        spans: The minimum-to-maximum event time range of each UTC day in the batch, in order.
        number: The zero-based batch ID.
        store: The store holding the output of previous batches.
        caches: Cached data and temporary resources to release when the batch ends.
    """

    rows: DataFrame
    spans: Sequence[Period]
    number: int
    store: FileStore
    caches: ExitStack

    @property
    def days(self) -> list[date]:
        """The UTC days present in the batch."""
        return [span.since.date() for span in self.spans]

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the batch has been written."""
        return self.caches.enter_context(cached(df))

    def earlier(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows written by previous batches, excluding failed attempts at this batch."""
        return self.store.read_days(table, days, before=self.number)

    def earlier_for(
        self, table: Table, keys: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the ``earlier`` rows, semi-joined to ``keys`` on all the columns of ``keys``.

        The join keys must include the table's ``sort_column``, a window number or a key's
        ``hash_bucket``. Its few distinct values are pushed down to the scan. The keys are
        materialized first, so Spark uses their actual size to decide whether to broadcast them.
        The first batch has no previous state and skips the lookup.
        """
        if not self.number:
            return table.empty(keys.sparkSession)
        keys = self.keep(keys.distinct())
        values = sorted(
            value for (value,) in keys.select(table.sort_column).distinct().collect()
        )
        predicate = _build_in_predicate(table.sort_column, values)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return join_lookup(df.filter(predicate), keys, keys.columns, "left_semi")

        return self.store.read_days(table, days, self.number, filter_by_keys)

    def earlier_near(self, table: Table, margin: timedelta) -> DataFrame:
        """Read a superset of the ``earlier`` rows within ``margin`` of the batch's event times."""
        time_range = Period(self.spans[0].since, self.spans[-1].until).padded_by(margin)
        df = self.earlier(table, self.days_near(table, margin))
        return df.filter(time_range.contains(table.time_column))

    def days_near(self, table: Table, margin: timedelta) -> list[date]:
        """Return the table's day partitions within ``margin`` of the batch's event times."""
        periods = [span.padded_by(margin) for span in self.spans]
        return [
            day
            for day in self.store.days(table)
            if any(p.touches(day) for p in periods)
        ]


Step = Callable[[Batch], Mapping[Table, DataFrame]]


def hash_bucket(key: str) -> Column:
    """Hash a key into one of a fixed number of buckets, for file sorting and data skipping."""
    return pmod(F.hash(key), lit(_NUM_BUCKETS))


def start_stateful_stream(
    stream: DataFrame,
    step: Step,
    tables: Collection[Table],
    store: FileStore,
    config: StreamConfig,
    prepare: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
) -> StreamingQuery:
    """Apply ``prepare`` and ``step`` to each micro-batch, and append the output to ``tables``.

    A step sees only what previous batches wrote, and its output is stored under the batch ID.
    A batch replayed after a crash therefore produces the same rows and writes only the missing
    ones. The batch is read more than once: unless it is a plain scan, ``prepare`` should cache it.

    A new checkpoint would restart batch IDs from 0, so it is rejected if any of the tables
    already contains data.
    """
    spark = store.spark
    started_ids = FileSystem(spark, config.location).names_in(
        f"{config.location}/offsets"
    )
    existing = [table.name for table in tables if store.exists(table)]
    if existing and not started_ids:
        raise ValueError(
            f"{store.root} already holds {', '.join(existing)}: resume from the progress that "
            "wrote them, or choose another store"
        )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with ExitStack() as caches:
            df = caches.enter_context(prepare(df))
            if spans := _collect_daily_spans(df):
                outputs = step(Batch(df, spans, batch_id, store, caches))
                write = (
                    store.complete_batch
                    if str(batch_id) in started_ids
                    else store.append_batch
                )
                run_concurrently(
                    spark, lambda table: write(table, outputs[table], batch_id), outputs
                )

    return config.start(stream.writeStream.foreachBatch(process_batch))


def _collect_daily_spans(df: DataFrame) -> list[Period]:
    event_micros = unix_micros("event_time")
    bounds_df = df.groupBy(utc_day("event_time")).agg(
        F.min(event_micros), F.max(event_micros)
    )
    return [
        Period.of_micros(first, last) for _, first, last in sorted(bounds_df.collect())
    ]


def _build_in_predicate(column: str, values: Sequence[int]) -> str:
    """Build an IN predicate for ascending integers, with ranges so scans skip the largest gaps."""
    if not values:
        return "false"
    largest_gaps = sorted(pairwise(values), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = sorted(
        [values[0], *(bound for gap in largest_gaps for bound in gap), values[-1]]
    )
    spans = zip(bounds[::2], bounds[1::2], strict=True)
    ranges = " OR ".join(
        f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in spans
    )
    return f"({ranges}) AND `{column}` IN ({', '.join(map(str, values))})"

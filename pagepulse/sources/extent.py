"""Day and offset bounds for pruning an event table scan to a batch's messages."""

import operator
from collections import defaultdict
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod

from pagepulse.functions.clock import utc_day
from pagepulse.tables import Table

_MAX_OFFSET_RANGES = 64


class ScanBounds(NamedTuple):
    """Precomputed batch metadata that a store can use to optimize scans and writes.

    Attributes:
        days: The UTC days covered by the batch.
        offsets: A predicate that covers every (partition, offset) pair in the batch.
        gathered: Whether the batch is already partitioned by day and needs no shuffle on write.
        most_rows: An upper bound on the row count, if known.
    """

    days: list[date]
    offsets: Column
    gathered: bool = False
    most_rows: int | None = None


def compute_scan_bounds(
    df: DataFrame, table: Table, gathered: bool = False
) -> ScanBounds:
    """Compute bounds for rows keyed by (partition, offset), so lookups can skip unrelated data.

    Log partitions are bucketed, with one offset range per bucket in the predicate. This limits
    the statistics collected to the driver to ``_MAX_OFFSET_RANGES`` rows per day.
    """
    partition_col, offset_col = table.key
    stats_df = df.groupBy(
        pmod(partition_col, lit(_MAX_OFFSET_RANGES)).alias("lane"),
        utc_day(table.time_column).alias("day"),
    ).agg(
        count("*").alias("rows"),
        *(array(F.min(name), F.max(name)).alias(name) for name in table.key),
    )

    days = set()
    buckets = defaultdict(list)
    row_count = 0
    for row in stats_df.collect():
        days.add(row.day)
        buckets[row.lane].append(row)
        row_count += row.rows
    predicates = (
        _range_predicate(partition_col, stats) & _range_predicate(offset_col, stats)
        for stats in buckets.values()
    )
    return ScanBounds(
        sorted(days), reduce(operator.or_, predicates, lit(False)), gathered, row_count
    )


def _range_predicate(column: str, stats: list[Row]) -> Column:
    bounds = [bound for row in stats for bound in row[column]]
    return col(column).between(min(bounds), max(bounds))

"""Jobs that expire old events while retaining the summaries needed for all-time metrics.

Each day partition is summarised and then truncated. Its summary is keyed by the partition version
it describes, and is counted only once that version has been superseded. Every row is therefore
counted exactly once wherever a run fails, and a retry overwrites the failed attempt's summary.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from pagepulse.functions.clock import DAY, utc_day
from pagepulse.functions.frames import union_all, union_with_label
from pagepulse.functions.sizes import edit_size
from pagepulse.functions.stats import sum_or_zero
from pagepulse.runtime import run_concurrently
from pagepulse.sources.file_store import FileStore
from pagepulse.tables import (
    EVENT_TABLES,
    EVENTS_BASE,
    EVENTS_EDIT,
    Table,
    keep_last_write,
)

_EDIT_SIZE = "user_edit_size"

SUMMARIES = {
    table: Table(
        f"{table.name}_expired",
        "expired_day date, edition int, result string, name string, "
        "row_count bigint, sized_rows bigint, total_size bigint",
        key=("expired_day", "edition", "result", "name"),
        combine=keep_last_write,
    )
    for table in EVENT_TABLES
}


def expire_events(store: FileStore, keep_days: int) -> None:
    """Summarise and truncate partitions more than ``keep_days`` before the latest base event's day.

    Late-arriving rows for a truncated partition expire in the next run. Expired data files remain
    until the ``superseded`` directories are cleaned up separately.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    non_empty_days = (
        d for d in reversed(store.days(EVENTS_BASE)) if _has_rows(store, EVENTS_BASE, d)
    )
    latest_day = next(non_empty_days, None)
    if latest_day is None:
        return

    def expire_table(table: Table) -> None:
        expired_days = [
            day for day in store.days(table) if day < latest_day - keep_days * DAY
        ]
        summary = _summarise(
            table, store.read_days(table, expired_days), utc_day("event_time")
        )
        summary = summary.withColumn(
            "edition", _current_partition_version(store, table)
        )
        appended = store.append(SUMMARIES[table], summary)
        summarised_days = [
            day for (day,) in appended.select("expired_day").distinct().collect()
        ]
        store.replace_days(table, table.empty(store.spark), summarised_days)

    run_concurrently(store.spark, expire_table, EVENT_TABLES)


def compute_all_time_metrics(store: FileStore) -> DataFrame:
    """Compute rows per table, events per wiki and user, and mean edit sizes, including expired rows."""
    null_day = lit(None).cast("date")
    retained = union_all(
        _summarise(table, store.read(table), null_day) for table in EVENT_TABLES
    )
    expired = union_all(
        store.read(summary).filter(
            col("edition") < _current_partition_version(store, table)
        )
        for table, summary in SUMMARIES.items()
    )

    def sum_row_counts(part: str) -> Column:
        return sum_or_zero(when(col("part") == part, col("row_count"))).alias(
            f"{part}_rows"
        )

    mean_size = coalesce(try_divide(F.sum("total_size"), F.sum("sized_rows")), lit(0.0))
    value = when(col("result") == _EDIT_SIZE, mean_size).otherwise(F.sum("row_count"))
    return (
        union_with_label({"expired": expired, "kept": retained}, "part")
        .groupBy("result", "name")
        .agg(sum_row_counts("expired"), sum_row_counts("kept"), value.alias("value"))
    )


def _summarise(table: Table, df: DataFrame, day: Column) -> DataFrame:
    groups = {"table_rows": df.withColumn("name", lit(table.name))}
    if table == EVENTS_BASE:
        groups["wiki_counts"] = df.withColumn("name", col("wiki"))
        groups["user_activity"] = df.filter(~col("bot")).withColumn("name", col("user"))
    if table == EVENTS_EDIT:
        groups[_EDIT_SIZE] = df.withColumn("name", col("user"))
    size = edit_size() if table == EVENTS_EDIT else lit(None).cast("long")
    return (
        union_with_label(groups, "result")
        .groupBy(day.alias("expired_day"), "result", "name")
        .agg(
            count("*").alias("row_count"),
            count(size).alias("sized_rows"),
            F.sum(size).alias("total_size"),
        )
    )


def _current_partition_version(store: FileStore, table: Table) -> Column:
    """Return the current version of the ``table`` partition for each row's ``expired_day``."""
    versions = store.editions(table)
    cases = (
        when(
            col("expired_day").isin([d for d in versions if versions[d] == version]),
            version,
        )
        for version in set(versions.values()) - {0}
    )
    return coalesce(*cases, lit(0))


def _has_rows(store: FileStore, table: Table, day: date) -> bool:
    return not store.read_days(table, [day]).isEmpty()

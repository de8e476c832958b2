"""The data model: the ``Table`` definition class and the feed, message and event tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from pagepulse.functions.frames import require_columns

# Column added by the store so that ``Table.combine`` can tell which write produced each row.
WRITE_ORDER = "_write"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and keys, independent of where it is stored.

    Attributes:
        name: The table's name in the store.
        schema: Comma-separated ``name type`` pairs; nested types are not supported.
        key: The primary key columns, if any.
        time_column: The timestamp column used to partition the table by UTC day, if any.
        combine: Merges rows from different writes into a single row per key. Tables without it
            are append-only.
        standing: A predicate that active rows satisfy. A written row that fails it acts as a
            tombstone, deleting the previous row with the same key.
        sort_column: An integer column by which files are sorted, enabling data skipping in scans
            that filter on it.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    time_column: str | None = None
    combine: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    standing: str | None = None
    sort_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The type of each column, in column order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    def with_columns(self, schema: str) -> "Table":
        """Return a copy with additional columns, which are null in rows written without them."""
        return replace(self, schema=f"{self.schema}, {schema}")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns, cast to their declared types; fail if any is missing."""
        require_columns(rows, *self.columns, what=self.name)
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


def keep_last_write(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the entire latest row per key, for use as ``Table.combine``. Null keys compare equal."""
    value_cols = [name for name in rows.columns if name not in key]
    latest_df = rows.groupBy(*key).agg(
        max_by(struct(*value_cols), WRITE_ORDER).alias("_row")
    )
    return latest_df.select(*key, "_row.*")


# An event is identified by its position in the message log: ``id`` is the message's offset, which
# is unique only within its partition. ``event_time`` is when the log recorded the message.
POSITION = ("partition", "id")
PAGE = ("wiki", "title")


def event_table(name: str, schema: str) -> Table:
    """Define a day-partitioned table with one row per message: its log position plus ``schema``."""
    full_schema = f"partition int, id bigint, event_time timestamp, {schema}"
    return Table(name, full_schema, key=POSITION, time_column="event_time")


FEED_LINES = Table(
    "feed_lines",
    "line_no bigint, received_at timestamp, value string",
    time_column="received_at",
)
MESSAGES = Table(
    "change_messages",
    "partition int, offset bigint, timestamp timestamp, value binary",
    key=("partition", "offset"),
    time_column="timestamp",
)

RAW_EVENTS = event_table("raw_events", "raw_json string")
EVENTS_BASE = event_table(
    "events_base", "type string, title string, user string, wiki string, bot boolean"
)
EVENTS_EDIT = event_table(
    "events_edit",
    "title string, user string, wiki string, old_length int, new_length int, "
    "revision_old bigint, revision_new bigint",
)
EVENTS_LOG = event_table(
    "events_log",
    "title string, user string, wiki string, log_type string, log_action string",
)
EVENTS_NEW = event_table(
    "events_new", "title string, user string, wiki string, length int"
)

# The event types that have a dedicated table; all others are only in the base table.
TYPED_TABLES = {"edit": EVENTS_EDIT, "log": EVENTS_LOG, "new": EVENTS_NEW}
PARSED_TABLES = (EVENTS_BASE, *TYPED_TABLES.values())
EVENT_TABLES = (RAW_EVENTS, *PARSED_TABLES)

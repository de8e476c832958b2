"""Cassandra table storage using the Spark Cassandra connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pagepulse.settings import ALL_TIME, Period
from pagepulse.sources.export import conform_to_table
from pagepulse.sources.extent import ScanBounds
from pagepulse.tables import Table, keep_last_write

# Spark-to-CQL mapping for types whose names differ.
_CQL_TYPES = {"string": "text", "binary": "blob"}
# Cassandra rejects null and empty string keys, so these sentinel values are stored instead.
_NULL_KEY, _EMPTY_KEY = "\0null", "\0empty"


@dataclass(frozen=True)
class CassandraStore:
    """A table store for one keyspace. Tables must already exist and match ``definition``.

    Cassandra's last-write-wins semantics make writes idempotent.
    """

    spark: SparkSession
    keyspace: str = "wiki"
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "org.apache.spark.sql.cassandra"

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read the table's rows in ``period``, failing if a declared column is missing."""
        rows = (
            self.spark.read.format(self.format).options(**self._options(table)).load()
        )
        rows = conform_to_table(rows, table, period)
        if key_cols := _string_key_columns(table):
            rows = rows.replace({_EMPTY_KEY: "", _NULL_KEY: None}, subset=key_cols)
        return rows

    def stream(
        self, table: Table, progress: str | None = None, **options: str
    ) -> DataFrame:
        """Raise ``ValueError`` because the connector has no streaming source."""
        raise ValueError(f"{table.name} cannot be streamed from Cassandra")

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Truncate the table and write ``rows``. Concurrent readers may see partial data."""
        self._writer(table, rows).option("confirm.truncate", "true").mode(
            "overwrite"
        ).save()

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert one row per key. Only last-write-wins tables are supported."""
        if table.combine is not keep_last_write:
            raise ValueError(f"{table.name} needs more than the last write of each key")
        self._writer(table, rows).mode("append").save()

    def insert_missing(
        self, table: Table, rows: DataFrame, bounds: ScanBounds | None = None
    ) -> None:
        """Insert one row per message; a duplicate overwrites the row with the same key."""
        self._writer(table, rows).mode("append").save()

    def definition(self, table: Table) -> str:
        """Return the table's CQL ``CREATE TABLE`` statement.

        The full key is the partition key, so a hot title or log partition is distributed across
        all nodes. A table without a key uses all its columns as the key.
        """
        types = table.types.items()
        columns = ", ".join(
            f'"{name}" {_CQL_TYPES.get(dtype, dtype)}' for name, dtype in types
        )
        key = ", ".join(f'"{name}"' for name in table.key or table.columns)
        name = f"{self.keyspace}.{table.name}"
        return f"CREATE TABLE IF NOT EXISTS {name} ({columns}, PRIMARY KEY (({key})));"

    def _writer(self, table: Table, rows: DataFrame) -> DataFrameWriter:
        rows = table.conform(rows)
        if key_cols := _string_key_columns(table):
            rows = rows.replace("", _EMPTY_KEY, subset=key_cols).fillna(
                _NULL_KEY, subset=key_cols
            )
        return rows.write.format(self.format).options(**self._options(table))

    def _options(self, table: Table) -> dict[str, str]:
        return {**self.options, "keyspace": self.keyspace, "table": table.name}


def _string_key_columns(table: Table) -> list[str]:
    return [name for name in table.key if table.types[name] == "string"]

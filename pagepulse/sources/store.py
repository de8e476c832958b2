"""Table storage interfaces that jobs depend on."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pagepulse.settings import ALL_TIME, Period
from pagepulse.sources.extent import ScanBounds
from pagepulse.tables import Table


class TableSource(Protocol):
    """Interface for reading tables."""

    spark: SparkSession

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Return the rows whose time column falls in ``period``, in the table's declared schema."""

    def stream(
        self, table: Table, progress: str | None = None, **options: str
    ) -> DataFrame:
        """Stream the table's existing rows, followed by newly appended ones.

        ``progress`` is the consumer's checkpoint directory, where a source may save its start state.
        """


class Store(TableSource, Protocol):
    """Interface for reading and writing tables."""

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert or update one row per key, leaving keys absent from ``rows`` unchanged."""

    def insert_missing(
        self, table: Table, rows: DataFrame, bounds: ScanBounds | None = None
    ) -> None:
        """Insert one row per message without duplicating messages that are already stored.

        If known, the ``bounds`` of the rows limit where the store scans for duplicates.
        """

"""Read-only tables exported as plain Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagepulse.settings import ALL_TIME, Period
from pagepulse.sources.file_stream import file_stream_reader
from pagepulse.sources.filesystem import to_exact_glob
from pagepulse.tables import Table


@dataclass(frozen=True)
class ParquetExport:
    """A table source with one ``<table>.parquet`` file or folder per table under ``root``.

    An export without a ``partition`` column is treated as a single-partition log (partition 0).
    """

    spark: SparkSession
    root: str

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read the table's rows in ``period``, failing if a declared column is missing."""
        return conform_to_table(
            self.spark.read.parquet(self._path(table)), table, period
        )

    def stream(
        self, table: Table, progress: str | None = None, **options: str
    ) -> DataFrame:
        """Stream the table using its declared schema, picking up new files as they arrive."""
        reader = file_stream_reader(self.spark, options).schema(table.schema)
        df = reader.parquet(to_exact_glob(self._path(table))).select(*table.columns)
        return df.fillna({"partition": 0}) if "partition" in table.columns else df

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"


def conform_to_table(df: DataFrame, table: Table, period: Period) -> DataFrame:
    """Conform externally written data to the schema of ``table`` and filter it to ``period``."""
    if "partition" in table.columns and "partition" not in df.columns:
        df = df.withColumn("partition", lit(0))
    df = table.conform(df)
    return df if period == ALL_TIME else df.filter(period.contains(table.time_column))

"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators.ordered import SLICE_ROWS_SETTING
from pagepulse.sources.export import ParquetExport
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT, MESSAGES, Table

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)

# Force the code paths used for large inputs: hot key slicing and shuffle joins.
LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Session settings for each dataset. Every query is tested against all of these datasets.
SETTINGS_BY_DATASET = {
    "sample": {},
    "odd": LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "America/St_Johns"},
    "empty": {},
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus an offset given as ``timedelta`` keyword arguments."""
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the table's schema.

    By default, ``id`` is sequential, ``partition`` is 0, ``event_time`` is ``BASE_TIME``
    and all other columns are null.
    """
    defaults = {"partition": 0, "event_time": BASE_TIME}
    rows_with_defaults = (
        {"id": index, **defaults, **row} for index, row in enumerate(rows)
    )
    return spark.createDataFrame(make_arrow_table(table, rows_with_defaults))


def make_df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    table = Table("rows", schema)
    return make_df(
        spark, table, (dict(zip(table.columns, row, strict=True)) for row in rows)
    )


def make_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, EVENTS_BASE, rows)


def make_edits_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, EVENTS_EDIT, rows)


def make_sized_edit(size: int | None, **columns) -> dict:
    """Build an edit row that adds ``size`` bytes."""
    return {"old_length": 0, "new_length": size, **columns}


def make_message(
    offset: int, payload: object, timestamp: datetime = BASE_TIME, partition: int = 0
) -> dict:
    """Build a message row, serializing ``payload`` as JSON unless it is a string or ``None``."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    value = None if text is None else text.encode()
    return {
        "partition": partition,
        "offset": offset,
        "timestamp": timestamp,
        "value": value,
    }


def write_export(export_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write tables to Parquet in the export format of a single-partition log."""
    export_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        data = make_arrow_table(table, rows)
        if table != MESSAGES and "partition" in table.columns:
            data = data.drop_columns("partition")
        pq.write_table(data, export_dir / f"{table.name}.parquet")
    return str(export_dir)


class IncrementalExport:
    """A Parquet export that appends one file per delivery and streams one file per micro-batch."""

    def __init__(self, spark: SparkSession, export_dir: Path) -> None:
        self.export = ParquetExport(spark, str(export_dir))

    def deliver(self, table: Table, rows: Iterable[Mapping]) -> None:
        table_dir = Path(self.export.root, f"{table.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        path = table_dir / f"{file_index:03d}.parquet"
        pq.write_table(
            make_arrow_table(table, ({"partition": 0, **row} for row in rows)), path
        )
        mtime = time_at(seconds=file_index).timestamp()
        os.utime(path, (mtime, mtime))

    def stream(self, table: Table) -> DataFrame:
        return self.export.stream(table, maxFilesPerTrigger="1")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a statement in DuckDB, with each exported table as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    arrays = (
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.select(columns or table.column_names).columns
    )
    rows = zip(*(column.to_pylist() for column in arrays), strict=True)
    return sorted(rows, key=_sort_key)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_column_values(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(result, column)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that rounds doubles and uses their full precision only to break ties."""
    rounded = [
        (v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
    ]
    return rounded, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

"""DataFrame helpers for column validation, row checksums and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit, xxhash64


def require_columns(df: DataFrame, *columns: str, what: str = "input") -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if a required column is missing.

    Spark does not always catch this: it resolves a missing ``user`` column to ``current_user()``.
    """
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def checksum(*columns: str) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since a plain hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending ``label_column`` with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )

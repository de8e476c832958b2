"""Key-based upserts for DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, lit, max_by, struct, when


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``keys``, replacing matched rows in full.

    Adds an ``origin`` column that marks each row as 'kept', 'inserted' or 'replaced'.
    """
    value_columns = [name for name in updates.columns if name not in keys]
    unioned = target.select(
        *keys, *value_columns, lit(False).alias("_update")
    ).unionByName(updates.withColumn("_update", lit(True)))
    origin = (
        when(bool_and("_update"), "inserted")
        .when(bool_or("_update"), "replaced")
        .otherwise("kept")
    )
    merged = unioned.groupBy(*keys).agg(
        max_by(struct(*value_columns), "_update").alias("_row"), origin.alias("origin")
    )
    return merged.select(*keys, "_row.*", "origin")

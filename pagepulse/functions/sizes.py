"""Column expressions for edit size."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def length_change() -> Column:
    """Return the signed length change in bytes as a bigint, or null if either length is null."""
    return col("new_length").cast("bigint") - col("old_length")


def edit_size() -> Column:
    """Return the absolute length change in bytes."""
    return F.abs(length_change())

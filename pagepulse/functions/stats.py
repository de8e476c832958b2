"""Statistical expressions that handle zero variance and empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score of ``value``, treating a standard deviation of 0 as 1."""
    return (value - mean) / when(std == 0, 1.0).otherwise(std)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))

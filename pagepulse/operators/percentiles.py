"""Exact percentiles of groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from pagepulse.functions.frames import union_all
from pagepulse.functions.stats import sum_or_zero
from pagepulse.operators.ordered import with_preceding_aggregates
from pagepulse.runtime import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Mapping[str, int],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute exact percentiles and conditional counts per key from a cumulative histogram.

    Args:
        df: The input DataFrame. Null keys are grouped like any other value.
        keys: The columns to group by.
        column: The numeric column to summarize; nulls are excluded from the percentiles.
        percents: Maps each output column to a percentile p. The result is the value at rank
            ``ceil(n * p / 100)`` among the key's n values, or null if there are none.
        counts: Maps each output column to a condition on ``column``; matching rows are counted.
    """
    value, count = col(column), col("count")
    histogram = materialize(df.groupBy(*keys, value).count())
    totals = (
        histogram.filter(value.isNotNull())
        .groupBy(*keys)
        .agg(F.sum(count).alias("total"))
    )

    # Each key's total row has a null value, so it sorts first and is forward-filled to every value.
    cumulative = with_preceding_aggregates(
        union_all([histogram, totals]),
        keys,
        [value.isNotNull().cast("int"), coalesce(value, lit(0))],
        sums={"below": when(value.isNotNull(), count)},
        lasts={"of": col("total")},
    )

    def get_percentile(percent: int) -> Column:
        return F.min(when((col("below") + count) * 100 >= col("of") * percent, value))

    return cumulative.groupBy(*keys).agg(
        *(
            sum_or_zero(when(condition, count)).alias(name)
            for name, condition in counts.items()
        ),
        *(get_percentile(percent).alias(name) for name, percent in percents.items()),
    )

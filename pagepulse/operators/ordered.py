"""Skew-tolerant window operations that stay parallel when one key holds most of the rows.

A window function sends all rows of a key to one task. This module splits each hot key into slices
of consecutive rows, evaluates the window per slice, and carries over state from earlier slices.

As in Spark's range partitioning, slice boundaries are estimated from a sample, so a key can be
split even if all its rows share one timestamp. Boundaries only affect how work is distributed:
every row is processed, and the result does not depend on them.

The input is scanned more than once: pass a table scan, or materialize it first.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lag,
    last,
    lit,
    max_by,
    row_number,
    shiftleft,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from pagepulse.functions.frames import checksum

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.pagepulse.sliceRows"

_DEFAULT_SLICE_ROWS = 25_000
_MAX_SLICES = 16_384
_PROBES_PER_SLICE = 16
# A slice ID stores the slice index in the low bits and a key hash above it, for fast sorting.
_NUMBER_BITS = 20


@dataclass(frozen=True)
class Slices:
    """A DataFrame with each key's rows split into slices.

    Attributes:
        rows: The input with a ``SLICE`` column that increases with the sort order within a key.
        window: An ordered window partitioned by slice.
        is_cut: Whether a row's key has multiple slices; ``None`` if no key was split.
        ends_slice: Whether a row lies on a slice's upper boundary; ``None`` if no key was split.
    """

    rows: DataFrame
    window: WindowSpec
    is_cut: Column | None = None
    ends_slice: Column | None = None


def get_sample_fraction(spark: SparkSession, total: int) -> float:
    """Return the fraction of ``total`` rows to sample when estimating slice boundaries.

    Regardless of input size, this yields at most about ``_MAX_SLICES`` boundaries and
    ``_PROBES_PER_SLICE`` times as many sampled rows.
    """
    return _get_samples_per_slice(spark) / max(
        _get_target_slice_rows(spark), total // _MAX_SLICES + 1
    )


def slice_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    probes: DataFrame | None = None,
) -> Slices:
    """Split each key's rows into slices by ``order``, which must be non-null numeric columns.

    Each slice holds about ``spark.pagepulse.sliceRows`` rows, or more if needed to cap the number
    of slices. Rows that tie in ``order`` share a slice.

    ``probes`` is a random sample of the rows, taken at ``get_sample_fraction``. Pass it to save
    two scans.
    """
    if probes is None:
        probes = rows.sample(
            get_sample_fraction(rows.sparkSession, rows.count()), seed=0
        )
    key_hash = checksum(*keys) if keys else lit(0).cast("bigint")
    base_slice_id = shiftleft(key_hash, _NUMBER_BITS)
    window = Window.partitionBy(SLICE, *keys).orderBy(*order)
    sort_key = struct(
        key_hash.alias("key"), *(c.alias(f"o{i}") for i, c in enumerate(order))
    )
    keyed = rows.withColumn("_position", sort_key)
    sampled_keys = probes.withColumn("_position", sort_key).select("_position.*")
    boundaries = _choose_slice_boundaries(sampled_keys)
    if not boundaries:
        return Slices(rows.withColumn(SLICE, base_slice_id), window)

    indexed = _with_boundary_index(keyed, boundaries, sampled_keys.schema)
    slice_index = col(SLICE).bitwiseAND((1 << _NUMBER_BITS) - 1)
    return Slices(
        indexed.select(*rows.columns, (base_slice_id + col("_passed")).alias(SLICE)),
        window,
        is_cut=key_hash.isin(sorted({boundary.key for boundary in boundaries})),
        ends_slice=get(
            _array_literal(boundaries, sampled_keys.schema), slice_index
        ).eqNullSafe(sort_key),
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, str],
    ties: Sequence[Column] = (),
    probes: DataFrame | None = None,
) -> DataFrame:
    """Add columns from the previous row with the same key, as a skew-tolerant ``lag``.

    The last row of each slice is duplicated into the next slice, so only one shuffle is needed.

    Args:
        rows: The input DataFrame. Null keys are grouped like any other value.
        keys: The columns to group by.
        order: Non-null numeric columns, sorted ascending, that distinguish rows within a key.
        values: Maps each output column to the column to lag; null in each key's first row.
        ties: Sort expressions of any type that break ties in ``order``.
        probes: An optional sample of the rows; see ``slice_hot_keys``.
    """
    slices = slice_hot_keys(rows, keys, order, probes)
    window = slices.window.orderBy(*order, *ties)
    lag_columns = [
        lag(column).over(window).alias(name) for name, column in values.items()
    ]
    if slices.ends_slice is None:
        return slices.rows.select(*rows.columns, *lag_columns)
    slice_offsets = when(slices.ends_slice, lit([0, 1])).otherwise(lit([0]))
    return (
        slices.rows.withColumn("_shift", explode(slice_offsets))
        .withColumn(SLICE, col(SLICE) + col("_shift"))
        .select(*rows.columns, *lag_columns, "_shift")
        .filter(col("_shift") == 0)
        .drop("_shift")
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding rows with the same key, excluding the current row.

    Args:
        rows: The input DataFrame. Null keys are grouped like any other value.
        keys: The columns to group by; empty for a global ordering.
        order: Non-null numeric columns, sorted ascending.
        sums: Maps each output column to an expression to sum over preceding rows; 0 if none.
        lasts: Maps each output column to an expression whose last preceding non-null value is used.
    """
    sums, lasts = sums or {}, lasts or {}
    slices = slice_hot_keys(rows, keys, order)
    partials = slices.rows.withColumns(
        _preceding_aggregates(slices.window, sums, lasts)
    )
    if slices.is_cut is None:
        return partials.drop(SLICE)

    slice_aggregates = (
        slices.rows.filter(slices.is_cut)
        .groupBy(SLICE, *keys)
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(
                max_by(value, when(value.isNotNull(), struct(*order))).alias(name)
                for name, value in lasts.items()
            ),
        )
    )
    carryover_columns = _preceding_aggregates(
        Window.partitionBy(*keys).orderBy(SLICE),
        {name: col(name) for name in sums},
        {name: col(name) for name in lasts},
    )
    carryover = slice_aggregates.select(
        struct(SLICE, *keys).alias("_into"),
        struct(*(value.alias(name) for name, value in carryover_columns.items())).alias(
            "_carry"
        ),
    )
    # Safe to broadcast: at most two rows per boundary, and at most about _MAX_SLICES boundaries.
    joined = partials.join(
        broadcast(carryover), struct(SLICE, *keys) == col("_into"), "left"
    )
    return joined.withColumns(
        {name: col(name) + coalesce(f"_carry.{name}", lit(0)) for name in sums}
        | {name: coalesce(name, f"_carry.{name}") for name in lasts}
    ).drop(SLICE, "_into", "_carry")


def _get_target_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def _get_samples_per_slice(spark: SparkSession) -> int:
    return max(1, min(_PROBES_PER_SLICE, _get_target_slice_rows(spark)))


def _choose_slice_boundaries(sampled_keys: DataFrame) -> list[Row]:
    """Return sorted slice upper boundaries from the sample; empty if no key is large enough."""
    stride = _get_samples_per_slice(sampled_keys.sparkSession)
    rank = row_number().over(Window.partitionBy("key").orderBy(*sampled_keys.columns))
    ranked = sampled_keys.withColumn("rank", rank)
    return sorted(set(ranked.filter(col("rank") % stride == 0).drop("rank").collect()))


def _with_boundary_index(
    df: DataFrame, boundaries: list[Row], schema: StructType
) -> DataFrame:
    """Add ``_passed``, the number of sorted ``boundaries`` less than each row's ``_position``.

    Uses a binary search with one projection per step so that it stays in generated code.
    """
    index = col("_passed")
    # Cast the sort key to the exact type of the boundaries to avoid a conversion at every step.
    sort_key = col("_position").cast(schema.toNullable())
    df = df.withColumns({"_position": sort_key, "_passed": lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        step = 1 << bit
        midpoint = get(_array_literal(boundaries[step - 1 :: 2 * step], schema), index)
        is_above_midpoint = when(midpoint < col("_position"), 1).otherwise(0)
        df = df.withColumn("_passed", index * 2 + is_above_midpoint)
    return df


def _array_literal(rows: list[Row], schema: StructType) -> Column:
    """Convert rows of numeric values to a literal array of structs."""
    return from_json(lit(json.dumps([row.asDict() for row in rows])), ArrayType(schema))


def _preceding_aggregates(
    window: WindowSpec, sums: Mapping[str, Column], lasts: Mapping[str, Column]
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: coalesce(F.sum(value).over(preceding), lit(0))
        for name, value in sums.items()
    } | {
        name: last(value, ignorenulls=True).over(preceding)
        for name, value in lasts.items()
    }

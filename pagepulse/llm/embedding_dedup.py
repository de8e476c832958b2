"""Near-duplicate embedding detection using spherical-cap filters and cosine verification.

Identical vectors are deduplicated into one *point*. Points that share a filter form candidate
pairs, and each pair is counted only under its first shared filter.

A large cluster of near-duplicates would still need a quadratic number of comparisons. However, all
points within half the threshold angle of a centre are linked to each other, so links within such a
*ball* are counted without comparing its members. The remaining comparisons in a skewed bucket are
partitioned into tiles, each of which returns a count and one edge per point instead of all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagepulse.functions.frames import require_columns
from pagepulse.llm.arrays import (
    flatten_lists,
    union_roots,
    concat_ranges,
    rebatch_by_group,
)
from pagepulse.llm.cap_filters import CapFilters
from pagepulse.llm.skew import TILE_KEY, partition_into_tiles, get_shuffle_partitions
from pagepulse.operators.graph import connected_components
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import materialize, scratch_tables

# Vectors are compared only within a space, which is a hash of the label and dimension.
_BUCKET_KEY = ["space", "filter"]
_VECTOR_BATCH_SIZE = 2048
_ROUNDING_MARGIN = 1e-9


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    miss_probability: float = 1e-4,
    block_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group vectors that share a label and have a cosine similarity of at least ``min_cosine``.

    Similarity is computed in double precision. A vector is never linked if its label is null, if
    it is null, empty or zero, or if it has a null or non-finite element. Vectors of different
    dimensions are not compared. Each row counts as a vector, so duplicate rows link to each other;
    vectors are considered equal if their 64-bit hashes match. Null ids are ignored when assigning
    component ids. Empty input produces empty output.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding``, ``label`` and any extra columns.
        min_cosine: Similarity threshold. Pairs below it are never linked.
        miss_probability: False negative rate at exactly ``min_cosine``; lower for closer pairs.
        block_rows: Approximate number of vectors on each side of a tile.
        seed: Random seed for generating the filters.

    Returns:
        One row per input row with ``vec_id``, ``n_links`` to other rows, ``component_id`` (the
        smallest id in its connected component), and the input row as the struct ``vector``.
    """
    vectors = _with_point_ids(
        require_columns(embeddings, "vec_id", "embedding", "label")
    )
    with scratch_tables(embeddings.sparkSession) as store:
        points = store(
            vectors.filter(col("point").isNotNull())
            .groupBy("point", "space", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        )
        filters = CapFilters.design(points.count(), min_cosine, miss_probability, seed)
        filter_matches = store(
            points.select("point", "space", "embedding")
            .repartition(get_shuffle_partitions(points), "point")
            .mapInArrow(
                partial(_apply_filters, filters=filters),
                "point long, space long, filter long",
            )
        )
        members = store(
            _assign_balls(_find_shared_filters(filter_matches), points, min_cosine)
        )
        tile_links = store(
            _build_tiles(members, block_rows).mapInArrow(
                partial(_verify_candidate_pairs, min_cosine=min_cosine),
                "point long, links long, linked_to long",
            )
        )
        edges = tile_links.select("point", "linked_to").union(
            members.select("point", "ball")
        )
        components = connected_components(edges.toDF("a", "b")).toDF("point", "group")
        grouped = store(
            points.join(components, "point", "left")
            .join(_count_external_links(members, tile_links), "point", "left")
            .select(
                "point",
                "least_id",
                coalesce("group", "point").alias("group"),
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            )
        )
        component_ids = grouped.groupBy("group").agg(
            F.min("least_id").alias("component_id")
        )
        labelled = materialize(
            join_lookup(grouped, component_ids, ["group"]).drop("group", "least_id")
        )
    return vectors.join(labelled, "point", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
        "vector",
    )


def _with_point_ids(embeddings: DataFrame) -> DataFrame:
    """Add the ``space`` and ``point`` hashes. ``point`` is null for an invalid vector or label."""
    embedding = col("embedding")
    label = col("label")
    is_valid = (
        label.isNotNull()
        & forall(embedding, lambda value: F.abs(value.cast("double")) < math.inf)
        & exists(embedding, lambda value: value != 0)
    )
    return embeddings.select(
        col("vec_id").cast("long"),
        embedding,
        xxhash64(label, size(embedding)).alias("space"),
        when(is_valid, xxhash64(label, embedding)).alias("point"),
        struct("*").alias("vector"),
    )


def _find_shared_filters(filter_matches: DataFrame) -> DataFrame:
    """Return each point's shared ``filters`` and a ``centre`` from its largest bucket."""
    shared_buckets = (
        filter_matches.groupBy(*_BUCKET_KEY)
        .agg(count("*").alias("size"), F.min("point").alias("centre"))
        .filter(col("size") > 1)
    )
    return (
        join_lookup(filter_matches, shared_buckets, _BUCKET_KEY)
        .groupBy("point")
        .agg(
            sort_array(collect_list("filter")).alias("filters"),
            F.max(struct("size", "centre"))["centre"].alias("centre"),
        )
    )


def _assign_balls(
    members: DataFrame, points: DataFrame, min_cosine: float
) -> DataFrame:
    """Add each point's embedding and ``ball``: its centre if close enough, otherwise its own id."""

    @arrow_udf("double")
    def cosine(first: pa.Array, second: pa.Array) -> pa.Array:
        (left, offsets), (right, _) = _normalise_vectors(first), _normalise_vectors(
            second
        )
        return pa.array(np.add.reduceat(left * right, offsets[:-1]))

    centres = points.select(
        col("point").alias("centre"), col("embedding").alias("middle")
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    is_near_centre = cosine("embedding", "middle") >= half_angle_cosine
    return (
        members.join(points, "point")
        .join(centres, "centre")
        .withColumn("ball", when(is_near_centre, col("centre")).otherwise(col("point")))
        .select("point", "space", "embedding", "copies", "filters", "ball")
    )


def _build_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Partition each bucket into tiles covering all pairs except those within its largest ball."""
    filter_matches = members.withColumn("filter", explode("filters"))
    return partition_into_tiles(
        filter_matches, _BUCKET_KEY, "ball", "point", block_rows
    )


def _count_external_links(members: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Count each point's ``links`` to rows of other points, both in its ball and from tiles."""
    ball_sizes = members.groupBy("ball").agg(F.sum("copies").alias("rows"))
    ball_links = join_lookup(members, ball_sizes, ["ball"]).select(
        "point", (col("rows") - col("copies")).alias("links")
    )
    counts = ball_links.union(tile_links.select("point", "links"))
    return counts.groupBy("point").agg(F.sum("links").alias("links"))


def _normalise_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened unit vectors and offsets. Pre-scaling avoids overflow and underflow."""
    values, offsets = flatten_lists(embeddings)
    starts, dims = offsets[:-1], np.diff(offsets)
    values = values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), starts).repeat(dims)
    values /= np.sqrt(np.add.reduceat(values**2, starts)).repeat(dims)
    return values, offsets


def _apply_filters(
    batches: Iterable[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            points = batch.slice(start, _VECTOR_BATCH_SIZE)
            values, offsets = _normalise_vectors(points["embedding"])
            dims = np.diff(offsets)
            for dim in np.unique(dims):
                dim_rows = np.flatnonzero(dims == dim)
                rows, filter_ids = filters.passed_by(
                    values[offsets[dim_rows, None] + np.arange(dim)]
                )
                matches = points.select(["point", "space"]).take(dim_rows[rows])
                yield matches.append_column("filter", pa.array(filter_ids))


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for rows, bounds in rebatch_by_group(batches, [*_BUCKET_KEY, *TILE_KEY]):
        point, ball, copies, side, bucket_filter = (
            rows[name].to_numpy()
            for name in ("point", "ball", "copies", "side", "filter")
        )
        values, offsets = _normalise_vectors(rows["embedding"])
        filters = flatten_lists(rows["filters"])
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for start, end in pairwise(bounds.tolist()):
            if end - start == 1:
                continue
            unit_vectors = values[offsets[start] : offsets[end]].reshape(
                end - start, -1
            )
            left, right = (
                start + idx
                for idx in np.nonzero(unit_vectors @ unit_vectors.T >= min_cosine)
            )
            is_eligible = (
                (left < right)
                & (side[left] == -side[right])
                & (ball[left] != ball[right])
            )
            if not is_eligible.any():
                continue
            left = left[is_eligible]
            right = right[is_eligible]
            is_new = ~_shares_earlier_filter(
                left, right, *filters, bucket_filter[start]
            )
            left, right = left[is_new], right[is_new]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            tile_roots = union_roots(
                np.arange(end - start), left - start, right - start
            )
            roots[start:end] = start + tile_roots
        tile_links = pa.record_batch(
            {"point": point, "links": link_counts, "linked_to": point[roots]}
        )
        yield tile_links.filter(link_counts > 0)


def _shares_earlier_filter(
    left: np.ndarray,
    right: np.ndarray,
    filters: np.ndarray,
    offsets: np.ndarray,
    current_filter: int,
) -> np.ndarray:
    """Return whether each pair of rows shares a filter id lower than ``current_filter``."""
    rows, pair_indices = np.unique(np.stack([left, right]), return_inverse=True)
    sizes = offsets[rows + 1] - offsets[rows]
    filter_ids = filters[concat_ranges(offsets[rows], sizes)]
    is_earlier = filter_ids < current_filter
    distinct_filters, columns = np.unique(filter_ids[is_earlier], return_inverse=True)
    incidence = np.zeros((len(rows), len(distinct_filters)), np.float32)
    incidence[np.arange(len(rows)).repeat(sizes)[is_earlier], columns] = 1
    return (incidence @ incidence.T)[pair_indices[0], pair_indices[1]] > 0

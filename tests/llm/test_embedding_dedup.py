"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa

from pagepulse.llm import queries
from pagepulse.llm.cap_filters import CapFilters
from pagepulse.llm.embedding_dedup import group_similar_vectors
from tests.llm.corpora import (
    assert_passed_through,
    collect_multiset,
    write_dataset,
    make_dataframe,
    read_stored_rows,
)
from tests.llm.graphs import find_component_roots

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_with_cosine_similarity(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def expected_duplicate_groups(rows):
    """Compute duplicate groups by brute force. Assumes valid rows with consecutive IDs from 0."""
    vectors = l2_normalize(np.array([row[1] for row in rows], np.float32).astype(float))
    labels = np.array([row[2] for row in rows])
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = find_component_roots(range(len(rows)), lambda a, b: adjacency[a, b])
    return collect_multiset(
        (vec_id, adjacency[vec_id].sum() - 1, root) for vec_id, root in roots.items()
    )


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = CapFilters.design(300, 0.93, 0.01, seed=1)
    points = l2_normalize(
        np.random.default_rng(2).standard_normal((50, filters.codebooks[..., 0].size))
    )
    rows, directions = filters.decode(points)
    for row, point in enumerate(points):
        blocks = zip(
            point.reshape(len(filters.codebooks), -1), filters.codebooks, strict=True
        )
        scores = reduce(
            np.add.outer, (block @ codebook for block, codebook in blocks)
        ).ravel()
        expected = np.flatnonzero(scores >= min(filters.height, scores.max()))
        assert sorted(directions[rows == row]) == expected.tolist()


def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs():
    rng = np.random.default_rng(3)
    filters = CapFilters.design(10**6, 0.93, 0.01, seed=0)
    left = l2_normalize(rng.standard_normal((3000, 48)))

    def collision_rate(right):
        left_keys, right_keys = (
            set(zip(*filters.passed_by(side), strict=True)) for side in (left, right)
        )
        return len({row for row, _ in left_keys & right_keys}) / len(left)

    assert collision_rate(vectors_with_cosine_similarity(rng, left, 0.93)) > 0.985
    assert collision_rate(vectors_with_cosine_similarity(rng, left, 0.0)) < 0.002


def test_dense_and_sparse_clusters_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(4)
    centroids = l2_normalize(rng.standard_normal((40, 24)))
    cluster_ids = np.concatenate([np.zeros(250, int), rng.integers(40, size=250)])
    cosines = rng.choice([1, 0.999, 0.995, 0.985, 0.97, 0.95], size=(500, 1))
    vectors = vectors_with_cosine_similarity(
        rng, centroids[cluster_ids], cosines
    ) * rng.choice([1, 7], size=(500, 1))
    rows = [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]
    groups = group_similar_vectors(
        make_dataframe(spark, rows, EMBEDDING_SCHEMA), 0.93, 1e-8, block_rows=40
    )
    assert collect_multiset(
        groups, "vec_id", "n_links", "component_id"
    ) == expected_duplicate_groups(rows)


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = expected_duplicate_groups(
        sorted(read_stored_rows(sample_dir, "embeddings", EMBEDDING_SCHEMA))
    )
    groups = queries.embedding_groups(spark, sample_dir)
    assert collect_multiset(groups, "vec_id", "n_links", "component_id") == expected


def test_invalid_vectors_are_singletons_and_extra_columns_pass_through(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0], 2)]
    singletons += [
        (23, [3.0, 4.0, 0.0], 1),
        (24, [-3.0, -4.0], 1),
        (None, [4.0, -3.0], 1),
    ]
    duplicates = [(31, [3.0, 4.0], 1)] * 2 + [
        (30, [3e37, 4e37], 1),
        (None, [3e-40, 4e-40], 1),
    ]
    vectors = make_dataframe(spark, singletons + duplicates, EMBEDDING_SCHEMA)
    groups = group_similar_vectors(vectors)
    expected = [(n, 0, n) for n, *_ in singletons] + [
        (n, 3, 30) for n, *_ in duplicates
    ]
    assert collect_multiset(
        groups, "vec_id", "n_links", "component_id"
    ) == collect_multiset(expected)
    assert_passed_through(groups, vectors, "vector")


def test_empty_table_has_no_groups(spark, tmp_path):
    data_dir = write_dataset(tmp_path, [], "embeddings", EMBEDDING_SCHEMA)
    assert queries.embedding_groups(spark, data_dir).isEmpty()

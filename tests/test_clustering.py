"""Tests that clustering results satisfy the invariants of a converged k-means solution."""

import random
from fractions import Fraction

import numpy as np
import pytest

from pagepulse.jobs.user_model import score_users, train_user_model
from pagepulse.operators import clustering
from pagepulse.plans import learning
from pagepulse.plans.shared_sql import DISTINCT_MESSAGES
from pagepulse.plans.users import USER_EDIT_FEATURES_SQL
from pagepulse.tables import MESSAGES
from tests.support import (
    assert_same_rows,
    make_edits_df,
    make_df,
    make_message,
    collect_sorted_rows,
    run_sql,
    make_sized_edit,
    make_df_from_tuples,
    collect_column_values,
)


def make_users_df(spark, sizes):
    rows = ((f"u{n}", float(size)) for n, size in enumerate(sizes))
    return make_df_from_tuples(spark, "user string, avg_diff double", rows)


def nearest_centroid_agreement(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return np.mean(
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-9
    )


def test_users_are_assigned_to_nearest_converged_centroid(spark, any_dir):
    result = learning.user_clusters(spark, any_dir).toArrow()
    assert_same_rows(
        result.select(["user", "avg_diff"]), run_sql(any_dir, USER_EDIT_FEATURES_SQL)
    )
    users = result.to_pandas()
    centroids = np.unique(users.centre)
    assert len(centroids) == min(2, users.avg_diff.nunique())
    for cluster, members in users.groupby("cluster"):
        assigned = centroids[cluster]
        other = centroids[1 - cluster]
        assert (members.centre == assigned).all()
        assert (abs(members.avg_diff - assigned) <= abs(members.avg_diff - other)).all()
        assert abs(members.avg_diff.mean() - assigned) <= 0.05 * abs(assigned - other)


@pytest.mark.parametrize(
    "split", [clustering.cluster_by_size, clustering.best_two_way_cut]
)
@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([5000, 10, 12, 14, 5200], [(0, 12.0)] * 3 + [(1, 5100.0)] * 2),
        ([7] * 300 + [8], [(0, 7.0)] * 300 + [(1, 8.0)]),
        ([7, 7, 7], [(0, 7.0)] * 3),
        ([7], [(0, 7.0)]),
    ],
)
def test_separable_clusters_are_numbered_by_ascending_centroid(
    spark, split, sizes, expected
):
    clusters = split(make_users_df(spark, sizes)).select("cluster", "centre")
    assert_same_rows(
        clusters, make_df_from_tuples(spark, "cluster int, centre double", expected)
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [1, 2, 3],
        [1] * 7 + [Fraction(4, 3)] * 3 + [Fraction(5, 3)] * 7,
        [4_000_000_000 + n for n in (0, 1, 2, 5, 6)],
        random.Random(1).choices(range(100), k=150),
    ],
)
def test_two_way_cut_picks_lowest_threshold_minimizing_squared_error(
    spark, as_if_large, sizes
):
    def sse(values):
        return sum((size - Fraction(sum(values), len(values))) ** 2 for size in values)

    def cost(cut):
        return sse([s for s in sizes if s < cut]) + sse([s for s in sizes if s >= cut])

    best_cut = min(sorted(set(sizes))[1:], key=cost)
    clusters = clustering.best_two_way_cut(make_users_df(spark, sizes).repartition(3))
    assert collect_sorted_rows(clusters, "avg_diff", "cluster") == [
        (float(s), s >= best_cut) for s in sorted(sizes)
    ]


def test_sweep_reports_converged_cluster_stats_for_each_k(spark, any_dir):
    points = np.array(
        collect_column_values(run_sql(any_dir, USER_EDIT_FEATURES_SQL), "avg_diff")
    )
    sweep = (
        learning.cluster_count_sweep(spark, any_dir)
        .toPandas()
        .sort_values(["k", "cluster"])
    )
    assert list(sweep.k.unique()) == ([2, 3, 4, 5, 6] if len(points) else [])
    for k, clusters in sweep.groupby("k"):
        assert list(clusters.cluster) == list(range(k))
        labels = np.repeat(np.arange(k), clusters.users)
        for row in clusters.itertuples():
            members = points[labels == row.cluster]
            expected = (
                members.min(),
                members.max(),
                members.mean(),
                members.var() * len(members),
            )
            assert (row.min_diff, row.max_diff, row.centre, row.cost) == pytest.approx(
                expected
            )
        assert nearest_centroid_agreement(points[:, None], labels) >= 0.95


def test_sweep_returns_fewer_clusters_only_when_k_exceeds_distinct_values(spark):
    sizes = [0] * 200 + [1, 1000, 10**6] + [10**9] * 200
    sweep = clustering.sweep_cluster_counts(make_users_df(spark, sizes))
    assert collect_sorted_rows(sweep.groupBy("k").count()) == [
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
    ]


def test_styles_form_four_converged_clusters_ordered_by_edit_size(spark, any_dir):
    features_sql = """
    SELECT "user", count(*) AS edits,
        coalesce(avg(abs(new_length::BIGINT - old_length)), 0) AS avg_diff,
        count(DISTINCT title) AS titles,
        count(*) FILTER (new_length < old_length) / count(*) AS removal_share
    FROM events_edit WHERE "user" IS NOT NULL GROUP BY ALL
    """
    result = learning.user_style_clusters(spark, any_dir).toArrow()
    assert_same_rows(result.drop_columns("cluster"), run_sql(any_dir, features_sql))
    users = result.to_pandas()
    if len(users):
        features = np.log1p(users[["edits", "avg_diff", "titles"]]).assign(
            share=users.removal_share
        )
        points = ((features - features.mean()) / features.std()).to_numpy()
        mean_sizes = users.groupby("cluster").avg_diff.mean()
        assert (
            list(mean_sizes.index) == [0, 1, 2, 3]
            and mean_sizes.is_monotonic_increasing
        )
        assert nearest_centroid_agreement(points, users.cluster.to_numpy()) >= 0.95


@pytest.mark.parametrize("names", ["a", "abcde"])
def test_users_with_identical_features_share_a_cluster(spark, names):
    schema = "user string, edits bigint, avg_diff double, titles bigint, removal_share double"
    features_df = make_df_from_tuples(
        spark, schema, ((name, 3, 0.1, 2, 1 / 3) for name in names)
    )
    assert collect_column_values(
        clustering.cluster_by_style(features_df), "cluster"
    ) == [0] * len(names)


def test_new_users_are_scored_against_historical_centroids(spark, any_dir):
    expected_sql = f"""
    SELECT "user", coalesce(avg(abs(new_length::BIGINT - old_length)), 0) AS avg_diff,
        EXISTS (FROM events_edit e WHERE e."user" IS NOT DISTINCT FROM m."user") AS known
    FROM {DISTINCT_MESSAGES} m WHERE type = 'edit' GROUP BY "user"
    """
    scored = learning.user_cluster_scoring(spark, any_dir).toArrow()
    assert_same_rows(
        scored.select(["user", "avg_diff", "known"]), run_sql(any_dir, expected_sql)
    )
    centroids = sorted(
        set(collect_column_values(learning.user_clusters(spark, any_dir), "centre"))
    )
    for size, cluster, centroid in collect_sorted_rows(
        scored, "avg_diff", "cluster", "centre"
    ):
        assert centroid == pytest.approx(centroids[cluster])
        assert abs(size - centroids[cluster]) <= abs(size - centroids[1 - cluster])


def test_model_trained_on_empty_input_predicts_null_cluster(spark, tmp_path):
    train_user_model(make_edits_df(spark, []), str(tmp_path))
    messages = make_df(
        spark, MESSAGES, [make_message(0, {"type": "edit", "user": "Bo"})]
    )
    assert collect_sorted_rows(score_users(messages, str(tmp_path))) == [
        ("Bo", 0.0, False, None, None)
    ]


def test_loading_missing_model_or_overwriting_existing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        score_users(make_df(spark, MESSAGES, []), str(tmp_path))
    train_user_model(make_edits_df(spark, [make_sized_edit(1)]), str(tmp_path))
    with pytest.raises(FileExistsError):
        train_user_model(make_edits_df(spark, [make_sized_edit(2)]), str(tmp_path))

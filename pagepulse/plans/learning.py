"""Queries that fit a model to users or edits."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.jobs.user_model import score_users, train_user_model
from pagepulse.operators import classifiers, clustering
from pagepulse.operators.users import editing_styles
from pagepulse.plans import users
from pagepulse.plans.inputs import read
from pagepulse.runtime import create_scratch_folder
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT, MESSAGES


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into small-edit and large-edit groups using k-means on mean edit size.

    Separates users who make minor fixes from those who add or remove whole sections.
    """
    return clustering.cluster_by_size(users.user_edit_features(spark, data_dir))


def user_clusters_best_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users into two clusters at the mean edit size that minimises squared error.

    K-means may converge differently between runs; this split is deterministic.
    """
    return clustering.best_two_way_cut(users.user_edit_features(spark, data_dir))


USER_CLUSTERS_BEST_CUT_SQL = f"""
WITH points AS ({users.USER_EDIT_FEATURES_SQL}), cuts AS (
    SELECT avg_diff AS last_below, lead(avg_diff) OVER (ORDER BY avg_diff) AS first_above,
        var_pop(avg_diff) OVER below * count(*) OVER below
            + var_pop(avg_diff) OVER above * count(*) OVER above AS cost
    FROM points
    WINDOW below AS (ORDER BY avg_diff ROWS UNBOUNDED PRECEDING),
        above AS (ORDER BY avg_diff ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY last_below < first_above
), best AS (
    SELECT min(last_below) FROM cuts WHERE cost <= (SELECT min(cost) FROM cuts) * (1 + 1e-14)
)
SELECT *, avg(avg_diff) OVER (PARTITION BY cluster) AS centre
FROM (SELECT *, coalesce(avg_diff > (FROM best), false)::INT AS cluster FROM points)
"""


def user_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a clustering model on the stored edits, then score users in new messages.

    Fixed centroids keep cluster labels comparable across days.
    """
    model_path = f"{create_scratch_folder(spark)}/model"
    train_user_model(read(spark, data_dir, EVENTS_EDIT), model_path)
    return score_users(read(spark, data_dir, MESSAGES), model_path)


def user_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four editing styles using k-means.

    The features are edit count, mean size, distinct titles and removal share. Size alone cannot
    distinguish a patroller, who makes small removals on many pages, from a casual author.
    """
    return clustering.cluster_by_style(
        editing_styles(read(spark, data_dir, EVENTS_EDIT))
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by mean edit size for each k from 2 to 6 and report the squared errors.

    Supports choosing k by the elbow method: once the error levels off, more clusters add little.
    """
    return clustering.sweep_cluster_counts(users.user_edit_features(spark, data_dir))


def bot_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of being a bot from behavioural features.

    The bot flag is self-reported and often missing, so it is unreliable.
    """
    return classifiers.bot_scores(read(spark, data_dir, EVENTS_BASE))


def revert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the revert probability of each edit in the latest week, training on earlier weeks.

    Patrollers can then review the highest-risk edits first.
    """
    return classifiers.revert_scores(read(spark, data_dir, EVENTS_EDIT))

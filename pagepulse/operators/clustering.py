"""Cluster users by editing behaviour.

Cluster IDs always start at 0 and follow ascending edit size, so their meaning is stable across
runs.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    row_number,
    var_pop,
    when,
)

from pagepulse.functions.frames import union_all
from pagepulse.operators.ordered import with_preceding_aggregates
from pagepulse.runtime import run_concurrently, materialize

_MAX_FITS = 8
# Splits with gains within this relative tolerance count as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-14


def with_features(
    users: DataFrame, columns: Sequence[Column | str] = ("avg_diff",)
) -> DataFrame:
    """Assemble numeric columns into an unscaled MLlib ``features`` vector."""
    return users.withColumn("features", array_to_vector(array(*columns)))


def fit_kmeans(
    points: DataFrame,
    k: int,
    seed: int = 1,
    iterations: int = 20,
    tolerance: float = 1e-4,
) -> KMeansModel:
    """Fit k-means on the ``features`` of a non-empty DataFrame, using as many clusters as possible.

    Random initialisation can miss a rare point and leave a cluster empty. In that case, the fit is
    retried with more initialisation steps and the same seed.
    """
    # MLlib's block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(k=k, seed=seed, maxIter=iterations, tol=tolerance, solver="row")
    expected_clusters = k
    for attempt in range(_MAX_FITS):
        model = estimator.setInitSteps(2 + 4 * attempt).fit(points)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if non_empty_clusters < expected_clusters:
            expected_clusters = points.select("features").distinct().limit(k).count()
        if non_empty_clusters >= expected_clusters:
            return model
    raise RuntimeError(f"k-means left a cluster empty in {_MAX_FITS} attempts")


@dataclass(frozen=True)
class SizeClusters:
    """K-means model that clusters users by mean edit size (``avg_diff``)."""

    model: KMeansModel

    @classmethod
    def fit(
        cls, users: DataFrame, k: int = 2, **kmeans_params: float
    ) -> "SizeClusters | None":
        """Fit on one unweighted point per user, or return ``None`` if there are no users."""
        return (
            None
            if users.isEmpty()
            else cls(fit_kmeans(with_features(users), k, **kmeans_params))
        )

    @classmethod
    def load(cls, path: str) -> "SizeClusters":
        """Load a model written by ``save``."""
        return cls(KMeansModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already exist."""
        self.model.save(path)

    def assign(self, users: DataFrame) -> DataFrame:
        """Add each user's nearest ``cluster`` and that cluster's ``centre``."""
        centres = [float(centre[0]) for centre in self.model.clusterCenters()]
        return self.model.transform(with_features(users)).select(
            *users.columns,
            _ranked_cluster_id(dict(enumerate(centres))).alias("cluster"),
            lit(centres)[col("prediction")].alias("centre"),
        )


def assign_size_clusters(model: SizeClusters | None, users: DataFrame) -> DataFrame:
    """Add ``cluster`` and ``centre`` to users; both are null when there is no model."""
    if model is None:
        null_cols = {
            "cluster": lit(None).cast("int"),
            "centre": lit(None).cast("double"),
        }
        return users.withColumns(null_cols)
    return model.assign(users)


def cluster_by_size(users: DataFrame, k: int = 2) -> DataFrame:
    """Group users into ``k`` clusters using k-means on ``avg_diff``."""
    users = materialize(users)
    return assign_size_clusters(SizeClusters.fit(users, k), users)


def sweep_cluster_counts(
    users: DataFrame, k_values: Iterable[int] = range(2, 7)
) -> DataFrame:
    """Fit k-means for each ``k`` and return each cluster's size, range, centre and squared error."""
    points = materialize(users.select("avg_diff"))

    def fit_and_assign(k: int) -> DataFrame:
        model = SizeClusters.fit(points, k, iterations=50)
        return assign_size_clusters(model, points).withColumn("k", lit(k))

    return (
        union_all(run_concurrently(users.sparkSession, fit_and_assign, k_values))
        .groupBy("k", "cluster")
        .agg(
            count("*").alias("users"),
            F.min("avg_diff").alias("min_diff"),
            F.max("avg_diff").alias("max_diff"),
            avg("avg_diff").alias("centre"),
            (var_pop("avg_diff") * count("*")).alias("cost"),
        )
        .withColumn(
            "cluster", row_number().over(Window.partitionBy("k").orderBy("centre")) - 1
        )
    )


def cluster_by_style(styles: DataFrame, k: int = 4) -> DataFrame:
    """Add a ``cluster`` column to the output of ``users.editing_styles``.

    Long-tailed features are log-transformed and all four features are standardised, so that no
    single feature dominates the distance.
    """
    styles = materialize(styles)
    if styles.isEmpty():
        return styles.withColumn("cluster", lit(0))
    features = [log1p("edits"), log1p("avg_diff"), log1p("titles"), "removal_share"]
    unscaled = with_features(styles, features).withColumnRenamed("features", "measures")
    scaler = StandardScaler(withMean=True, inputCol="measures", outputCol="features")
    points = scaler.fit(unscaled).transform(unscaled)
    predictions = fit_kmeans(points, k, iterations=50, tolerance=0.01).transform(points)
    mean_sizes = dict(predictions.groupBy("prediction").avg("avg_diff").collect())
    return predictions.select(
        *styles.columns, _ranked_cluster_id(mean_sizes).alias("cluster")
    )


def best_two_way_cut(users: DataFrame) -> DataFrame:
    """Split users at the ``avg_diff`` threshold that minimises squared error (exact 2-means).

    Cumulative sums over the distinct values score every split in one ordered pass. The sums use
    decimals, so the result does not depend on partitioning.
    """
    users = materialize(users)
    size = col("avg_diff")
    decimal_size = col("avg_diff").cast("decimal(27, 17)")
    agg_exprs = [count("*").alias("users"), F.sum(decimal_size).alias("amount")]
    totals = users.agg(*agg_exprs).first()
    histogram = materialize(users.groupBy(size).agg(*agg_exprs))
    sum_exprs = {"users_below": col("users"), "amount_below": col("amount")}
    splits = with_preceding_aggregates(histogram, [], [size], sums=sum_exprs).filter(
        col("users_below") > 0
    )

    users_below = col("users_below").cast("double")
    users_above = totals.users - users_below
    mean_below = col("amount_below").cast("double") / users_below
    mean_above = (lit(totals.amount) - col("amount_below")).cast("double") / users_above
    gain = users_below * users_above * (mean_above - mean_below) ** 2
    scored_splits = splits.select(
        size, mean_below.alias("low"), mean_above.alias("high"), gain.alias("gain")
    )
    best_gain = scored_splits.agg(F.max("gain")).scalar()
    best_split = (
        scored_splits.filter(col("gain") >= best_gain * (1 - _TIE_TOLERANCE))
        .orderBy(size)
        .first()
    )
    if best_split is None:
        return users.withColumns({"cluster": lit(0), "centre": size})
    in_upper_cluster = size >= best_split.avg_diff
    return users.withColumns(
        {
            "cluster": in_upper_cluster.cast("int"),
            "centre": when(in_upper_cluster, best_split.high).otherwise(best_split.low),
        }
    )


def _ranked_cluster_id(sort_keys: dict[int, float]) -> Column:
    """Map MLlib's arbitrary ``prediction`` ID to the cluster's zero-based rank by sort key."""
    sorted_ids = sorted(
        sort_keys, key=lambda cluster_id: (sort_keys[cluster_id], cluster_id)
    )
    return (array_position(lit(sorted_ids), col("prediction")) - 1).cast("int")

"""Segment users with k-means on their usage of the five main request types."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, lit, log1p, sqrt

from seatmeter.functions.numbers import non_negative
from seatmeter.schema import REQUEST_COUNTERS
from seatmeter.session import run_concurrently
from seatmeter.storage.scratch import materialize
from seatmeter.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
CLUSTER_CENTERS = Table("usage_cluster_centers")
FEATURE_COLUMNS = tuple(REQUEST_COUNTERS.values())


def usage_points(activity: DataFrame) -> DataFrame:
    """Compute each user's clustering features: ln(1 + mean per row) of each request counter."""
    features = (
        log1p(avg(non_negative(counter))).alias(counter) for counter in FEATURE_COLUMNS
    )
    return activity.filter("userid IS NOT NULL").groupBy("userid").agg(*features)


def cluster_users(
    warehouse: Warehouse, activity: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Return each user's ``cluster_id`` and centroid ``distance``, and write centroids to ``usage_cluster_centers``."""
    assignments = _assign_clusters(
        materialize(usage_points(activity), "usage_points"), n_clusters, n_init
    )
    centroid_columns = (
        avg(feature).alias(f"center_{feature}") for feature in FEATURE_COLUMNS
    )
    warehouse.replace(
        CLUSTER_CENTERS,
        assignments.groupBy("cluster_id").agg(
            count("*").alias("users"), *centroid_columns
        ),
    )
    squared_distance = sum(
        (col(feature) - col(f"center_{feature}")) ** 2 for feature in FEATURE_COLUMNS
    )
    return assignments.join(
        broadcast(warehouse.table(CLUSTER_CENTERS.name)), "cluster_id"
    ).select("userid", "cluster_id", sqrt(squared_distance).alias("distance"))


def _assign_clusters(points: DataFrame, n_clusters: int, n_init: int) -> DataFrame:
    """Add a ``cluster_id`` from the best of ``n_init`` runs, since one run can converge to a poor local optimum."""
    if points.isEmpty():
        return points.withColumn("cluster_id", lit(0))
    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(points)

    def fit(seed: int) -> KMeansModel:
        # Each initialization step finds another distinct point if one exists, however rare it is.
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        return kmeans.fit(vectors)

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    best_model = min(
        run_concurrently(points.sparkSession, fit, range(n_init)), key=get_selection_key
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("The usage clusters had not settled after %d steps", MAX_ITERATIONS)
    return best_model.transform(vectors)

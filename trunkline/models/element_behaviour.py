"""Cluster network elements by their alarm category distribution."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from trunkline.functions.alarms import CATEGORIES, event_category, named_element
from trunkline.session import run_concurrently
from trunkline.silver.inventory import get_inventory_elements
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize

CLUSTERS = 4
MIN_ALARMS = 5
# k-means can converge to a poor local optimum, so keep the best of several initializations.
KMEANS_RUNS = 3
SHARE_COLUMNS = tuple(f"{category.lower()}_share" for category in CATEGORIES)


def compute_category_shares(inventory: DataFrame, alarms: DataFrame) -> DataFrame:
    """Return the share of alarms per category for each inventory element with at least `MIN_ALARMS` alarms."""
    shares = (
        (count_if(col("category") == category) / count("*")).alias(name)
        for category, name in zip(CATEGORIES, SHARE_COLUMNS, strict=True)
    )
    return (
        alarms.withColumn("category", event_category())
        .groupBy(named_element().alias("element_id"))
        .agg(*shares, count("*").alias("alarms"))
        .filter(col("alarms") >= MIN_ALARMS)
        .join(inventory.select("element_id"), "element_id")
        .drop("alarms")
    )


def cluster_by_category_shares(shares: DataFrame) -> DataFrame:
    """Add `cluster_id` using k-means. Clusters are numbered by centroid, highest connectivity share first."""
    shares = materialize(shares)
    centroids = sorted(
        _find_centroids(shares.select(array(*SHARE_COLUMNS).alias("mix"))), reverse=True
    )
    distances = array(*map(_squared_distance, centroids)).cast("array<double>")
    return shares.withColumn(
        "cluster_id", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _find_centroids(points: DataFrame) -> list[list[float]]:
    """Return the k-means centroids, or the distinct points themselves if there are at most `CLUSTERS`.

    Spark's k-means fails when there is only one distinct point.
    """
    distinct_points = points.distinct().take(CLUSTERS + 1)
    if len(distinct_points) <= CLUSTERS:
        return [row.mix for row in distinct_points]
    vectors = points.select(array_to_vector("mix").alias("features"))
    models = run_concurrently(
        points.sparkSession,
        lambda seed: KMeans(k=CLUSTERS, seed=seed, tol=1e-3).fit(vectors),
        range(KMEANS_RUNS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _squared_distance(centre: Sequence[float]) -> Column:
    return sum(
        (col(name) - share) ** 2
        for name, share in zip(SHARE_COLUMNS, centre, strict=True)
    )


def element_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group elements into four clusters with similar alarm profiles, so each can be managed separately."""
    register, alarms = read_tables(
        spark, data_dir, "network_elements", "network_events"
    )
    return cluster_by_category_shares(
        compute_category_shares(get_inventory_elements(register), alarms)
    )

"""Investment styles: k-means clusters of the stocks' percentile profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit

from valuesieve.operators.market import PROFILE_COLUMNS
from valuesieve.operators.similarity import euclidean
from valuesieve.workspace import materialize

STYLE_COUNT = 8
_MIN_TASKS = 4
_PROFILES_PER_TASK = 100_000


def assign_styles(profiles: DataFrame, num_styles: int = STYLE_COUNT) -> DataFrame:
    """Add each profile's ``cluster_no``. Clustering is deterministic for a given input."""
    profiles = materialize(profiles.withColumn("vector", array(*PROFILE_COLUMNS)))
    count = profiles.count()
    if count == 0:
        return profiles.withColumn("cluster_no", lit(0))
    profiles = profiles.withColumn("features", array_to_vector(col("vector")))
    # K-means initialisation samples by partition and row order, so derive both from the data alone.
    repartitioned = profiles.repartition(
        _MIN_TASKS + count // _PROFILES_PER_TASK, "symbol"
    )
    kmeans = KMeans(
        predictionCol="cluster_no", k=num_styles, seed=0, maxIter=60, tol=0.005
    )
    return (
        kmeans.fit(repartitioned.sortWithinPartitions("symbol"))
        .transform(profiles)
        .drop("features")
    )


def style_centres(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size and centroid (mean profile)."""
    means = (avg(name).alias(name) for name in PROFILE_COLUMNS)
    return assignments.groupBy("cluster_no").agg(
        F.count("*").alias("symbol_count"), *means
    )


def with_centre_distance(assignments: DataFrame, centres: DataFrame) -> DataFrame:
    """Add each profile's distance to its centroid. ``centres`` is small enough to broadcast."""
    centres = centres.select("cluster_no", array(*PROFILE_COLUMNS).alias("centre"))
    distance = euclidean(col("vector"), col("centre"))
    return assignments.join(broadcast(centres), "cluster_no").withColumn(
        "centre_distance", distance
    )

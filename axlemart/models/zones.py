"""Cluster stations into compact service zones using k-means on their coordinates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from axlemart.storage.scratch import materialize


def assign_service_zones(
    points: DataFrame, num_zones: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster points into at most ``num_zones`` zones, adding the ``zone_id`` and centroid coordinates."""
    materialized = materialize(points, "points")
    features = VectorAssembler(
        inputCols=["latitude", "longitude"], outputCol="features"
    ).transform(materialized)
    if materialized.isEmpty():
        assigned = features.withColumn("zone_id", lit(0))
        centroids = []
    else:
        # The block solver fails when there are fewer distinct points than zones.
        model = KMeans(
            k=num_zones, seed=seed, predictionCol="zone_id", tol=0.01, solver="row"
        ).fit(features)
        assigned = model.transform(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroid = get(lit(centroids).cast("array<array<double>>"), "zone_id")
    return assigned.select(
        *points.columns,
        "zone_id",
        centroid[0].alias("centre_latitude"),
        centroid[1].alias("centre_longitude"),
    )

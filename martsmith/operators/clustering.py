"""K-means on standardised features, with a model small enough to store as rows and apply as an expression."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_set,
    struct,
)

from martsmith.functions.numbers import sample_stddev
from martsmith.operators.frames import create_literal_df

SEED = 7
MAX_ITERATIONS = 40
# Fitting has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
# The partition count depends only on the row count, never on the number of executors.
POINTS_PER_TASK, FEWEST_TASKS = 200_000, 8
# Round fitted parameters so that floating-point summation order across tasks cannot change a result.
ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model with a scaling factor per feature and centroids in scaled units."""

    features: list[str]
    factors: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], count: int) -> ClusterModel:
        """Fit ``count`` non-empty clusters, or one per distinct point if there are fewer.

        Features are scaled to unit standard deviation, and constant features are ignored. Duplicate points are
        aggregated into one weighted point, then repartitioned and sorted by value, so the result does not depend
        on the input partitioning. ``df`` is scanned several times and should be materialized.
        """
        row_count, *stddevs = df.agg(
            F.count("*"), *(sample_stddev(col(name)) for name in features)
        ).first()
        factors = [
            round(1 / stddev, ROUNDING_DIGITS) if stddev else 0.0 for stddev in stddevs
        ]
        unfitted_model = cls(features, factors, centres=[])
        if not row_count:
            return unfitted_model
        points_df = df.groupBy(array(*unfitted_model._scaled()).alias("point")).agg(
            F.count("*").alias("weight")
        )
        num_partitions = max(math.ceil(row_count / POINTS_PER_TASK), FEWEST_TASKS)
        partitioned_df = points_df.repartition(
            num_partitions, "point"
        ).sortWithinPartitions("point")
        # The block solver, which Spark would pick, fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=count,
            seed=SEED,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            weightCol="weight",
            solver="row",
        )
        model = kmeans.fit(
            partitioned_df.withColumn("features", array_to_vector(col("point")))
        )
        centroids = [
            [round(float(value), ROUNDING_DIGITS) for value in centroid]
            for centroid in model.clusterCenters()
        ]
        return cls(features, factors, sorted(centroids))._without_empty_clusters(
            df, count
        )

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> ClusterModel:
        """Load a model serialized with ``to_rows``."""
        return cls(*model_df.select("features", "factors", "centres").first())

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        schema = "features array<string>, factors array<double>, centres array<array<double>>"
        return create_literal_df(
            spark, [(self.features, self.factors, self.centres)], schema
        )

    def nearest(self) -> Column:
        """Return the zero-based index of each row's nearest centroid."""
        distances = self._distances()
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def _scaled(self) -> list[Column]:
        return [col(name) * factor for name, factor in zip(self.features, self.factors)]

    def _distances(self) -> Column:
        scaled_features = self._scaled()
        squared_distances = [
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in self.centres
        ]
        return array(*squared_distances).cast("array<double>")

    def _without_empty_clusters(self, df: DataFrame, count: int) -> ClusterModel:
        """Reseed any clusters that k-means left empty, using the points farthest from their nearest centroid."""
        distance_and_point = struct(
            array_min(self._distances()), array(*self._scaled())
        )
        cluster_ids, (squared_distance, farthest_point) = df.agg(
            collect_set(self.nearest()), F.max(distance_and_point)
        ).first()
        centroids = [self.centres[index] for index in cluster_ids]
        if len(centroids) == count or math.sqrt(squared_distance) < 10 ** (
            1 - ROUNDING_DIGITS
        ):
            return ClusterModel(self.features, self.factors, sorted(centroids))
        return ClusterModel(
            self.features, self.factors, [*centroids, farthest_point]
        )._without_empty_clusters(df, count)

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.dimensions import PERSON_KEY
from quayside.plans.mart import Mart
from quayside.reports.customers import compute_rfm_metrics
from quayside.session import run_in_parallel, materialize, create_small_df

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
KMEANS_RUNS = 3


def _standardize_features(rfm_df: DataFrame) -> DataFrame:
    """Return a ``point`` per customer: log-transformed RFM metrics scaled to zero mean and unit variance."""
    log_cols = [F.log1p(F.col(name).cast("double")) for name in RFM_COLUMNS]
    stats = rfm_df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled = (
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    )
    return rfm_df.select(PERSON_KEY, F.array(*scaled).alias("point"))


def _squared_distance(centroid: Column) -> Column:
    return sum(
        (F.col("point")[axis] - centroid[axis]) ** 2 for axis in range(len(RFM_COLUMNS))
    )


def _fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, or the distinct points if there are at most ``segments``.

    Each empty cluster is reinitialized at the point farthest from its nearest centroid.
    """
    weighted_points = materialize(
        points.groupBy("point").agg(F.count("*").alias("weight")), "points"
    )
    sample_rows = weighted_points.take(segments + 1)
    if len(sample_rows) <= segments:
        return [row.point for row in sample_rows]
    train_df = weighted_points.withColumn("features", array_to_vector("point"))

    def fit(seed: int):
        return KMeans(
            k=segments, weightCol="weight", seed=seed, maxIter=100, tol=2e-3
        ).fit(train_df)

    best_model = min(
        run_in_parallel(points.sparkSession, fit, range(KMEANS_RUNS)).values(),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [
        centroid.tolist()
        for centroid, size in zip(
            best_model.clusterCenters(), best_model.summary.clusterSizes
        )
        if size
    ]
    return add_farthest_centroids(weighted_points, centroids, segments)


def add_farthest_centroids(
    points: DataFrame, centroids: list[list[float]], count: int
) -> list[list[float]]:
    """Extend ``centroids`` to ``count`` by repeatedly adding the ``point`` farthest from its nearest centroid."""
    for _ in range(count - len(centroids)):
        min_distance = F.array_min(
            F.array(*(_squared_distance(F.lit(centroid)) for centroid in centroids))
        )
        centroids = [
            *centroids,
            points.agg(F.max(F.struct(min_distance, "point"))["point"]).first()[0],
        ]
    return centroids


def customer_segments(
    spark: SparkSession, location: str, segments: int = 5
) -> DataFrame:
    """Return each customer's segment and distance from its mean. Segments are numbered by descending size."""
    points = _standardize_features(compute_rfm_metrics(Mart.open(spark, location)))
    centroids = [F.lit(centroid) for centroid in _fit_centroids(points, segments)]
    distances = F.array(*map(_squared_distance, centroids)).cast("array<double>")
    assignments = points.withColumn(
        "cluster", F.array_position(distances, F.array_min(distances))
    )

    mean = F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(RFM_COLUMNS))))
    clusters = (
        assignments.groupBy("cluster")
        .agg(F.count("*").alias("persons"), mean.alias("mean"))
        .collect()
    )
    clusters_by_size = sorted(clusters, key=lambda row: (-row.persons, row.mean))
    segment_rows = [
        (row.cluster, segment_id, row.mean)
        for segment_id, row in enumerate(clusters_by_size, 1)
    ]
    segment_means = F.broadcast(
        create_small_df(
            spark, segment_rows, "cluster bigint, segment int, mean array<double>"
        )
    )
    distance = F.sqrt(_squared_distance(F.col("mean")))
    return assignments.join(segment_means, "cluster").select(
        PERSON_KEY, "segment", distance.alias("distance")
    )

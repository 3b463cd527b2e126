"""Unsupervised clustering of frequency windows into typical patterns."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lag, lit

from phasorlake.analytics.readings import get_frequency_samples
from phasorlake.functions import clock, wire

WINDOW_US = 5 * clock.SECOND
MIN_SAMPLES = 10
SHAPE_FEATURES = {
    "dip_hz": "min_by(freq_hz, event_time) - min(freq_hz)",
    "rise_hz": "max(freq_hz) - min_by(freq_hz, event_time)",
    "step_hz": "avg(abs(freq_hz - previous_hz))",
}


def window_shapes(readings: DataFrame) -> DataFrame:
    """Compute each PMU's frequency dip, rise and jitter over five-second tumbling windows."""
    group_cols = ["pmu_id", "window_start"]
    return (
        get_frequency_samples(readings)
        .withColumn("window_start", clock.period_start("event_time", WINDOW_US))
        .withColumn(
            "previous_hz",
            lag("freq_hz").over(Window.partitionBy(*group_cols).orderBy("event_time")),
        )
        .groupBy(*group_cols)
        .agg(*wire.columns(samples="count(*)", **SHAPE_FEATURES))
        .filter(col("samples") >= MIN_SAMPLES)
        .drop("samples")
    )


def assign_clusters(
    shapes: DataFrame,
    num_clusters: int = 6,
    attempts: int = 5,
    max_iterations: int = 300,
) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the shape features until convergence.

    A run that leaves a cluster empty or fails to converge is retried with a different seed. If all
    ``attempts`` fail, the last model is used and a warning is issued.
    """
    if shapes.isEmpty():
        return shapes.withColumn("cluster", lit(0))
    points = VectorAssembler(
        inputCols=list(SHAPE_FEATURES), outputCol="features"
    ).transform(shapes)
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster", maxIter=max_iterations, tol=1e-12
    )
    for seed in range(attempts):
        model = kmeans.setSeed(seed).fit(points)
        all_nonempty = all(model.summary.clusterSizes[: len(model.clusterCenters())])
        if all_nonempty and model.summary.numIter < max_iterations:
            break
    else:
        warnings.warn(
            f"k-means found no settled clusters in {attempts} attempts", stacklevel=2
        )
    return model.transform(points).drop("features")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the window count and centroid of each cluster."""
    means = (avg(name).alias(name) for name in SHAPE_FEATURES)
    return clustered.groupBy("cluster").agg(count("*").alias("windows"), *means)

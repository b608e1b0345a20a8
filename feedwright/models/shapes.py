"""Build and cluster series shapes: recent values standardised to zero mean and unit variance."""

from functools import partial
from math import sqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.concurrency import run_concurrently
from feedwright.functions.reuse import bind_once
from feedwright.scratch import stage


def series_shapes(
    series_years: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return ``series_id`` and the standardised ``shape`` of each non-constant series with no missing quarters."""
    num_quarters = 4 * (last_year - first_year + 1)
    values_by_year = F.sort_array(F.collect_list(F.struct("year", "values")))["values"]
    grouped = series_years.filter(F.col("year").between(first_year, last_year)).groupBy(
        "series_id"
    )
    series = grouped.agg(F.array_compact(F.flatten(values_by_year)).alias("values"))
    eligible_series = series.filter(
        (F.size("values") == num_quarters)
        & (F.array_min("values") < F.array_max("values"))
    )
    centred = bind_once(
        _array_sum(F.col("values")) / num_quarters,
        lambda mean: F.transform("values", lambda value: value - mean),
    )
    stddev = _l2_norm(F.col("centred")) / sqrt(num_quarters)
    scaled = bind_once(
        stddev, lambda divisor: F.transform("centred", lambda value: value / divisor)
    )
    return eligible_series.withColumn("centred", centred).select(
        "series_id", scaled.alias("shape")
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 6, num_inits: int = 3
) -> DataFrame:
    """Return each series' ``cluster`` and ``distance`` to its centroid, from the best of ``num_inits`` k-means runs."""
    vectors = stage(shapes, "shapes").withColumn("features", array_to_vector("shape"))
    if vectors.isEmpty():
        return vectors.select(
            "series_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    # The row solver, unlike the block solver, handles having fewer distinct shapes than clusters.
    kmeans = KMeans(k=num_clusters, tol=0.01, solver="row", predictionCol="cluster")
    fit_tasks = [
        partial(kmeans.copy().setSeed(seed).fit, vectors) for seed in range(num_inits)
    ]
    models = run_concurrently(shapes.sparkSession, *fit_tasks)
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors
    )
    # Recompute the centroids because the model's centres lag one iteration behind its final assignment.
    # There is only one row per cluster, so they are safe to broadcast.
    centroids = predictions.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    distance = _l2_norm(F.zip_with("shape", "centre", lambda value, mean: value - mean))
    return predictions.join(F.broadcast(centroids), "cluster").select(
        "series_id", "cluster", distance.alias("distance")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _l2_norm(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), F.hypot)

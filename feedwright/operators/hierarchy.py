"""Rollups over the catalog's parent-child series hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.graphs import resolve_forest


def hierarchy_rollup(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each catalog series' root, depth, and subtree counts of series and observations, including its own.

    A series whose parent is not in the catalog is treated as a root.
    """
    valid_parents = catalog.select(F.col("series_id").alias("parent"))
    weights = observations.groupBy(F.col("series_id").alias("node")).agg(
        F.count("*").alias("weight")
    )
    series = catalog.select(
        F.col("series_id").alias("node"), F.col("parent_series_id").alias("parent")
    )
    edges = series.join(valid_parents, "parent", "left_semi")
    nodes = (
        series.select("node")
        .join(edges, "node", "left")
        .join(weights, "node", "left")
        .fillna(0, ["weight"])
    )
    return resolve_forest(nodes).toDF(
        "series_id", "root_series_id", "depth", "subtree_series", "subtree_rows"
    )

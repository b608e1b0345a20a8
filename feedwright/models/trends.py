"""Linear and Hodrick-Prescott trends of quarterly series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import periods

BASE_YEAR = 2000

# The standard Hodrick-Prescott smoothing parameter (lambda) for quarterly data.
QUARTERLY_SMOOTHING = 1600.0


def linear_trends(points: DataFrame, min_points: int = 8) -> DataFrame:
    """Return each series' least-squares ``slope`` per year, ``intercept`` at the start of 2000, and ``r_squared``."""
    years_since_base = F.col("quarter") / 4 - BASE_YEAR
    has_variance = F.min("value") < F.max("value")
    fits = points.groupBy("series_id").agg(
        F.count("*").alias("point_count"),
        F.when(has_variance, F.regr_slope("value", years_since_base))
        .otherwise(0.0)
        .alias("slope"),
        F.when(has_variance, F.regr_intercept("value", years_since_base))
        .otherwise(F.min("value"))
        .alias("intercept"),
        F.when(has_variance, F.regr_r2("value", years_since_base)).alias("r_squared"),
    )
    return fits.where(F.col("point_count") >= min_points)


def trend_and_cycle(
    points: DataFrame, smoothing: float = QUARTERLY_SMOOTHING, min_points: int = 12
) -> DataFrame:
    """Return the Hodrick-Prescott ``trend`` and residual ``cycle`` for each segment of consecutive quarters."""

    @F.pandas_udf("array<double>")
    def hp_filter_udf(batch: pd.Series) -> pd.Series:
        trends = {}
        for _, group in batch.groupby(batch.map(len)):
            trends.update(
                zip(
                    group.index,
                    hodrick_prescott(np.stack(group.to_list()), smoothing),
                    strict=True,
                )
            )
        return pd.Series([trends[idx] for idx in batch.index], dtype=object)

    # Gaps and islands: the quarter minus the row number is constant across consecutive quarters.
    segment_id = F.col("quarter") - F.row_number().over(
        Window.partitionBy("series_id").orderBy("quarter")
    )
    grouped = points.withColumn("run", segment_id).groupBy("series_id", "run")
    segments = grouped.agg(
        F.sort_array(F.collect_list(F.struct("quarter", "value"))).alias("points")
    )
    smoothed = segments.where(F.size("points") >= max(min_points, 3)).withColumn(
        "trend", hp_filter_udf("points.value")
    )
    return smoothed.select(
        "series_id", F.inline_outer(F.arrays_zip("points", "trend"))
    ).select(
        "series_id",
        *periods.year_and_period(F.col("points.quarter")),
        "points.value",
        "trend",
        (F.col("points.value") - F.col("trend")).alias("cycle"),
    )


def hodrick_prescott(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the Hodrick-Prescott trend of each row of ``values``.

    Solves (I + smoothing * D'D) trend = values, where D is the second-difference operator. The matrix is
    pentadiagonal and identical for all rows, so a single linear-time Gaussian elimination solves them all.
    """
    length = values.shape[1]
    penalties = np.full(length - 2, smoothing)
    diag = np.pad(1 + np.convolve(penalties, [1, 4, 1]), (0, 2))
    off_diag1 = np.pad(np.convolve(penalties, [-2, -2]), (0, 2))
    off_diag2 = np.pad(penalties, (0, 2))
    solution = np.pad(values.T, ((0, 2), (0, 0)))
    for i in range(length):
        factor1 = off_diag1[i] / diag[i]
        factor2 = off_diag2[i] / diag[i]
        diag[i + 1] -= factor1 * off_diag1[i]
        diag[i + 2] -= factor2 * off_diag2[i]
        off_diag1[i + 1] -= factor1 * off_diag2[i]
        solution[i + 1] -= factor1 * solution[i]
        solution[i + 2] -= factor2 * solution[i]
    for i in reversed(range(length)):
        solution[i] = (
            solution[i]
            - off_diag1[i] * solution[i + 1]
            - off_diag2[i] * solution[i + 2]
        ) / diag[i]
    return solution[:length].T

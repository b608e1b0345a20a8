"""Classical additive decomposition of quarterly series, and seasonal imputation of missing quarters."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import periods
from feedwright.operators.observations import OBSERVATION_KEY

# Centred moving average weights, keyed by offset in quarters. Each quarter of the year gets equal total weight.
_TREND_WEIGHTS = {-2: 1, -1: 2, 0: 2, 1: 2, 2: 1}


def decompose(
    points: DataFrame, agg_func: Callable[[Column], Column] = F.avg
) -> DataFrame:
    """Add the ``trend`` and ``seasonal`` components.

    ``trend`` requires values for five consecutive quarters. ``seasonal`` requires a trend value in every season.
    """
    series_window = Window.partitionBy("series_id")
    quarter_window = series_window.orderBy("quarter")
    is_contiguous = (
        F.lead("quarter", 2).over(quarter_window)
        - F.lag("quarter", 2).over(quarter_window)
        == 4
    )
    weighted_sum = sum(
        weight * F.lead("value", offset).over(quarter_window)
        for offset, weight in _TREND_WEIGHTS.items()
    )
    with_trend = points.withColumn(
        "trend", F.when(is_contiguous, weighted_sum / sum(_TREND_WEIGHTS.values()))
    )

    season = periods.season_of("quarter")
    effects = [
        agg_func(F.when(season == number, F.col("value") - F.col("trend"))).over(
            series_window
        )
        for number in range(1, 5)
    ]
    centred_effect = (
        F.element_at("effects", season)
        - sum(F.col("effects")[idx] for idx in range(4)) / 4
    )
    return (
        with_trend.withColumn("effects", F.array(*effects))
        .withColumn("seasonal", centred_effect)
        .drop("effects")
    )


def seasonally_adjusted(points: DataFrame) -> DataFrame:
    """Return the points of every decomposable series, with the seasonally adjusted value in ``adjusted``."""
    decomposed = decompose(points).filter(F.col("seasonal").isNotNull())
    return decomposed.select(
        *OBSERVATION_KEY,
        "value",
        "trend",
        "seasonal",
        (F.col("value") - F.col("seasonal")).alias("adjusted")
    )


def imputed_quarters(
    points: DataFrame, min_points: int = 12, hold_out_every: int | None = 13
) -> DataFrame:
    """Return an ``estimate`` for each missing quarter between a series' first and last point.

    Linearly interpolates between the seasonally adjusted neighbours, then adds the seasonal component
    back. To measure the error, every ``hold_out_every``-th calendar quarter is also held out and
    imputed, and is returned with its ``actual`` value.
    """
    series_window = Window.partitionBy("series_id")
    quarter_window = series_window.orderBy("quarter")
    quarter = F.col("quarter")
    spans = points.select(
        "series_id",
        F.col("value").alias("published"),
        quarter.alias("start"),
        F.coalesce(F.lead(quarter).over(quarter_window) - 1, quarter).alias("end"),
        (
            F.lag(quarter).over(quarter_window).isNotNull()
            & F.lead(quarter).over(quarter_window).isNotNull()
        ).alias("is_inner"),
        F.count("*").over(series_window).alias("point_count"),
    ).filter(F.col("point_count") >= min_points)
    is_held_out = (
        F.col("is_inner") & ((quarter + 1) % hold_out_every == 0)
        if hold_out_every
        else F.lit(False)
    )
    grid = (
        spans.withColumn("quarter", F.explode(F.sequence("start", "end")))
        .withColumn("actual", F.when(quarter == F.col("start"), F.col("published")))
        .withColumn("value", F.when(~is_held_out, F.col("actual")))
    )

    # Use medians so that one outlier, such as a misplaced decimal point, does not distort a seasonal effect.
    decomposed = decompose(grid, F.median).fillna(0, ["seasonal"])
    known_point = F.when(
        F.col("value").isNotNull(),
        F.struct(quarter, (F.col("value") - F.col("seasonal")).alias("level")),
    )
    last_known = F.last(known_point, ignorenulls=True)
    with_neighbours = decomposed.withColumns(
        {
            "before": last_known.over(quarter_window),
            "after": last_known.over(series_window.orderBy(quarter.desc())),
        }
    )
    fraction = (quarter - F.col("before.quarter")) / (
        F.col("after.quarter") - F.col("before.quarter")
    )
    estimate = (
        F.col("before.level")
        + fraction * (F.col("after.level") - F.col("before.level"))
        + F.col("seasonal")
    )
    missing = with_neighbours.filter(F.col("value").isNull())
    return missing.select(
        "series_id",
        *periods.year_and_period(quarter),
        "actual",
        estimate.alias("estimate")
    )

"""Year-ahead forecasts of quarterly series, with a rolling origin at each year end for backtesting."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import periods
from feedwright.models.robust import remove_spikes

HISTORY_YEARS = 5

# (level, slope) smoothing parameters, covering series from noise around a stable mean to a persistent trend.
_SMOOTHERS = [(0.05, 0.0), (0.3, 0.0), (0.6, 0.0), (1.0, 0.0), (1.0, 0.2), (1.0, 0.5)]
_DAMPING = 0.8
# A model's ensemble weight is inversely proportional to its one-step-ahead error raised to this power.
_ENSEMBLE_WEIGHT_EXPONENT = 8


def backtest(series_years: DataFrame) -> DataFrame:
    """Return ``actual``, ``naive`` and ``forecast`` for each quarter of every year that follows five complete years."""

    @F.pandas_udf("array<double>")
    def forecast_udf(histories: pd.Series) -> pd.Series:
        return pd.Series(
            list(forecast_next_year(np.stack(histories.to_list()))), dtype=object
        )

    year_window = Window.partitionBy("series_id").orderBy("year")
    recent_years = F.collect_list("values").over(
        year_window.rangeBetween(1 - HISTORY_YEARS, 0)
    )
    origins = series_years.select(
        "series_id",
        (F.col("year") + 1).alias("target"),
        F.col("values").alias("naive"),
        F.first("values").over(year_window.rangeBetween(1, 1)).alias("actual"),
        F.array_compact(F.flatten(recent_years)).alias("history"),
    ).where(F.size("history") == 4 * HISTORY_YEARS)
    quarter_idx = F.col("place")
    return origins.select(
        "*", F.posexplode_outer(forecast_udf("history")).alias("place", "forecast")
    ).select(
        "series_id",
        F.col("target").alias("year"),
        periods.quarter_code(quarter_idx + 1).alias("period"),
        F.get("actual", quarter_idx).alias("actual"),
        F.get("naive", quarter_idx).alias("naive"),
        "forecast",
    )


def forecast_next_year(histories: np.ndarray) -> np.ndarray:
    """Forecast the next four quarters for each row of ``histories``, which must cover whole years.

    Runs an ensemble of damped-trend exponential smoothing models on the seasonally adjusted history. Their
    forecasts are averaged, weighted by in-sample one-step-ahead accuracy.
    """
    values = remove_spikes(histories)
    effects = _seasonal_effects(values)
    adjusted = values - np.tile(effects, values.shape[1] // 4)
    forecasts, errors = map(
        np.array,
        zip(
            *(_forecast_damped_trend(adjusted, *gains) for gains in _SMOOTHERS),
            strict=True
        ),
    )
    weights = (
        np.divide(
            errors.min(axis=0), errors, out=np.ones_like(errors), where=errors > 0
        )
        ** _ENSEMBLE_WEIGHT_EXPONENT
    )
    return np.einsum("sr,srq->rq", weights / weights.sum(axis=0), forecasts) + effects


def _seasonal_effects(values: np.ndarray) -> np.ndarray:
    """Return each quarter's mean deviation from the centred trend, shrunk towards zero by the noise-to-signal ratio."""
    trend = sliding_window_view(values, 5, axis=1) @ (np.array([1, 2, 2, 2, 1]) / 8)
    detrended = np.roll(
        (values[:, 2:-2] - trend).reshape(len(values), -1, 4), 2, axis=2
    )
    effects = detrended.mean(axis=1)
    effects -= effects.mean(axis=1, keepdims=True)
    noise_var = (
        detrended.var(axis=1, ddof=1).mean(axis=1, keepdims=True) / detrended.shape[1]
    )
    signal_var = np.square(effects).mean(axis=1, keepdims=True)
    return effects * np.clip(
        1
        - np.divide(
            noise_var, signal_var, out=np.ones_like(noise_var), where=signal_var > 0
        ),
        0,
        1,
    )


def _forecast_damped_trend(
    values: np.ndarray, level_gain: float, slope_gain: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one model's four-quarter forecast and total absolute one-step-ahead error for each row."""
    level = level_gain * values[:, 0] + (1 - level_gain) * values.mean(axis=1)
    slope, total_error = np.zeros((2, len(values)))
    for observed in values.T[1:]:
        slope = _DAMPING * slope
        error = observed - level - slope
        level = level + slope + level_gain * error
        slope = slope + slope_gain * error
        total_error = total_error + np.abs(error)
    return (
        level[:, None] + slope[:, None] * np.cumsum(_DAMPING ** np.arange(1, 5)),
        total_error,
    )

"""Structural break detection for quarterly series: persistent level shifts and trend changes."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import periods
from feedwright.models.robust import running_median, remove_spikes
from feedwright.operators.series_quality import MAD_SCALE_FACTOR

# Window sizes in quarters: how long a level shift must persist, and the span compared on each side of a trend break.
_LEVEL_QUARTERS = 4
_TREND_QUARTERS = 12


def detect_structural_breaks(
    points: DataFrame, threshold: float = 4.5, min_points: int = 16
) -> DataFrame:
    """Return one row per structural break, with its ``kind``, ``size`` and ``score``.

    ``year`` and ``period`` identify the first quarter of the new regime. ``size`` is in the units of the
    series, per quarter for a ``trend`` break. ``score`` is the size in standard errors of the series' noise,
    and is at least ``threshold``. At the default threshold, the false positive rate on random walks of
    110 quarters is below 1%.
    """

    @F.pandas_udf(
        "array<struct<quarter: int, kind: string, size: double, score: double>>"
    )
    def find_breaks_udf(quarters: pd.Series, values: pd.Series) -> pd.Series:
        breaks = {}
        for _, group in values.groupby(values.map(len)):
            matrices = np.stack(quarters[group.index].to_list()), np.stack(
                group.to_list()
            )
            breaks.update(
                zip(group.index, find_breaks(*matrices, threshold), strict=True)
            )
        return pd.Series([breaks[idx] for idx in values.index], dtype=object)

    series = points.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("quarter", "value"))).alias("points")
    )
    eligible_series = series.where(F.size("points") >= min_points)
    detected = eligible_series.select(
        "series_id", F.inline(find_breaks_udf("points.quarter", "points.value"))
    )
    return detected.select(
        "series_id", *periods.year_and_period(F.col("quarter")), "kind", "size", "score"
    )


def find_breaks(
    quarters: np.ndarray, values: np.ndarray, threshold: float
) -> list[list[dict]]:
    """Return the breaks for each row of a 2D array of equal-length series.

    Detection runs on first differences, which reduce a random walk to white noise. A difference that
    spans missing quarters is converted to its mean change per quarter.
    """
    values = remove_spikes(values)
    row_min = values.min(axis=1, keepdims=True)
    positive_values = np.where(row_min > 0, values, 1)
    # Use a log scale for series with small percentage changes, whose noise is proportional to their level.
    use_log = (row_min > 0) & (
        _row_medians(np.abs(np.diff(values)) / positive_values[:, 1:]) < 0.1
    )
    spans = np.diff(quarters)
    diffs = (
        _seasonally_adjusted_diffs(
            quarters, np.where(use_log, np.log(positive_values), values)
        )
        / spans
    )
    # Include rounding error so that a last-digit change in a low-precision series is not flagged as a break.
    noise_std = np.hypot(
        _estimate_noise_std(diffs),
        _decimal_resolution(values) / 4 / np.where(use_log, row_min, 1),
    )

    jumps = diffs - running_median(diffs, _LEVEL_QUARTERS)
    jump_sizes = np.where(
        use_log, np.expm1(jumps * spans * use_log) * values[:, :-1], jumps * spans
    )
    slope_changes, trend_scores = _trend_changes(
        np.where(np.abs(jumps) > threshold * noise_std, diffs - jumps, diffs), noise_std
    )
    candidates_by_kind = {
        "level": (
            jump_sizes,
            _level_shift_scores(jumps, noise_std),
            _LEVEL_QUARTERS - 1,
        ),
        "trend": (
            slope_changes * np.where(use_log, values[:, :-1], 1),
            trend_scores,
            _TREND_QUARTERS,
        ),
    }
    breaks = [[] for _ in values]
    for kind, (sizes, scores, radius) in candidates_by_kind.items():
        for idx in zip(*np.nonzero(_is_peak(scores, radius) & (scores >= threshold))):
            breaks[idx[0]].append(
                {
                    "quarter": quarters[:, 1:][idx],
                    "kind": kind,
                    "size": sizes[idx],
                    "score": scores[idx],
                }
            )
    return breaks


def _level_shift_scores(jumps: np.ndarray, noise_std: np.ndarray) -> np.ndarray:
    """Score each jump relative to the noise, or 0 if neighbouring jumps reverse at least half of it."""
    net_shift = _centred_windows(jumps, _LEVEL_QUARTERS - 1).sum(axis=2)
    # A changing seasonal amplitude leaves periodic residual jumps, which are treated as noise here.
    scale = np.maximum(noise_std, _row_medians(np.abs(jumps)) / MAD_SCALE_FACTOR)
    scores = np.where(net_shift * jumps > jumps**2 / 2, np.abs(jumps) / scale, 0)
    scores[:, : _LEVEL_QUARTERS - 1] = scores[:, 1 - _LEVEL_QUARTERS :] = 0
    return scores


def _trend_changes(
    diffs: np.ndarray, noise_std: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the change in mean slope at each position and its score. Both are 0 near the ends of the series."""
    changes = np.zeros_like(diffs)
    if diffs.shape[1] < 2 * _TREND_QUARTERS:
        return changes, changes
    slopes = sliding_window_view(diffs, _TREND_QUARTERS, axis=1).mean(axis=2)
    changes[:, _TREND_QUARTERS : 1 - _TREND_QUARTERS] = (
        slopes[:, _TREND_QUARTERS:] - slopes[:, :-_TREND_QUARTERS]
    )
    # The differences tend to be autocorrelated, so estimate the standard error of their mean from annual sums.
    annual_diffs = sliding_window_view(diffs, 4, axis=1).sum(axis=2) / 2
    return changes, np.abs(changes) / (
        np.maximum(noise_std, _estimate_noise_std(annual_diffs))
        * np.sqrt(2 / _TREND_QUARTERS)
    )


def _seasonally_adjusted_diffs(quarters: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return each first difference minus the median seasonal changes of the quarters it spans."""
    diffs = np.diff(levels)
    is_adjacent = np.diff(quarters) == 1
    season = quarters % 4
    samples = [
        np.ma.masked_where(~is_adjacent | (season[:, 1:] != season_idx), diffs)
        for season_idx in range(4)
    ]
    cum_medians = np.stack(
        [np.ma.median(sample, axis=1).filled(0) for sample in samples], axis=1
    ).cumsum(axis=1)
    return (
        diffs
        - np.diff(quarters // 4) * cum_medians[:, -1:]
        - np.diff(np.take_along_axis(cum_medians, season, axis=1))
    )


def _estimate_noise_std(diffs: np.ndarray) -> np.ndarray:
    """Estimate the noise standard deviation from year-on-year differences, robust to seasonality and a few breaks."""
    yoy_diffs = np.abs(diffs[:, 4:] - diffs[:, :-4])
    # The floor keeps scores finite for a series that is constant between rare jumps.
    floor = np.maximum(yoy_diffs.mean(axis=1, keepdims=True) / 4, 1e-9)
    return np.maximum(_row_medians(yoy_diffs) / (MAD_SCALE_FACTOR * np.sqrt(2)), floor)


def _decimal_resolution(values: np.ndarray) -> np.ndarray:
    """Return the rounding unit of each series, e.g. 0.01 for two decimal places."""
    is_exact = [
        (values == np.around(values, decimals)).all(axis=1, keepdims=True)
        for decimals in range(7)
    ]
    return np.select(is_exact, [10.0**-decimals for decimals in range(7)])


def _is_peak(scores: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of the local maxima within ``radius`` positions, keeping the first in a tie."""
    return _centred_windows(scores, radius).argmax(axis=2) == radius


def _centred_windows(rows: np.ndarray, radius: int) -> np.ndarray:
    return sliding_window_view(
        np.pad(rows, ((0, 0), (radius, radius))), 2 * radius + 1, axis=1
    )


def _row_medians(rows: np.ndarray) -> np.ndarray:
    return np.median(rows, axis=1, keepdims=True)

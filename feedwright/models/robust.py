"""Array helpers that are robust to outliers, such as values with a misplaced decimal point."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A spike deviates from the local median by more than this multiple of the median absolute first difference.
_SPIKE_THRESHOLD = 6


def running_median(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the centred rolling median along the last axis, using ``radius`` values on each side."""
    padding = [(0, 0)] * (values.ndim - 1) + [(radius, radius)]
    windows = sliding_window_view(
        np.pad(values, padding, mode="reflect"), 2 * radius + 1, axis=-1
    )
    return np.sort(windows, axis=-1)[..., radius]


def remove_spikes(values: np.ndarray) -> np.ndarray:
    """Replace isolated spikes with the local median, preserving persistent level shifts."""
    local_median = running_median(values, 2)
    median_abs_diff = np.median(np.abs(np.diff(values)), axis=-1, keepdims=True)
    return np.where(
        np.abs(values - local_median) > _SPIKE_THRESHOLD * median_abs_diff,
        local_median,
        values,
    )

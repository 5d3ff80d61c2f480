"""Detection of sensor level shifts in one station's hourly series, run inside a Spark task.

Stuck readings, tidal and daily dam seasonality, and isolated spikes are removed first. A *step* is
the change in level beyond what the surrounding slope predicts, and a level shift is a step that
reaches its *threshold*. Rivers do not drop abruptly from natural causes, so the threshold for a
drop only allows for variation in slope. For a rise it also allows for flood indicators: rain at the
station's typical lag, a rising level on both sides of the step, and faster recession afterwards.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHIFTS_SCHEMA = "station_id long, shifted_at timestamp_ntz, step double, limit double, later_levels long"
TIDAL_PERIOD_HOURS = 12.42
MAX_GAP_HOURS = 8
MAX_RAIN_DELAY_HOURS = 12
MIN_LEVELS_EACH_SIDE = 12
MIN_STUCK_RUN_LENGTH = 4
# A step must be at least this multiple of the change that natural causes could explain.
SAFETY_FACTOR = 2.0
# Extra weight on slope variation in the threshold for a rise when rain data is uninformative.
UNKNOWN_RAIN_FACTOR = 1.5
MIN_RAIN_CORRELATION = 0.4
WET_HOUR_MM = 1.0
# Metres of rise per millimetre of rain: the lower bound, and the default for too few wet samples.
LEAST_GAIN, UNKNOWN_GAIN = 0.02, 0.2
RESOLUTION_M = 0.0005


def detect_level_shifts(min_shift_m: float, series: pa.Table) -> pa.Table:
    """Return shifts of at least ``min_shift_m`` metres from ``hour``, ``level`` and ``rain`` data."""
    series = series.sort_by("hour")
    hour, level, rain = (series[name].to_numpy() for name in ("hour", "level", "rain"))
    valid_idx = np.flatnonzero(~np.isnan(level))
    valid_idx = valid_idx[~_is_stuck(level[valid_idx])]
    step = threshold = np.empty(0)
    if len(valid_idx) >= 2 * MIN_LEVELS_EACH_SIDE:
        adjusted_level = level[valid_idx] - _fit_seasonality(
            hour[valid_idx], level[valid_idx]
        )
        for _ in range(2):
            is_inlier = ~_is_spike(hour[valid_idx], adjusted_level, min_shift_m / 2)
            valid_idx = valid_idx[is_inlier]
            adjusted_level = adjusted_level[is_inlier]
        step, threshold = _compute_steps_and_limits(
            hour[valid_idx],
            adjusted_level,
            hour[~np.isnan(rain)],
            rain[~np.isnan(rain)],
        )

    num_levels_after = len(step) - np.arange(len(step))
    has_enough_levels = (
        np.minimum(num_levels_after, num_levels_after[::-1]) >= MIN_LEVELS_EACH_SIDE
    )
    shift_idx = np.flatnonzero(
        has_enough_levels & (abs(step) >= np.maximum(threshold, min_shift_m))
    )
    first_shifted_rows = series.take(valid_idx[shift_idx + 1])
    key_columns = {
        "station_id": first_shifted_rows["station_id"],
        "shifted_at": first_shifted_rows["report_hour"],
    }
    metric_columns = {
        "step": step[shift_idx],
        "limit": threshold[shift_idx],
        "later_levels": num_levels_after[shift_idx],
    }
    return pa.table(key_columns | metric_columns)


def _compute_steps_and_limits(
    time: np.ndarray, level: np.ndarray, rain_hours: np.ndarray, rain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the step between each pair of consecutive levels and its detection threshold."""
    gap = np.diff(time)
    slope = np.diff(level) / gap
    prev_slope = _shift_array(slope, -1)
    next_slope = _shift_array(slope, 1)
    step = (slope - (prev_slope + next_slope) / 2) * gap
    slope_variation = abs(next_slope - prev_slope) * gap

    rain_rise, is_rain_uninformative = _estimate_rain_rise(
        time, slope, rain_hours, rain
    )
    sustained_rise = np.maximum(np.minimum(prev_slope, next_slope), 0) * gap
    later_slope = np.median(
        [_shift_array(slope, offset) for offset in range(3, 8)], axis=0
    )
    recession = np.maximum(np.minimum(prev_slope, 0) - later_slope, 0)
    flood_allowance = (
        rain_rise
        + sustained_rise
        + recession
        + UNKNOWN_RAIN_FACTOR * is_rain_uninformative * slope_variation
    )
    threshold = SAFETY_FACTOR * (slope_variation + (step > 0) * flood_allowance)
    # Ignore lulls between two flood waves, where the step is negative but the level barely falls.
    is_lull = (step < 0) & (slope * gap > step / 4)
    return step, np.where(is_lull | (gap > MAX_GAP_HOURS), np.inf, threshold)


def _estimate_rain_rise(
    time: np.ndarray, slope: np.ndarray, rain_hours: np.ndarray, rain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rise attributable to rain in each interval, and a mask of uninformative rain data.

    Uses the lag at which rain onset correlates best with the acceleration of the water level.
    """
    gap = np.diff(time)
    end_idx = np.searchsorted(
        rain_hours, time[:, None] - np.arange(MAX_RAIN_DELAY_HOURS + 1), "right"
    )
    rainfall = np.diff(np.append(0, np.cumsum(rain))[end_idx], axis=0)
    onset = np.maximum(np.diff(np.sqrt(rainfall / gap[:, None]), axis=0, prepend=0), 0)
    acceleration = np.clip(slope - _shift_array(slope, -1), 0, 0.3) * (slope > 0)
    correlation = (
        acceleration
        @ onset
        / (np.linalg.norm(onset, axis=0) * np.linalg.norm(acceleration) + 1e-9)
    )
    best_lag = correlation.argmax()
    is_wet = rainfall[:, best_lag] > WET_HOUR_MM
    gains = (slope * gap)[is_wet] / rainfall[is_wet, best_lag]
    gain = max(np.quantile(gains, 0.75), LEAST_GAIN) if len(gains) > 2 else UNKNOWN_GAIN
    is_rain_uninformative = (np.diff(end_idx[:, best_lag]) < gap) | (
        correlation[best_lag] < MIN_RAIN_CORRELATION
    )
    return gain * rainfall[:, best_lag], is_rain_uninformative


def _fit_seasonality(time: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Fit tidal and daily seasonality to second differences, using L1 loss for robustness to floods."""
    angle = 2 * np.pi * (time - time[0]) / TIDAL_PERIOD_HOURS
    basis = np.column_stack(
        [np.sin(angle), np.cos(angle), time[:, None] % 24 == np.arange(1, 24)]
    )
    is_consecutive = time[2:] - time[:-2] == 2
    design = np.diff(basis, 2, axis=0)[is_consecutive]
    curvature = np.diff(level, 2)[is_consecutive]
    coefficients = np.zeros(design.shape[1])
    ridge = 1e-3 * np.eye(design.shape[1])
    for _ in range(6):
        abs_residuals = abs(curvature - design @ coefficients)
        noise_floor = np.median(np.append(abs_residuals, 0)) + RESOLUTION_M
        weighted_design = design.T / np.maximum(abs_residuals, noise_floor)
        coefficients = np.linalg.solve(
            weighted_design @ design + ridge, weighted_design @ curvature
        )
    return basis @ coefficients


def _is_stuck(level: np.ndarray) -> np.ndarray:
    is_repeat = np.diff(level, prepend=np.nan) == 0
    run_id = np.cumsum(~is_repeat)
    return is_repeat & (np.bincount(run_id)[run_id] >= MIN_STUCK_RUN_LENGTH)


def _is_spike(time: np.ndarray, level: np.ndarray, threshold: float) -> np.ndarray:
    gap = np.diff(time)
    slope = np.diff(level) / gap
    step_in = ((slope - _shift_array(slope, -1)) * gap)[:-1]
    step_out = ((slope - _shift_array(slope, 1)) * gap)[1:]
    magnitude = np.pad(
        np.where(step_in * step_out < 0, np.minimum(abs(step_in), abs(step_out)), 0), 1
    )
    return (magnitude > threshold) & (
        magnitude >= np.maximum(_shift_array(magnitude, -1), _shift_array(magnitude, 1))
    )


def _shift_array(values: np.ndarray, offset: int) -> np.ndarray:
    return values.take(np.arange(len(values)) + offset, mode="clip")

"""Iterative NumPy kernels that run inside Spark tasks.

Each processes a stream of batches or a group of bounded size. They are pickled by value, so this
library does not need to be installed on the executors.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def accumulate_wetness(
    decay: float, max_wetness: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append ``wetness_mm`` to gap-free hourly rows that are sorted by station and time.

    Each hour maps wetness ``w`` to ``min(retention * w + inflow, cap)``. This form is closed under
    composition, so a prefix scan that doubles its stride on each pass solves a whole batch at once.
    """
    last_station, last_wetness = None, 0.0
    for batch in batches:
        station_ids = batch["station_id"].to_numpy()
        retention = decay * np.append(
            station_ids[0] == last_station, station_ids[1:] == station_ids[:-1]
        )
        inflow = batch["rain"].to_numpy().astype(float)
        cap = np.full(len(batch), float(max_wetness))
        for stride in 1 << np.arange((len(batch) - 1).bit_length()):
            cap[stride:] = np.minimum(
                retention[stride:] * cap[:-stride] + inflow[stride:], cap[stride:]
            )
            inflow[stride:] = retention[stride:] * inflow[:-stride] + inflow[stride:]
            retention[stride:] = retention[stride:] * retention[:-stride]
        wetness = np.minimum(retention * last_wetness + inflow, cap)
        last_station = station_ids[-1]
        last_wetness = wetness[-1]
        yield batch.append_column("wetness_mm", pa.array(wetness))


def sigma_clip_levels(num_sigmas: int, levels: pa.Table) -> pa.Table:
    """Sigma-clip one station's ``millimetres`` until no outliers remain, and summarize the inliers.

    The inliers are always a contiguous range of the sorted levels, so each pass only looks up prefix
    sums. The bounds use integer arithmetic, so a level exactly on a bound is always kept.
    """
    values = np.sort(levels["millimetres"].to_numpy()).astype(np.int64)
    # Sum the high and low bits of the squares separately to avoid overflow.
    terms = [values, *np.divmod(values * values, 1 << 24)]
    prefix_sums = np.pad(np.cumsum(terms, axis=1), ((0, 0), (1, 0)))
    low, high, passes = 0, len(values), 0
    while True:
        inliers, count = values[low:high], high - low
        total, sum_sq_high, sum_sq_low = (
            prefix_sums[:, high] - prefix_sums[:, low]
        ).tolist()
        scaled_variance = count * ((sum_sq_high << 24) + sum_sq_low) - total * total
        scaled_tolerance = math.isqrt(num_sigmas**2 * scaled_variance)
        bounds = (
            -((scaled_tolerance - total) // count),
            (total + scaled_tolerance) // count + 1,
        )
        start, stop = np.searchsorted(inliers, bounds).tolist()
        if stop - start == count:
            break
        low, high, passes = low + start, low + stop, passes + 1
    summary = {
        "station_id": levels["station_id"][0].as_py(),
        "passes": passes,
        "kept": count,
        "removed": levels.num_rows - count,
        "mean": total / count,
        "deviation": scaled_variance**0.5 / count,
        "lowest": inliers[0],
        "highest": inliers[-1],
    }
    return pa.Table.from_pylist([summary])


def fill_grid_from_neighbours(
    height: int, width: int, gauged_cells: pa.Table
) -> pa.Table:
    """Fill one day's grid breadth-first, setting each empty cell to the mean of its filled neighbours."""
    rain = np.zeros((height, width))
    fill_round = np.full((height, width), -1, np.int32)
    gauged_idx = gauged_cells["row"].to_numpy(), gauged_cells["column"].to_numpy()
    rain[gauged_idx], fill_round[gauged_idx] = gauged_cells["rain_mm"].to_numpy(), 0
    while (fill_round < 0).any():
        neighbour_counts = _sum_3x3_neighbourhood(fill_round >= 0)
        frontier = (fill_round < 0) & (neighbour_counts > 0)
        rain[frontier] = (
            _sum_3x3_neighbourhood(rain)[frontier] / neighbour_counts[frontier]
        )
        fill_round[frontier] = fill_round.max() + 1
    rows, columns = np.indices((height, width), np.int32)
    return pa.table(
        {
            "rain_date": pa.repeat(gauged_cells["rain_date"][0], rain.size),
            "row": rows.ravel(),
            "column": columns.ravel(),
            "fill_round": fill_round.ravel(),
            "rain_mm": rain.ravel(),
        }
    )


def lowest_linked(edges: pa.Table) -> pa.Table:
    """Label each ``node`` in one tile with the minimum node of its connected component, as ``root``."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes = np.unique(endpoints)
    endpoints = np.searchsorted(nodes, endpoints)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes[root]})


def _sum_3x3_neighbourhood(grid: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(np.pad(grid, 1), (3, 3)).sum(
        axis=(2, 3)
    )

"""Cluster hit positions into regions using weighted k-means on the unit sphere.

Centres are initialized from positions aggregated to a coarse grid, which has fewer than ten thousand cells
on the sphere. Lloyd's algorithm then converges in only a few passes over the full dataset.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.geometry import EARTH_RADIUS, XY
from geomerge.functions.metrics import GEODESIC, Grid
from geomerge.functions.sql import Sql, double, to_aliased_columns
from geomerge.hits import aggregate_by_position
from geomerge.operators.spacing import ConvergenceError
from geomerge.plans.checkpoints import materialize
from geomerge.sources.tables import read_table

DEFAULT_NUM_REGIONS = 8
TOLERANCE = 0.001
"""Convergence threshold: stop once updating the centres would reduce the cost by less than this fraction."""

_AXES = GEODESIC.axes
_COARSE_GRID = Grid(0.05)
_NUM_RESTARTS = 8
_SUMMARY_STEPS = 25
_MAX_PASSES = 200


def cluster_hit_regions(
    spark: SparkSession, data_dir: str, regions: int = DEFAULT_NUM_REGIONS
) -> DataFrame:
    """Return cluster centres for partitioning the places layer by region, with the record count of each."""
    return learn_regions(
        aggregate_by_position(read_table(spark, data_dir, "hit_records")), regions
    )


def learn_regions(
    positions: DataFrame, regions: int = DEFAULT_NUM_REGIONS
) -> DataFrame:
    """Fit up to ``regions`` cluster centres to distinct ``x``, ``y`` positions weighted by ``records``.

    :return: ``region``, ``latitude``, ``longitude``, ``records`` and ``cost``, the weighted sum of squared
        Euclidean distances to the centre.
    """
    unit_coords = (
        f"{coord} / {double(EARTH_RADIUS)} AS {axis}"
        for coord, axis in zip(GEODESIC.place(XY), _AXES)
    )
    points = materialize(positions.selectExpr("records", *unit_coords))
    sums = to_aliased_columns(
        records="sum(records)", **{axis: f"sum(records * {axis})" for axis in _AXES}
    )
    cell_stats = (
        points.groupBy(*to_aliased_columns(cell=_COARSE_GRID.cell(_AXES)))
        .agg(*sums)
        .collect()
    )
    cells = np.array([row[1:] for row in sorted(cell_stats)], dtype=float).reshape(
        -1, 4
    )
    centres = (
        _init_centres(_normalize_vectors(cells[:, 1:]), cells[:, 0], regions)
        if cell_stats
        else np.eye(3)[:1]
    )

    farthest_point = f"max(struct(cost, array({', '.join(_AXES)}) AS point))"
    for _ in range(_MAX_PASSES):
        assigned = points.selectExpr("*", f"inline(array({_nearest_centre(centres)}))")
        region_stats = materialize(
            assigned.groupBy("region").agg(
                *sums,
                *to_aliased_columns(
                    cost="sum(records * cost)", farthest=farthest_point
                ),
            )
        )
        new_centres = _update_centres(centres, sorted(region_stats.collect()), regions)
        if new_centres is None:
            latitudes = np.degrees(
                np.arctan2(centres[:, 2], np.hypot(centres[:, 0], centres[:, 1]))
            )
            longitudes = np.degrees(np.arctan2(centres[:, 1], centres[:, 0]))
            return region_stats.selectExpr(
                "region",
                f"{_lookup_by_region(latitudes)} AS latitude",
                f"{_lookup_by_region(longitudes)} AS longitude",
                "records",
                "cost",
            )
        centres = new_centres
    raise ConvergenceError(f"the regions still move after {_MAX_PASSES} passes")


def _update_centres(
    centres: np.ndarray, found: list, regions: int
) -> np.ndarray | None:
    """Compute the next centres from ``found``, the aggregates of each non-empty region. Return None if converged."""
    if not found:
        return None
    active_centres = centres[[row.region for row in found]]
    sums = np.array([[row[axis] for axis in _AXES] for row in found])
    norms = np.linalg.norm(sums, axis=1)
    means = _normalize_vectors(np.where(norms[:, None] > 0, sums, active_centres))

    # Costs below this are floating-point noise: they correspond to less than 0.1 micrometres on Earth.
    epsilon = 1e-28
    outliers = sorted(
        (row.farthest for row in found if row.farthest.cost > epsilon), reverse=True
    )[: regions - len(found)]
    cost_reduction = float(norms @ np.square(means - active_centres).sum(axis=1))
    threshold = sum(TOLERANCE * row.cost + epsilon * row.records for row in found)
    if len(found) == len(centres) and not outliers and cost_reduction <= threshold:
        return None
    return np.vstack([means, *(outlier.point for outlier in outliers)])


def _init_centres(cells: np.ndarray, weights: np.ndarray, regions: int) -> np.ndarray:
    """Run k-means++ on the weighted cells with several restarts, and return the lowest-cost centres."""
    rng = np.random.default_rng(0)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights * np.maximum(2 - 2 * (cells @ centres.T).max(axis=1), 0)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, 3))
        sampling_weights = weights
        while len(centres) < min(regions, len(cells)) and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = compute_costs(centres)
        for _ in range(_SUMMARY_STEPS):
            sums = np.eye(len(centres))[(cells @ centres.T).argmax(axis=1)].T @ (
                cells * weights[:, None]
            )
            centres = _normalize_vectors(
                np.where(sums.any(axis=1, keepdims=True), sums, centres)
            )
        return centres

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centres: compute_costs(centres).sum(),
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_centre(centres: np.ndarray) -> Sql:
    costs = (
        " + ".join(
            f"pow({axis} - {double(coord)}, 2)" for axis, coord in zip(_AXES, centre)
        )
        for centre in centres
    )
    return f"array_min(array({', '.join(f'struct({cost} AS cost, {i} AS region)' for i, cost in enumerate(costs))}))"


def _lookup_by_region(values: np.ndarray) -> Sql:
    return f"array({', '.join(map(double, values))})[region]"

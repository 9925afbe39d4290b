"""Nearest-feature search for records with widely varying radii.

Grid cells must be as wide as the largest search, and the cost per record grows with cell area. To keep one feed
with a large radius from slowing down the others, radii are bucketed into *classes*, each with its own grid.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from geomerge.functions.metrics import (
    ROW_RADIUS_COLUMN,
    DistanceMetric,
    get_search_radius,
)
from geomerge.functions.sql import double
from geomerge.operators.nearest import FeatureIndex
from geomerge.plans.checkpoints import materialize, observe_metrics
from geomerge.plans.concurrency import run_concurrently

CLASS_RATIO = 16
"""Minimum factor by which a radius must be smaller than the next class to justify a separate grid."""


def get_radius_classes(records: DataFrame) -> list[float]:
    """Return the upper bound of each class that contains a ``ROW_RADIUS_COLUMN`` value, in descending order."""
    stats = observe_metrics(
        records.select(ROW_RADIUS_COLUMN),
        widest=f"coalesce(max({ROW_RADIUS_COLUMN}), 0)",
        powers=f"concat_ws(' ', collect_set(string(ceil(log2({ROW_RADIUS_COLUMN})))))",
    )
    upper_bounds = [stats["widest"]]
    for exponent in sorted(map(int, stats["powers"].split()), reverse=True):
        if 2**exponent * CLASS_RATIO <= upper_bounds[-1]:
            upper_bounds.append(2.0**exponent)
    return upper_bounds


class RadiusClassIndex:
    """Equivalent to a ``FeatureIndex`` for ``radius``, but routes each probe to the finest grid its radius allows."""

    def __init__(
        self,
        points: DataFrame,
        radius: float,
        narrower: Sequence[float],
        metric: DistanceMetric,
    ):
        self._ends = sorted({radius, *(bound for bound in narrower if bound < radius)})
        builders = [
            partial(FeatureIndex, points, bound, metric) for bound in self._ends
        ]
        self._indexes = run_concurrently(points.sparkSession, builders)

    def matches(
        self, probes: DataFrame, as_of: str | None = None, how: str = "inner"
    ) -> DataFrame:
        """See ``FeatureIndex.matches``."""
        return self._by_class(
            probes, partial(FeatureIndex.matches, as_of=as_of, how=how)
        )

    def unmatched(self, probes: DataFrame, as_of: str | None = None) -> DataFrame:
        """See ``FeatureIndex.unmatched``."""
        return self._by_class(probes, partial(FeatureIndex.unmatched, as_of=as_of))

    def nearest(self, records: DataFrame, *, reused: bool = False) -> DataFrame:
        """See ``FeatureIndex.nearest``. Always searches the full radius."""
        return self._indexes[-1].nearest(records, reused=reused)

    def _by_class(
        self, probes: DataFrame, search: Callable[[FeatureIndex, DataFrame], DataFrame]
    ) -> DataFrame:
        probes, row_radius = materialize(probes), get_search_radius(
            probes.columns, self._ends[-1]
        )
        class_id = " + ".join(
            [
                "0",
                *(f"int({row_radius} > {double(bound)})" for bound in self._ends[:-1]),
            ]
        )
        results = (
            search(index, probes.where(f"{class_id} = {i}"))
            for i, index in enumerate(self._indexes)
        )
        return reduce(DataFrame.unionByName, results)

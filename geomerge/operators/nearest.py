"""Nearest-feature search within a radius, which provides the key for merging records into a layer.

Records are deduplicated to distinct positions (*probes*) and features to distinct points (*sites*), so
duplicates on either side add no comparisons. The two sides are equi-joined on grid cell.

For cells with more than ``CELL_CAPACITY`` sites, that join would compare too many pairs. Sites in these
dense cells are searched with ``BoxSearch`` instead, which returns the same results.

The nearest feature is the one with the smallest rounded distance. Ties are broken by lowest oid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geomerge.functions.geometry import DISTANCE_RESOLUTION, XY, to_resolution_units
from geomerge.functions.metrics import (
    FLOAT_MARGIN,
    Grid,
    DistanceMetric,
    get_search_radius,
)
from geomerge.functions.sql import Sql, double, to_aliased_columns, evaluate_once
from geomerge.operators.box_search import SITE, BoxSearch, build_sites, is_visible
from geomerge.plans.checkpoints import (
    fits_broadcast,
    materialize,
    materialize_with_stats,
    observe_metrics,
)
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.joins import JOIN_KEYS, cell_join, lookup
from geomerge.sources.layers import Layer

CELL_CAPACITY = 1024

NEAREST_SORT_KEY = f"struct({to_resolution_units('distance')} AS steps, site.oid)"
"""Sort key for ranking the candidate matches of a position."""

# Each site is replicated to at most eight cells, and each probe's radius overlaps at most eight.
_BYTES_PER_SITE = 8 * 120
_BYTES_PER_PROBE = 8 * 24

_SITES_PER_SAMPLE = 16
_PRUNING_FEATURES_PER_PROBE = 8


class FeatureIndex:
    """Spatial index over a layer's points, reusable for any number of searches with the same radius.

    Probes with a ``ROW_RADIUS_COLUMN`` column only match within that per-row radius.

    :param points: ``oid``, ``x`` and ``y`` of the features. An optional ``born`` column records when each
        feature was created. Later features must have higher oids.
    :param spaced_oids: a range containing all oids. Pass it only if the features are known to be more than
        ``radius`` apart. That rules out dense cells and duplicates, so the statistics pass is skipped.
    """

    def __init__(
        self,
        points: DataFrame,
        radius: float,
        metric: DistanceMetric,
        capacity: int = CELL_CAPACITY,
        spaced_oids: range | None = None,
    ):
        self._radius = radius
        self._metric = metric
        self._grid = Grid.for_radius(radius)
        self._points = points.selectExpr(
            "*", f"{self._grid.cell(metric.place(XY))} AS bucket"
        )
        self._is_spaced = spaced_oids is not None
        self._crowded_cells = None
        self._boxes = None
        self._features, oid_range, max_cell_size = (
            (len(spaced_oids), spaced_oids, 0) if self._is_spaced else self._size_up()
        )
        self._nearness = _packed_sort_key(radius, oid_range)
        if max_cell_size > capacity / 2:
            self._move_crowds_to_boxes(capacity)

    @classmethod
    def of(cls, layer: Layer, radius: float) -> "FeatureIndex":
        """Build an index of the layer's features that have a location, using the layer's metric."""
        return cls(layer.points(), radius, layer.metric)

    def nearest(self, records: DataFrame, *, reused: bool = False) -> DataFrame:
        """Add a ``match`` column to rows whose ``x`` and ``y`` may be duplicated or null. Scans the input twice.

        ``match`` holds the ``oid`` and ``distance`` of the nearest feature in range, or null if there is none.

        :param reused: see ``lookup``.
        """
        positions = records.groupBy("x", "y").agg(
            *to_aliased_columns(_records="count(*)")
        )
        return lookup(
            records,
            self.matches(positions, how="left"),
            ["x", "y"],
            counts="_records",
            reused=reused,
        )

    def matches(
        self, probes: DataFrame, as_of: str | None = None, how: str = "inner"
    ) -> DataFrame:
        """Add a ``match`` column to distinct rows with ``x`` and ``y``.

        :param as_of: a column comparable to ``born``. Features created after it are ignored.
        :param how: ``inner`` drops unmatched rows; ``left`` keeps them.
        """
        # A left join keeps all of a probe's candidates in one partition, unless some come from the box search.
        pairs = self._pairs(
            probes,
            1,
            as_of,
            how,
            keep=JOIN_KEYS if how == "left" and self._boxes is None else (),
        )
        best_matches = pairs.groupBy(*pairs.drop("site", "distance").columns).agg(
            *to_aliased_columns(match=_best_match_agg(self._nearness))
        )
        return best_matches.select(*probes.columns, "match")

    def unmatched(self, probes: DataFrame, as_of: str | None = None) -> DataFrame:
        """Return the probes that have no feature in range. The probes must be distinct."""
        if self._boxes is not None:
            return (
                self.matches(probes, as_of, "left").where("match IS NULL").drop("match")
            )
        return self._join(*self._prepared(probes), as_of, "left_anti").drop(
            *self._metric.axes
        )

    def candidates(self, probes: DataFrame, k: int) -> DataFrame:
        """Pair distinct probes with sites in range, including at least the ``k`` nearest and any ties.

        :return: the columns of ``probes``, ``distance``, and a ``site`` struct with the point's ``x`` and
            ``y``, its lowest ``oid`` and its feature count as ``weight``.
        """
        return self._pairs(probes, k, None, "inner")

    def count_in_range(self, probes: DataFrame, count_column: str) -> DataFrame:
        """Count the features in range of each distinct probe as ``count_column``, dropping probes with none."""
        probes, sites = self._prepared(probes)
        weights = self._join(probes, sites, None, "inner").selectExpr(
            *probes.columns, "site.weight"
        )
        if self._boxes is not None:
            box_weights = self._boxes.weights_within(
                self._near_crowds(probes), self._radius
            )
            weights = weights.unionByName(box_weights.drop("bucket"))
        return weights.groupBy(*probes.columns).agg(
            *to_aliased_columns(**{count_column: "sum(weight)"})
        )

    @property
    def _distance(self) -> Sql:
        return self._metric.distance(XY, SITE)

    @property
    def _site_bytes(self) -> int:
        return self._features * _BYTES_PER_SITE

    def _size_up(self) -> tuple[int, range, int]:
        """Return the feature count, the oid range and the estimated number of sites in the densest cell."""
        # Group only a sample by cell and put all other rows in one group to avoid a large shuffle.
        sampled_cell = f"if(xxhash64(x, y) & {_SITES_PER_SAMPLE - 1} = 0, bucket, NULL)"
        cell_stats = self._points.groupBy(*to_aliased_columns(cell=sampled_cell)).agg(
            *to_aliased_columns(features="count(*)", low="min(oid)", high="max(oid)"),
            *to_aliased_columns(sites="approx_count_distinct(xxhash64(x, y), 0.1)"),
        )
        stats = observe_metrics(
            cell_stats,
            features="sum(features)",
            low="min(low)",
            high="max(high)",
            sampled="max(nvl2(cell, sites, 0))",
        )
        feature_count, min_oid, max_oid, max_sampled_sites = (
            value or 0 for value in stats.values()
        )
        return (
            feature_count,
            range(min_oid, max_oid + 1),
            max_sampled_sites * _SITES_PER_SAMPLE,
        )

    def _move_crowds_to_boxes(self, capacity: int) -> None:
        sites = build_sites(self._points, self._metric, "bucket")
        dense_cells = materialize_with_stats(
            sites.groupBy("bucket").count().where(f"count > {capacity}").drop("count")
        )
        if dense_cells.rows:
            self._crowded_cells = dense_cells.join_side
            self._boxes = BoxSearch(
                sites.join(self._crowded_cells, "bucket", "left_semi"), self._metric
            )
            self._points = self._points.join(self._crowded_cells, "bucket", "left_anti")

    def _prepared(self, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the probes, materialized if they will be reread, and the sites replicated to nearby cells.

        For a small probe set, such as a streaming micro-batch, features outside the surrounding cells are
        pruned at the scan to avoid shuffling a large layer.
        """
        spark, points = probes.sparkSession, self._points
        if self._boxes is not None or not fits_broadcast(spark, self._site_bytes):
            materialized = materialize_with_stats(probes)
            probes = materialized.df
            has_few_probes = (
                materialized.rows * _PRUNING_FEATURES_PER_PROBE < self._features
            )
            if has_few_probes and fits_broadcast(
                spark, materialized.rows * _BYTES_PER_PROBE
            ):
                probe_cells = self._in_reached_cells(probes).selectExpr("bucket")
                points = points.join(
                    probe_cells.hint("broadcast"), "bucket", "left_semi"
                )
        cells = self._grid.cells_near(
            [f"site.{axis}" for axis in self._metric.axes], self._radius
        )
        sites = build_sites(points, self._metric, are_distinct=self._is_spaced)
        return probes, sites.selectExpr("site", f"explode({cells}) AS _other_cell")

    def _pairs(
        self,
        probes: DataFrame,
        k: int,
        as_of: str | None,
        how: str,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        probes, sites = self._prepared(probes)
        joined = self._join(probes, sites, as_of, how, keep)
        passthrough_columns = [name for name in keep if name in joined.columns]
        pairs = joined.selectExpr(
            *passthrough_columns,
            *probes.columns,
            "site",
            f"{self._distance} AS distance",
        )
        if self._boxes is None:
            return pairs
        box_pairs = self._boxes.closest(
            self._near_crowds(probes), self._radius, k, as_of
        )
        box_pairs_in_range = box_pairs.where(
            f"distance <= {get_search_radius(probes.columns, self._radius)}"
        )
        return pairs.unionByName(box_pairs_in_range.drop("bucket"))

    def _join(
        self,
        probes: DataFrame,
        sites: DataFrame,
        as_of: str | None,
        how: str,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        axes = self._metric.axes
        padded_radius = double(self._radius + FLOAT_MARGIN)
        conditions = [
            *(f"abs(site.{axis} - {axis}) <= {padded_radius}" for axis in axes),
            is_visible(as_of),
            f"{self._distance} <= {get_search_radius(probes.columns, self._radius)}",
        ]
        # evaluate_once also stops Catalyst from pushing the join below the aggregation that deduplicated the probes.
        with_axes = probes.selectExpr(
            "*", evaluate_once(**dict(zip(axes, self._metric.place(XY))))
        )
        with_cell = with_axes.selectExpr("*", f"{self._grid.cell(axes)} AS _cell")
        return cell_join(with_cell, sites, conditions, how, self._site_bytes, keep)

    def _in_reached_cells(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one row per cell in range, with the cell in ``bucket``."""
        cells = self._grid.cells_near(self._metric.axes, self._radius)
        with_axes = probes.selectExpr("*", *self._metric.axis_columns())
        return with_axes.selectExpr(*probes.columns, f"explode({cells}) AS bucket")

    def _near_crowds(self, probes: DataFrame) -> DataFrame:
        return self._in_reached_cells(probes).join(
            self._crowded_cells, "bucket", "left_semi"
        )


def with_global_nearest(
    positions: DataFrame, points: DataFrame, metric: DistanceMetric
) -> DataFrame:
    """Add ``match`` to rows with ``x`` and ``y``: the nearest of ``points`` at any distance, or null if none exists."""
    box_search, probes = run_concurrently(
        positions.sparkSession,
        [
            lambda: BoxSearch(
                build_sites(points, metric).selectExpr("0L AS bucket", "site"), metric
            ),
            lambda: materialize(positions.selectExpr("*", "0L AS bucket")),
        ],
    )
    pairs = box_search.closest(probes.selectExpr("bucket", "x", "y"))
    return probes.drop("bucket").join(
        pairs.groupBy("x", "y").agg(
            *to_aliased_columns(match=_best_match_agg(NEAREST_SORT_KEY))
        ),
        ["x", "y"],
        "left",
    )


def _best_match_agg(sort_key: Sql) -> Sql:
    """Build the aggregate expression that selects a position's best match from its candidates."""
    rank = f"if(site IS NULL, NULL, {sort_key})"
    struct_fields = ", ".join(
        f"min_by({column}, {rank}) AS {column.split('.')[-1]}"
        for column in ("site.oid", "site.born", "distance")
    )
    return f"if(count(distance) = 0, NULL, struct({struct_fields}))"


def _packed_sort_key(radius: float, oid_range: range) -> Sql:
    """Pack ``NEAREST_SORT_KEY`` into one integer if it fits, so Spark can use hash instead of sort aggregation."""
    oid_span = oid_range.stop - oid_range.start
    if (radius / DISTANCE_RESOLUTION + 2) * oid_span >= 2**62:
        return NEAREST_SORT_KEY
    return f"bigint({to_resolution_units('distance')}) * {oid_span}L + (site.oid - {oid_range.start}L)"

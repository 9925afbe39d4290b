"""Read and write a layer as the ``layer`` table of a store.

A large layer is stored with one partition per *area*, sorted along a Hilbert curve within each partition. A load then
reads only the areas within its search radius of its records. It rewrites only the areas in which it updates a feature
or exceeds the size limit, and reads the last oid from the version metadata.
"""

import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from geomerge.functions.boxes import BBOX_AGGREGATES, Box, in_any_box
from geomerge.functions.geometry import XY
from geomerge.functions.hilbert import with_hilbert_key
from geomerge.functions.metrics import DistanceMetric
from geomerge.functions.sql import Sql, to_aliased_columns
from geomerge.operators.areas import (
    AreaTree,
    AreaPartitioning,
    SquareGrid,
    get_area_partitioning,
)
from geomerge.operators.merge import MergeResult
from geomerge.plans.checkpoints import watch
from geomerge.plans.partitions import get_shuffle_partitions, max_concurrent_tasks
from geomerge.sinks.store import Change, TableStore, Version, Write
from geomerge.sources.layers import GEOM, Layer

LAYER = "layer"
AREA_SIZE = 30
UNLOCATED_AREA = "none"

FEATURES_PER_AREA = 500_000
"""An unpartitioned layer is partitioned by area on the first update after it exceeds this many features."""

POINTS_METADATA_KEY = "points"
"""Metadata key whose value changes whenever the layer's oids or points change."""

_MAX_BOXES_PER_FILTER = 32
"""Maximum number of bounding boxes pushed down to the scan, which then skips the row groups outside them."""

_MIN_ROWS_PER_TASK = 100_000
"""Areas with at most this many features are not split into multiple files just to increase parallelism."""

_TARGET_AREA_COUNT = 2048
"""The default area size limit grows for layers that would need more areas, since every manifest lists all of them."""


@dataclass(frozen=True, eq=False, kw_only=True)
class StoredLayer(Layer):
    """A layer read from a store version, optionally restricted to some ``areas``."""

    version: Version
    areas: Collection[str] | None = None

    @staticmethod
    def as_of(version: Version, areas: Collection[str] | None) -> "StoredLayer":
        """Read the given areas of a version's layer, or the whole layer if ``areas`` is None."""
        return StoredLayer(
            version.read(LAYER, areas),
            version.notes["srid"],
            version=version,
            areas=areas,
        )

    @cached_property
    def division(self) -> AreaPartitioning | None:
        """The layer's area partitioning, or None if it is unpartitioned."""
        return get_area_partitioning(self.version.notes)

    @property
    def is_outgrown(self) -> bool:
        """Whether the next update should partition the layer by area."""
        return (
            self.division is None and self.version.notes["features"] > FEATURES_PER_AREA
        )

    def last_oid(self) -> int:
        return self.version.notes["last_oid"]

    def around(self, points: DataFrame, radius: float, metric: DistanceMetric) -> Layer:
        if self.division is None or metric != self.metric:
            return self
        area_bounds_df = (
            points.where("x IS NOT NULL")
            .groupBy(*to_aliased_columns(area=self.division.label(XY)))
            .agg(*to_aliased_columns(**BBOX_AGGREGATES))
        )
        return self.touching(
            box
            for _, *bounds in area_bounds_df.collect()
            for box in Box(*bounds).widened(radius, self.srid)
        )

    def touching(self, boxes: Iterable[Box]) -> Layer:
        if self.division is None:
            return self
        boxes = list(boxes)
        labels = self.version.partitions(LAYER) - {UNLOCATED_AREA}
        candidate_areas = (
            labels if self.areas is None else labels.intersection(self.areas)
        )
        pruned = self.as_of(self.version, self.division.reached(boxes, candidate_areas))
        can_push_down = len(boxes) <= _MAX_BOXES_PER_FILTER
        return (
            replace(pruned, features=pruned.features.where(in_any_box(boxes, GEOM)))
            if can_push_down
            else pruned
        )

    def patched(self, merged: MergeResult) -> Change:
        """Build the change that applies a merge result to this layer, rewriting as few files as possible."""
        partitioning = self.division
        has_updates = merged.edits.updates is not None
        has_inserts = merged.edits.inserts is not None
        if partitioning is not None:
            updated_areas_df = merged.changed.where(
                f"oid <= {self.last_oid()}L"
            ).selectExpr(partitioning.label(GEOM))
            areas_to_rewrite = (
                {area for (area,) in updated_areas_df.distinct().collect()}
                if has_updates
                else set()
            )
            if has_inserts and isinstance(partitioning, AreaTree):
                partitioning, split_areas = self._making_room(
                    partitioning, merged.edits.inserts.select("oid", "x", "y")
                )
                areas_to_rewrite |= split_areas
            change = self._patch(
                merged.edited(self.version.read(LAYER, areas_to_rewrite)),
                partitioning,
                replaces=areas_to_rewrite,
            )
        elif has_updates and self.is_outgrown:
            return overwrite_layer(
                merged.layer, _default_area_tree(self.version.notes["features"])
            )
        else:
            change = self._patch(
                merged.layer.features if has_updates else merged.changed,
                None,
                replace_all=has_updates,
            )
        return (
            change.noting(**{POINTS_METADATA_KEY: uuid.uuid4().hex})
            if has_inserts
            else change
        )

    def _making_room(
        self, tree: AreaTree, points: DataFrame
    ) -> tuple[AreaTree, set[str]]:
        """Return the tree rebalanced to include ``points``, and the labels of the areas that had to be split."""
        updated_tree = tree.counting(points)
        return (
            updated_tree.balanced(
                self.as_of(self.version, updated_tree.overfull).points().union(points)
            ),
            updated_tree.overfull,
        )

    def _patch(
        self,
        features: DataFrame,
        partitioning: AreaPartitioning | None,
        **overwrite_options,
    ) -> Change:
        insert_count_expr = f"count_if(oid > {self.last_oid()}L)"
        write, observation = _build_write(
            Layer(features, self.srid),
            partitioning,
            features=f"{self.version.notes['features']}L + {insert_count_expr}",
            last_oid=f"greatest(max(oid), {self.last_oid()}L)",
        )
        metadata = partitioning.notes if partitioning else {}
        return Change(
            {LAYER: replace(write, **overwrite_options)},
            metadata,
            late_notes=lambda: observation.get,
        )


def publish_layer(
    store: TableStore,
    layer: Layer,
    area_side: float | None = None,
    area_limit: int | None = None,
) -> Version:
    """Publish a full layer as the store's next version. Area and radius queries can skip unrelated data.

    :param area_side: partition by a square grid with this cell size, in coordinate units.
    :param area_limit: alternatively, partition into areas of at most this many features, now and after every load,
        regardless of spatial skew. Only features that share a single point, or have no location, can exceed the limit.
    """
    if area_side is not None and area_limit is not None:
        raise ValueError("a layer is divided either by a side or by a limit")
    partitioning = (
        SquareGrid(area_side)
        if area_side
        else None if area_limit is None else AreaTree(area_limit)
    )
    return store.update(lambda _: overwrite_layer(layer, partitioning))


def store_with_layer(path: str | None, initial_layer: Layer) -> TableStore:
    """Open the store at ``path``, or a new one in the shared folder, and write ``initial_layer`` if it has no layer."""
    store = TableStore.at(initial_layer.features.sparkSession, path)
    store.update(lambda base: None if LAYER in base else overwrite_layer(initial_layer))
    return store


def read_layer(version: Version, area: str | None = None) -> StoredLayer:
    """Read the stored layer, or a single area with a label such as ``-2:0`` if it is partitioned by area."""
    return StoredLayer.as_of(version, None if area is None else [area])


def ensure_partitioned_by_area(layer: Layer) -> Layer:
    """Prepare a layer for many small spatial queries. A large unpartitioned layer is copied to the shared folder."""
    if (isinstance(layer, StoredLayer) and layer.division) or (
        feature_count := layer.features.count()
    ) <= FEATURES_PER_AREA:
        return layer
    store = TableStore.at(layer.features.sparkSession, None)
    return read_layer(
        store.update(
            lambda _: overwrite_layer(layer, _default_area_tree(feature_count))
        )
    )


def overwrite_layer(
    layer: Layer, partitioning: AreaPartitioning | None = None
) -> Change:
    """Build the change that overwrites the stored layer. An ``AreaTree`` is first rebalanced to fit the layer."""
    if isinstance(partitioning, AreaTree):
        partitioning = partitioning.counting(layer.points()).balanced(layer.points())
    write, observation = _build_write(
        layer,
        partitioning,
        features="count(*)",
        last_oid="bigint(coalesce(max(oid), 0))",
    )
    area_metadata = (
        partitioning.notes if partitioning else {"area_side": None, "area_tree": None}
    )
    metadata = {
        "srid": layer.srid,
        **area_metadata,
        POINTS_METADATA_KEY: uuid.uuid4().hex,
    }
    return Change(
        {LAYER: replace(write, replace_all=True)},
        metadata,
        late_notes=lambda: observation.get,
    )


def area_label(layer: Layer, partitioning: AreaPartitioning) -> Sql:
    """Return a SQL expression for a feature's area label."""
    return f"if({layer.is_located}, {partitioning.label(GEOM)}, '{UNLOCATED_AREA}')"


def _default_area_tree(feature_count: int) -> AreaTree:
    return AreaTree(max(FEATURES_PER_AREA, feature_count // _TARGET_AREA_COUNT))


def _build_write(
    layer: Layer, partitioning: AreaPartitioning | None, **metrics: Sql
) -> tuple[Write, Observation]:
    if partitioning is None:
        df, observation = watch(layer.features, **metrics)
        return Write(df), observation
    area_expr = area_label(layer, partitioning)
    if isinstance(partitioning, AreaTree):
        df, observation = watch(_repartition_by_area(layer, partitioning), **metrics)
        # The writer's sort can still resolve the Hilbert key, even though it is dropped from the stored columns.
        keyed_df = with_hilbert_key(
            df, partitioning.inside(GEOM, "_area"), "_key"
        ).drop("_area", "_key")
        return (
            Write(keyed_df, partition_by=area_expr, order=["_key", "oid"]),
            observation,
        )
    keyed_df = with_hilbert_key(
        layer.features.selectExpr("*", f"{area_expr} AS _area"),
        partitioning.inside(GEOM, "_area"),
        "_key",
    )
    # Including the oid lets a skewed area, or even a single skewed point, spread across many tasks.
    sort_cols = ["_area", "_key", "oid"]
    df, observation = watch(
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .drop(*sort_cols[:2]),
        **metrics,
    )
    # The Hilbert key is not stored, so the writer's own sort preserves the incoming row order instead.
    return (
        Write(df, partition_by=area_expr, order=[F.monotonically_increasing_id()]),
        observation,
    )


def _repartition_by_area(layer: Layer, tree: AreaTree) -> DataFrame:
    """Add each feature's area number as ``_area`` and repartition by it.

    An area is salted across several tasks if it is large, or if the layer has too few areas to keep the cluster busy.
    Area sizes come from the tree, because range partitioning would recompute all features in order to sample them.
    """
    df = layer.features.selectExpr(
        "*", f"if({layer.is_located}, int({tree.label(GEOM)}), NULL) AS _area"
    )
    target_rows = sum(extent.features for extent in tree.extents.values()) // (
        2 * max_concurrent_tasks(df)
    )
    rows_per_task = min(
        tree.limit, FEATURES_PER_AREA, max(target_rows, _MIN_ROWS_PER_TASK)
    )
    salt_count_expr = (
        f"coalesce({tree.parts('_area', rows_per_task)}, {get_shuffle_partitions(df)})"
    )
    return df.repartition("_area", F.expr(f"pmod(xxhash64(oid), {salt_count_expr})"))

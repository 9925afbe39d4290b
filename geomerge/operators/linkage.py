"""Single-linkage clustering: group points connected by any chain of edges, each no longer than a radius.

Point-to-point edges are never enumerated, since a dense region would have quadratically many. All points
in a grid cell whose diagonal is the radius are mutually connected, so each such cell is a *clique* with
a bounded number of neighbours. Connected components of the clique graph are computed per tile, and
components that cross a tile boundary are merged recursively on larger tiles.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geomerge.functions.geometry import XY
from geomerge.functions.metrics import FLOAT_MARGIN, Grid, DistanceMetric, length
from geomerge.functions.sql import Sql, double, to_aliased_columns
from geomerge.operators.box_search import SITE, BoxSearch, build_sites, bounding_box
from geomerge.operators.graphs import lowest_connected
from geomerge.operators.radius_join import near_pairs
from geomerge.plans.checkpoints import Measured, materialize, materialize_with_stats
from geomerge.plans.joins import cell_join, lookup

SMALL_CLIQUE_SIZE = 2048
"""Two cliques are compared point by point if either has at most this many points."""

_TILE_SIDE_IN_RADII = 64
_TILE_GROWTH_FACTOR = 16
_LINKS_AT_ONCE = 500_000


def clique_cell(radius: float, metric: DistanceMetric) -> Sql:
    """Return the grid cell of a row's ``x`` and ``y``, sized so that any two points in a cell are within ``radius``."""
    side = (metric.chord(radius) - FLOAT_MARGIN) / math.sqrt(len(metric.axes))
    coords = Grid(side).coordinates(metric.place(XY)) if side > 0 else list(XY)
    return f"struct({', '.join(f'{coord} AS along_{i}' for i, coord in enumerate(coords))})"


def with_linkage_groups(
    points: DataFrame,
    radius: float,
    metric: DistanceMetric,
    small_clique: int = SMALL_CLIQUE_SIZE,
) -> DataFrame:
    """Add ``group_oid``, the lowest ``oid`` of each row's group, to rows with a unique ``oid``, ``x`` and ``y``."""
    points_with_cell = points.selectExpr("*", f"{clique_cell(radius, metric)} AS _cell")
    bbox_aggs = bounding_box(metric.place(XY), metric)
    clique_aggs = to_aliased_columns(
        clique="min(oid)",
        x="min_by(x, oid)",
        y="min_by(y, oid)",
        size="count(*)",
        **bbox_aggs,
    )
    cliques = materialize_with_stats(
        points_with_cell.groupBy("_cell").agg(*clique_aggs)
    )
    members = lookup(
        points_with_cell, cliques.part("_cell", "clique"), ["_cell"], "inner"
    ).drop("_cell")

    edges = _find_clique_edges(
        cliques.part("clique", "x", "y", "size", *bbox_aggs),
        members,
        radius,
        metric,
        small_clique,
    )
    roots = _find_component_roots(
        edges, _TILE_SIDE_IN_RADII * (radius + FLOAT_MARGIN), metric
    )
    return lookup(
        members, roots.selectExpr("node AS clique", "root"), ["clique"]
    ).selectExpr(*points.columns, "coalesce(root, clique) AS group_oid")


def _find_clique_edges(
    cliques: Measured,
    members: DataFrame,
    radius: float,
    metric: DistanceMetric,
    small_clique: int,
) -> DataFrame:
    """Return edges ``a``, ``b`` between cliques that have points in range, with a position ``x``, ``y`` near both."""
    padded_radius = double(radius + FLOAT_MARGIN)

    def distance_to_other_bbox(low_prefix: str, high_prefix: str) -> Sql:
        return length(
            [
                f"greatest({low_prefix}{axis} - other.high_{axis}, other.low_{axis} - {high_prefix}{axis}, 0D)"
                for axis in metric.axes
            ]
        )

    candidate_pairs = materialize_with_stats(
        near_pairs(cliques.df, cliques, 3 * radius, metric)
        .where(
            f"(size, clique) > (other.size, other.clique) AND {distance_to_other_bbox('low_', 'high_')} <= {padded_radius}"
        )
        .selectExpr(
            "clique AS a",
            "other.clique AS b",
            "x",
            "y",
            f"distance <= {double(radius)} AS linked",
            "other",
        ),
        largest_in_doubt="coalesce(max(if(linked, 0, other.size)), 0)",
    )
    edges = candidate_pairs.df.where("linked").selectExpr("a", "b", "x", "y")
    if not candidate_pairs.figures["largest_in_doubt"]:
        return edges

    # Compare individual members when two cliques' bounding boxes are in range but their representative points are not.
    unresolved_pairs = candidate_pairs.df.where("NOT linked").selectExpr(
        "a", "b AS bucket", "other"
    )
    materialized_sites = materialize_with_stats(build_sites(members, metric, "clique"))
    sites = materialized_sites.df
    targets = sites.selectExpr("clique AS bucket", "site")
    source_sites = sites.selectExpr(
        "clique AS a", *(f"site.{name}" for name in ("x", "y", *metric.axes))
    )
    probes = lookup(source_sites, unresolved_pairs, ["a"], "inner", reused=True).where(
        f"{distance_to_other_bbox('', '')} <= {padded_radius}"
    )
    range_conditions = [
        f"{length([f'{axis} - site.{axis}' for axis in metric.axes])} <= {padded_radius}",
        f"{metric.distance(XY, SITE)} <= {double(radius)}",
    ]
    is_small = f"other.size <= {small_clique}"
    small_clique_probes = probes.where(is_small).selectExpr("*", "bucket AS _cell")
    targets_by_cell = targets.withColumnRenamed("bucket", "_other_cell")
    matches = cell_join(
        small_clique_probes,
        targets_by_cell,
        range_conditions,
        "left_semi",
        materialized_sites.size_bytes,
    ).selectExpr("a", "bucket", "x", "y")
    if candidate_pairs.figures["largest_in_doubt"] > small_clique:
        search = BoxSearch(
            targets.join(
                unresolved_pairs.where(f"NOT {is_small}"), "bucket", "left_semi"
            ),
            metric,
        )
        large_clique_probes = probes.where(f"NOT {is_small}").selectExpr(
            *matches.columns
        )
        matches = matches.union(
            search.closest(large_clique_probes, radius).selectExpr(*matches.columns)
        )
    return edges.union(
        matches.groupBy("a", "bucket").agg(
            *to_aliased_columns(x="min(x)", y="min_by(y, x)")
        )
    )


def _find_component_roots(
    edges: DataFrame, tile_side: float, metric: DistanceMetric
) -> DataFrame:
    """Return each ``node`` that has an edge, with the lowest node in its connected component as ``root``."""
    tile_components = materialize(
        edges.selectExpr(
            "a", "b", "x", "y", f"{Grid(tile_side).cell(metric.place(XY))} AS tile"
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            _make_union_find_task(_LINKS_AT_ONCE),
            "node bigint, root bigint, x double, y double",
        )
    )
    # A node on a tile boundary has a root in each adjacent tile, and these roots must be merged.
    nodes = materialize_with_stats(
        tile_components.groupBy("node").agg(
            *to_aliased_columns(
                root="min(root)", roots="collect_set(root)", near="min(struct(x, y))"
            )
        ),
        on_borders="count_if(size(roots) > 1)",
    )
    roots = nodes.df.selectExpr("node", "root")
    if not nodes.figures["on_borders"]:
        return roots
    cross_tile_edges = nodes.df.selectExpr(
        "root AS a", "explode(array_remove(roots, root)) AS b", "near.x", "near.y"
    )
    merged_roots = _find_component_roots(
        cross_tile_edges, tile_side * _TILE_GROWTH_FACTOR, metric
    ).selectExpr("node AS root", "root AS top")
    return lookup(roots, merged_roots, ["root"]).selectExpr(
        "node", "coalesce(top, root) AS root"
    )


def _make_union_find_task(
    flush_threshold: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that runs union-find on whole tiles.

    Once ``flush_threshold`` edges are buffered, the buffer is flushed at the next tile boundary.
    """

    def find_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst, x, y, _ = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, node_indices = np.unique(
            [src, dst], return_index=True, return_inverse=True
        )
        roots = nodes[lowest_connected(len(nodes), *node_indices.reshape(2, -1))]
        edge_indices = first_indices % len(src)
        return pa.record_batch(
            {"node": nodes, "root": roots, "x": x[edge_indices], "y": y[edge_indices]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in filter(len, batches):
            if edge_count >= flush_threshold:
                remaining_tile_rows = np.count_nonzero(
                    batch["tile"].to_numpy() == buffer[-1]["tile"][-1].as_py()
                )
                if remaining_tile_rows < len(batch):
                    yield find_components([*buffer, batch[:remaining_tile_rows]])
                    buffer = []
                    edge_count = 0
                    batch = batch[remaining_tile_rows:]
            buffer.append(batch)
            edge_count += len(batch)
        if buffer:
            yield find_components(buffer)

    return process_partition

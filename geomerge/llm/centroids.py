"""Subtree sums over a forest by centroid decomposition, in a number of steps that does not depend on tree depth.

A *component* is a connected part of a tree, identified by its root, ``top``. Its *centroid* is the deepest node whose
subtree contains more than half of the component. The centroid's subtree total is added to every node on the path from
the centroid to the root. Removing the centroid leaves components of at most half the size, which are processed
recursively.

A component too large for one task is split using joins, at a centroid estimated from a sample of its nodes. Sampling
affects only how balanced the split is. All other components are processed in memory, many per task.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from geomerge.functions.sql import to_aliased_columns
from geomerge.llm.tasks import Blocks, ship_package
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.joins import lookup
from geomerge.plans.partitions import get_shuffle_partitions

NODES_PER_TASK = 250_000

_SMALL_COMPONENT_NODES = 256
_CENTROID_SAMPLE_SIZE = 64


def with_subtree_sums(
    nodes_df: DataFrame,
    paths_df: DataFrame,
    value_cols: Sequence[str],
    nodes_per_task: int = NODES_PER_TASK,
) -> DataFrame:
    """Replace each bigint column in ``value_cols`` with its sum over the node and all of its descendants.

    :param nodes_df: a binary ``node``, its ``parent``, its ``depth``, its tree's root as ``top``, any one ``path``
        that passes through it, and other columns. ``top`` is dropped from the result.
    :param paths_df: materialized paths from a root, one row per step: ``path``, ``depth``, ``node`` and ``parent``.
    :param nodes_per_task: the maximum size of a component processed within a single task.
    """
    all_nodes = materialize_with_stats(nodes_df)
    num_partitions = get_shuffle_partitions(nodes_df)
    max_size = min(
        nodes_per_task, max(_SMALL_COMPONENT_NODES, all_nodes.rows // num_partitions)
    )
    pending_df = all_nodes.df.selectExpr(
        "*", *(f"0L AS added_{name}" for name in value_cols)
    )
    small_dfs = []
    while True:
        sizes_df = pending_df.groupBy("top").agg(
            *to_aliased_columns(size="count(*)", top_depth="min(depth)")
        )
        if not (
            large_components := materialize_with_stats(
                sizes_df.where(f"size > {max_size}")
            )
        ).rows:
            break
        with_size_df = lookup(pending_df, large_components, ["top"], reused=True)
        small_dfs.append(with_size_df.where("size IS NULL").drop("size", "top_depth"))
        pending_df = materialize(
            _split_at_centroids(
                with_size_df.where("size IS NOT NULL"), paths_df, value_cols
            )
        )

    output_schema = nodes_df.drop("top").schema

    def compute_block_sums(block: pa.Table) -> pa.Table:
        parent_idx = pc.index_in(block["parent"], block["node"].combine_chunks())
        parents = pc.if_else(
            pc.equal(block["node"], block["top"]), -1, parent_idx
        ).to_numpy()
        sums = _compute_local_subtree_sums(
            parents, np.column_stack([block[name].to_numpy() for name in value_cols])
        )
        totals = {
            name: local_sums + block[f"added_{name}"].to_numpy()
            for name, local_sums in zip(value_cols, sums.T)
        }
        return pa.table(
            {name: totals.get(name, block[name]) for name in output_schema.names}
        )

    ship_package(nodes_df.sparkSession)
    components_df = reduce(DataFrame.unionByName, small_dfs, pending_df).selectExpr(
        "*", "xxhash64(top) AS component"
    )
    blocks = Blocks(max(num_partitions, math.ceil(all_nodes.rows / nodes_per_task)))
    return blocks.group(components_df, "component").applyInArrow(
        compute_block_sums, output_schema
    )


def _split_at_centroids(
    nodes_df: DataFrame, paths_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Split each component once. Its centroid becomes a single-node component whose sums are final."""
    centroid_paths = materialize_with_stats(_find_centroid_paths(nodes_df, paths_df))
    centroids = materialize_with_stats(
        centroid_paths.df.groupBy("top").agg(
            *to_aliased_columns(parent="max_by(node, depth)")
        )
    )
    # A node is in the subtree of a centroid's child if its path passes through that child at or above the node.
    children_df = lookup(paths_df, centroids, ["parent"], "inner").selectExpr(
        "top", "path", "struct(node, depth) AS child"
    )
    with_centroid_df = lookup(
        nodes_df, centroids.df.selectExpr("top", "parent AS centroid"), ["top"]
    )
    assigned_df = materialize(
        lookup(with_centroid_df, children_df, ["top", "path"]).selectExpr(
            "* EXCEPT (child, centroid, size, top_depth)",
            "node = centroid AS is_centroid",
            "CASE WHEN node = centroid THEN node WHEN depth >= child.depth THEN child.node END AS new_top",
        )
    )
    sum_exprs = to_aliased_columns(
        **{f"below_{name}": f"sum({name})" for name in value_cols}
    )
    centroid_sums_df = (
        assigned_df.where("new_top IS NOT NULL").groupBy("top").agg(*sum_exprs)
    )
    increments_df = lookup(centroid_paths.df, centroid_sums_df, ["top"], "inner").drop(
        "top", "depth"
    )
    update_exprs = {name: f"if(is_centroid, 0, {name})" for name in value_cols}
    update_exprs |= {
        f"added_{name}": f"added_{name} + coalesce(below_{name}, 0)"
        for name in value_cols
    }
    return lookup(assigned_df, increments_df, ["node"]).selectExpr(
        f"* EXCEPT (top, new_top, is_centroid, {', '.join([*update_exprs, *(f'below_{name}' for name in value_cols)])})",
        "coalesce(new_top, top) AS top",
        *(f"{expr} AS {name}" for name, expr in update_exprs.items()),
    )


def _find_centroid_paths(nodes_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Return the nodes from each ``top`` to its centroid: those whose subtree has over half the component's sample."""
    sample_df = (
        nodes_df.where(
            f"node = top OR pmod(xxhash64(node), size) < {_CENTROID_SAMPLE_SIZE}"
        )
        .groupBy("top", "top_depth", "path")
        .agg(*to_aliased_columns(depths="collect_list(depth)"))
        .selectExpr(
            "*",
            "array_max(depths) AS deepest",
            "sum(size(depths)) OVER (PARTITION BY top) AS voters",
        )
    )
    return (
        lookup(paths_df, sample_df, ["path"], "inner")
        .where("depth BETWEEN top_depth AND deepest")
        .groupBy("top", "node", "depth", "voters")
        .agg(
            *to_aliased_columns(votes="sum(size(filter(depths, own -> own >= depth)))")
        )
        .where("2 * votes > voters")
        .select("top", "node", "depth")
    )


def _compute_local_subtree_sums(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the subtree sums of an in-memory forest. ``parents`` holds each node's parent index, or -1 for a root."""
    sums = np.zeros_like(values)
    rows = np.arange(len(parents))
    while len(rows):
        sizes = _compute_subtree_sizes(parents)
        roots = _find_roots(parents)
        on_centroid_path = 2 * sizes > sizes[roots]
        is_centroid = on_centroid_path.copy()
        is_centroid[parents[on_centroid_path & (parents >= 0)]] = False
        in_centroid_subtree = is_centroid[
            _find_roots(np.where(is_centroid, -1, parents))
        ]
        centroid_sums = np.zeros_like(values)
        np.add.at(
            centroid_sums, roots[in_centroid_subtree], values[in_centroid_subtree]
        )
        sums[rows[on_centroid_path]] += centroid_sums[roots[on_centroid_path]]

        keep_mask = ~is_centroid
        parents = np.where(
            (parents >= 0) & keep_mask[parents], np.cumsum(keep_mask)[parents] - 1, -1
        )
        parents = parents[keep_mask]
        rows = rows[keep_mask]
        values = values[keep_mask]
    return sums


def _compute_subtree_sizes(ancestors: np.ndarray) -> np.ndarray:
    sizes = np.ones(len(ancestors))
    while (has_ancestor := ancestors >= 0).any():
        sizes = sizes + np.bincount(
            ancestors[has_ancestor], sizes[has_ancestor], len(ancestors)
        )
        ancestors = np.where(has_ancestor, ancestors[ancestors], -1)
    return sizes


def _find_roots(parents: np.ndarray) -> np.ndarray:
    roots = np.where(parents >= 0, parents, np.arange(len(parents)))
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    return roots

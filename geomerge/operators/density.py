"""Exact density-based clustering (DBSCAN) of weighted positions that avoids enumerating all pairs in dense regions."""

from pyspark.sql import DataFrame

from geomerge.functions.geometry import to_resolution_units
from geomerge.functions.metrics import DistanceMetric
from geomerge.functions.sql import to_aliased_columns
from geomerge.operators.linkage import clique_cell, with_linkage_groups
from geomerge.operators.radius_join import near_pairs
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.joins import lookup
from geomerge.plans.windows import top_n_per_key


def find_density_clusters(
    positions: DataFrame, radius: float, min_weight: int, metric: DistanceMetric
) -> DataFrame:
    """Cluster distinct positions with a unique ``oid``, ``x``, ``y`` and a ``weight`` of at least 1.

    A position is *core* if the total weight within ``radius`` of it is at least ``min_weight``. Core positions
    in range of each other share a cluster, and any other position is assigned to its nearest core in range.

    :return: ``oid``, ``weight``, ``is_core`` and ``cluster_oid``, the cluster's lowest core oid or null for noise.
    """
    positions_with_cell = materialize_with_stats(
        positions.selectExpr(
            "oid", "x", "y", "weight", f"{clique_cell(radius, metric)} AS _cell"
        )
    )
    cliques_df = positions_with_cell.df.groupBy("_cell").agg(
        *to_aliased_columns(is_core=f"sum(weight) >= {min_weight}")
    )
    flagged_df = lookup(positions_with_cell.df, cliques_df, ["_cell"], "inner")

    # Every position in a clique that reaches ``min_weight`` is core. Only the remaining cliques, which have few
    # positions, need a neighbour search, and ``min_weight`` neighbours are always enough to reach the threshold.
    pairs_df = near_pairs(
        flagged_df.where("NOT is_core").drop("_cell", "is_core"),
        positions_with_cell.part("oid", "x", "y", "weight"),
        radius,
        metric,
    )
    neighbourhoods_df = (
        top_n_per_key(pairs_df, ["oid"], ["other.oid"], min_weight)
        .groupBy("oid", "x", "y", "weight")
        .agg(
            *to_aliased_columns(
                is_core=f"sum(other.weight) >= {min_weight}",
                neighbours=f"collect_list(struct({to_resolution_units('distance')} AS steps, other.oid AS neighbour))",
            )
        )
    )
    labelled_df = materialize(
        neighbourhoods_df.unionByName(
            flagged_df.where("is_core").drop("_cell"), allowMissingColumns=True
        )
    )

    core_df = materialize(
        with_linkage_groups(
            labelled_df.where("is_core").selectExpr("oid", "x", "y", "weight"),
            radius,
            metric,
        )
    )
    non_core_df = (
        labelled_df.where("NOT is_core")
        .selectExpr("oid", "weight", "inline(neighbours)")
        .join(core_df.selectExpr("oid AS neighbour", "group_oid"), "neighbour", "left")
        .groupBy("oid", "weight")
        .agg(
            *to_aliased_columns(
                is_core="false",
                cluster_oid="min_by(group_oid, nvl2(group_oid, struct(steps, neighbour), NULL))",
            )
        )
    )
    return core_df.selectExpr(
        "oid", "weight", "true AS is_core", "group_oid AS cluster_oid"
    ).union(non_core_df)

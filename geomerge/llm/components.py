"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomerge.llm.tasks import ship_package
from geomerge.operators.graphs import lowest_connected
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.joins import lookup

EDGES_PER_TASK = 500_000
"""The average number of edges per task. A task buffers at most twice as many, plus one Arrow batch."""


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return every ``node`` that is connected to a lower id, with the lowest id in its component as ``parent``.

    Each iteration partitions the edges by their higher endpoint, so a root with many children causes no skew. Each
    task contracts its edges into stars centred on the lowest local nodes, and pointer jumping then redirects every
    edge to its grandparent. This halves each chain, so the number of iterations is logarithmic in the chain length.

    :param edges_df: pairs of ``node`` and a lower ``parent``.
    """

    def contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        ids, endpoints = np.unique(
            [table["node"].to_numpy(), table["parent"].to_numpy()], return_inverse=True
        )
        roots = ids[lowest_connected(len(ids), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            {"node": ids[ids != roots], "parent": roots[ids != roots]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= 2 * edges_per_task:
                yield contract_to_stars(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield contract_to_stars(buffer)

    ship_package(edges_df.sparkSession)
    graph = materialize_with_stats(edges_df.select("node", "parent").distinct())
    while graph.rows:
        partitioned_df = graph.df.select("node", "parent").repartition(
            math.ceil(graph.rows / edges_per_task), "node"
        )
        sorted_df = partitioned_df.sortWithinPartitions("node", "parent")
        forest_df = materialize(
            sorted_df.mapInArrow(
                contract_partition, "node bigint, parent bigint"
            ).distinct()
        )
        parents = materialize_with_stats(
            forest_df.groupBy(F.col("node").alias("parent")).agg(
                F.min("parent").alias("grandparent")
            )
        )
        reparented_df = lookup(forest_df, parents, ["parent"]).select(
            "node",
            F.coalesce("grandparent", "parent").alias("parent"),
            F.col("grandparent").isNotNull().alias("moved"),
        )
        graph = materialize_with_stats(reparented_df, any_moved="bool_or(moved)")
        if graph.rows == parents.rows and not graph.figures["any_moved"]:
            break
    return graph.df.select("node", "parent")

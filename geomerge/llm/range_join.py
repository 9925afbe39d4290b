"""Find near-duplicate embeddings with an exact range join on the unit sphere.

Each vector's *home cell* is the Voronoi cell of its nearest pivot. If two vectors in different cells are within
distance r, the cell boundary passes between them, so by the triangle inequality one of them is within r / 2 of it.
A vector is replicated only to the cells whose boundary is that close. Cells are joined independently, with large cells
split into tiles, and a pair found in both of its cells is counted only in the one with the lower id.

The speedup depends on the data. Clustered vectors are replicated to few cells. Vectors spread uniformly over many
dimensions are close to almost every boundary, so the cost approaches that of a cross join, as for any exact method.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomerge.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_weight,
)
from geomerge.llm.links import (
    classes,
    compare_tiles,
    assign_tiles,
    deduplicate_to_nodes,
)
from geomerge.llm.tasks import column, ship_package
from geomerge.plans.checkpoints import Measured, materialize, materialize_with_stats

CELL_ROWS = 4096
"""The average number of vectors per home cell, until ``MAX_PIVOTS`` is reached. A tile holds up to twice as many."""

MAX_PIVOTS = 2048
"""Limits the size of the broadcast data: the pivots and two numbers per cell."""

_MIN_PIVOTS = 8
_MAX_CELLS_PER_BATCH = 2**21
_FLOAT_TOLERANCE = 1e-6


def cosine_range_join(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    cell_rows: int = CELL_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link all pairs of vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id``
    (the lowest id in its connected component) and ``kept``, which is true for that lowest id.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never linked. Neither are
    vectors of different lengths. Identical valid vectors are always linked. Rows with a null id are dropped, and rows
    that share an id are deduplicated by keeping the vector with the highest digest. Empty input produces no rows.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    input_df = vectors.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    if dict(input_df.dtypes)["vector"] != "array<float>":
        input_df = input_df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    digest = F.when(
        is_finite & F.exists("vector", lambda x: x != 0),
        F.unhex(F.md5(F.col("vector").cast("string"))),
    )
    max_by_digest = F.max(F.struct(digest.alias("digest"), "vector")).alias("chosen")
    items = materialize(
        input_df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(max_by_digest)
        .select("id", "chosen.*")
    )
    nodes = materialize_with_stats(deduplicate_to_nodes(items, "vector"))

    assignments = materialize(
        _assign_cells(
            nodes.df, _sample_pivots(nodes, cell_rows), math.sqrt(2 - 2 * threshold)
        )
    )
    tiled = _assign_cell_tiles(assignments, cell_rows)
    tile_results = compare_tiles(
        tiled,
        ["cell", "length"],
        lambda left, right: _find_similar_pairs(left, right, threshold),
    )
    return classes(items.drop("vector"), nodes.df, tile_results).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _sample_pivots(nodes: Measured, cell_rows: int) -> np.ndarray:
    """Sample pseudo-random vectors as pivots. The choice affects the join's performance but not its result."""
    num_pivots = min(max(math.ceil(nodes.rows / cell_rows), _MIN_PIVOTS), MAX_PIVOTS)
    sample = (
        nodes.df.orderBy("digest")
        .limit(num_pivots)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    return _to_unit_vectors(sample, max(sample.value_lengths().to_pylist(), default=1))


def _assign_cells(nodes: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Add each node's ``home`` cell and ``visits``, the other cells it is replicated to."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = broadcast_pivots.value
        # The distance from x to the boundary between pivots p and q is x . (p - q) / |p - q|.
        margins = (radius / 2 + _FLOAT_TOLERANCE) * (
            np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0)) + _FLOAT_TOLERANCE
        )
        for batch in batches:
            for rows in iter_slices_by_weight(
                np.full(len(batch), len(centres)), _MAX_CELLS_PER_BATCH
            ):
                similarities = (
                    _to_unit_vectors(batch["vector"][rows], centres.shape[1])
                    @ centres.T
                )
                home = similarities.argmax(axis=1)
                is_replicated = (
                    similarities.max(axis=1, keepdims=True) - similarities
                    <= margins[home]
                )
                is_replicated[np.arange(len(home)), home] = False
                replica_cells = to_list_array(
                    np.nonzero(is_replicated)[1].astype(np.int32),
                    lengths_to_offsets(is_replicated.sum(axis=1)),
                )
                yield batch[rows].append_column(
                    "home", pa.array(home, pa.int32())
                ).append_column("visits", replica_cells)

    ship_package(nodes.sparkSession)
    schema = f"node bigint, copies bigint, vector {dict(nodes.dtypes)['vector']}, home int, visits array<int>"
    return nodes.select("node", "copies", "vector").mapInArrow(assign_batches, schema)


def _assign_cell_tiles(assignments: DataFrame, cell_rows: int) -> DataFrame:
    """Assign every vector to a tile in each of its cells."""
    cell = F.explode(F.array_prepend("visits", F.col("home"))).alias("cell")
    is_home = F.col("cell") == F.col("home")
    members = assignments.select("*", F.size("vector").alias("length"), cell)
    members = members.withColumn("visits", F.when(is_home, F.col("visits")))
    home_tiles = (
        F.ceil(F.count_if(is_home) / (2 * cell_rows)).cast("int").alias("home_tiles")
    )
    replica_tiles = (
        F.ceil(F.count_if(~is_home) / (2 * cell_rows)).cast("int").alias("guest_tiles")
    )
    tile_counts = members.groupBy("cell").agg(home_tiles, replica_tiles)
    return assign_tiles(members.join(F.broadcast(tile_counts), "cell"), is_home)


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    """Return a mask of the links between home rows and other rows, excluding those also found in a lower cell."""
    is_linked = _meets_cosine_threshold(
        left["vector"].chunk(0), right["vector"].chunk(0), threshold
    )
    if is_linked.any():
        replica_cells, offsets = flatten_list_array(left["visits"].chunk(0))
        in_lower_cell = np.zeros((len(left), MAX_PIVOTS), bool)
        in_lower_cell[
            np.repeat(np.arange(len(left)), np.diff(offsets)), replica_cells
        ] = (replica_cells < left["cell"][0].as_py())
        is_linked &= ~in_lower_cell.take(right["home"].to_numpy(), axis=1)
    return is_linked


def _meets_cosine_threshold(
    left: pa.Array, right: pa.Array, threshold: float
) -> np.ndarray:
    """Test all pairs against the threshold in single precision, rechecking borderline pairs in double precision."""
    a, b = (
        _rescale_vectors(*flatten_list_array(vectors)).reshape(len(vectors), -1)
        for vectors in (left, right)
    )
    a_norms = np.linalg.norm(a, axis=1)
    b_norms = np.linalg.norm(b, axis=1)
    cosines = (a / a_norms[:, None]).astype(np.float32) @ (b / b_norms[:, None]).astype(
        np.float32
    ).T
    error_bound = (a.shape[1] + 8) * float(np.finfo(np.float32).eps)

    is_match = cosines >= threshold - error_bound
    candidates = np.flatnonzero(is_match)
    borderline = candidates[cosines.ravel()[candidates] < threshold + error_bound]
    for chunk in iter_slices_by_weight(
        np.full(len(borderline), a.shape[1]), _MAX_CELLS_PER_BATCH
    ):
        i, j = np.divmod(borderline[chunk], len(b))
        is_match[i, j] = (a[i] * b[j]).sum(axis=1) / (
            a_norms[i] * b_norms[j]
        ) >= threshold
    return is_match


def _rescale_vectors(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that its squares neither overflow nor underflow."""
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values.astype(np.float64), np.repeat(-exponents, np.diff(offsets)))


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Normalize vectors, then zero-pad or truncate them to ``width``, which never increases pairwise distances."""
    values, offsets = flatten_list_array(vectors)
    values = _rescale_vectors(values, offsets)
    lengths = np.diff(offsets)
    normalized = values / np.repeat(
        np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = normalized[
        concat_ranges(offsets[:-1], np.minimum(lengths, width))
    ]
    return matrix

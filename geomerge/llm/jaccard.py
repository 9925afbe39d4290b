"""Exact Jaccard similarity join of shingle sets, as a blocked sparse product of the incidence matrix and its transpose.

The matrix has one row per document and one column per shingle, so the product holds the intersection sizes. Prefix
and length filtering prune nearly all of it without computing it:

1. Columns are sorted by document frequency, rarest first. A column's *anchor* is the first document containing it.
2. Prefix filter: a row of size n needs an overlap of ``threshold * n`` to match, so two matching rows share a column
   in their prefixes, which exclude the last ``threshold * n - 1`` columns. Each row is assigned to the *block* of
   every anchor in its prefix. Boilerplate sorts last, so it forms no block unless documents contain little else.
3. Length filter: a row is dropped from a block if no other row in it has about ``threshold * n`` to
   ``n / threshold`` columns.
4. Each block, split into tiles if it is large, is multiplied with itself over all of its columns. A pair that occurs
   in several blocks is counted only in the one with the lowest anchor.

Counting every link is quadratic in a block's number of tiles. If only the connected components are needed, a large
block is first multiplied with one of its tiles, and the rows this connects are not compared with each other.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomerge.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    iter_slices_by_weight,
)
from geomerge.llm.components import connected_components
from geomerge.llm.links import (
    classes,
    compare_tiles,
    assign_tiles,
    deduplicate_to_nodes,
    get_tile_id,
)
from geomerge.llm.postings import PostingSpec
from geomerge.llm.tasks import (
    Blocks,
    materialize_and_clean_shuffles,
    map_text_batches,
    select_texts,
)
from geomerge.llm.words import Words
from geomerge.plans.checkpoints import Measured, materialize, materialize_with_stats
from geomerge.plans.joins import lookup
from geomerge.plans.partitions import get_shuffle_partitions

TILE_ROWS = 1024
"""Upper bound on the average rows per tile. Tiles are smaller if the corpus has fewer rows per shuffle partition."""

_SMALL_TILE_ROWS = 128
_MAX_TILE_ENTRIES = 1_000_000
_SMALL_BLOCK_TILES = 4
_CLASS_MARGIN = 1.01
_MAX_CELLS_PER_BATCH = 2**22
_DENSE_COLUMN_FRACTION = 1 / 256
_POSTING_DTYPE = np.dtype([("doc_id", np.int64)])

SparseRows = tuple[np.ndarray, np.ndarray]
"""A binary matrix in CSR form: the distinct column ids of each row, concatenated, and the row offsets."""


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    tile_rows: int = TILE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``n_links`` (the number of other documents linked directly)
    and ``component_id`` (the lowest id in the document's connected component).

    Words are split on ASCII whitespace, with A-Z lower-cased. A text of fewer than ``shingle_words`` words is a single
    shingle. Null texts and texts without words have no links. The threshold is inclusive. Rows with a null id are
    dropped. Rows with the same id are deduplicated by keeping the largest shingle set, with ties broken by the
    highest digest. Empty input gives empty output. Other columns are ignored. A task needs memory of a few tens of
    times the size of a single text.

    :param count_links: if false, ``n_links`` is omitted, which makes huge clusters of near-duplicates far cheaper.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(docs, id_column, text_column).where("doc_id IS NOT NULL")

    def compute_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = Words.of(batch["text"]).shingle_sets(shingle_words)
        digests = _digests(shingles, offsets)
        return pa.record_batch(
            {"id": batch["doc_id"], "n_shingles": np.diff(offsets), "digest": digests}
        )

    fingerprints = map_text_batches(
        texts, compute_fingerprints, "id bigint, n_shingles bigint, digest binary"
    )
    largest_set = F.max(F.struct("n_shingles", "digest")).alias("set")
    items = materialize(
        fingerprints.groupBy("id").agg(largest_set).select("id", "set.*")
    )
    deduplicated = materialize_with_stats(deduplicate_to_nodes(items, "n_shingles"))
    nodes = deduplicated.df
    tile_rows = min(
        tile_rows,
        max(_SMALL_TILE_ROWS, deduplicated.rows // get_shuffle_partitions(docs)),
    )

    def compare(tiled: DataFrame) -> DataFrame:
        return compare_tiles(
            tiled,
            ["anchor"],
            lambda left, right: _find_similar_pairs(left, right, min_similarity),
        )

    block_assignments = _assign_blocks(
        _generate_anchors(texts, nodes, shingle_words, min_similarity),
        threshold,
        tile_rows,
    )
    assigned_nodes = materialize_with_stats(
        nodes.join(block_assignments, "node"),
        most_tiles="coalesce(max(array_max(places.tiles)), 0)",
    )
    matrix_rows = _with_shingles(assigned_nodes, texts, shingle_words)
    if count_links or assigned_nodes.figures["most_tiles"] <= _SMALL_BLOCK_TILES:
        links = compare(_assign_block_tiles(matrix_rows))
    else:
        links = _find_connecting_links(
            _assign_block_tiles(materialize_and_clean_shuffles(matrix_rows)),
            compare,
            tile_rows,
        )
    components = classes(items, nodes, links)
    return components.selectExpr(
        "id AS doc_id", "n_shingles", *["n_links"] * count_links, "component_id"
    )


def sparse_product(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``.

    Frequent columns are multiplied as dense panels. Each remaining column increments the count of its row pairs.
    """
    height = len(left[1]) - 1
    width = len(right[1]) - 1
    left_columns, left_rows, *left_runs = left_index = _to_column_index(left)
    right_columns, right_rows, *right_runs = (
        left_index if right is left else _to_column_index(right)
    )
    _, shared_in_left, shared_in_right = np.intersect1d(
        left_columns, right_columns, assume_unique=True, return_indices=True
    )
    left_starts, left_counts = (values[shared_in_left] for values in left_runs)
    right_starts, right_counts = (values[shared_in_right] for values in right_runs)
    pair_counts = left_counts * right_counts
    is_dense = pair_counts > max(
        _DENSE_COLUMN_FRACTION * height * width, (height + width) / 16
    )

    overlaps = np.zeros((height, width), np.int64)
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense)
    for batch in iter_slices_by_weight(
        np.full(len(dense_columns), height + width), _MAX_CELLS_PER_BATCH
    ):
        columns = dense_columns[batch]
        left_panel = _build_dense_panel(
            left_rows, left_starts[columns], left_counts[columns], height
        )
        right_panel = _build_dense_panel(
            right_rows, right_starts[columns], right_counts[columns], width
        )
        overlaps += (left_panel.T @ right_panel).astype(np.int64)
    for batch in iter_slices_by_weight(
        pair_counts[sparse_columns], _MAX_CELLS_PER_BATCH
    ):
        columns = sparse_columns[batch]
        entry_columns = np.repeat(columns, left_counts[columns])
        i = np.repeat(
            left_rows[concat_ranges(left_starts[columns], left_counts[columns])],
            right_counts[entry_columns],
        )
        j = right_rows[
            concat_ranges(right_starts[entry_columns], right_counts[entry_columns])
        ]
        overlaps += np.bincount(i * width + j, minlength=height * width).reshape(
            height, width
        )
    return overlaps


def _generate_anchors(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return one row per ``node`` and ``anchor`` of its prefix columns, with the node's ``n_shingles``."""

    def build_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = Words.of(batch["text"]).shingle_sets(shingle_words)
        return shingles, np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets)).view(
            _POSTING_DTYPE
        )

    blocks = Blocks.sized_for(texts)
    posting_spec = PostingSpec(_POSTING_DTYPE, build_postings, blocks)

    def select_prefix_anchors(packed_postings: pa.Table, sizes: pa.Table) -> pa.Table:
        postings = posting_spec.unpack(packed_postings)
        key_columns = {
            "node": postings["own"]["doc_id"],
            "frequency": postings["frequency"],
            "anchor": postings["first"]["doc_id"],
        }
        # Columns with the same frequency and anchor sort together and map to the same block, so they can be grouped.
        sorted_counts = (
            pa.table(
                {
                    name: np.ascontiguousarray(values)
                    for name, values in key_columns.items()
                }
            )
            .group_by(list(key_columns), use_threads=False)
            .aggregate([([], "count_all")])
            .join(
                sizes.select(["node", "n_shingles"]),
                "node",
                join_type="inner",
                use_threads=False,
            )
            .sort_by([(name, "ascending") for name in key_columns])
        )
        starts, lengths = find_runs(sorted_counts["node"].to_numpy())
        offsets = lengths_to_offsets(sorted_counts["count_all"].to_numpy())
        suffix_sizes = np.repeat(offsets[starts + lengths], lengths) - offsets[:-1]
        in_prefix = (
            suffix_sizes * min_similarity.denominator
            >= sorted_counts["n_shingles"].to_numpy() * min_similarity.numerator
        )
        return (
            sorted_counts.filter(in_prefix)
            .group_by(["node", "n_shingles", "anchor"], use_threads=False)
            .aggregate([])
        )

    sizes = blocks.group(nodes.select("node", "n_shingles"), "node")
    cogrouped = posting_spec.shared(texts).cogroup(sizes)
    return materialize_and_clean_shuffles(
        cogrouped.applyInArrow(
            select_prefix_anchors, "node bigint, n_shingles bigint, anchor bigint"
        )
    )


def _assign_blocks(anchors: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return each ``node`` that passes the length filter, with ``places``: its blocks' anchors and tile counts."""
    # Any two sizes that can meet the threshold fall in the same or adjacent size classes.
    with_size_class = anchors.withColumn(
        "size_class", F.floor(F.log(_CLASS_MARGIN / threshold, "n_shingles"))
    )
    totals = with_size_class.groupBy("anchor", "size_class").agg(
        F.count("*").alias("rows"), F.sum("n_shingles").alias("ones")
    )
    block_window = Window.partitionBy("anchor")
    candidate_classes = (
        totals.withColumn(
            "company",
            F.sum("rows").over(block_window.orderBy("size_class").rangeBetween(-1, 1)),
        )
        .where("company > 1")
        .withColumn(
            "tiles",
            _count_tiles(
                F.sum("rows").over(block_window),
                F.sum("ones").over(block_window),
                tile_rows,
            ),
        )
    )
    members = lookup(
        with_size_class,
        candidate_classes.drop("company", "ones"),
        ["anchor", "size_class"],
        "inner",
        counts="rows",
    )
    return members.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("anchor", "tiles"))).alias("places")
    )


def _count_tiles(num_rows: Column, num_nonzeros: Column, tile_rows: int) -> Column:
    """Return the number of tiles needed for the given numbers of matrix rows and nonzero entries."""
    return F.ceil(
        F.greatest(num_rows / tile_rows, num_nonzeros / _MAX_TILE_ENTRIES)
    ).cast("int")


def _assign_block_tiles(matrix_rows: DataFrame) -> DataFrame:
    """Assign each row to one tile in each of its blocks, with all tiles of that block as ``partners``."""
    members = matrix_rows.select(
        "node",
        "copies",
        "shingles",
        F.col("places.anchor").alias("anchors"),
        F.inline("places"),
    )
    return members.withColumns(
        {
            "tile": get_tile_id(F.col("tiles")),
            "partners": F.sequence(F.lit(0), F.col("tiles") - 1),
        }
    )


def _find_connecting_links(
    members: DataFrame, compare: Callable[[DataFrame], DataFrame], tile_rows: int
) -> DataFrame:
    """Find enough links to connect all similar rows, skipping most pairs in each large block's largest component."""
    is_large = F.col("tiles") > _SMALL_BLOCK_TILES
    partners = F.when(
        is_large & (F.col("tile") > 0), F.array(F.lit(0), "tile")
    ).otherwise(F.col("partners"))
    initial_links = materialize_and_clean_shuffles(
        compare(members.withColumn("partners", partners))
    )

    large_blocks = members.where(is_large).join(
        connected_components(initial_links.where("parent < node")), "node", "left"
    )
    large_blocks = materialize_and_clean_shuffles(
        large_blocks.withColumn("parent", F.coalesce("parent", "node"))
    )
    component_sizes = large_blocks.groupBy("anchor", "parent").count()
    largest_components = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "parent"))["parent"].alias("largest")
    )
    with_largest = lookup(large_blocks, largest_components, ["anchor"], reused=True)
    is_outside = F.col("parent") != F.col("largest")
    tile_counts = [
        _count_tiles(
            F.count_if(condition),
            F.sum(F.when(condition, F.size("shingles"))),
            tile_rows,
        ).alias(name)
        for name, condition in [
            ("home_tiles", is_outside),
            ("guest_tiles", ~is_outside),
        ]
    ]
    return initial_links.union(
        compare(
            assign_tiles(
                lookup(
                    with_largest,
                    with_largest.groupBy("anchor").agg(*tile_counts),
                    ["anchor"],
                ),
                is_outside,
            )
        )
    )


def _with_shingles(nodes: Measured, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Add each node's full shingle set, which is its row of the incidence matrix."""

    def add_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = Words.of(batch["text"]).shingle_sets(shingle_words)
        rows = batch.select(["node", "copies", "places"])
        rows = rows.append_column(
            "shingles", to_list_array(shingles.view(np.int64), offsets)
        )
        return rows.filter(pc.equal(_digests(shingles, offsets), batch["digest"]))

    node_texts = texts.withColumnRenamed("doc_id", "node").join(nodes.join_side, "node")
    schema = "node bigint, copies bigint, places array<struct<anchor: bigint, tiles: int>>, shingles array<bigint>"
    return map_text_batches(node_texts, add_shingles, schema)


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, min_similarity: Fraction
) -> np.ndarray:
    """Return a mask of the row pairs of two tiles that meet the threshold and share no block with a lower anchor."""

    def get_lower_anchors(tile: pa.Table) -> SparseRows:
        anchors, offsets = flatten_list_array(tile["anchors"].chunk(0))
        is_lower = anchors < tile["anchor"][0].as_py()
        return anchors[is_lower], lengths_to_offsets(is_lower)[offsets]

    left_sets = flatten_list_array(left["shingles"].chunk(0))
    right_sets = (
        left_sets if right is left else flatten_list_array(right["shingles"].chunk(0))
    )
    size_sums = np.add.outer(np.diff(left_sets[1]), np.diff(right_sets[1]))
    is_similar = (
        sparse_product(left_sets, right_sets)
        * (min_similarity.numerator + min_similarity.denominator)
        >= size_sums * min_similarity.numerator
    )
    left_anchors = get_lower_anchors(left)
    return (
        is_similar & (sparse_product(left_anchors, get_lower_anchors(right)) == 0)
        if len(left_anchors[0])
        else is_similar
    )


def _digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set, or null for an empty set."""
    sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(
        [xxhash.xxh3_128_digest(values) if len(values) else None for values in sets],
        pa.binary(),
    )


def _to_column_index(
    matrix: SparseRows,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index: the distinct columns, their concatenated row ids, and each column's start and count."""
    columns, offsets = matrix
    order = np.argsort(columns)
    starts, counts = find_runs(columns[order])
    return (
        columns[order[starts]],
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order],
        starts,
        counts,
    )


def _build_dense_panel(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    panel = np.zeros((len(starts), size), np.float32)
    panel[
        np.repeat(np.arange(len(starts)), counts), rows[concat_ranges(starts, counts)]
    ] = 1
    return panel

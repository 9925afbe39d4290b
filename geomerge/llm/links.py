"""Shared helpers for similarity joins: split groups into tiles, compare them, and cluster the linked items.

Identical items are deduplicated into one *node*, identified by their lowest id and weighted by their count. Each
pair of tiles is compared with matrix operations inside a task. Instead of matching pairs, the task emits one summary
row per linked node: the number of items it links to and the lowest node it is connected to within that comparison.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomerge.llm.components import connected_components
from geomerge.llm.tasks import materialize_and_clean_shuffles, ship_package
from geomerge.operators.graphs import lowest_connected
from geomerge.plans.joins import lookup
from geomerge.plans.partitions import spread

_CHUNK_ROWS = 1536
_LINK_SUMMARY_SCHEMA = pa.schema(
    {"node": pa.int64(), "parent": pa.int64(), "links": pa.int64()}
)


def deduplicate_to_nodes(items_df: DataFrame, *shared_cols: str) -> DataFrame:
    """Return one row per non-null ``digest`` with ``node`` (the lowest ``id``), ``copies`` and ``shared_cols``."""
    shared_aggs = [F.min(name).alias(name) for name in shared_cols]
    by_digest = items_df.where("digest IS NOT NULL").groupBy("digest")
    return by_digest.agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), *shared_aggs
    )


def get_tile_id(num_tiles: Column) -> Column:
    """Hash the row's ``node`` into one of ``num_tiles`` tiles."""
    return F.pmod(F.xxhash64("node"), num_tiles).cast("int")


def assign_tiles(members_df: DataFrame, is_home: Column) -> DataFrame:
    """Add ``tile`` and ``partners`` columns based on each group's ``home_tiles`` and ``guest_tiles`` counts.

    Rows where ``is_home`` is true are compared with the whole group. The rest (guests) are compared only with home rows.
    """
    num_home = F.col("home_tiles")
    num_guest = F.col("guest_tiles")
    tile = F.when(is_home, get_tile_id(num_home)).otherwise(
        num_home + get_tile_id(num_guest)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_home, num_home + num_guest).otherwise(num_home) - 1
    )
    return (
        members_df.where(num_home > 0)
        .withColumns({"tile": tile, "partners": partners})
        .drop("home_tiles", "guest_tiles")
    )


def compare_tiles(
    members_df: DataFrame,
    group_cols: Sequence[str],
    link_fn: Callable[[pa.Table, pa.Table], np.ndarray],
) -> DataFrame:
    """Compare each group's tiles pairwise, one task per pair, and return the link summaries.

    :param members_df: rows with ``group_cols``, ``node``, ``copies``, ``tile`` and ``partners`` (the tiles to compare
        that tile with, possibly including itself). Any other columns are passed through to ``link_fn``.
    :param link_fn: takes a chunk of rows from each tile and returns a matrix marking the linked pairs.
    """

    def compare_chunks(left: pa.Table, right: pa.Table) -> pa.Table:
        src, dst = np.divmod(np.flatnonzero(link_fn(left, right)), len(right))
        if left is right:
            return _summarize_links(left, src[src < dst], dst[src < dst])
        return _summarize_links(pa.concat_tables([left, right]), src, dst + len(left))

    def compare_tile_pair(rows: pa.Table) -> pa.Table:
        low, high = rows["low"][0], rows["high"][0]
        if low == high:
            chunk_pairs = combinations_with_replacement(_split_into_chunks(rows), 2)
        else:
            chunk_pairs = product(
                *(
                    _split_into_chunks(rows.filter(pc.equal(rows["tile"], tile)))
                    for tile in (low, high)
                )
            )
        return pa.concat_tables(
            [_LINK_SUMMARY_SCHEMA.empty_table(), *starmap(compare_chunks, chunk_pairs)]
        )

    ship_package(members_df.sparkSession)
    paired_df = members_df.withColumn("partner", F.explode("partners")).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    keys = [*group_cols, "low", "high"]
    by_tile_pair = spread(paired_df.drop("partners", "partner"), *keys).groupBy(*keys)
    return by_tile_pair.applyInArrow(
        compare_tile_pair, "node bigint, parent bigint, links bigint"
    )


def classes(
    items_df: DataFrame, nodes_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to items with ``id`` and ``digest``. Items with a null digest are singletons."""
    summaries_df = materialize_and_clean_shuffles(summaries_df)
    roots_df = connected_components(summaries_df.where("parent < node"))
    link_counts_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = (
        nodes_df.join(link_counts_df, "node", "left")
        .join(roots_df, "node", "left")
        .select(
            "digest",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("parent", "node").alias("component_id"),
        )
    )
    joined_df = lookup(
        items_df.where("digest IS NOT NULL"),
        components_df.where("n_links > 0"),
        ["digest"],
        counts="copies",
    )
    all_items_df = joined_df.unionByName(
        items_df.where("digest IS NULL"), allowMissingColumns=True
    )
    singleton_defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "id"),
    }
    return all_items_df.withColumns(singleton_defaults).drop("digest")


def _split_into_chunks(rows: pa.Table) -> list[pa.Table]:
    """Deduplicate rows by node and split them into chunks small enough for a pairwise matrix to fit in memory."""
    distinct = rows.take(
        np.unique(rows["node"].to_numpy(), return_index=True)[1]
    ).combine_chunks()
    return [
        distinct.slice(start, _CHUNK_ROWS)
        for start in range(0, len(distinct), _CHUNK_ROWS)
    ]


def _summarize_links(rows: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    links = (
        np.bincount(src, copies[dst], len(rows))
        + np.bincount(dst, copies[src], len(rows))
    ).astype(np.int64)
    order = np.argsort(nodes)
    rank = np.argsort(order)
    parents = nodes[order][lowest_connected(len(rows), rank[src], rank[dst])][rank]
    return pa.table(
        [nodes[links > 0], parents[links > 0], links[links > 0]], _LINK_SUMMARY_SCHEMA
    )

"""Build a trie of conversation prefixes and measure the savings from storing or attending to each prefix only once.

A prefix is identified by a 128-bit key derived from two running sums over hashes of its turns and their positions.
The sums can be carried across tasks, so even a very long conversation does not have to be read by a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from geomerge.functions.sql import Sql, to_aliased_columns
from geomerge.llm.centroids import NODES_PER_TASK, with_subtree_sums
from geomerge.llm.tasks import column
from geomerge.llm.turns import TurnColumns, in_order
from geomerge.plans.checkpoints import materialize
from geomerge.plans.joins import lookup
from geomerge.plans.windows import with_preceding_aggregates

_ROOT_NODE = "X''"
_PREFIX_HASH_TERMS = {
    f"sum_{seed}": f"CAST(xxhash64({seed}, index, digest) AS DECIMAL(20))"
    for seed in range(2)
}


@dataclass(frozen=True, eq=False)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's *members* are the conversations with that prefix."""

    nodes: DataFrame
    """``node``, ``parent``, ``depth``; ``conv_id`` and ``parent_conv_id``, the lowest member ids of the node and its
    parent; ``n_convs``, ``n_children``; and the subtree totals ``n_leaves`` and ``saved``, the size of all duplicate
    turns."""
    endings: DataFrame
    """Maps each ``conv_id`` to the ``node`` where it ends."""
    turns: DataFrame
    """The last ``role`` and ``text`` of each non-root ``node``. Together, the three tables reconstruct the input."""


def build_prefix_trie(
    conversations: DataFrame,
    columns: TurnColumns = TurnColumns(),
    *,
    ids: DataFrame | None = None,
    size: Sql = "octet_length(text)",
    nodes_per_task: int = NODES_PER_TASK,
) -> PrefixTrie:
    """Build the prefix trie of all conversations. Two turns are equal if their roles and full texts match.

    A null role or text is treated as empty. Null turn numbers sort first, ties are ordered by content, and a duplicate
    row counts as an additional turn. Rows with a null conversation id are dropped, and other columns are ignored.
    Texts and conversations can be any length. If there are no conversations, the trie has no nodes, not even a root.

    :param ids: a DataFrame with the conversation id column. Conversations in it that have no turns end at the root.
    :param size: a SQL expression over ``role`` and ``text`` for a turn's size. The default counts one token per byte.
    """
    turns = columns.of(conversations)
    indexed_turns = in_order(turns, f"bigint({size}) AS size")
    conv_ids = indexed_turns.where("index = 0").select("conv_id")
    if ids is not None:
        conv_ids = (
            conv_ids.union(ids.select(column(columns.conversation).cast("bigint")))
            .dropna()
            .distinct()
        )
    paths = materialize(_build_prefix_paths(indexed_turns, conv_ids))

    aggregates = to_aliased_columns(
        path="min(path)", n_convs="count(*)", saved="(count(*) - 1) * max(size)"
    )
    nodes = materialize(
        paths.groupBy("node", "parent", "depth", "digest").agg(*aggregates)
    )
    child_counts = nodes.groupBy(*to_aliased_columns(node="parent")).agg(
        *to_aliased_columns(n_children="count(*)")
    )
    with_child_counts = materialize(
        nodes.drop("digest")
        .join(child_counts.hint("merge"), "node", "left")
        .fillna(0, ["n_children"])
    )
    parents = with_child_counts.selectExpr(
        "node AS parent", "path AS parent_conv_id", "n_children AS siblings"
    )
    with_parents = lookup(
        with_child_counts, parents.where("siblings > 0"), ["parent"], counts="siblings"
    )

    forest = with_parents.selectExpr(
        "*", f"{_ROOT_NODE} AS top", "bigint(n_children = 0) AS n_leaves"
    )
    with_totals = with_subtree_sums(
        forest, paths.drop("digest", "size"), ["n_leaves", "saved"], nodes_per_task
    )
    node_columns = (
        "node",
        "parent",
        "depth",
        "path AS conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved",
    )
    turn_contents = turns.selectExpr(
        "conv_id AS path", "digest", "role", "text"
    ).dropDuplicates(["path", "digest"])
    return PrefixTrie(
        with_totals.selectExpr(*node_columns),
        paths.groupBy(*to_aliased_columns(conv_id="path")).agg(
            *to_aliased_columns(node="max_by(node, depth)")
        ),
        nodes.join(turn_contents, ["path", "digest"]).select("node", "role", "text"),
    )


def _build_prefix_paths(indexed_turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return one row per prefix of each conversation, including the root, with the conversation id as ``path``."""

    def build_node_key(sums: list[Sql]) -> Sql:
        return f"unhex(md5(concat_ws(':', {', '.join(sums)})))"

    prefixes = with_preceding_aggregates(
        indexed_turns, ["conv_id"], ["index"], totals=_PREFIX_HASH_TERMS
    ).selectExpr(
        "conv_id AS path",
        "index + 1 AS depth",
        f"{build_node_key([f'coalesce({name}, 0) + {term}' for name, term in _PREFIX_HASH_TERMS.items()])} AS node",
        f"if(index = 0, {_ROOT_NODE}, {build_node_key(list(_PREFIX_HASH_TERMS))}) AS parent",
        "digest",
        "size",
    )
    return prefixes.union(
        conv_ids.selectExpr("conv_id", "0", _ROOT_NODE, "NULL", "NULL", "0")
    )

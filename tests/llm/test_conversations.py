"""Test that repairs use the minimum-cost edit script and that the prefix trie matches a brute-force reference.

All chat turns in this module are synthetic.
"""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from geomerge.llm.alignment import cheapest_audit
from geomerge.llm.prefix_trie import build_prefix_trie
from geomerge.llm.repair import repair_conversations
from geomerge.llm.turns import TurnColumns
from tests.llm.conversations import (
    TURNS_SCHEMA,
    group_by_conversation,
    brute_force_repair,
    reference_trie,
)
from tests.support import make_df

FAULTS = {".": None, "b": "blank", "d": "duplicate", "t": "truncated"}


def conversation_patterns(max_turns: int):
    turns = st.lists(
        st.tuples(st.sampled_from("uaua?s"), st.sampled_from("...ttbd")),
        max_size=max_turns,
    )
    return turns.map(lambda pairs: ["".join(pair[i] for pair in pairs) for i in (0, 1)])


@given(conversation_patterns(7))
@settings(max_examples=300, deadline=None)
def test_alignment_matches_brute_force_edit_script(pattern):
    roles, faults = pattern
    expected = brute_force_repair(
        [(role, "") for role in roles], [FAULTS[fault] for fault in faults]
    )
    assert cheapest_audit(roles, faults) == expected[:2]


@given(conversation_patterns(120))
@settings(max_examples=300, deadline=None)
def test_audit_is_independent_of_band_cell_limit(pattern):
    assert cheapest_audit(*pattern) == cheapest_audit(*pattern, band_cells=0)


def test_repairs_very_long_conversation_in_full(spark):
    turn_exprs = (
        "7 AS chat",
        "id AS step",
        "if(id % 2 = 0, 'user', 'assistant') AS who",
        "id || '.' AS `a.b`",
    )
    turns_df = spark.range(60_000).where("id % 100 <> 51").selectExpr(*turn_exprs)
    repair = repair_conversations(turns_df, TurnColumns("chat", "step", "who", "a.b"))
    assert repair.reports.collect() == [
        (7, 600, 0, 0, 0, 600, 1800, ("K" * 51 + "I" + "K" * 48) * 600)
    ]
    is_restored = "if(edit = 'I', text = '' AND role = 'assistant', text = turn || '.' AND source_turn = turn)"
    assert repair.turns.selectExpr("count(*)", f"count_if({is_restored})").first() == (
        60_000,
        60_000,
    )


def test_deep_trie_is_evenly_partitioned_and_reconstructs_conversations(spark):
    rows = [
        (conv_id, turn, "user", f"{turn}é")
        for conv_id in range(40)
        for turn in range(5 * conv_id)
    ]
    rows += [
        (conv_id, 1000 + turn, "assistant", str(conv_id))
        for conv_id in range(40)
        for turn in range(conv_id % 7)
    ]
    conversations = group_by_conversation(rows)
    trie = build_prefix_trie(make_df(spark, rows, TURNS_SCHEMA), nodes_per_task=50)
    nodes = {
        row.node: row
        for row in trie.nodes.selectExpr("*", "spark_partition_id() AS task").collect()
    }
    subtree_sums = {
        (row.conv_id, row.depth): (row.n_leaves, row.saved) for row in nodes.values()
    }
    expected = reference_trie(conversations)
    assert subtree_sums == {
        (row["conv_id"], row["depth"]): (row["n_leaves"], row["saved_tokens"])
        for row in expected
    }
    partition_ids = [row.task for row in nodes.values()]
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 2

    turn_by_node = {row.node: (row.role, row.text) for row in trie.turns.collect()}
    for conv_id, node in trie.endings.collect():
        for _, *turn in reversed(conversations.pop(conv_id)):
            assert turn_by_node[node] == tuple(turn)
            node = nodes[node].parent
        assert nodes[node].depth == 0
    assert not conversations

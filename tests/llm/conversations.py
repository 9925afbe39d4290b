"""Conversation test data and brute-force reference implementations of repair and the prefix trie."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

Conversations = dict[int, list[tuple[int | None, str, str]]]


def random_turns(rng: random.Random, num_conversations: int) -> list[tuple]:
    """Generate synthetic chat turns with nulls, gaps, duplicate turn numbers and duplicate rows."""
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "", None]
    texts = ["Hi.", "Why?", "Né!\n ", "cut off", "so ", "Yes. ", " \t\x0b", "", None]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn + 2, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(-3, num_conversations)
        for turn in range(rng.randint(1, 9))
    ]
    return [
        *rows,
        *rows[:3],
        (None, 0, "user", "Lost."),
        (0, 99, "user", "long " * 400_000),
    ]


def group_by_conversation(rows: list[tuple]) -> Conversations:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    conversations.pop(None, None)
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row))
        for key, turns in conversations.items()
    }


def sha256(parts, separator: str) -> str:
    return hashlib.sha256(separator.join(map(str, parts)).encode()).hexdigest()


def brute_force_repair(
    turns: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the cheapest valid edit script, breaking ties by audit string."""
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, pos, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            edits.append((4, "D", 1, []))
            if faults[pos] in (None, "truncated"):
                penalty = 3 * (faults[pos] == "truncated")
                edits.append((penalty, "K", 1, [turns[pos]]))
                edits += [
                    (penalty + 3, "R", 1, [(role, turns[pos][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, step, emitted in edits:
            heapq.heappush(
                queue, (cost + edit_cost, audit + edit, pos + step, (*result, *emitted))
            )


def reference_repair(conv_id: int, rows: list[tuple]) -> dict:
    turn_numbers = {row[0] for row in rows} - {None}
    turns = [row[1:] for row in rows]
    faults = []
    for pos, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        has_fault = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in turns[:pos],
        }
        has_fault["truncated"] = non_whitespace and non_whitespace[-1] not in ".!?"
        faults.append(next((fault for fault in has_fault if has_fault[fault]), None))
    cost, audit, repaired = brute_force_repair(turns, faults)
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(map(":".join, repaired), "\n"),
    }


def reference_trie(conversations: Conversations) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    for conv_id, rows in sorted(conversations.items()):
        for depth in range(len(rows) + 1):
            ids_by_prefix[tuple(row[1:] for row in rows[:depth])].append(conv_id)
    child_counts, leaf_counts, saved_tokens = (
        dict.fromkeys(ids_by_prefix, 0) for _ in range(3)
    )
    for node in filter(None, ids_by_prefix):
        child_counts[node[:-1]] += 1
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return [
        {
            "conv_id": ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(ids),
            "n_children": child_counts[node],
            "n_leaves": leaf_counts[node],
            "saved_tokens": saved_tokens[node],
            "ends_sha256": sha256(
                (
                    conv_id
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                ),
                ",",
            ),
        }
        for node, ids in ids_by_prefix.items()
    ]

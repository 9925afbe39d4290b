"""Compact windows: a space-efficient encoding of the min-hashes of all passages (Peng, Wang and Deng, SIGMOD 2023).

In the Cartesian tree of a text's token hashes, the root is the smallest hash and the tokens on either side form the
subtrees. Every passage that lies within a node's subtree and contains that node has the node's hash as its min-hash.
One node therefore represents all of those passages, and only nodes whose subtree can hold a passage are needed: about
two per passage length of text, regardless of the number of passages.
"""

import numpy as np

from geomerge.llm.arrays import find_runs

_PASSAGE_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)

MAX_LENGTH = 2**15
"""The maximum passage length, in tokens."""


def compute_compact_windows(
    tokens: np.ndarray, is_start: np.ndarray, length: int, multiplier: np.uint64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nodes whose subtree holds a passage of ``length`` tokens, using the hash ``token * multiplier``.

    Returns each node's position, and the first and last start of the passages it represents. Among equal hashes,
    the leftmost is the ancestor. The tree is never built: these nodes are the lowest common ancestors of passage
    endpoints, i.e. the sliding-window minima, which are computed for all starts at once by doubling.

    :param is_start: a mask of the positions where the next ``length`` tokens lie within a single text.
    """
    min_positions = np.full(len(tokens), -1, np.int32)
    for batch_start in range(0, len(tokens) - length + 1, _PASSAGE_BATCH_SIZE):
        batch = tokens[batch_start : batch_start + _PASSAGE_BATCH_SIZE + length - 1]
        minima = batch * multiplier & ~_POSITION_MASK | np.arange(
            len(batch), dtype=np.uint64
        )
        width = 1
        while width < length:
            step = min(width, length - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        min_positions[batch_start : batch_start + len(minima)] = (
            minima & _POSITION_MASK
        ) + np.uint64(batch_start)
    min_positions[~is_start] = -1
    starts, counts = find_runs(min_positions)
    is_node = min_positions[starts] >= 0
    starts, counts = starts[is_node], counts[is_node]
    return min_positions[starts].astype(np.int64), starts, starts + counts - 1


def find_covered_intervals(
    group_keys: list[np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    min_weight: int,
    weights: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ranges in each group that are covered by closed intervals with a total weight of at least ``min_weight``.

    Returns, for each range, the index of an arbitrary interval in its group, and its first and last position.
    """
    weights = np.broadcast_to(weights, len(starts))
    positions = np.concatenate([starts, ends + 1])
    deltas = np.concatenate([weights, -weights])
    keys = [np.tile(group_key, 2) for group_key in group_keys]
    order = np.lexsort([positions, *keys])
    run_starts, run_lengths = find_runs(positions[order], *(key[order] for key in keys))
    is_covered = np.cumsum(deltas[order])[run_starts + run_lengths - 1] >= min_weight
    boundaries = order[run_starts[np.flatnonzero(np.diff(is_covered, prepend=False))]]
    return (
        boundaries[::2] % max(len(starts), 1),
        positions[boundaries[::2]],
        positions[boundaries[1::2]] - 1,
    )

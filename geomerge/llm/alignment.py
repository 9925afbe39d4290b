"""Minimum-cost edit scripts that make a role sequence alternate, using Wagner-Fischer alignment in a Ukkonen band.

Valid sequences are ``ua`` repeated any number of times, with an optional leading ``s`` if there is at least one pair.
They all end in the same pattern, so one table over the *suffixes* of the turns and of the target aligns the turns to
every target length at once. Each diagonal away from the main one costs an insert or a delete, so the cost of a greedy
repair bounds both the band and the feasible lengths. Every minimum-cost length is backtracked, and ties are broken by
taking the lexicographically smallest edit script.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Edit costs, and the penalty for keeping a truncated turn.
REROLE, DELETE, INSERT, TRUNCATION = 3, 4, 3, 3

# One-letter codes for a turn's first fault.
SOUND = "."
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"

MAX_BAND_CELLS = 2**20
"""Larger bands fall back to the parity table, which gives the same edit script in linear time."""

_INFINITE_COST = 2**60
_COMMON_LENGTH = 32


class _Turn(NamedTuple):
    role: str
    surcharge: int

    def cost_as(self, role: str) -> int:
        return self.surcharge + REROLE * (self.role != role)


def cheapest_audit(
    roles: str, faults: str, band_cells: int = MAX_BAND_CELLS
) -> tuple[int, str]:
    """Return the minimum repair cost and its edit script, as the initials of Delete, Insert, Keep and Rerole.

    :param roles: the first letter of each turn's role.
    :param faults: the fault code of each turn.
    """
    return (
        _cached_edit_script if len(roles) <= _COMMON_LENGTH else _compute_edit_script
    )(roles, faults, band_cells)


def _compute_edit_script(roles: str, faults: str, band_cells: int) -> tuple[int, str]:
    must_delete = [fault in (BLANK, DUPLICATE) for fault in faults]
    turn_by_pair = {
        pair: _Turn(pair[0], TRUNCATION * (pair[1] == TRUNCATED))
        for pair in set(zip(roles, faults))
    }
    turns = [
        turn_by_pair[role, fault]
        for role, fault, is_deleted in zip(roles, faults, must_delete)
        if not is_deleted
    ]
    upper_bound = _greedy_cost(turns)
    diagonals = range(-(upper_bound // DELETE), upper_bound // INSERT + 1)
    table = (
        _BandedCostTable(turns, diagonals)
        if len(turns) * len(diagonals) <= band_cells
        else _ParityCostTable(turns)
    )

    min_cost = min(cost for cost, _, _ in _iter_feasible_targets(turns, table))
    script = min(
        _backtrack_edit_script(turns, table, start, length)
        for cost, start, length in _iter_feasible_targets(turns, table)
        if cost == min_cost
    )
    return min_cost + DELETE * sum(must_delete), "".join(
        _insert_forced_deletes(script, must_delete)
    )


_cached_edit_script = lru_cache(2**16)(_compute_edit_script)


def _next_expected_role(remaining: int) -> str:
    """Return the target's next role when ``remaining`` roles are left."""
    return "ua"[remaining % 2]


def _greedy_cost(turns: list[_Turn]) -> int:
    cost, num_matched = 0, 0
    for turn in turns:
        if turn.role == _next_expected_role(num_matched):
            cost = cost + turn.surcharge
            num_matched = num_matched + 1
        else:
            cost += INSERT if turn.role in "ua" and not turn.surcharge else DELETE
    return cost + INSERT * (num_matched % 2)


class _BandedCostTable:
    """Costs of aligning each suffix of the turns with suffixes of the target, within a band of diagonals."""

    def __init__(self, turns: list[_Turn], diagonals: range):
        self._size = len(turns)
        self._diagonals = diagonals
        offsets = np.array(diagonals)
        self._cells = np.empty((len(turns) + 1, len(diagonals)), np.int64)
        self._cells[-1] = np.where(offsets < 0, _INFINITE_COST, INSERT * offsets)
        for pos in reversed(range(len(turns))):
            next_row = self._cells[pos + 1]
            is_odd = (len(turns) - pos + offsets) % 2
            best = next_row + np.where(
                is_odd, turns[pos].cost_as("a"), turns[pos].cost_as("u")
            )
            best[:-1] = np.minimum(best[:-1], next_row[1:] + DELETE)
            self._cells[pos] = (
                np.minimum.accumulate(best - INSERT * offsets) + INSERT * offsets
            )

    def lengths(self, start: int) -> Iterable[int]:
        lengths = (self._size - start + offset for offset in self._diagonals)
        return (length for length in lengths if length >= 0 and length % 2 == 0)

    def cost(self, pos: int, remaining: int) -> int:
        offset = remaining - (self._size - pos)
        return (
            int(self._cells[pos, offset - self._diagonals.start])
            if offset in self._diagonals
            else _INFINITE_COST
        )

    def fewer(self, remaining: int) -> int:
        return remaining - 1


class _ParityCostTable:
    """The cost table with target lengths merged by parity: 0 is any even length, 1 any odd, 2 any nonzero even."""

    def __init__(self, turns: list[_Turn]):
        self._cells = np.empty((len(turns) + 1, 3), np.int64)
        self._cells[-1] = even, odd, nonzero_even = 0, INSERT, 2 * INSERT
        for pos in reversed(range(len(turns))):
            cost_as_user = turns[pos].cost_as("u") + odd
            even, odd = min(even + DELETE, cost_as_user), min(
                odd + DELETE, turns[pos].cost_as("a") + even
            )
            even, odd = min(even, odd + INSERT), min(odd, even + INSERT)
            nonzero_even = min(nonzero_even + DELETE, cost_as_user, odd + INSERT)
            self._cells[pos] = even, odd, nonzero_even

    def lengths(self, start: int) -> Iterable[int]:
        return 0, 2

    def cost(self, pos: int, remaining: int) -> int:
        return int(self._cells[pos, remaining])

    def fewer(self, remaining: int) -> int:
        return abs(remaining - 1)


def _iter_feasible_targets(
    turns: list[_Turn], table: _BandedCostTable | _ParityCostTable
) -> Iterator[tuple[int, int, int]]:
    """Yield each feasible target's cost, the index after its system turn (0 if none), and its remaining length."""
    yield from ((table.cost(0, length), 0, length) for length in table.lengths(0))
    for start, turn in enumerate(turns, start=1):
        if turn.role == "s":
            prefix_cost = DELETE * (start - 1) + turn.surcharge
            yield from (
                (prefix_cost + table.cost(start, length), start, length)
                for length in table.lengths(start)
                if length
            )


def _backtrack_edit_script(
    turns: list[_Turn],
    table: _BandedCostTable | _ParityCostTable,
    pos: int,
    remaining: int,
) -> str:
    """Return the lexicographically smallest minimum-cost edit script for one target."""
    edits = ["D" * (pos - 1), "K"] if pos else []
    while pos < len(turns) or remaining:
        cost = table.cost(pos, remaining)
        next_remaining = table.fewer(remaining)
        if pos < len(turns) and cost == DELETE + table.cost(pos + 1, remaining):
            edit, pos = "D", pos + 1
        elif cost == INSERT + table.cost(pos, next_remaining):
            edit, remaining = "I", next_remaining
        else:
            edit = "K" if turns[pos].role == _next_expected_role(remaining) else "R"
            pos = pos + 1
            remaining = next_remaining
        edits.append(edit)
    return "".join(edits)


def _insert_forced_deletes(script: str, must_delete: list[bool]) -> Iterator[str]:
    """Yield the edits with each forced delete placed as early as possible, since D sorts first."""
    edits = iter(script)
    for is_deleted in must_delete:
        while (edit := "D" if is_deleted else next(edits)) == "I":
            yield edit
        yield edit
    yield from edits

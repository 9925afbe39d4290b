"""Thin a long ordered track, where each decision depends on the previous one, in a few parallel rounds.

The ordered points are split into *segments*. Earlier points affect a segment in two ways:

- Through the *tail* of the previous segment. The kept tail points in range of the segment are its *entry* state.
  Each segment is swept once per plausible entry state and reports the resulting *exit* state: the kept
  points of its own tail. A prefix scan over these transitions then selects every segment's actual entry state at once.
- From further back, where the track overlaps itself. Points covered this way in the previous round are *blocked*.

A segment is *resolved* if it and all earlier segments were swept with their actual entry state, and the new result
blocks the same points as the previous round. The result is then identical to sequential processing. A track
takes one round, plus one for each time it retraces itself, regardless of its length.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from geomerge.functions.metrics import DistanceMetric, get_search_radius
from geomerge.functions.sql import Sql
from geomerge.operators.radius_join import filter_by_neighbour
from geomerge.plans.checkpoints import (
    Measured,
    materialize,
    materialize_with_stats,
    observe_metrics,
)
from geomerge.plans.partitions import get_shuffle_partitions, spread
from geomerge.plans.scans import prefix_scan_states
from geomerge.plans.windows import with_row_number

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHORT_SEGMENT = 2048
_LONG_SEGMENT = 32_768
_TAIL = 1024
_STEPS_PER_POINT = 8
"""Per-point work budget for trying a segment's entry states. A missing entry state is tried in the next round."""

_INDEX_LIST_TYPE = pa.list_(pa.int32())
_SWEEP_TYPE = pa.struct(
    {
        "entry": _INDEX_LIST_TYPE,
        "exit": _INDEX_LIST_TYPE,
        "kept": _INDEX_LIST_TYPE,
        "is_doubtful": pa.bool_(),
    }
)
_TRANSITION_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        "in_range": _INDEX_LIST_TYPE,
        "sweeps": pa.list_(_SWEEP_TYPE),
    }
)


@dataclass(frozen=True, eq=False)
class RoundResult:
    """The ``kept`` rows among the first ``settled`` rows, and the number of unresolved segments (``unsure``)."""

    kept: DataFrame
    settled: int
    unsure: int


def iter_thinning_rounds(
    points: Measured,
    order: Sequence[Sql],
    radius: float,
    metric: DistanceMetric,
    longest_segment: int = _LONG_SEGMENT,
) -> Iterator[RoundResult]:
    """Lazily yield the result of each thinning round until all points are resolved."""
    rows_per_partition = math.ceil(points.rows / get_shuffle_partitions(points.df))
    segment_size = min(
        max(rows_per_partition, _SHORT_SEGMENT), _LONG_SEGMENT, longest_segment
    )
    tail_size = min(_TAIL, segment_size)
    num_segments = math.ceil(points.rows / segment_size)
    track_df = with_row_number(points.df, order, "_turn")
    radius_column = (
        f"{metric.chord_of(get_search_radius(track_df.columns, radius))} AS reach"
    )
    coords_df = track_df.selectExpr(
        "_turn", "'point' AS kind", radius_column, *metric.axis_columns()
    )
    kept_df = blocked_df = track_df.select("_turn").where("false")
    while True:
        markers_df = blocked_df.selectExpr("_turn", "'blocked' AS kind").union(
            kept_df.selectExpr("_turn", "'kept'")
        )
        transitions_df = materialize(
            _build_segment_transitions(
                coords_df.unionByName(markers_df, allowMissingColumns=True),
                segment_size,
                tail_size,
                num_segments,
                metric,
            )
        )
        selected_df = materialize(_select_sweeps(transitions_df, num_segments))
        kept_row_numbers = selected_df.selectExpr(
            f"explode(transform(kept, place -> position * {segment_size} + place)) AS _turn"
        )
        kept_points = materialize_with_stats(
            track_df.join(kept_row_numbers.hint("merge"), "_turn", "left_semi")
        )

        is_before_tail = (
            f"other._turn < _turn DIV {segment_size} * {segment_size} - {tail_size}"
        )
        covered_df = materialize(
            filter_by_neighbour(
                track_df, kept_points, radius, metric, where=[is_before_tail]
            ).select("_turn")
        )
        changed_segments = (
            covered_df.union(blocked_df)
            .groupBy("_turn")
            .count()
            .where("count = 1")
            .selectExpr(f"_turn DIV {segment_size}")
        )
        unresolved_segments = (
            selected_df.where("is_doubtful")
            .select("position")
            .union(changed_segments)
            .distinct()
        )
        stats = observe_metrics(
            unresolved_segments,
            unsure="count(*)",
            settled=f"coalesce(min(position) * {segment_size}, {points.rows})",
        )
        kept_df, blocked_df = kept_points.df, covered_df
        yield RoundResult(
            kept_df.where(f"_turn < {stats['settled']}").drop("_turn"), **stats
        )
        if not stats["unsure"]:
            return


def _build_segment_transitions(
    df: DataFrame,
    segment_size: int,
    tail_size: int,
    num_segments: int,
    metric: DistanceMetric,
) -> DataFrame:
    """Build one ``_TRANSITION_SCHEMA`` row per segment from its points, the preceding tail, and their markers."""
    axes, error = metric.axes, metric.chord_error

    def compute_transitions(table: pa.Table) -> pa.Table:
        segment_index = table["position"][0].as_py()
        points, blocked, kept = (
            table.filter(pc.field("kind") == kind)
            for kind in ("point", "blocked", "kept")
        )
        points = points.filter(
            ~np.isin(points["_turn"].to_numpy(), blocked["_turn"].to_numpy())
        ).sort_by("_turn")
        row_numbers = points["_turn"].to_numpy()
        coords = np.column_stack([points[axis].to_numpy() for axis in axes])
        segment = _Segment(
            coords,
            points["reach"].to_numpy(),
            int(np.searchsorted(row_numbers, segment_index * segment_size)),
            error,
        )

        offsets = row_numbers % segment_size
        sweeps = []
        num_steps = 0
        for entry in segment.entries(
            np.flatnonzero(np.isin(row_numbers, kept["_turn"].to_numpy()))
        ):
            kept_indices = segment.sweep(entry)
            is_ambiguous = not segment.doubtful.isdisjoint([*entry, *kept_indices])
            kept_offsets = offsets[kept_indices]
            sweeps.append(
                (
                    offsets[list(entry)],
                    kept_offsets[kept_offsets >= segment_size - tail_size],
                    kept_offsets,
                    is_ambiguous,
                )
            )
            if (
                num_steps := num_steps + len(kept_indices)
            ) > _STEPS_PER_POINT * segment_size:
                break
        return pa.table(
            [[segment_index], [offsets[sorted(segment.in_range)]], [sweeps]],
            _TRANSITION_SCHEMA,
        )

    segment_indices = f"sequence(_turn DIV {segment_size}, least((_turn + {tail_size}) DIV {segment_size}, {num_segments - 1}))"
    segmented_df = spread(
        df.selectExpr("*", f"explode({segment_indices}) AS position"), "position"
    )
    return segmented_df.groupBy("position").applyInArrow(
        compute_transitions, from_arrow_schema(_TRANSITION_SCHEMA)
    )


def _select_sweeps(transitions_df: DataFrame, num_segments: int) -> DataFrame:
    """Return each segment's ``kept`` offsets for its actual entry state.

    If that state was not swept, fall back to the segment's first sweep and set ``is_doubtful``.
    """
    exits_df = transitions_df.selectExpr(
        "position + 1 AS position", "sweeps.exit AS exits"
    )
    entry_index = (
        "int(array_position(sweeps.entry, array_intersect(places, in_range))) - 1"
    )
    linked_df = transitions_df.join(exits_df, "position", "left").selectExpr(
        "position",
        "sweeps",
        f"coalesce(transform(exits, places -> {entry_index}), array(0)) AS matches",
    )
    states_df = prefix_scan_states(
        linked_df.selectExpr(
            "position", "transform(matches, i -> greatest(i, 0)) AS moves"
        ),
        num_segments,
    )
    return (
        linked_df.join(states_df, "position")
        .selectExpr(
            "position",
            "matches[state] AS number",
            "sweeps[greatest(number, 0)] AS sweep",
        )
        .selectExpr(
            "position", "sweep.kept", "number < 0 OR sweep.is_doubtful AS is_doubtful"
        )
    )


class _Segment:
    """A segment's ordered points, with the preceding tail before index ``start``. Coverage is stored as bitmasks."""

    def __init__(self, points: np.ndarray, reach: np.ndarray, start: int, error: float):
        self._points = points
        self._reach = reach
        self._start = start
        self._error = error
        axis_values = points[:, np.ptp(points, axis=0).argmax() if len(points) else 0]
        self._by_axis = np.argsort(axis_values)
        margin = 1.001 * (reach.max(initial=0) + error)
        self._from = np.searchsorted(axis_values[self._by_axis], axis_values - margin)
        self._to = np.searchsorted(
            axis_values[self._by_axis], axis_values + margin, "right"
        )
        self._covers: dict[int, int] = {}
        self.doubtful: set[int] = set()
        """Points whose distance to a later point equals that point's search radius, within the metric's error."""
        self.in_range = {
            point for point in range(start) if self._cover(point) >> (start - point)
        }
        """Tail points that cover at least one point of the segment."""

    def entries(self, previously_kept: np.ndarray) -> list[tuple[int, ...]]:
        """Return candidate entry states: the previous round's, those swept from any tail point, and the empty state."""
        sweeps = [previously_kept.tolist()] if len(previously_kept) else []
        visited = set()
        for point in range(self._start):
            if point not in visited:
                sweeps.append(self._walk(point, 0, self._start))
                visited.update(sweeps[-1])
        return list(
            dict.fromkeys(
                tuple(sorted(self.in_range.intersection(kept)))
                for kept in [*sweeps, []]
            )
        )

    def sweep(self, entry: Sequence[int]) -> list[int]:
        """Return the indices of the segment's kept points for the given entry state."""
        covered_mask = 0
        for point in entry:
            covered_mask |= self._cover(point) >> (self._start - point)
        return self._walk(self._start, covered_mask, len(self._points))

    def _walk(self, point: int, covered_mask: int, end: int) -> list[int]:
        kept = []
        while (
            point := point
            + (num_skipped := (covered_mask ^ (covered_mask + 1)).bit_length() - 1)
        ) < end:
            kept.append(point)
            covered_mask = covered_mask >> num_skipped | self._cover(point)
        return kept

    def _cover(self, point: int) -> int:
        """Return a bitmask of the point itself (lowest bit) and the later points whose search radius includes it."""
        if point not in self._covers:
            candidates = self._by_axis[self._from[point] : self._to[point]]
            candidates = candidates[candidates > point]
            excess_distance = (
                np.sqrt(
                    ((self._points[candidates] - self._points[point]) ** 2).sum(axis=1)
                )
                - self._reach[candidates]
            )
            if self._error and (abs(excess_distance) <= self._error).any():
                self.doubtful.add(point)
            bits = (
                np.bincount(
                    candidates[excess_distance <= self._error] - point, minlength=1
                )
                > 0
            )
            self._covers[point] = (
                int.from_bytes(np.packbits(bits, bitorder="little"), "little") | 1
            )
        return self._covers[point]

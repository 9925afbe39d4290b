"""Tests that segment-based track thinning matches a sequential reference exactly and converges in few rounds."""

import random
from functools import partial
from itertools import accumulate

import numpy as np
import pytest

from geomerge import GEODESIC, PLANAR
from geomerge.operators.spacing import thin_points
from geomerge.operators.tracks import iter_thinning_rounds
from geomerge.plans.checkpoints import materialize_with_stats
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.scans import prefix_scan_states
from tests.by_hand import reference_spaced_points, metres, units
from tests.support import make_df


def out_and_back_track(num_points: int) -> np.ndarray:
    """Return an evenly spaced track, so that sweeps from different starting points never converge."""
    indices = np.arange(num_points)
    return np.column_stack(
        [
            4.0 * np.minimum(indices, num_points - indices),
            9.0 * (2 * indices > num_points),
        ]
    )


def random_walk_track(num_points: int) -> np.ndarray:
    """Return a curved, self-intersecting track with one long stop."""
    rng = np.random.default_rng(4)
    heading = np.cumsum(rng.normal(0, 0.15, num_points))
    speed = rng.uniform(1, 6, num_points)
    speed[num_points // 3 : num_points // 2] = 0
    positions = np.cumsum(
        speed[:, None] * np.column_stack([np.cos(heading), np.sin(heading)]), axis=0
    )
    return positions + rng.normal(0, 1, positions.shape)


def interleaved_tracks(num_points: int) -> np.ndarray:
    indices = np.arange(num_points)
    return np.column_stack(
        [(indices // 2) * (3.0 + indices % 2), 500.0 * (indices % 2)]
    )


def radius_boundary_track(num_points: int) -> np.ndarray:
    """Return a track along the equator where each pair of the final steps spans just over ten metres."""
    steps = np.where(np.arange(num_points) < num_points - 6, 4, 5.0000001)
    return np.column_stack(
        [np.degrees(np.cumsum(steps) / 6_371_000), np.zeros(num_points)]
    )


def table(spark, points: np.ndarray, radii: np.ndarray | None = None):
    schema = "seq bigint, x double, y double" + ", own_radius double" * (
        radii is not None
    )
    values = points if radii is None else np.column_stack([points, radii])
    return make_df(
        spark, [(seq, *row) for seq, row in enumerate(values.tolist())], schema
    )


def collect_seqs(df) -> list[int]:
    return sorted(row.seq for row in df.collect())


def test_prefix_scan_matches_sequential_scan(spark):
    rng = random.Random(1)
    transitions = [rng.sample(range(5), 5) for _ in range(100)]
    states_df = prefix_scan_states(
        make_df(spark, enumerate(transitions), "position bigint, moves array<int>"),
        100,
        block_size=4,
    )
    assert sorted(states_df.collect()) == list(
        enumerate(
            accumulate(
                transitions[:-1], lambda state, transition: transition[state], initial=0
            )
        )
    )


def test_pass_count_does_not_grow_with_track_length(spark):
    def check(num_points: int) -> None:
        points = out_and_back_track(num_points)
        result = thin_points(
            table(spark, points), ["seq"], 10, PLANAR, max_passes=3, sweep_size=250
        )
        assert collect_seqs(result.df) == reference_spaced_points(points, 10, units)

    run_concurrently(
        spark, [partial(check, num_points) for num_points in (2000, 32_000)]
    )


def test_each_round_finalizes_a_correct_prefix(spark):
    points = random_walk_track(1500)
    radii = np.random.default_rng(5).choice([0.0, 10.0, 10.0, 25.0], 1500)
    expected = reference_spaced_points(points, radii, units)
    progress = [0]
    for result in iter_thinning_rounds(
        materialize_with_stats(table(spark, points, radii)),
        ["seq"],
        25,
        PLANAR,
        longest_segment=100,
    ):
        assert (
            collect_seqs(result.kept)
            == [seq for seq in expected if seq < result.settled]
            and result.settled > progress[-1]
        )
        progress.append(result.settled)
    assert progress[-1] == 1500 and 2 < len(progress) < 9


@pytest.mark.parametrize(
    ("points", "metric", "distance"),
    [
        (interleaved_tracks(1500), PLANAR, units),
        (
            (random_walk_track(1500) / 111_000 + (360, 180)) % 360 - 180,
            GEODESIC,
            metres,
        ),
        (radius_boundary_track(900), GEODESIC, metres),
    ],
    ids=["two at once", "over the 180th meridian", "a hair beyond the radius"],
)
def test_thinning_matches_reference_on_edge_case_tracks(
    spark, points, metric, distance
):
    result = thin_points(table(spark, points), ["seq"], 10, metric, sweep_size=200)
    assert collect_seqs(result.df) == reference_spaced_points(points, 10, distance)

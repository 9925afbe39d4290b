"""Tests that searches using grids, bounding boxes, tiles and cliques match a brute-force pairwise comparison."""

import numpy as np
import pytest

from geomerge import GEODESIC, PLANAR, WGS84, Geodesic, features_within, open_layer
from geomerge.operators.density import find_density_clusters
from geomerge.operators.linkage import with_linkage_groups
from geomerge.operators.nearest import FeatureIndex, with_global_nearest
from geomerge.operators.radius_join import radius_join
from geomerge.operators.spacing import ConvergenceError, thin_points
from tests.by_hand import (
    reference_connected_components,
    reference_spaced_points,
    metres,
    units,
)
from tests.support import make_df, make_layer, get_physical_plan


def on_globe(count: int, seed: int) -> np.ndarray:
    """Generate points within a few kilometres of the poles, the antimeridian and the origin, including duplicates."""
    rng = np.random.default_rng(seed)
    centres = np.array([(0, 90), (0, -90), (180, 10), (0, 0)])[
        rng.integers(4, size=count)
    ]
    x, y = (centres + rng.normal(0, 0.01, (count, 2)).round(3)).T
    x = np.where(
        abs(centres[:, 1]) == 90, rng.integers(-180, 181, count), (x + 180) % 360 - 180
    )
    return np.column_stack([x, np.sign(y) * np.minimum(abs(y), 180 - abs(y))])


def on_lattice(count: int, seed: int) -> np.ndarray:
    """Generate grid points with many exact distance ties and many pairs exactly 500 units apart."""
    return np.random.default_rng(seed).integers(-25, 25, (count, 2)) * 100.0


PARAMETRIZE_METRICS = pytest.mark.parametrize(
    ("scatter", "metric", "distance"),
    [(on_globe, GEODESIC, metres), (on_lattice, PLANAR, units)],
    ids=["globe", "plane"],
)
RADIUS = 500


def table(spark, points, id_col="oid"):
    return make_df(
        spark,
        [(i, *point) for i, point in enumerate(np.asarray(points, float).tolist())],
        f"{id_col} bigint, x double, y double",
    )


def pairwise_distances(distance, probes, features) -> np.ndarray:
    return distance(probes[:, :1], probes[:, 1:], *features.T)


def reference_nearest(distances: np.ndarray, mask: np.ndarray) -> dict:
    quantized = np.where(mask, np.rint(distances * 1000), np.inf)
    return {
        i: int(row.argmin()) if np.isfinite(row).any() else None
        for i, row in enumerate(quantized)
    }


@PARAMETRIZE_METRICS
def test_radius_join_finds_each_pair_once(spark, scatter, metric, distance):
    probes = scatter(300, 1)
    features = scatter(300, 2)
    pairs = (
        radius_join(table(spark, probes, "seq"), table(spark, features), RADIUS, metric)
        .select("seq", "oid")
        .collect()
    )
    assert (
        sorted(map(list, pairs))
        == np.argwhere(
            pairwise_distances(distance, probes, features) <= RADIUS
        ).tolist()
    )


@PARAMETRIZE_METRICS
@pytest.mark.parametrize("capacity", [10_000, 30])
def test_index_is_exact_with_and_without_dense_cells(
    spark, scatter, metric, distance, capacity
):
    probes = scatter(300, 3)
    features = scatter(900, 4)
    distances = pairwise_distances(distance, probes, features)
    in_range = distances <= RADIUS
    records = table(spark, probes, "seq")
    index = FeatureIndex(table(spark, features), RADIUS, metric, capacity)

    assert dict(
        index.nearest(records).select("seq", "match.oid").collect()
    ) == reference_nearest(distances, in_range)
    assert (
        sorted(row.seq for row in index.unmatched(records).collect())
        == np.flatnonzero(~in_range.any(axis=1)).tolist()
    )
    counts = dict(
        index.count_in_range(records, "found").select("seq", "found").collect()
    )
    assert counts == {
        i: count for i, count in enumerate(in_range.sum(axis=1).tolist()) if count
    }

    two_nearest = {}
    for row in index.candidates(records, 2).collect():
        two_nearest.setdefault(row.seq, []).extend([row.distance] * row.site.weight)
    for seq, row in enumerate(distances):
        assert sorted(two_nearest.get(seq, []))[:2] == pytest.approx(
            sorted(row[in_range[seq]])[:2], abs=1e-6
        )


@PARAMETRIZE_METRICS
@pytest.mark.parametrize("capacity", [10_000, 30])
def test_as_of_match_excludes_features_created_later(
    spark, scatter, metric, distance, capacity
):
    probes = scatter(600, 5)
    features = scatter(600, 6)
    distances = pairwise_distances(distance, probes, features)
    index = FeatureIndex(
        table(spark, features).selectExpr("*", "oid AS born"), RADIUS, metric, capacity
    )
    matches = index.matches(table(spark, probes, "seq"), as_of="seq", how="left")
    assert dict(matches.select("seq", "match.oid").collect()) == reference_nearest(
        distances, np.tril(distances <= RADIUS)
    )


@PARAMETRIZE_METRICS
def test_global_nearest_matches_at_any_distance(spark, scatter, metric, distance):
    probes = np.vstack(
        [
            scatter(100, 7),
            np.random.default_rng(8).uniform((-180, -90), (180, 90), (200, 2)),
        ]
    )
    features = scatter(700, 9)
    distances = pairwise_distances(distance, probes, features)
    matches = with_global_nearest(
        table(spark, probes, "seq"), table(spark, features), metric
    )
    assert dict(matches.select("seq", "match.oid").collect()) == reference_nearest(
        distances, distances >= 0
    )


def test_nearest_match_is_null_for_empty_layer(spark):
    records = table(spark, [(1, 2)], "seq")
    empty_features = table(spark, [])
    assert with_global_nearest(records, empty_features, GEODESIC).first().match is None
    assert (
        FeatureIndex(empty_features, 10, GEODESIC).nearest(records).first().match
        is None
    )


def test_projected_points_can_be_matched_in_metres(spark):
    y_at_60_north = 8_399_737.89
    features = table(spark, [(0, y_at_60_north)])
    records = table(spark, [(19, y_at_60_north)], "seq")
    assert FeatureIndex(features, 10, PLANAR).nearest(records).first().match is None
    assert FeatureIndex(features, 10, Geodesic(projected=True)).nearest(
        records
    ).first().match.distance == pytest.approx(9.49, abs=0.01)


def run_spaced_points(spark, points, radius, metric, **limits) -> list[int]:
    return sorted(
        row.oid
        for row in thin_points(
            table(spark, points), ["oid"], radius, metric, **limits
        ).df.collect()
    )


@PARAMETRIZE_METRICS
@pytest.mark.parametrize("sweep_size", [10_000, 60])
def test_thinning_is_exact_even_when_tiles_overflow(
    spark, scatter, metric, distance, sweep_size
):
    points = scatter(800, 10)
    assert run_spaced_points(
        spark, points, RADIUS, metric, sweep_size=sweep_size
    ) == reference_spaced_points(points, RADIUS, distance)


def test_thinning_converges_in_few_passes_on_track_spanning_many_tiles(spark):
    track = np.column_stack([np.arange(6000) * 5.0, np.zeros(6000)])
    assert run_spaced_points(spark, track, 10, PLANAR, max_passes=6) == list(
        range(0, 6000, 3)
    )


def test_thinning_raises_instead_of_returning_partial_result(spark):
    with pytest.raises(ConvergenceError):
        run_spaced_points(
            spark,
            np.column_stack([np.arange(6000) * 5.0, np.zeros(6000)]),
            10,
            PLANAR,
            max_passes=1,
        )


@PARAMETRIZE_METRICS
def test_thinning_with_zero_radius_deduplicates_points(
    spark, scatter, metric, distance
):
    points = scatter(500, 11)
    assert run_spaced_points(spark, points, 0, metric) == reference_spaced_points(
        points, 0, distance
    )


def run_linked_groups(spark, points, radius, metric, **limits) -> list[int]:
    return [
        row.group_oid
        for row in with_linkage_groups(table(spark, points), radius, metric, **limits)
        .orderBy("oid")
        .collect()
    ]


@PARAMETRIZE_METRICS
@pytest.mark.parametrize("small_clique", [256, 1])
def test_linkage_groups_match_connected_components(
    spark, scatter, metric, distance, small_clique
):
    points = scatter(700, 12)
    assert run_linked_groups(
        spark, points, 200, metric, small_clique=small_clique
    ) == reference_connected_components(points, 200, distance)


def test_linkage_groups_do_not_depend_on_edge_batch_size(spark, settings, monkeypatch):
    monkeypatch.setattr("geomerge.operators.linkage._LINKS_AT_ONCE", 10)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    points = on_lattice(700, 12)
    assert run_linked_groups(
        spark, points, 200, PLANAR
    ) == reference_connected_components(points, 200, units)


def test_chain_spanning_many_tiles_and_tasks_forms_one_group(spark, settings):
    order = np.random.default_rng(13).permutation(20_000)
    chain = np.column_stack([order * 10.0 + (order >= 15_000), np.zeros(len(order))])
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    min_oid_by_side = {
        side: int(np.argmax((order >= 15_000) == side)) for side in (False, True)
    }
    assert run_linked_groups(spark, chain, 10, PLANAR) == [
        min_oid_by_side[side] for side in (order >= 15_000).tolist()
    ]


def test_border_point_is_assigned_to_nearest_core_without_merging_clusters(spark):
    rows = [
        (1, -4.0, 9),
        (2, 0.0, 1),
        (3, 9.0, 1),
        (4, 17.0, 1),
        (5, 21.0, 9),
        (6, 90.0, 9),
    ]
    positions = make_df(spark, rows, "oid bigint, x double, weight bigint").selectExpr(
        "*", "0D AS y"
    )
    actual = (
        find_density_clusters(positions, 10, 10, PLANAR)
        .orderBy("oid")
        .select("is_core", "cluster_oid")
        .collect()
    )
    assert actual == [
        (True, 1),
        (True, 1),
        (False, 4),
        (True, 4),
        (True, 4),
        (False, None),
    ]


@PARAMETRIZE_METRICS
def test_features_within_pushes_filter_down_to_scan(
    spark, scatter, metric, distance, new_output
):
    features = scatter(600, 14)
    centres = scatter(10, 15)
    path = new_output()
    srid = WGS84 if metric is GEODESIC else None
    make_layer(
        spark, [(oid, *point) for oid, point in enumerate(features.tolist())], srid
    ).features.write.parquet(path)
    layer = open_layer(spark, path, srid)
    for centre, distances in zip(
        centres, pairwise_distances(distance, centres, features)
    ):
        result = features_within(layer, *centre, RADIUS)
        assert (
            sorted(row.oid for row in result.collect())
            == np.flatnonzero(distances <= RADIUS).tolist()
        )
    assert "GreaterThanOrEqual(geom." in get_physical_plan(result)

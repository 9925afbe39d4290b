"""Tests that order-dependent and clustering jobs match their sequential reference implementations."""

import math

import numpy as np

from geomerge.jobs.layer_jobs import consolidate_layer
from geomerge.plain_sql import HITS_CTES
from geomerge.reports.clusters import duplicate_feature_groups, unknown_hotspots
from tests.by_hand import ReferenceLayer, reference_connected_components, metres, units
from tests.support import assert_same_rows, read_rows, run_sql


def test_consolidation_merges_counts_into_nearest_earlier_survivor(
    spark, on_all_tables
):
    @on_all_tables
    def check(data_dir):
        original = ReferenceLayer(read_rows(data_dir, "places"), 1000)
        consolidated = ReferenceLayer([], 1000)
        survivor_by_oid = {place["oid"]: place for place in original.features}
        for place in original.located:
            consolidated.load([place], "ADD OR EDIT", ["+hit", "+score"])
            survivor_by_oid[place["oid"]] = consolidated.nearest(place)
        expected = [
            {"oid": oid, "survivor_oid": survivor["origin_id"]}
            | {
                name: survivor[name] if survivor["origin_id"] == oid else None
                for name in ("hit", "score")
            }
            for oid, survivor in survivor_by_oid.items()
        ]
        assert_same_rows(consolidate_layer(spark, data_dir), expected)


def test_duplicates_are_grouped_transitively(spark, on_all_tables):
    @on_all_tables
    def check(data_dir):
        places = ReferenceLayer(read_rows(data_dir, "places"), 10)
        groups = {}
        for place, label in zip(
            places.located, reference_connected_components(places.points, 10)
        ):
            groups.setdefault(label, []).append(place)
        expected = [
            dict(
                oid=place["oid"],
                group_oid=group[0]["oid"],
                group_size=len(group),
                group_hit=sum(p["hit"] or 0 for p in group),
            )
            for group in groups.values()
            for place in group
            if len(group) > 1
        ]
        assert_same_rows(duplicate_feature_groups(spark, data_dir), expected)


def test_hotspots_are_density_clusters_of_unmatched_positions(spark, on_all_tables):
    @on_all_tables
    def check(data_dir):
        unmatched = run_sql(
            data_dir,
            f"{HITS_CTES} FROM positions ANTI JOIN pairs USING (first_seq) ORDER BY first_seq",
        )
        points = np.array([(row["x"], row["y"]) for row in unmatched])
        weights = np.array([row["records"] for row in unmatched])
        is_core = np.array(
            [weights[metres(*point, *points.T) <= 500].sum() >= 10 for point in points]
        )
        core_indices = np.flatnonzero(is_core)
        hotspot_ids = [
            unmatched[core_indices[label]]["first_seq"]
            for label in reference_connected_components(points[core_indices], 500)
        ]
        expected = []
        for row, point, core in zip(unmatched, points, is_core.tolist()):
            distances = metres(*point, *points[core_indices].T)
            distances_mm = np.where(
                distances <= 500, np.rint(distances * 1000), math.inf
            )
            hotspot_id = (
                hotspot_ids[distances_mm.argmin()]
                if np.isfinite(distances_mm).any()
                else None
            )
            expected.append(
                dict(
                    first_seq=row["first_seq"],
                    records=row["records"],
                    is_core=core,
                    hotspot_id=hotspot_id,
                )
            )
        assert_same_rows(unknown_hotspots(spark, data_dir), expected)

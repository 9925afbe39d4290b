"""Check that records with widely different radii use separate grids and get the same matches as a brute-force search."""

import math
import random

from geomerge import PLANAR
from geomerge.functions.metrics import ROW_RADIUS_COLUMN
from geomerge.operators.radius_classes import RadiusClassIndex, get_radius_classes
from tests.support import make_df


def test_new_class_is_created_only_for_much_smaller_radius(spark):
    def get_classes(*radii):
        return get_radius_classes(
            make_df(
                spark, [(radius,) for radius in radii], f"{ROW_RADIUS_COLUMN} double"
            )
        )

    assert get_classes() == get_classes(0) == [0]
    assert get_classes(0, 4, 10, 40) == [40]
    assert get_classes(0, 0.1, 4, 10, 10, 900, 1000) == [1000, 16, 0.125]


def test_each_probe_matches_nearest_feature_within_its_radius(spark):
    rng = random.Random(1)
    features = [(oid, rng.uniform(0, 300), rng.uniform(0, 300)) for oid in range(60)]
    probes = [
        (rng.uniform(-99, 399), rng.uniform(0, 300), rng.choice([0, 1, 9, 16, 17, 400]))
        for _ in range(300)
    ]
    probes += [(*features[0][1:], radius) for radius in (0, 1, 16, 400)]

    def find_nearest_oid(x, y, radius):
        distance, oid = min((math.dist((x, y), point), oid) for oid, *point in features)
        return oid if distance <= radius else None

    index = RadiusClassIndex(
        make_df(spark, features, "oid bigint, x double, y double"), 400, [16, 1], PLANAR
    )
    probes_df = make_df(
        spark, probes, f"x double, y double, {ROW_RADIUS_COLUMN} double"
    )
    actual = (
        index.matches(probes_df, how="left")
        .select(*probes_df.columns, "match.oid")
        .collect()
    )
    assert sorted(actual) == sorted(
        (*probe, find_nearest_oid(*probe)) for probe in probes
    )
    assert sorted(index.unmatched(probes_df).collect()) == sorted(
        probe for probe in probes if find_nearest_oid(*probe) is None
    )

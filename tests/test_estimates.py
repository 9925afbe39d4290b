"""Tests that approximations stay within their error bounds and that models generalize to held-out loads."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from geomerge import TableStore
from geomerge.models import loads
from geomerge.models.match_radius import (
    CANDIDATE_RADII,
    learn_match_radius,
    learn_radii,
)
from geomerge.models.regions import cluster_hit_regions, learn_regions
from geomerge.plain_sql import HITS_CTES
from geomerge.reports import feeds
from geomerge.sources.tables import read_table
from tests.support import assert_same_rows, collect_dicts, make_df, make_layer, run_sql


def index_by_feed(rows):
    return {row["feed_id"]: row for row in rows}


def test_distinct_locations_are_within_five_percent(spark, on_all_tables):
    @on_all_tables
    def check(data_dir):
        exact = index_by_feed(
            run_sql(
                data_dir,
                f"{HITS_CTES} SELECT feed_id, count(*) n, count(DISTINCT (x, y)) d FROM hits WHERE positioned GROUP BY 1",
            )
        )
        actual = index_by_feed(
            collect_dicts(feeds.approx_distinct_locations(spark, data_dir))
        )
        assert actual.keys() == exact.keys()
        for feed_id, row in exact.items():
            assert actual[feed_id]["records"] == row["n"]
            assert actual[feed_id]["locations"] == pytest.approx(
                row["d"], rel=0.05, abs=2
            )


def test_distance_quantiles_are_within_half_a_percentile(spark, on_all_tables):
    @on_all_tables
    def check(data_dir):
        query = f"{HITS_CTES} SELECT feed_id, list_sort(list(distance)) d FROM placed WHERE oid IS NOT NULL GROUP BY 1"
        exact = index_by_feed(run_sql(data_dir, query))
        actual = index_by_feed(
            collect_dicts(feeds.approx_match_distance_quantiles(spark, data_dir))
        )
        assert actual.keys() == exact.keys()
        for feed_id, row in actual.items():
            values = exact[feed_id]["d"]
            assert row["records"] == len(values)
            for name, quantile in feeds.QUANTILES.items():
                low = max(math.floor((quantile - 0.005) * len(values)), 1)
                high = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
                assert values[low - 1] - 0.001 <= row[name] <= values[high - 1] + 0.001


@pytest.mark.parametrize(("size", "error"), [(feeds.SAMPLE_SIZE, 0.04), (100, 0.2)])
def test_sampled_match_rate_is_within_tolerance_and_deterministic(
    spark, on_all_tables, size, error
):
    @on_all_tables
    def check(data_dir):
        exact = index_by_feed(
            run_sql(
                data_dir,
                f"{HITS_CTES} SELECT feed_id, count(*) n, count(oid) m FROM placed WHERE valid GROUP BY 1",
            )
        )
        rows = collect_dicts(feeds.sampled_dry_run(spark, data_dir, size))
        assert index_by_feed(rows).keys() == exact.keys()
        for row in rows:
            records = exact[row["feed_id"]]["n"]
            matched = exact[row["feed_id"]]["m"]
            assert (row["records"], row["sampled"]) == (records, min(records, size))
            assert row["matched_share"] == pytest.approx(
                matched / records, abs=error if records > size else 1e-12
            )
        assert_same_rows(feeds.sampled_dry_run(spark, data_dir, size), rows)


def to_unit_vectors(longitudes, latitudes):
    x = np.radians(longitudes)
    y = np.radians(latitudes)
    return np.column_stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)])


def assert_regions_converged(regions, positions):
    regions = sorted(collect_dicts(regions), key=lambda row: row["region"])
    assert [row["region"] for row in regions] == list(range(min(8, len(positions))))
    points = to_unit_vectors(
        [row["x"] for row in positions], [row["y"] for row in positions]
    )
    weights = np.array([row["records"] for row in positions])
    centroids = to_unit_vectors(
        [row["longitude"] for row in regions], [row["latitude"] for row in regions]
    )
    costs = np.square(points[:, None] - centroids).sum(axis=2)
    cost_at_means = 0
    for row in regions:
        mask = costs.argmin(axis=1) == row["region"]
        assert row["records"] == weights[mask].sum() > 0
        assert row["cost"] == pytest.approx(
            weights[mask] @ costs[mask, row["region"]], rel=1e-6, abs=1e-20
        )
        mean = weights[mask] @ points[mask]
        cost_at_means += weights[mask] @ np.square(
            points[mask] - mean / np.linalg.norm(mean)
        ).sum(axis=1)
    assert cost_at_means >= 0.99 * sum(row["cost"] for row in regions) - 1e-20


def test_region_clustering_converges(spark, on_all_tables):
    on_all_tables(
        lambda data_dir: assert_regions_converged(
            cluster_hit_regions(spark, data_dir),
            run_sql(data_dir, f"{HITS_CTES} FROM positions"),
        )
    )


@pytest.mark.parametrize("count", [0, 1, 3, 8, 30])
def test_region_clustering_converges_on_few_nearby_positions(spark, count):
    positions = [
        {"x": 10 + i * 1e-5, "y": 50 + (i % 3) * 1e-5, "records": 1 + i**3}
        for i in range(count)
    ]
    assert_regions_converged(
        learn_regions(make_df(spark, positions, "x double, y double, records bigint")),
        positions,
    )


def train_test_split_log(data_dir, condition):
    rows = run_sql(data_dir, f"SELECT DISTINCT * FROM load_log WHERE {condition}")
    return [
        [row for row in rows if (row["started_at"] < loads.TRAINING_CUTOFF) == is_train]
        for is_train in (True, False)
    ]


def test_duration_model_matches_per_operation_linear_baseline(
    spark, on_all_tables, medium_dir
):
    def check(data_dir):
        train, test = train_test_split_log(
            data_dir, "status = 'SUCCESS' AND records + duration_ms IS NOT NULL"
        )
        predicted = {
            row["load_id"]: row["predicted_ms"]
            for row in collect_dicts(loads.predict_load_duration(spark, data_dir))
        }
        assert predicted.keys() == {row["load_id"] for row in test}
        assert all(0 <= value < math.inf for value in predicted.values())
        if min(len(train), len(test)) >= 200:
            samples = defaultdict(list)
            for row in train:
                samples[row["operation"]].append((row["records"], row["duration_ms"]))
            linear_fits = {
                operation: np.poly1d(np.polyfit(*zip(*pairs), 1))
                for operation, pairs in samples.items()
            }
            baseline_error = sum(
                abs(linear_fits[row["operation"]](row["records"]) - row["duration_ms"])
                for row in test
            )
            assert (
                sum(abs(predicted[row["load_id"]] - row["duration_ms"]) for row in test)
                <= 1.05 * baseline_error
            )

    on_all_tables(check, medium_dir)


def test_failure_model_outperforms_per_feed_baseline(spark, on_all_tables, medium_dir):
    def check(data_dir):
        train, test = train_test_split_log(data_dir, "status IN ('SUCCESS', 'FAILED')")
        predicted = {
            row["load_id"]: row["probability"]
            for row in collect_dicts(loads.predict_load_failure(spark, data_dir))
        }
        assert predicted.keys() == {row["load_id"] for row in test}
        assert all(0 < value < 1 for value in predicted.values())
        if min(len(train), len(test)) >= 500:
            outcomes = defaultdict(lambda: [True, False])
            for row in train:
                outcomes[row["feed_id"]].append(row["status"] == "FAILED")

            def log_loss(predict_proba):
                return -sum(
                    math.log(abs((row["status"] == "SUCCESS") - predict_proba(row)))
                    for row in test
                )

            assert log_loss(lambda row: predicted[row["load_id"]]) < log_loss(
                lambda row: np.mean(outcomes[row["feed_id"]])
            )

    on_all_tables(check, medium_dir)


def test_labels_after_cutoff_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    after_cutoff = f"started_at >= timestamp '{loads.TRAINING_CUTOFF.isoformat()}'"
    perturbations = {
        loads.predict_load_duration: ("duration_ms", "duration_ms * 7", "predicted_ms"),
        loads.predict_load_failure: (
            "status",
            "replace(status, 'SUCCESS', 'FAILED')",
            "probability",
        ),
    }
    for job, (label_col, perturbed_expr, prediction_col) in perturbations.items():
        log = read_table(spark, awkward_dir, "load_log")
        log = log.selectExpr(
            f"* EXCEPT ({label_col})",
            f"if({after_cutoff}, {perturbed_expr}, {label_col}) AS {label_col}",
        )
        log.write.parquet(f"{tmp_path}/{label_col}/load_log.parquet")
        before, after = (
            dict(job(spark, data_dir).select("load_id", prediction_col).collect())
            for data_dir in (awkward_dir, tmp_path / label_col)
        )
        assert after == pytest.approx(before)


def test_saved_models_score_null_and_unseen_inputs(spark, awkward_dir, new_output):
    output = new_output()
    loads.predict_load_duration(spark, awkward_dir, output)
    loads.predict_load_failure(spark, awkward_dir, output)
    version = TableStore(spark, output).latest()
    planned_loads = make_df(
        spark,
        [
            (1, "ADD", None, None, 0),
            (-1, "NEW", 10**15, 10**18, 10**6),
            (None, None, -4, -4, 0),
        ],
        "feed_id bigint, operation string, records bigint, payload_bytes bigint, earlier_attempts bigint",
    )
    with_durations = loads.with_predicted_ms(
        planned_loads, version.read(loads.DURATION_MODEL)
    )
    scored = collect_dicts(
        loads.with_failure_probability(
            with_durations, version.read(loads.FAILURE_MODEL)
        )
    )
    assert len(scored) == 3
    assert all(
        0 <= row["predicted_ms"] < math.inf and 0 < row["probability"] < 1
        for row in scored
    )


def test_every_feed_with_named_positions_gets_a_radius(spark, on_all_tables):
    @on_all_tables
    def check(data_dir):
        expected = run_sql(
            data_dir,
            f"{HITS_CTES} SELECT DISTINCT feed_id FROM hits WHERE positioned AND trim(name, ' ') <> ''",
        )
        actual = collect_dicts(learn_match_radius(spark, data_dir))
        assert sorted(row["feed_id"] for row in actual) == sorted(
            index_by_feed(expected)
        )
        assert all(row["radius_m"] in CANDIDATE_RADII for row in actual)


def test_learned_radius_scales_with_feed_noise(spark):
    rng, meters_per_degree = random.Random(3), 111_195
    places = [(oid, oid / 10, 0.0, f"place {oid}") for oid in range(300)]
    noise_by_feed, records = {1: 20, 2: 350}, []
    for feed_id, noise in noise_by_feed.items():
        for _, x, _, name in places:
            records.append(
                (
                    feed_id,
                    name.upper(),
                    str(rng.uniform(0, noise) / meters_per_degree),
                    str(x),
                )
            )
            records.append(
                (
                    feed_id,
                    f"beside {name}",
                    str(rng.uniform(1.5 * noise, 6 * noise) / meters_per_degree),
                    str(x),
                )
            )
    log = make_df(
        spark, records, "feed_id bigint, name string, latitude string, longitude string"
    )
    actual = index_by_feed(collect_dicts(learn_radii(log, make_layer(spark, places))))
    assert {feed_id: row["radius_m"] for feed_id, row in actual.items()} == {
        1: 25,
        2: 400,
    }
    assert all(
        row["accuracy"] == 1 > row["default_accuracy"] for row in actual.values()
    )

"""Tests that a layer's areas (spatial partitions) stay bounded under skew, and searches and updates touch few."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geomerge import (
    Layer,
    Matching,
    Rule,
    TableStore,
    features_within,
    load_records,
    publish_layer,
    read_layer,
)
from geomerge.functions.geometry import Point
from geomerge.functions.hilbert import CELLS_PER_AXIS, with_hilbert_key
from geomerge.jobs.layer_jobs import maintain_layer_areas
from geomerge.operators.areas import AreaTree, SplitNode
from tests.by_hand import ReferenceLayer, read_valid_uploads, metres, update
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    make_layer,
    get_physical_plan,
    count_parquet_rows,
    read_rows,
)

MAX_FEATURES_PER_AREA = 200


def skewed_points(count: int, seed: int) -> list[list[float]]:
    """Generate points with a third in one town, a sixth at one location, a sixth on one meridian and the rest worldwide."""
    rng = np.random.default_rng(seed)
    sixth = count // 6
    meridian = np.column_stack([np.full(sixth, 180), rng.uniform(-90, 90, sixth)])
    town = rng.normal((2.35, 48.85), 0.01, (2 * sixth, 2))
    worldwide = rng.uniform(-1, 1, (2 * sixth, 2)) * (180, 90)
    return np.vstack(
        [town, np.tile((2.35, 48.85), (sixth, 1)), meridian, worldwide]
    ).tolist()


def make_records_df(spark, points: list[list[float]]):
    rows = [(seq, repr(x), repr(y), "1") for seq, (x, y) in enumerate(points)]
    return make_df(
        spark, rows, "seq bigint, longitude string, latitude string, hit string"
    )


def stored_areas(version) -> list[list[tuple]]:
    areas = defaultdict(list)
    for row in (
        version.read("layer")
        .selectExpr("geom.x", "geom.y", "input_file_name() AS file")
        .collect()
    ):
        areas[row.file.split("/")[-2]].append(row[:2])
    return list(areas.values())


def assert_balanced(areas: list[list[tuple]], limit: int) -> None:
    assert all(len(points) <= limit or len(set(points)) == 1 for points in areas)
    assert len(areas) <= 1 + 10 * sum(map(len, areas)) / limit
    for (low, high), (other_low, other_high) in combinations(
        [(np.min(xy, 0), np.max(xy, 0)) for xy in areas], 2
    ):
        assert (high < other_low).any() or (other_high < low).any()


def new_files(version) -> set[str]:
    previous_version = version.store.version(version.number - 1)
    return set(version.read("layer").inputFiles()) - set(
        previous_version.read("layer").inputFiles()
    )


def test_consecutive_hilbert_keys_are_adjacent_cells(spark):
    for step, offset in [(CELLS_PER_AXIS // 64, 0), (1, 64 * 777)]:
        cells_df = spark.range(64 * 64).selectExpr("id % 64 AS i", "id DIV 64 AS j")
        position = Point(
            *(f"({column} * {step} + {offset}) / {CELLS_PER_AXIS}" for column in "ij")
        )
        ordered_cells = np.array(
            with_hilbert_key(cells_df, position, "key")
            .orderBy("key")
            .drop("key")
            .collect()
        )
        assert set(abs(np.diff(ordered_cells, axis=0)).sum(axis=1)) == {1}


def test_areas_stay_bounded_and_small_batch_rewrites_few_rows(spark, new_output):
    store = TableStore(spark, new_output())
    points = skewed_points(1800, 1)
    layer = make_layer(
        spark, [(oid, *point, "", 0) for oid, point in enumerate(points)]
    )
    version = publish_layer(store, layer, area_limit=MAX_FEATURES_PER_AREA)
    assert_balanced(stored_areas(version), MAX_FEATURES_PER_AREA)

    new_points = skewed_points(4200, 2)
    version = load_records(
        read_layer(version), make_records_df(spark, new_points), Rule("ADD")
    ).publish(store)
    assert_balanced(areas := stored_areas(version), MAX_FEATURES_PER_AREA)
    assert sorted(sum(areas, [])) == sorted(map(tuple, points + new_points))

    version = load_records(
        read_layer(version), make_records_df(spark, [[2.35, 48.85]] * 3), Rule("ADD")
    ).publish(store)
    assert count_parquet_rows(new_files(version)) == 3
    batch_df = make_records_df(spark, [points[0], [-100.0, 1.0]])
    rule = Rule("ADD OR EDIT", "+hit")
    version = load_records(read_layer(version), batch_df, rule, Matching(5000)).publish(
        store
    )
    assert 1 < count_parquet_rows(new_files(version)) <= 2 * MAX_FEATURES_PER_AREA + 1
    assert version.read("layer").selectExpr(
        "count(DISTINCT oid)", "sum(hit)"
    ).first() == (6004, 4205)
    assert version.notes["features"] == 6004


def test_search_prunes_row_groups_on_both_axes(spark, new_output):
    points = np.random.default_rng(3).uniform(0, 1, (20_000, 2))
    session = spark.newSession()
    session.conf.set("parquet.block.row.count.limit", "100")
    layer = make_layer(
        session, [(oid, *point) for oid, point in enumerate(points.tolist())]
    )
    stored_layer = read_layer(
        publish_layer(TableStore(session, new_output()), layer, area_limit=10_000)
    )
    layer.features.repartition(1).sortWithinPartitions(
        "geom.y", "geom.x"
    ).write.parquet(row_major_path := new_output())

    def count_overlapping_row_groups(files: list[str], x: float, y: float) -> int:
        footers = [pq.read_metadata(file.removeprefix("file:")) for file in files]
        row_groups = [
            footer.row_group(i)
            for footer in footers
            for i in range(footer.num_row_groups)
        ]
        group_stats = [
            zip((x, y), (group.column(1).statistics, group.column(2).statistics))
            for group in row_groups
        ]
        return sum(
            all(
                stats.min - 0.045 <= centre <= stats.max + 0.045
                for centre, stats in axes
            )
            for axes in group_stats
        )

    hilbert_count = row_major_count = 0
    for x, y in [(0.3, 0.2), (0.5, 0.85), (0.9, 0.6), (0.1, 0.7)]:
        result_df = features_within(stored_layer, x, y, 5000)
        assert (
            sorted(row.oid for row in result_df.collect())
            == np.flatnonzero(metres(x, y, *points.T) <= 5000).tolist()
        )
        assert count_parquet_rows(result_df.inputFiles()) < 15_000
        hilbert_count += count_overlapping_row_groups(result_df.inputFiles(), x, y)
        row_major_count += count_overlapping_row_groups(
            session.read.parquet(row_major_path).inputFiles(), x, y
        )
    assert 2 * hilbert_count < row_major_count


def test_publishing_into_areas_evaluates_features_once(spark, new_output):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda oid: call_count.add(1) or str(oid), "string")
    features_df = make_layer(
        spark, [(oid, *point) for oid, point in enumerate(skewed_points(600, 4))]
    ).features
    layer = Layer(features_df.withColumn("name", counting_udf("oid")))
    version = publish_layer(TableStore(spark, new_output()), layer, area_limit=50)
    assert call_count.value == version.read("layer").where("name = oid").count() == 600


def test_batch_rewrites_areas_without_range_partition_sampling(spark, new_output):
    store = TableStore(spark, new_output())
    points = skewed_points(120, 5)
    base_version = publish_layer(
        store,
        make_layer(spark, [(oid, *xy, "", 0) for oid, xy in enumerate(points)]),
        area_limit=30,
    )
    patch = load_records(
        read_layer(base_version),
        make_records_df(spark, points),
        Rule("ADD OR EDIT", "+hit;name"),
    ).as_patch()
    assert "rangepartitioning" not in get_physical_plan(patch.writes["layer"].rows)
    assert store.publish(base_version, patch).read("layer").selectExpr(
        "count(*)", "sum(hit)"
    ).first() == (120, 120)


def test_large_area_is_written_by_multiple_tasks(spark, new_output):
    geom_expr = "named_struct('x', id % 500 / 10, 'y', id / 5000, 'z', 0D, 'srid', 4326) AS geom"
    layer = Layer(spark.range(250_000).selectExpr("id AS oid", geom_expr))
    version = publish_layer(TableStore(spark, new_output()), layer, area_limit=500_000)
    row_counts = [
        count_parquet_rows([file]) for file in version.read("layer").inputFiles()
    ]
    assert len(version.partitions("layer")) == 1
    assert sum(row_counts) == 250_000 and max(row_counts) < 200_000


def test_deep_area_tree_labels_points(spark):
    # Each split separates one unit on the west side, as happens when appending along a long track.
    nodes = [
        node
        for step in range(200)
        for node in (SplitNode(0, step + 1, 2 * step + 1), None)
    ] + [None]
    points_df = spark.range(402).selectExpr("id / 2 AS x", "0D AS y")
    labels = dict(
        points_df.selectExpr("x", AreaTree(1, nodes).label(Point("x", "y"))).collect()
    )
    assert labels == {i / 2: str(min(i // 2 * 2 + 1, 400)) for i in range(402)}


@pytest.mark.parametrize(
    "settings", [{"area_limit": 0}, {"area_limit": 5, "area_side": 1}]
)
def test_rejects_invalid_partitioning_options(spark, new_output, settings):
    with pytest.raises(ValueError):
        publish_layer(
            TableStore(spark, new_output()), make_layer(spark, []), **settings
        )


def test_maintained_layer_matches_reference_and_rewrites_only_matched_areas(
    spark, on_all_tables
):
    @on_all_tables
    def check(data_dir):
        reference_layer = ReferenceLayer(read_rows(data_dir, "places"), 1000)
        uploads = read_valid_uploads(data_dir)
        latest_upload = uploads.pop(max(uploads))
        reference_layer.load(
            sorted(sum(uploads.values(), []), key=lambda record: record["seq"]),
            "ADD",
            [],
        )
        for record in latest_upload:
            if feature := reference_layer.nearest(record):
                update(feature, record, ["+hit", "+score"])
        result_df = maintain_layer_areas(
            spark, data_dir, area_limit=MAX_FEATURES_PER_AREA
        )
        assert_same_rows(
            result_df.drop("area", "rewritten"),
            reference_layer.rows("origin", "origin_id", "x", "y", "hit", "score"),
        )

        rows_by_key = {
            (row["origin"], row["origin_id"]): row for row in collect_dicts(result_df)
        }
        areas = defaultdict(list)
        for feature in reference_layer.located:
            areas[rows_by_key[feature["origin"], feature["origin_id"]]["area"]].append(
                feature
            )
        assert None not in areas and sum(
            row["area"] is not None for row in rows_by_key.values()
        ) == len(reference_layer.located)
        assert_balanced(
            [[(f["x"], f["y"]) for f in features] for features in areas.values()],
            MAX_FEATURES_PER_AREA,
        )
        matched_areas = {
            area
            for area, features in areas.items()
            if any(f["updates"] for f in features)
        }
        assert all(
            row["rewritten"] == (row["area"] in matched_areas)
            for row in rows_by_key.values()
        )

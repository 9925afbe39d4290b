"""Tests for merge semantics, using small datasets with hand-computed expected results."""

import pytest

from geomerge import (
    PLANAR,
    WEB_MERCATOR,
    Layer,
    Matching,
    Rule,
    Visibility,
    load_records,
    load_uploads,
)
from geomerge.hits import HIT_FIELDS
from geomerge.operators.deltas import sum_deltas
from geomerge.operators.nearest import FeatureIndex
from geomerge.operators.records import validate_and_cast_records
from geomerge.operators.updates import aggregate_updates_by_position
from geomerge.plans import bloom
from tests.support import make_df, make_layer, get_physical_plan

MATCH_WITHIN_1KM = Matching(radius=1000)


def make_hit_log(spark, *records):
    """Build a hit log DataFrame from tuples of latitude, longitude and optionally name, hit, score and upload id."""
    schema = "seq bigint, latitude string, longitude string, name string, hit string, score string, upload_id bigint"
    return make_df(
        spark, [(seq, *record) for seq, record in enumerate(records)], schema
    ).fillna(0, ["upload_id"])


def result(load, *columns):
    return load.merged.layer.features.orderBy("oid").selectExpr(*columns).collect()


@pytest.mark.parametrize(
    ("updates", "expected"),
    [
        ("+hit;+score", [("old", 5, 5.0), (None, 5, 5.0), ("kept", 7, 7.0)]),
        ("-hit;-score", [("old", -3, -3.0), (None, 3, 3.0), ("kept", 7, 7.0)]),
        (None, [("new", 4, 4.0), ("", 1, 1.0), ("kept", 7, 7.0)]),
        ([], [("old", 1, 1.0), (None, None, None), ("kept", 7, 7.0)]),
    ],
)
def test_update_actions_and_null_handling(spark, updates, expected):
    layer = make_layer(
        spark, [(1, 0, 0, "old", 1, 1.0), (2, 0, 1), (3, 0, 2, "kept", 7, 7.0)]
    )
    log_df = make_hit_log(
        spark,
        ("0", "0", "new", "4", "4"),
        ("1", "0", "x", "4", "4"),
        ("1", "0", "", "1", "1"),
        ("2", "0"),
    )
    assert (
        result(
            load_records(layer, log_df, Rule("EDIT", updates)), "name", "hit", "score"
        )
        == expected
    )


def test_counter_does_not_overflow_at_32_bits(spark):
    layer = make_layer(spark, [(1, 0, 0, "full", 2**31 - 1)])
    assert result(
        load_records(
            layer, make_hit_log(spark, ("0", "0", "", "1")), Rule("EDIT", "+hit")
        ),
        "hit",
    ) == [(2**31,)]


@pytest.mark.parametrize(("updates", "hit"), [("-hit", 2), ("-hit;name", 0)])
@pytest.mark.parametrize("visibility", list(Visibility))
def test_deltas_are_summed_before_insert_only_if_all_updates_are_signed(
    spark, updates, hit, visibility
):
    log_df = make_hit_log(spark, ("1.0", "2", "a", "1"), ("1.00", "2", "b", "1"))
    load = load_uploads(
        make_layer(spark, []),
        log_df,
        Rule("ADD OR EDIT", updates),
        Matching(visibility=visibility),
    )
    assert result(load, "oid", "name", "hit") == [(1, "b", hit)]


@pytest.mark.parametrize(
    ("visibility", "hits"), [("snapshot", [1, 1, 1]), ("sequential", [2, 1])]
)
def test_visibility_controls_matching_against_earlier_inserts(spark, visibility, hits):
    log_df = make_hit_log(
        spark, ("0", "0", "", "1"), ("0", "0.006", "", "1"), ("0", "0.012", "", "1")
    )
    load = load_uploads(
        make_layer(spark, []),
        log_df,
        Rule("ADD OR EDIT", "+hit"),
        Matching(1000, visibility=visibility),
    )
    assert [row.hit for row in result(load, "hit")] == hits


def test_nearer_inserted_feature_matches_only_later_records(spark):
    log_df = make_hit_log(
        spark,
        ("0", "0.008", "", "1"),
        ("0", "0.012", "", "10"),
        ("0", "0.008", "", "100"),
    )
    load = load_records(
        make_layer(spark, [(1, 0, 0, "", 0)]),
        log_df,
        Rule("ADD OR EDIT", "+hit"),
        MATCH_WITHIN_1KM,
    )
    assert result(load, "hit", "geom.x") == [(1, 0), (110, 0.012)]


def test_second_load_increments_features_inserted_by_first_load(spark):
    log_df = make_hit_log(
        spark, ("36.1", "-86.7", "north", "1"), ("-43.5", "172.6", "south", "1")
    )
    rule = Rule("ADD OR EDIT", "+hit")
    loaded_layer = load_uploads(make_layer(spark, []), log_df, rule).merged.layer
    assert result(load_uploads(loaded_layer, log_df, rule), "name", "hit") == [
        ("north", 2),
        ("south", 2),
    ]


def test_upload_fails_atomically_and_preserves_rejected_records(spark):
    valid = ("0", "0", "", "1", None)
    unmatched = ("5", "5", "", "1", None)
    invalid = ("0", "0", "", "one", None)
    log_df = make_hit_log(
        spark, (*valid, 1), (*valid, 2), (*unmatched, 2), (*unmatched, 3), (*invalid, 3)
    )
    load = load_uploads(
        make_layer(spark, [(1, 0, 0, "", 0)]), log_df, Rule("EDIT", "+hit")
    )
    assert result(load, "hit") == [(1,)]
    assert sorted(load.statuses.collect()) == [
        (1, "SUCCESS", None, 1, None),
        (2, "FAILED", "unmatched", 2, 2),
        (3, "FAILED", "hit", 2, 4),
    ]
    assert (
        sorted(load.rejected.select(*log_df.columns).collect())
        == sorted(log_df.collect())[1:]
    )


def test_individual_records_are_rejected_unchanged_with_reason(spark):
    log_df = make_hit_log(
        spark,
        ("0", "0", "", "1"),
        ("5", "5"),
        ("0", None),
        ("0", "0", "", "1.0"),
        ("91", "0"),
    )
    load = load_records(
        make_layer(spark, [(1, 0, 0, "", 0)]), log_df, Rule("EDIT", "+hit")
    )
    reasons = ["unmatched", "missing", "hit", "out_of_range"]
    assert sorted(load.rejected.collect()) == [
        (*row, reason) for row, reason in zip(sorted(log_df.collect())[1:], reasons)
    ]


def test_degrees_are_projected_to_web_mercator(spark):
    [(point,)] = result(
        load_records(
            make_layer(spark, [], WEB_MERCATOR),
            make_hit_log(spark, ("45", "180")),
            Rule("ADD"),
        ),
        "geom",
    )
    assert point == (
        pytest.approx(20_037_508.343),
        pytest.approx(5_621_521.486),
        None,
        WEB_MERCATOR,
    )


def test_radius_can_be_specified_in_degrees(spark):
    load = load_records(
        make_layer(spark, [(1, 0, 0, "", 0)]),
        make_hit_log(spark, ("6", "8", "", "1")),
        Rule("EDIT", "+hit"),
        Matching(10, PLANAR),
    )
    assert result(load, "hit") == [(1,)]


def test_planar_coordinates_accept_any_finite_number(spark):
    coordinates = ["1e300", "2e300", "-1.7e308", "1.7e308", "2e300"]
    log_df = make_df(spark, enumerate(coordinates), "seq bigint, x string").selectExpr(
        "*", "x AS y", "'1' AS hit"
    )
    load = load_records(
        make_layer(spark, [(1, 1e300, 1e300, "", 0)], WEB_MERCATOR),
        log_df,
        Rule("ADD OR EDIT", "+hit"),
    )
    assert result(load, "geom.x", "hit") == [
        (1e300, 1),
        (2e300, 2),
        (-1.7e308, 1),
        (1.7e308, 1),
    ]


def test_supports_arbitrary_attribute_names(spark):
    names = (
        "x",
        "y",
        "`code région`",
        "`a.b`",
        "error",
        "fields",
        "match",
        "unit",
        "source",
        "point",
        "oid_2",
    )
    features_df = make_layer(spark, [(1, 3, 4)], None).features.selectExpr(
        "oid", "geom", *(f"1D AS {name}" for name in names)
    )
    log_df = make_df(
        spark, [(0, "3"), (1, "50")], "seq bigint, text string"
    ).selectExpr("seq", *(f"text AS {name}" for name in names))
    load = load_records(
        Layer(features_df, None),
        log_df,
        Rule("ADD OR EDIT", ["+" + name.strip("`") for name in names]),
    )
    assert result(load, "geom.x", *names) == [
        (3, *[4] * len(names)),
        (50, *[50] * len(names)),
    ]


@pytest.mark.parametrize(
    ("rule", "records"),
    [
        (Rule("EDIT", "+hit"), 3),
        (Rule("ADD", "+hit"), 4),
        (Rule("EDIT", "+hit;name"), 4),
        (Rule("EDIT", []), 4),
        (Rule("EDIT"), 4),
    ],
)
def test_records_are_summed_by_numeric_position_if_rule_allows(spark, rule, records):
    log_df = make_hit_log(
        spark, ("1.2", "34.5"), ("1.23", "4.5"), ("0", "1.0"), ("-0", "1.00")
    )
    assert (
        sum_deltas(
            validate_and_cast_records(log_df, HIT_FIELDS, 4326, ["seq"]),
            rule.bind(HIT_FIELDS),
        ).count()
        == records
    )


@pytest.mark.parametrize(
    "rule",
    [
        Rule("DELETE"),
        Rule("EDIT", "+name"),
        Rule("EDIT", "Hit"),
        Rule("EDIT", "+hit;hit"),
        Rule("EDIT", "oid"),
    ],
)
def test_invalid_rules_fail_fast(spark, rule):
    with pytest.raises(ValueError):
        load_records(make_layer(spark, []), make_hit_log(spark), rule)


@pytest.mark.parametrize(
    "settings", [{"radius": -1}, {"radius": float("nan")}, {"visibility": "later"}]
)
def test_matching_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Matching(**settings)


@pytest.mark.parametrize(
    "schema",
    ["oid bigint, name string", "oid bigint, geom array<struct<x: double, y: double>>"],
)
def test_layer_requires_point_geometry(spark, schema):
    with pytest.raises(ValueError, match="point geometry"):
        Layer(make_df(spark, [], schema))


def test_individual_records_are_aggregated_by_position_before_checkpointing(
    spark, monkeypatch
):
    column_exprs = (
        "if(id % 3 = 0, '50', '0') AS latitude",
        "'0' AS longitude",
        "if(id = 1, 'bad', '1') AS hit",
    )
    records_df = spark.range(300).selectExpr("id AS seq", *column_exprs)
    df_class = type(records_df)
    checkpointed_dfs = []
    original_checkpoint = type(records_df).checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(result_df := original_checkpoint(df))
        or result_df,
    )
    load = load_records(
        make_layer(spark, [(1, 0, 0, "", 0)]),
        records_df,
        Rule("EDIT", "+hit"),
        MATCH_WITHIN_1KM,
    )
    assert load.merged.layer.features.select("hit").collect() == [(199,)]
    assert dict(load.rejected.groupBy("reason").count().collect()) == {
        "hit": 1,
        "unmatched": 100,
    }
    assert max(df.count() for df in checkpointed_dfs) == 2


def test_aggregation_preserves_record_order_across_positions(spark):
    # Records alternate between two positions. Both start with a null score, and the second ends with a null name.
    column_exprs = (
        "string(id % 2 / 1000) AS latitude",
        "'0' AS longitude",
        "if(id < 99, string(id), NULL) AS name",
    )
    records_df = spark.range(100).selectExpr(
        "id AS seq",
        *column_exprs,
        "'1' AS hit",
        "if(id > 2, string(id), NULL) AS score",
    )
    load = load_records(
        make_layer(spark, [(1, 0, 0)]),
        records_df,
        Rule("EDIT", "name;+hit;-score"),
        MATCH_WITHIN_1KM,
    )
    assert load.merged.layer.features.select("name", "hit", "score").collect() == [
        ("98", 100, 3 - sum(range(4, 100)))
    ]
    assert load.merged.edits.updates.count() == 2
    assert load.merged.edits.updates_per_feature.collect() == [(1, 100)]


def test_string_assignments_are_hash_aggregated_before_sorting(spark):
    fields = make_layer(spark, []).fields
    fields_expr = "struct(if(id < 99, string(id % 5), NULL) AS name, 1 AS hit, double(id + 1) AS score) AS fields"
    records_df = spark.range(100).selectExpr(
        "id AS seq", "double(id % 2) AS x", "0D AS y", fields_expr
    )
    aggregated_df = aggregate_updates_by_position(
        records_df, Rule("EDIT", "name;+hit;-score").bind(fields)
    )
    partial_columns = (
        "_part.name.fold.assigned",
        "_part.hit.fold.delta",
        "_part.score.fold.first_subtracted",
    )
    assert sorted(aggregated_df.select("x", "records", *partial_columns).collect()) == [
        (0, 50, "3", 50, 1),
        (1, 50, "2", 50, 2),
    ]
    assert "HashAggregate" in get_physical_plan(aggregated_df).rpartition("Sort ")[2]


def test_unmatched_records_at_skewed_position_are_rejected_without_shuffle(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    latitude_expr = "CASE WHEN id < 10 THEN '0' WHEN id < 210 THEN string(id / 10) ELSE '50' END AS latitude"
    records_df = spark.range(2000).selectExpr(
        "id AS seq",
        latitude_expr,
        "'0' AS longitude",
        "if(id = 999, 'bad', '1') AS hit",
    )
    shuffled_dfs, original_lookup = [], bloom.lookup
    monkeypatch.setattr(
        bloom,
        "lookup",
        lambda df, *args, **kwargs: shuffled_dfs.append(df)
        or original_lookup(df, *args, **kwargs),
    )
    load = load_records(
        make_layer(spark, [(1, 0, 0, "", 0)]),
        records_df,
        Rule("EDIT", "+hit"),
        MATCH_WITHIN_1KM,
    )
    expected = [(seq, "hit" if seq == 999 else "unmatched") for seq in range(10, 2000)]
    assert sorted(load.rejected.select("seq", "reason").collect()) == expected
    assert sum(df.count() for df in shuffled_dfs) <= 210


def test_nearest_candidate_is_selected_without_shuffle_after_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = FeatureIndex.of(make_layer(spark, [(1, 0, 0), (2, 0.005, 0)]), 1000)
    matched_df = index.matches(
        make_df(spark, [(0.001, 0), (0.004, 0), (9, 9)], "x double, y double"),
        how="left",
    )
    assert sorted(matched_df.select("x", "match.oid").collect()) == [
        (0.001, 1),
        (0.004, 2),
        (9, None),
    ]
    assert "SortMergeJoin" in get_physical_plan(matched_df).partition("Exchange")[0]

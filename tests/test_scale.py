"""Tests that query plans for large data avoid unsafe broadcasts, mitigate skew and return the same results."""

import itertools
import random
from types import SimpleNamespace

import pytest

from geomerge import PLANAR, Matching, Rule, TableStore, publish_layer, read_layer
from geomerge.cli import JOBS
from geomerge.jobs.loads import load_payloads, load_records, load_uploads
from geomerge.operators.chunks import with_chunk_number
from geomerge.operators.linkage import with_linkage_groups
from geomerge.operators.nearest import FeatureIndex
from geomerge.operators.radius_join import near_pairs, radius_join
from geomerge.operators.rules import FeedRules
from geomerge.plans import bloom
from geomerge.plans.checkpoints import get_checkpoint_dir
from geomerge.plans.joins import cell_join, lookup
from geomerge.plans.windows import with_row_number, with_preceding_aggregates
from geomerge.sinks.partitions import upsert_aggregates
from geomerge.sources.layers import open_places
from geomerge.sources.payloads import deduplicate_stored_payloads
from geomerge.sources.tables import read_table
from tests.support import (
    make_df,
    largest_task_share,
    make_layer,
    get_physical_plan,
    count_parquet_rows,
)

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}


@pytest.mark.parametrize(
    "name",
    ["scan_csv", "scan_json", "counter_history", "ambiguous_matches", "edit_batches"],
)
def test_plans_avoid_nested_loop_joins_python_udfs_and_single_partitions(
    spark, awkward_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "Python", "Arrow", "SinglePartition")
        if node in plan
    ]


def test_scans_prune_unused_columns(spark, awkward_dir):
    assert "remark" not in get_physical_plan(
        JOBS["counter_history"](spark, awkward_dir)
    )
    assert "ReadSchema: struct<seq:bigint,upload_id:bigint>" in get_physical_plan(
        JOBS["edit_batches"](spark, awkward_dir)
    )


@pytest.mark.parametrize("counts", [None, "count"])
def test_lookup_spreads_hot_key_across_tasks(spark, settings, counts):
    settings(LARGE_SCALE_CONF)
    facts = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, -1) AS key"
    )
    joined = lookup(
        facts,
        facts.groupBy("key").count().selectExpr("*", "key * 2 AS value"),
        ["key"],
        counts=counts,
    )
    assert joined.where("value = key * 2").count() == 90_000
    assert largest_task_share(joined) < 0.3


def test_spatial_join_spreads_skewed_probes_across_tasks(spark, settings):
    settings(LARGE_SCALE_CONF)
    probes = spark.range(0, 60_000, numPartitions=32).selectExpr(
        "id / 60000 AS x", "0D AS y"
    )
    features = spark.range(50).selectExpr("id AS oid", "id * 100D AS x", "0D AS y")
    for pairs in (
        FeatureIndex(features, 10, PLANAR).candidates(probes, 1),
        near_pairs(probes, features, 10, PLANAR),
    ):
        assert pairs.where("distance = x").count() == 60_000
        assert largest_task_share(pairs) < 0.3


@pytest.mark.parametrize("spacing", [0, 0.0001], ids=["one point", "one cell"])
def test_spatial_join_spreads_skewed_features_across_tasks(spark, settings, spacing):
    settings(LARGE_SCALE_CONF)
    probes = spark.range(9).selectExpr("id AS seq", "id / 9 AS x", "1D AS y")
    features = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id AS oid", f"id * {spacing}D AS x", "0D AS y"
    )
    for pairs in (
        radius_join(probes, features, 10, PLANAR),
        near_pairs(probes, features, 10, PLANAR),
    ):
        assert pairs.count() == 180_000
        assert largest_task_share(pairs) < 0.3


def test_linkage_spreads_dense_clique_across_tasks(spark, settings, monkeypatch):
    settings(LARGE_SCALE_CONF)
    joins = []
    monkeypatch.setattr(
        "geomerge.operators.linkage.cell_join",
        lambda *args: joins.append(cell_join(*args)) or joins[-1],
    )
    # The first points of the two cliques are 21 units apart, but their closest points are only about 7 apart.
    x_expr = "if(id < 20000, id * 0.00035D, 21 - (id - 20000) * 0.068D) AS x"
    points = spark.range(0, 20_100, numPartitions=1).selectExpr(
        "id AS oid", x_expr, "0D AS y"
    )
    assert (
        with_linkage_groups(points, 10, PLANAR).where("group_oid = 0").count() == 20_100
    )
    assert largest_task_share(*joins) < 0.3


def test_lookup_spreads_null_join_keys_across_tasks(spark, settings):
    settings(LARGE_SCALE_CONF)
    facts = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "id", "if(id % 10 = 0, id, NULL) AS oid"
    )
    assert (
        largest_task_share(
            lookup(facts, spark.range(100).toDF("oid"), ["oid"], costly=True)
        )
        < 0.3
    )


def test_only_duplicate_payloads_are_shuffled(spark):
    payloads = spark.range(2_000_000).selectExpr(
        "greatest(id, 9) AS payload_id", "binary('made up') AS body"
    )
    deduplicated = deduplicate_stored_payloads(payloads)
    assert deduplicated.selectExpr("count(*)", "min(payload_id)").first() == (
        1_999_991,
        9,
    )
    assert "LeftAnti" in get_physical_plan(deduplicated).partition("Exchange")[0]


def test_batch_in_few_input_splits_is_repartitioned_for_parsing(spark):
    queue = spark.range(0, 2_000_000, numPartitions=8).selectExpr(
        "id AS payload_id", "binary('made up') AS body"
    )
    batch = deduplicate_stored_payloads(queue.where("payload_id < 10000"))
    assert batch.count() == 10_000
    assert largest_task_share(batch) < 0.3


def test_rows_read_for_small_batch_do_not_grow_with_history(
    spark, new_output, opened_files
):
    def count_rows_read(num_areas: int) -> int:
        store = TableStore(spark, new_output())
        table = spark.range(num_areas * 100).selectExpr("id", "1L AS n")
        publish_layer(
            store,
            make_layer(
                spark,
                [
                    (i, i // 100 * 5 + 2, 1 + i % 100 / 50)
                    for i in range(num_areas * 100)
                ],
            ),
            5,
        )
        base = store.update(
            lambda base: upsert_aggregates(
                base, "totals", table, ["id"], "id DIV 100", n="sum(n)"
            )
        )
        batch = make_df(
            spark,
            [(1, "1", "2", "1")],
            "seq bigint, latitude string, longitude string, hit string",
        )
        opened_files.clear()
        load_records(read_layer(base), batch, Rule("ADD OR EDIT", "+hit")).publish(
            store
        )
        updates = table.where("id < 3")
        store.update(
            lambda base: upsert_aggregates(
                base, "totals", updates, ["id"], "id DIV 100", n="sum(n)"
            )
        )
        return count_parquet_rows(opened_files)

    assert count_rows_read(2) == count_rows_read(20) == 200


@pytest.mark.parametrize(
    ("operation", "python_steps"), [("ADD", 0), ("EDIT", 0), ("ADD OR EDIT", 1)]
)
def test_merge_plans_avoid_nested_loop_joins_and_single_partitions(
    spark, given_dirs, monkeypatch, operation, python_steps
):
    records = read_table(spark, given_dirs[0], "hit_records")
    plans = []
    checkpoint = type(records).checkpoint
    monkeypatch.setattr(
        type(records),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    load = load_uploads(
        open_places(spark, given_dirs[0]),
        records,
        Rule(operation, "+hit;name"),
        Matching(1000),
    )
    plans.append(get_physical_plan(load.merged.layer.features))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "SinglePartition")
        if node in "".join(plans)
    ]
    assert sum("Arrow" in plan or "Python" in plan for plan in plans) == python_steps
    assert operation != "ADD" or (
        len(plans) == 2 and "rangepartitioning" not in "".join(plans)
    )


@pytest.fixture
def stored_rows(spark, monkeypatch) -> list[int]:
    """Record the row count of every DataFrame checkpointed during the test."""
    df_class, row_counts = type(spark.range(0)), []
    checkpoint = df_class.checkpoint

    def checkpoint_and_count(df):
        row_counts.append((checkpointed := checkpoint(df)).count())
        return checkpointed

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_count)
    return row_counts


@pytest.mark.parametrize(
    "rule", [FeedRules(), Rule("EDIT", "+hit;name")], ids=["by feed", "edits"]
)
def test_payload_load_checkpoints_records_once(spark, stored_rows, rule):
    rules = [
        ("EDIT", "+hit;name"),
        ("ADD OR EDIT", "+hit;name"),
        ("ADD OR EDIT", "+hit"),
    ]
    feeds = make_df(
        spark,
        [
            (feed_id, "CSV", "UTF-8", False, "latitude;longitude;name;hit", *feed_rule)
            for feed_id, feed_rule in enumerate(rules)
        ],
        "feed_id bigint, file_type string, charset string, has_header boolean, field_list string, operation string,"
        " update_list string",
    )
    queue = [(i, i, b"0;0;a;1\n" * 100) for i in range(3)]
    payloads = make_df(spark, queue, "payload_id bigint, feed_id bigint, body binary")
    load = load_payloads(make_layer(spark, [(1, 0, 0, "", 0)]), payloads, feeds, rule)
    assert load.merged.layer.features.select("hit").collect() == [(300,)]
    assert [row_count for row_count in stored_rows if row_count > 3] == [300]


@pytest.mark.parametrize("operation", ["ADD", "ADD OR EDIT"])
def test_bulk_upload_load_does_not_checkpoint_records(spark, stored_rows, operation):
    field_exprs = "'0' AS latitude", "'0' AS longitude", "if(id = 0, 'bad', '1') AS hit"
    records = spark.range(300).selectExpr(
        "id AS seq", "id % 3 AS upload_id", *field_exprs
    )
    load = load_uploads(
        make_layer(spark, []),
        records,
        Rule(operation, "+hit"),
        Matching(visibility="snapshot"),
    )
    assert load.merged.layer.features.selectExpr("sum(hit)").collect() == [(200,)]
    assert max(stored_rows) == 1


def test_bloom_lookup_drops_unmatched_rows_before_shuffle(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "50000"})
    row_counts = []
    monkeypatch.setattr(
        bloom,
        "lookup",
        lambda df, *args, **kwargs: row_counts.append(df.count())
        or lookup(df, *args, **kwargs),
    )
    table = spark.range(0, 50_000, 10).selectExpr("id", "id * 2 AS value", "1 AS n")
    joined = bloom.bloom_lookup(spark.range(50_000), table, ["id"], "n")
    assert sorted(joined.collect()) == [(key, key * 2) for key in range(0, 50_000, 10)]
    assert row_counts[0] < 8000


def test_lookup_broadcasts_small_table(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(spark.range(10**9), spark.range(10), ["id"])
    )


def test_small_probe_set_prunes_large_layer_with_semi_join(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    features = spark.range(200_000).selectExpr(
        "id AS oid", "id % 500 * 30D AS x", "(id DIV 500) * 30D AS y"
    )
    probes = make_df(
        spark, [(29.0, 21.0), (15.0, 15.0), (-10.0, 0.0)], "x double, y double"
    )
    matches = FeatureIndex(features, 10, PLANAR).matches(probes, how="left")
    assert "LeftSemi" in get_physical_plan(matches)
    assert dict(matches.select("x", "match.oid").collect()) == {
        29: 501,
        15: None,
        -10: 0,
    }


def test_tie_breaking_handles_full_64_bit_oid_range(spark):
    features = make_df(
        spark,
        [(2**63 - 1, 1.0, 0.0), (-(2**63), -1.0, 0.0)],
        "oid bigint, x double, y double",
    )
    probes = make_df(spark, [(0.0, 0.0)], "x double, y double")
    assert FeatureIndex(features, 10, PLANAR).matches(probes).first().match.oid == -(
        2**63
    )


def test_running_totals_for_hot_key_are_exact_and_spread_across_tasks(spark, settings):
    settings(LARGE_SCALE_CONF)
    rng = random.Random(5)
    rows = [
        (
            rng.choice("aaaab"),
            rng.choice([7, 7, 7, -(2**63), 2**63 - 1, i]),
            i,
            rng.choice([None, None, i]),
        )
        for i in range(4000)
    ]
    df = make_df(spark, rows, "key string, moment bigint, id bigint, value bigint")
    result = with_preceding_aggregates(
        df,
        ["key"],
        ["moment", "id"],
        totals={"total": "value"},
        latest={"last": "value"},
    )

    expected = {}
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        total = last = None
        for *_, row_id, value in group:
            expected[row_id] = total, last
            if value is not None:
                total, last = (total or 0) + value, value
    assert {row.id: (row.total, row.last) for row in result.collect()} == expected
    assert largest_task_share(result.checkpoint()) < 0.4


@pytest.mark.parametrize("tasks", ["8", "9"])
def test_row_numbering_is_spread_across_tasks(spark, settings, tasks):
    settings({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": tasks})
    ranked = with_row_number(
        spark.range(5000).selectExpr("id * 617 % 5000 AS value"), ["value"], "rank"
    )
    assert ranked.where("rank = value").count() == 5000
    assert largest_task_share(ranked) < 0.3


def test_only_last_chunk_per_key_is_partial(spark):
    chunked = with_chunk_number(
        spark.range(1000).selectExpr("id * id AS seq", "id < 930 AS key"),
        ["seq"],
        400,
        ["key"],
    )
    sizes = sorted(chunked.groupBy("key", "chunk_no").count().collect())
    assert sizes == [(False, 0, 70), (True, 0, 400), (True, 1, 400), (True, 2, 130)]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )

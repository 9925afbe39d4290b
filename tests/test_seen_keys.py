"""Tests that key deduplication across batches is exact and does not scan the full history."""

import random

import pytest

from geomerge import TableStore
from geomerge.operators.seen import SeenKeyStore
from geomerge.plans import bloom
from tests.support import make_df, count_parquet_rows

SEEN_KEYS = SeenKeyStore("ids", ["id"], keys_per_bucket=400)


def admit(store: TableStore, ids) -> set[int]:
    base = store.latest()
    new_keys, change = SEEN_KEYS.admit(
        base, make_df(store.spark, [(id_,) for id_ in ids], "id bigint")
    )
    store.publish(base, change)
    return {row.id for row in new_keys.collect()}


@pytest.mark.parametrize(
    "page_bits", [32_768, 16], ids=["roomy filter", "saturated filter"]
)
def test_admit_returns_exactly_the_unseen_keys(
    spark, new_output, monkeypatch, page_bits
):
    monkeypatch.setattr("geomerge.plans.bloom._PAGE_BITS", page_bits)
    store = TableStore(spark, new_output())
    rng = random.Random(3)
    seen = set()
    for size in (0, 150, 150, 600, 300):
        batch = set(rng.sample(range(2000), size))
        assert admit(store, batch) == batch - seen
        seen |= batch
    assert sorted(row.id for row in store.latest().read("ids").collect()) == sorted(
        seen
    )


def test_rows_read_stay_bounded_when_history_grows_tenfold(
    spark, new_output, opened_files
):
    def count_rows_read(history_size: int) -> int:
        store = TableStore(spark, new_output())
        new_keys = set(range(-300, 0))
        admit(store, range(history_size))
        opened_files.clear()
        assert admit(store, {1, 2, 3} | new_keys) == new_keys
        return count_parquet_rows(opened_files)

    assert count_rows_read(10_000) < 2 * count_rows_read(1000) < 1000


def test_bloom_anti_join_shuffles_only_probable_matches(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    join_inputs, lookup = [], bloom.lookup
    monkeypatch.setattr(
        bloom,
        "lookup",
        lambda df, *args, **kwargs: join_inputs.append(df)
        or lookup(df, *args, **kwargs),
    )
    df = spark.range(-1, 50_000).selectExpr("'extra' AS bits", "nullif(id, -1) AS id")
    unmatched = bloom.bloom_anti_join(df, spark.range(0, 50_000, 10))
    assert unmatched.columns == df.columns and 5000 <= join_inputs[0].count() < 5100
    assert [row.id for row in unmatched.orderBy("id").collect()] == [
        None,
        *(id_ for id_ in range(50_000) if id_ % 10),
    ]

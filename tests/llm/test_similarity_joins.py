"""Tests that similarity joins link exactly the same pairs as a brute-force all-pairs comparison."""

import math
import random

import numpy as np
import pytest
from geomerge.llm.arrays import lengths_to_offsets
from geomerge.llm.components import connected_components
from geomerge.llm.jaccard import jaccard_join, sparse_product
from geomerge.llm.parcels import PACKED_BLOCK_SCHEMA, BlockShuffle
from geomerge.llm.postings import PostingSpec
from geomerge.llm.range_join import cosine_range_join
from geomerge.llm.tasks import Blocks, map_text_batches
from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    reference_clusters,
    documents,
    edited,
    random_text,
    make_shingles,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df


@pytest.mark.parametrize(
    ("width", "threshold", "plan"), [(5, 0.75, LARGE_SCALE_CONF), (2, 0.5, {})]
)
def test_jaccard_join_is_exact_across_tiles_chains_and_boilerplate(
    spark, settings, width, threshold, plan
):
    settings(plan)
    rng = random.Random(width)
    base_text = random_text(rng, 120)
    footer = random_text(rng, 60)
    chain_words = random_text(rng, 500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 40,
        *(edited(rng, base_text, rng.randint(1, 8)) for _ in range(90)),
        *(f"{random_text(rng, rng.randint(0, 30))} {footer}" for _ in range(90)),
        *(" ".join(chain_words[start : start + 84]) for start in range(0, 400, 10)),
        *(" ".join("abcdefghi"[:n_words]) for n_words in (7, 8, 9)),
    ]
    ids = rng.sample(range(-(2**61), 2**61), len(texts))
    shingle_sets = [make_shingles(split_words(text), width) for text in texts]
    adjacency = np.array(
        [
            [bool(a) and len(a & b) >= threshold * len(a | b) for b in shingle_sets]
            for a in shingle_sets
        ]
    )

    docs_df = documents(spark, texts, ids).repartition(3)
    actual = jaccard_join(
        docs_df, shingle_words=width, threshold=threshold, tile_rows=32
    ).collect()
    assert {
        row.doc_id: (row.n_links, row.component_id) for row in actual
    } == reference_clusters(ids, adjacency)
    assert {row.doc_id: row.n_shingles for row in actual} == dict(
        zip(ids, map(len, shingle_sets))
    )

    component_rows = jaccard_join(
        docs_df,
        shingle_words=width,
        threshold=threshold,
        tile_rows=6,
        count_links=False,
    ).collect()
    assert sorted(component_rows) == sorted(
        (row.doc_id, row.n_shingles, row.component_id) for row in actual
    )


def test_rows_with_duplicate_id_are_treated_as_one_document(spark):
    text = "one two three four five six"
    docs_df = documents(spark, [text, text, "other", text, text], [1, 1, 1, 2, None])
    assert sorted(jaccard_join(docs_df).collect()) == [(1, 2, 1, 1), (2, 2, 1, 1)]


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    a, b = (
        rng.random((n_rows, 900)) < np.geomspace(0.001, 0.9, 900)
        for n_rows in (130, 70)
    )
    left, right = (
        (np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
        for matrix in (a, b)
    )
    assert np.array_equal(sparse_product(left, right), a.astype(int) @ b.T)
    assert np.array_equal(sparse_product(left, left), a.astype(int) @ a.T)


@pytest.mark.parametrize("counted", [True, False])
def test_hot_key_has_exact_frequency_and_first_document(spark, counted):
    record_dtype = np.dtype([("doc_id", np.int64)])
    blocks = Blocks(8)

    def extract_keys(batch):
        ids = batch["doc_id"].to_numpy()
        return np.where(ids % 3 == 2, 7, ids + 10).astype(np.uint64) * np.uint64(
            2**61 + 12345
        ), ids.view(record_dtype)

    posting_spec = PostingSpec(record_dtype, extract_keys, blocks, counted)
    shared_postings = posting_spec.shared(
        spark.range(0, 9000, 1, 4).selectExpr("id AS doc_id", "'' AS text")
    )
    actual = posting_spec.unpack(
        shared_postings.applyInArrow(lambda table: table, PACKED_BLOCK_SCHEMA).toArrow()
    )
    assert sorted(actual["own"]["doc_id"]) == list(range(2, 9000, 3))
    assert set(actual["first"]["doc_id"]) == {2}
    assert not counted or set(actual["frequency"]) == {3000}


@pytest.mark.parametrize("fan_out", [2, 100], ids=["by regions", "directly"])
def test_shuffle_routes_every_record_to_its_block(spark, fan_out):
    blocks = Blocks(11)
    shuffle = BlockShuffle(np.dtype(np.int64), blocks, fan_out)
    texts_df = spark.range(-2000, 2000, 1, 5).selectExpr("id", "'' AS text")
    packed_df = map_text_batches(
        texts_df,
        lambda batch: shuffle.pack(ids := batch["id"].to_numpy(), blocks.of(ids)),
        PACKED_BLOCK_SCHEMA,
    )
    shuffled = (
        shuffle.deliver(packed_df)
        .applyInArrow(lambda table: table, PACKED_BLOCK_SCHEMA)
        .toArrow()
    )
    actual = [
        (value, row["block"][0].as_py())
        for row in shuffled.to_batches(1)
        for value in shuffle.unpack(row)
    ]
    assert sorted(actual) == texts_df.select("id", blocks.of_column("id")).collect()


def test_connected_components_handles_long_chains_and_large_stars(spark):
    ids = random.Random(4).sample(range(10**6), 1300)
    chain, star = ids[:1000], ids[1000:]
    pairs = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star if leaf != max(star)),
    ]
    edges_df = make_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node bigint, parent bigint"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(
        connected_components(edges_df, edges_per_task=400).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(("dimensions", "spread"), [(3, 0.5), (24, 0.22)])
def test_cosine_join_is_exact_across_cells_and_tiles(spark, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))[
        np.maximum(rng.integers(-30, 60, 600), 0)
    ]
    points = (centroids + spread * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (600, 1)
    )
    points[500:] = points[rng.integers(0, 5, 100)]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    ids = rng.permutation(600).tolist()

    vectors_df = make_df(
        spark, zip(ids, points.tolist()), "vec_id bigint, embedding array<double>"
    )
    actual = cosine_range_join(vectors_df, cell_rows=16).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in actual
    } == reference_clusters(ids, unit_vectors @ unit_vectors.T >= 0.95)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    vectors_df = spark.range(9000).selectExpr(
        "id AS vec_id", "array(float(1), float(id / 90000)) AS embedding"
    )
    assert cosine_range_join(vectors_df).select(
        "n_links", "component_id"
    ).distinct().collect() == [(8999, 0)]


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *enumerate(singletons, start=10),
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, [3.0, 4.0]),
        (None, [3.0, 4.0]),
    ]
    rows += [(3, [1e-300, 0.0, 0.0]), (4, [5.0, 0.0, 1.0]), (5, [3.0, -4.000001])]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    expected_valid = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        (5, 0, 5, True),
    ]
    actual = cosine_range_join(vectors_df, threshold=0.6, cell_rows=2).collect()
    assert sorted(actual) == expected_valid + [
        (i, 0, i, True) for i in range(10, 10 + len(singletons))
    ]

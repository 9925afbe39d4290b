"""Tests that passage search finds all exact repeats and near repeats, with no false positives."""

import random

import numpy as np

from geomerge.llm import passage_join
from geomerge.llm.compact_windows import compute_compact_windows, find_covered_intervals
from geomerge.llm.passages import (
    PassageSearchConfig,
    find_repeated_passages,
    remove_passages,
)
from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    make_shingles,
    split_words,
)
from tests.support import make_df


def extract_passages(text: str | None, length: int) -> list[tuple[str, ...]]:
    words = split_words(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def reference_repeated_words(
    texts: dict[int, str | None], length: int
) -> set[tuple[int, int]]:
    """Return (doc_id, word index) for each word in a passage that also occurs in an earlier document."""
    first_doc_ids, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        for start, passage in enumerate(extract_passages(text, length)):
            if first_doc_ids.setdefault(hash(passage), doc_id) < doc_id:
                repeated.update(
                    (doc_id, word_index) for word_index in range(start, start + length)
                )
    return repeated


def reported_word_positions(rows, texts: dict[int, str | None]) -> set[tuple[int, int]]:
    for row in rows:
        text = texts[row.doc_id]
        assert (
            split_words(text[row.start : row.end])
            == split_words(text)[row.first_word : row.first_word + row.n_words]
        )
        assert row.source_doc_id < row.doc_id and 0.75 <= row.similarity <= 1
    return {
        (row.doc_id, row.first_word + offset)
        for row in rows
        for offset in range(row.n_words)
    }


def test_compact_windows_match_wide_cartesian_tree_nodes():
    hashes = np.random.default_rng(1).integers(0, 200, 40_000).astype(
        np.uint64
    ) << np.uint64(30)
    length = 9
    expected, subtrees = [], [(0, len(hashes))]
    while subtrees:
        low, high = subtrees.pop()
        if high - low >= length:
            node = low + int(hashes[low:high].argmin())
            expected.append(
                (node, max(low, node - length + 1), min(node, high - length))
            )
            subtrees += [(low, node), (node + 1, high)]
    actual = compute_compact_windows(
        hashes, np.arange(len(hashes)) <= len(hashes) - length, length, np.uint64(1)
    )
    assert list(zip(*actual)) == sorted(expected)


def test_intervals_are_merged_only_within_a_group():
    groups, starts, ends = np.array(
        [[1, 0, 9], [1, 3, 5], [1, 6, 7], [2, 8, 9], [2, 9, 12], [3, 0, 20]]
    ).T
    row_indices, covered_starts, covered_ends = find_covered_intervals(
        [groups], starts, ends, 2
    )
    assert list(zip(groups[row_indices], covered_starts, covered_ends)) == [
        (1, 3, 7),
        (2, 9, 9),
    ]


def test_results_include_all_exact_repeats_and_no_false_positives(spark, settings):
    settings(LARGE_SCALE_CONF)
    rng = random.Random(5)
    lines = [random_text(rng, 4, "abcdé😀") for _ in range(12)]
    base_texts = [" ".join(rng.choices(lines, k=9)) for _ in range(8)]
    texts = [f"{random_text(rng, 20)} {line} {random_text(rng, 20)}" for line in lines]
    texts += [edited(rng, rng.choice(base_texts), rng.randint(0, 2)) for _ in range(40)]

    near_repeats, earlier_sets = set(), []
    for doc_id, text in enumerate(texts):
        shingle_sets = [
            make_shingles(passage, 2) for passage in extract_passages(text, 20)
        ]
        for start, a in enumerate(shingle_sets):
            if any(4 * len(a & b) >= 3 * len(a | b) for b in earlier_sets):
                near_repeats.update(
                    (doc_id, word_index) for word_index in range(start, start + 20)
                )
        earlier_sets += shingle_sets
    rows = find_repeated_passages(
        documents(spark, texts), PassageSearchConfig(min_words=20, shingle_words=2)
    ).collect()
    assert (
        reference_repeated_words(dict(enumerate(texts)), 20)
        <= reported_word_positions(rows, dict(enumerate(texts)))
        <= near_repeats
    )


def test_finds_passages_with_one_edit_per_fifty_words(spark):
    rng = random.Random(6)
    originals = [random_text(rng, 90).split() for _ in range(60)]
    edited_copies = [
        [*words[:44], *["new"] * (i % 3), *words[45:]]
        for i, words in enumerate(originals)
    ]
    texts = [
        f"{random_text(rng, 30)} {' '.join(words)} {random_text(rng, 30)}"
        for words in originals + edited_copies
    ]
    rows = find_repeated_passages(documents(spark, texts)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in rows} == {
        (i + 60, i) for i in range(60)
    }


def test_finds_near_duplicate_when_earlier_documents_partially_quote_its_source(spark):
    rng, texts = random.Random(9), []
    for _ in range(20):
        words = random_text(rng, 60).split()
        texts += [
            f"{random_text(rng, 30)} {' '.join(part)} {random_text(rng, 30)}"
            for part in (words[:40], words[20:])
        ]
        texts += [" ".join(words), " ".join([*words[:29], "changed", *words[30:]])]
    rows = find_repeated_passages(documents(spark, texts)).collect()
    assert sorted(rows) == [
        (i, 0, len(texts[i]), 0, 60, i - 1, 41 / 51) for i in range(3, len(texts), 4)
    ]


def test_near_repeats_among_frequent_lines_match_brute_force(
    spark, settings, monkeypatch
):
    settings(LARGE_SCALE_CONF)
    monkeypatch.setattr(passage_join, "TILE_RUNS", 8)
    rng = random.Random(10)
    lines = [random_text(rng, rng.randint(8, 30), "abcdé😀") for _ in range(10)]
    texts = [f"{random_text(rng, 30)} {line} {random_text(rng, 30)}" for line in lines]
    texts += [
        edited(rng, " ".join(rng.choices(lines, k=5)), rng.randint(0, 3))
        for _ in range(50)
    ]

    expected, earlier_sets, shingle_ids = set(), [], {}
    for doc_id, text in enumerate(texts):
        shingle_sets = [
            {
                shingle_ids.setdefault(x, len(shingle_ids))
                for x in make_shingles(passage)
            }
            for passage in extract_passages(text, 50)
        ]
        for start, a in enumerate(shingle_sets):
            if any(7 * len(a & b) >= 3 * (len(a) + len(b)) for b in earlier_sets):
                expected.update(
                    (doc_id, word_index) for word_index in range(start, start + 50)
                )
        earlier_sets += shingle_sets
    actual = reported_word_positions(
        find_repeated_passages(documents(spark, texts)).collect(),
        dict(enumerate(texts)),
    )
    assert len(actual) == len(expected) > 0 and actual == expected


def test_removes_repeats_and_keeps_first_occurrence(spark):
    passage = random_text(random.Random(7), 50)
    texts = [
        passage,
        passage,
        f"{passage} {passage}",
        f"é😀 {passage.upper()}\nend",
        passage.rpartition(" ")[0],
    ]
    docs_df = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS],
        [None, 1, 1, 2, 3, *range(4, 4 + len(EDGE_CASE_TEXTS))],
    )
    passages_df = find_repeated_passages(docs_df, PassageSearchConfig(threshold=1))
    assert passages_df.collect() == [(2, 3, 3 + len(passage), 1, 50, 1, 1.0)]

    deduplicated_df = remove_passages(docs_df, passages_df)
    assert deduplicated_df.columns == docs_df.columns
    assert deduplicated_df.exceptAll(docs_df).select("doc_id", "text").collect() == [
        (2, "é😀 \nend")
    ]


def test_removal_leaves_other_texts_with_same_id_unchanged(spark):
    passage = random_text(random.Random(8), 50)
    docs_df = documents(
        spark, [passage, passage, "An unrelated text", None], [1, 2, 2, 2]
    )
    passages_df = make_df(
        spark, [(2, 0, len(passage))], "doc_id bigint, start bigint, end bigint"
    )
    assert {row.text for row in remove_passages(docs_df, passages_df).collect()} == {
        passage,
        "",
        "An unrelated text",
        None,
    }


def test_duplicates_of_partially_quoted_passage_are_compared_once(spark, monkeypatch):
    rng = random.Random(11)
    tiled_dfs = []
    original_in_tiles = passage_join._in_tiles
    monkeypatch.setattr(
        passage_join,
        "_in_tiles",
        lambda runs: tiled_dfs.append(original_in_tiles(runs)) or tiled_dfs[-1],
    )
    words = random_text(rng, 60).split()
    quotes = [
        f"{random_text(rng, 30)} {' '.join(part)} {random_text(rng, 30)}"
        for part in (words[:40], words[20:])
    ]
    passages_df = find_repeated_passages(
        documents(spark, [*quotes, *[" ".join(words)] * 8000])
    )
    assert passages_df.groupBy("source_doc_id", "n_words").count().collect() == [
        (2, 60, 7999)
    ]
    assert 0 < tiled_dfs[0].count() < 100

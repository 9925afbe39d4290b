"""Test automaton-based benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from geomerge.llm.__main__ import main
from geomerge.llm.decontamination import is_contaminated, with_benchmark_overlap
from tests.llm.support import documents, lower_ascii
from tests.support import make_df, read_rows


def reference_contamination(
    docs: list[dict], items: list[dict], width: int = 13
) -> list[dict]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram, reports = defaultdict(set), []
    for item in items:
        words = tokenize(item["text"])
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram[words[start : start + width]].add(str(item["item_id"]))
    for doc in docs:
        words = tokenize(doc["text"])
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids_by_ngram[words[start : start + length]])
        reports.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "n_items": len(matched_ids),
                "items_sha256": hashlib.sha256(
                    ",".join(sorted(matched_ids)).encode()
                ).hexdigest(),
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(words),
            }
        )
    return reports


@pytest.mark.parametrize("width", [1, 4, 13])
def test_matches_ngrams_at_any_offset_in_benchmark_items(spark, width):
    rng = random.Random(width)
    items = [rng.choices("abcde", k=length) for length in [*range(3, 31), 7, 13]]
    excerpts = [
        item[start:][: width + delta]
        for item in items
        for start in range(len(item))
        for delta in (-1, 0, 3)
    ]
    texts = [
        " ".join([*rng.choices("ax", k=rng.randint(0, 2)), *excerpt])
        for excerpt in excerpts
    ]
    texts += [" ".join(rng.sample(texts, 10)) for _ in range(50)]
    benchmark = [
        {"item_id": item_id, "text": " ".join(words)}
        for item_id, words in enumerate(items)
    ]

    benchmark_df = make_df(spark, benchmark, "item_id int, text string")
    scanned_df = with_benchmark_overlap(
        documents(spark, texts), benchmark_df, window_words=width
    )
    actual_df = scanned_df.select(
        "doc_id", "overlap.n_hit", F.sha2(F.array_join("overlap.item_ids", ","), 256)
    )
    expected = reference_contamination(
        [{"doc_id": i, "text": text} for i, text in enumerate(texts)], benchmark, width
    )
    assert sorted(actual_df.collect()) == [
        (row["doc_id"], row["n_hit"], row["items_sha256"]) for row in expected
    ]


def test_cli_writes_contamination_report(spark, corpus_dir, new_output):
    main(["benchmark_contamination", corpus_dir, output_path := new_output()])
    assert spark.read.parquet(output_path).count() == len(
        read_rows(corpus_dir, "documents")
    )


@pytest.mark.parametrize("automaton_bytes", [1000, 25])
def test_question_and_answer_spans_use_original_text_offsets(spark, automaton_bytes):
    # Synthetic benchmark items.
    items = [
        (10, "Who wrote the café menu?", "Zoë"),
        (9, "the CAFÉ menu", "zoë"),
        (None, "no id", None),
        (9, "?", ""),
    ]
    benchmark_df = make_df(
        spark, items * 2, "item_id int, question string, answer string"
    )
    texts = [
        "😀 WHO -- wrote\nthe café... so (Zoë)!",
        "menu Zoëy, no id",
        "wrote the",
        "",
        None,
    ]
    docs_df = documents(spark, texts).withColumn("overlap", F.lit(0))
    scanned_df = with_benchmark_overlap(
        docs_df,
        benchmark_df,
        window_words=3,
        item_columns=["question", "answer"],
        automaton_bytes=automaton_bytes,
    )
    assert scanned_df.columns == docs_df.columns
    actual = [
        (
            [row.text[span.start : span.end] for span in row.overlap.spans],
            row.overlap.item_ids,
            row.overlap.n_hit,
        )
        for row in scanned_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (["WHO -- wrote\nthe café", "Zoë"], ["10", "9"], 5),
        (["no id"], [], 2),
        *[([], [], 0)] * 3,
    ]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs_df = documents(
        spark,
        ["hit" + " x" * 19, "hit" + " x" * 19, "hit" + " x" * 20],
        [None, None, 1],
    )
    for items, expected in [([(1, "hit")], [True, True, False]), ([], [False] * 3)]:
        scanned_df = with_benchmark_overlap(
            docs_df, make_df(spark, items, "item_id int, text string")
        )
        assert [
            row[0]
            for row in scanned_df.select(is_contaminated(F.col("overlap"))).collect()
        ] == expected


def test_additional_automata_materialize_only_matching_rows(spark, monkeypatch):
    docs_df = documents(spark, ["one", *["clean"] * 50, "two"])
    row_counts = []
    monkeypatch.setattr(
        "geomerge.llm.decontamination.materialize",
        lambda df: row_counts.append(df.count()) or df,
    )
    benchmark_df = make_df(
        spark, [(1, "one"), (2, "two"), (3, "six")], "item_id int, text string"
    )
    assert (
        with_benchmark_overlap(docs_df, benchmark_df, automaton_bytes=3)
        .where("overlap.n_hit = 1")
        .count()
        == 2
    )
    assert len(row_counts) == 2 and sum(row_counts) <= 2

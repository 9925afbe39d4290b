"""Tests that span replacement matches a character-by-character reference implementation."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from geomerge.llm.spans import replace_spans
from tests.support import make_df


def reference_replace_spans(text: str, spans: list[dict]) -> str:
    covered = {
        position for span in spans for position in range(span["start"], span["end"])
    }
    runs = groupby(range(len(text)), covered.__contains__)
    return "".join(
        "#" if is_covered else "".join(text[i] for i in run) for is_covered, run in runs
    )


def test_replaces_adjacent_overlapping_and_nested_spans(spark):
    rng, rows = random.Random(3), []
    for _ in range(300):
        text = "".join(rng.choices("ab \x00é日😀\ufeff\ufffe", k=rng.randint(1, 20)))
        bounds = sorted(
            sorted(rng.sample(range(len(text) + 1), 2))
            for _ in range(rng.randint(0, 4))
        )
        rows.append((text, [{"start": start, "end": end} for start, end in bounds]))
    schema = "text string, spans array<struct<start: bigint, end: bigint>>"
    df = make_df(spark, [*rows, (None, []), ("", None)], schema)
    actual = df.select(replace_spans(F.col("text"), F.col("spans"), "#")).collect()
    assert [row[0] for row in actual] == [
        *(reference_replace_spans(*row) for row in rows),
        None,
        "",
    ]


def test_handles_long_text_with_many_spans(spark):
    df = spark.range(200_000, 200_001).selectExpr(
        "repeat('é 12345678', id) AS text",
        "transform(sequence(0, id - 1), n -> struct(10 * n + 2 AS start, 10 * n + 10 AS end)) AS spans",
    )
    [[actual]] = df.select(replace_spans(F.col("text"), F.col("spans"), "#")).collect()
    assert actual == "é #" * 200_000

"""Test that strong secret matches are always reported, and weak ones only when linked to a complementary match.

All keys, passwords and hosts in this module are fake.
"""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F
from geomerge.llm.credentials import STRONG_PATTERNS, WEAK_PATTERNS, with_secret_spans
from geomerge.llm.spans import replace_spans
from tests.llm.support import LARGE_SCALE_CONF, EDGE_CASE_TEXTS, documents
from tests.support import get_physical_plan

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef"
BARE = "madeUp01" * 5
PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_strong_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_weak_matches_require_nearby_complement_in_same_scope(spark, settings):
    settings(LARGE_SCALE_CONF)
    expected = {
        f"{ACCESS} and {BARE}": [("access", ACCESS, True), ("bare_secret", BARE, True)],
        f"{ACCESS}{' ' * 40}{BARE}": [
            ("access", ACCESS, True),
            ("bare_secret", BARE, True),
        ],
        f"{ACCESS}{' ' * 41}{BARE}": [("access", ACCESS, False)],
        f"{ACCESS}\n \n{BARE}": [("access", ACCESS, False)],
        f"{BARE} https://example.com": [],
        "😀 user=ann\npassword=hunter2": [
            ("user", "ann", True),
            ("short_secret", "hunter2", True),
        ],
        "[a]\nuser=ann\n[b]\npassword=hunter2": [],
        "password=hunter2 secret=other": [],
        "user=ann at https://example.com": [],
        f"host: db.example.com {HEX}": [
            ("host", "db.example.com", True),
            ("hex", HEX, True),
        ],
        "see postgres://ann:pw@db.example.com:5432/x": [
            ("url_user", "ann", True),
            ("url_password", "pw", True),
            ("url_host", "db.example.com:5432", True),
        ],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    docs_df = documents(spark, [*expected] * 2, [None, 1] * len(expected)).withColumn(
        "secrets", F.lit(0)
    )
    scanned_df = with_secret_spans(docs_df, reach=40)
    rows = scanned_df.collect()
    assert scanned_df.columns == docs_df.columns and len(rows) == 2 * len(expected)
    for row in rows:
        assert [
            (span.kind, row.text[span.start : span.end], span.linked)
            for span in row.secrets
        ] == expected[row.text]


def test_links_matches_in_same_scope_at_any_distance(spark):
    header = f"[default]\naws_access_key_id = {ACCESS}\n"
    key = f"aws_secret_access_key = {BARE}"
    is_secret = {
        f"{header}aws_session_token = {'madeUp23' * 100}\n{key}": True,
        header + "# a remark\n" * 2000 + key: True,
        f"{key}{' ' * 5000}{ACCESS}": True,
        f"{header}[other]\n{key}": False,
        f"{header}\n{key}": False,
        f"host = db.example.com\n{key}": False,
    }
    scanned_df = with_secret_spans(documents(spark, [*is_secret]))
    rows = scanned_df.withColumn(
        "redacted", replace_spans(F.col("text"), F.col("secrets"), "#")
    ).collect()
    assert {
        row.text: BARE in [row.text[span.start : span.end] for span in row.secrets]
        for row in rows
    } == is_secret
    assert {row.text: BARE not in row.redacted for row in rows} == is_secret


def test_redacts_overlapping_secrets_with_single_marker(spark):
    texts = [f"{HEX} é token = '{HEX}.more' {ACCESS}{HEX}", "nothing", None]
    scanned_df = with_secret_spans(documents(spark, texts)).orderBy("doc_id")
    actual = scanned_df.select(
        replace_spans(F.col("text"), F.col("secrets"), "#")
    ).collect()
    assert actual == [("# é token = '#' #",), ("nothing",), (None,)]


def reference_linked_parts(
    text: str, max_distance: int | None
) -> list[tuple[str, int, int, bool]]:
    """Return the expected secret spans by comparing all pairs of matches."""
    boundaries = [
        match.end() for match in re.finditer(r"\n[ \t\r]*(?=\n|\[[^\]\n]+\])", text)
    ]
    parts = [
        (
            match.start(kind.group),
            order,
            match.end(),
            kind,
            sum(boundary <= match.end() for boundary in boundaries),
        )
        for order, kind in enumerate(STRONG_PATTERNS + WEAK_PATTERNS)
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if kind.shortest <= len(match[kind.group]) <= kind.longest
    ]

    def can_link(kind, other) -> bool:
        return other.role != kind.role and other.role in (kind.needs or [other.role])

    spans = []
    for start, _, end, kind, scope in sorted(parts):
        nearby = [
            part
            for part in parts
            if max_distance is None
            or max(part[0] - end, start - part[2]) <= max_distance
        ]
        linked = any(
            scope == other_scope and can_link(kind, other) and can_link(other, kind)
            for *_, other, other_scope in nearby
        )
        spans += [(kind.name, start, end, linked)] * (linked or not kind.needs)
    return spans


def test_links_match_pairwise_reference(spark):
    rng = random.Random(16)
    fragments = [
        ACCESS,
        HEX,
        BARE,
        "ASIA" + "MADEUP00" * 2,
        "login: ann",
        "passwd=hunter2",
        "server=db.example.com",
    ]
    fragments += [
        "https://example.com/",
        "ftp://ann:pw@example.com",
        "\n",
        "\n\n",
        "\n \n",
        "\n[next]",
        "é😀",
        "plain",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(400)]
    for max_distance in (None, 7, 45):
        expected = {
            doc_id: reference_linked_parts(text, max_distance)
            for doc_id, text in enumerate(texts)
        }
        scanned_df = with_secret_spans(documents(spark, texts), reach=max_distance)
        assert {
            row.doc_id: list(map(tuple, row.secrets)) for row in scanned_df.collect()
        } == expected


def test_links_large_scope_without_pairwise_comparison(spark):
    start_time = time.monotonic()
    scanned_df = with_secret_spans(
        documents(spark, ["login: ann passwd=hunter2 " * 50_000])
    )
    assert (
        scanned_df.selectExpr("size(filter(secrets, span -> span.linked))").first()[0]
        == 100_000
    )
    assert time.monotonic() - start_time < 120


def test_secrets_of_any_length_are_redacted_in_linear_time(spark):
    expected = {
        f"https://ann:{'made-up!' * 625}@git.example.com/x": "https://#:#@#/x",
        f"{ACCESS} {BARE * 10_000}": "# #",
        **{
            text: text
            for text in ["a://" + "x:" * 500_000, "://:" * 250_000, "x" * 10**6]
        },
    }
    start_time = time.monotonic()
    scanned_df = with_secret_spans(documents(spark, [*expected])).orderBy("doc_id")
    actual = scanned_df.select(
        replace_spans(F.col("text"), F.col("secrets"), "#")
    ).collect()
    assert [row[0] for row in actual] == [
        *expected.values()
    ] and time.monotonic() - start_time < 120


def test_texts_without_a_match_are_not_shuffled(spark, settings):
    settings(LARGE_SCALE_CONF)
    docs_df = spark.range(100).selectExpr(
        "id AS doc_id", f"if(id = 7, '{HEX}', 'plain') AS text"
    )
    unmatched_plan = get_physical_plan(with_secret_spans(docs_df)).rpartition(
        "\n   +- "
    )[2]
    assert "Range" in unmatched_plan and "Exchange" not in unmatched_plan

"""Tests that quality counts match a pure-Python reference and cutoffs satisfy the risk guarantee."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from geomerge.llm.quality import evaluate_quality, score_documents, apply_cutoffs
from geomerge.llm.risk_control import (
    RiskGuarantee,
    select_certified_cutoffs,
    with_binomial_tail,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, read_rows


def reference_counts(doc_id: int, text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def reference_binomial_tail(
    trials: int, events: int, inverse_probability: int
) -> float:
    numerator = sum(
        math.comb(trials, k) * (inverse_probability - 1) ** (trials - k)
        for k in range(events + 1)
    )
    return float(Fraction(numerator, inverse_probability**trials))


def test_counts_match_reference_without_python_udfs_or_shuffle(spark, corpus_dir):
    rng = random.Random(13)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "b\n",
        "b\r\n",
        " \n",
        "😀<|\x0b",
        "a a a a a a\n",
    ]
    texts = [doc["text"] for doc in read_rows(corpus_dir, "documents")]
    texts += [
        "".join(rng.choices(fragments, k=size)) for size in [*range(200), 50_000]
    ] + ["a " * 8, "a " * 9]
    expected = [reference_counts(*doc) for doc in enumerate(texts)]
    scored_df = score_documents(documents(spark, texts), strata=[])
    assert_same_rows(scored_df.select(*expected[0]), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scored_df))


def test_binomial_tails_are_exact(spark):
    cases = [
        (0, 0),
        (1, 0),
        (1, 1),
        (59, 0),
        (300, 4),
        (300, 300),
        (5000, 150),
        (5000, 210),
        (5000, 260),
    ]
    result_df = with_binomial_tail(
        make_df(spark, [*cases, (10**8, 5 * 10**6)], "trials bigint, events bigint"),
        1 / 20,
    )
    tails = {(row.trials, row.events): row.tail for row in result_df.collect()}
    assert tails.pop((10**8, 5 * 10**6)) == pytest.approx(0.5, abs=1e-3)
    assert tails == {
        case: pytest.approx(reference_binomial_tail(*case, 20), rel=1e-9, abs=0)
        for case in cases
    }


def test_cutoffs_match_reference_and_satisfy_guarantee_in_every_stratum(spark):
    # Clean severities are uniform, so cutoff c has a true false-rejection rate of 1 - c. More junk lowers the cutoff.
    rng = random.Random(14)
    grid = [step / 50 for step in range(51)]
    stratum_sizes = {stratum: rng.choice([0, 30, 150, 400]) for stratum in range(60)}
    clean = {
        stratum: [rng.random() for _ in range(size)]
        for stratum, size in stratum_sizes.items()
    }
    junk = {
        stratum: [rng.uniform(0.7, 1.1) for _ in range(rng.choice([1, 400]))]
        for stratum in stratum_sizes
    }
    expected = {}
    for stratum in stratum_sizes:
        false_rejections = {
            cutoff: sum(severity > cutoff for severity in clean[stratum])
            for cutoff in grid[35:]
        }
        errors = {
            cutoff: count + sum(severity <= cutoff for severity in junk[stratum])
            for cutoff, count in false_rejections.items()
            if reference_binomial_tail(stratum_sizes[stratum], count, 10)
            <= 0.05 / len(stratum_sizes)
        }
        if best_cutoffs := [
            cutoff for cutoff in errors if errors[cutoff] == min(errors.values())
        ]:
            expected[stratum] = best_cutoffs[len(best_cutoffs) // 2]

    rows = [
        (stratum, severity, samples is clean)
        for samples in (clean, junk)
        for stratum in stratum_sizes
        for severity in samples[stratum]
    ]
    holdout_df = make_df(spark, rows, "stratum int, severity double, is_clean boolean")
    actual = dict(
        select_certified_cutoffs(holdout_df, grid, RiskGuarantee(0.1))
        .select("stratum", "cutoff")
        .collect()
    )
    assert actual == expected and set(actual) == {
        stratum for stratum, size in stratum_sizes.items() if size > 30
    }
    assert 0.9 <= min(actual.values()) < 0.97


def test_edge_case_rows_are_classified_and_uncertified_stratum_keeps_its_documents(
    spark,
):
    rng = random.Random(15)
    texts = [random_text(rng, 40) for _ in range(100)] + [random_text(rng, 40).upper()]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [
        (None, texts[-1], None),
        (200, texts[-1], "rare"),
        *[(201, texts[0], "rare")] * 100,
    ]
    rows += [(300, text, None) for text in EDGE_CASE_TEXTS]
    labels = [(doc_id, 1) for doc_id in [*range(100), 201]] + [
        (100, 0),
        (200, 0),
        (0, 0),
        (1, None),
        (None, 0),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string, lang string")
    )
    result = evaluate_quality(
        docs_df.selectExpr("*", "1 AS kept"),
        make_df(spark, labels, "doc_id bigint, quality int"),
    )
    assert result.cutoffs.select("stratum", "clean", "junk").collect() == [
        ("[null]", 100, 1)
    ]
    decision_counts = Counter(
        map(tuple, result.documents.select("doc_id", "kept").collect())
    )
    assert decision_counts == Counter(
        (doc_id, doc_id not in (None, 100, 300)) for doc_id, _, _ in rows
    )

    scored_df = score_documents(docs_df.where("doc_id = 100"))
    assert (
        apply_cutoffs(scored_df, scored_df.selectExpr("stratum", "severity AS cutoff"))
        .first()
        .kept
    )

"""Rule-based quality filtering, as strict per stratum as a labelled holdout set can certify. Uses only Spark SQL.

Each rule measures a signal of low-quality text as a multiple of its conventional threshold. A document's *severity* is
the maximum over all rules, so a single severity cutoff per stratum scales the thresholds of all rules together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomerge.functions.sql import (
    Sql,
    let,
    literal,
    to_aliased_columns,
    evaluate_once,
    struct,
)
from geomerge.llm.risk_control import RiskGuarantee, select_certified_cutoffs
from geomerge.llm.tasks import column
from geomerge.plans.checkpoints import materialize
from geomerge.plans.joins import lookup

BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
"""Documents matching this predicate are rejected in every stratum, regardless of the holdout set."""

# Each metric is normalized by its conventional threshold.
RULES = {
    "symbols": "n_symbols / n_words / 0.1",
    "duplicate_lines": "n_dup_lines / n_lines / 0.3",
    "repeated_words": "n_repeat_words / n_words / 0.3",
    "long_words": "word_chars / n_words / 10",
    "short_words": "3 * n_words / word_chars",
    "capitals": "n_capitals / word_chars / 0.3",
    "non_letters": "n_non_letters / word_chars / 0.3",
}

CUTOFFS = tuple(2 ** (step / 8) for step in range(-8, 33))
"""Candidate cutoffs, from 0.5 to 16 times the conventional thresholds."""

_WINDOW_WORDS = 8
_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True, eq=False)
class QualityResult:
    """Per-document filtering decisions and the cutoffs that produced them."""

    documents: DataFrame
    """The columns of :func:`score_documents`, plus the stratum's nullable ``cutoff`` and ``kept``."""
    cutoffs: DataFrame
    """The output of ``select_certified_cutoffs``. Use :func:`apply_cutoffs` to apply it to similar documents."""


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    strata: Sequence[str] = ("lang",),
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Mapping[str, Sql] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityResult:
    """Score all documents, calibrate cutoffs on the labelled subset, and apply them to all. Texts are read once.

    The guarantee covers clean documents that pass ``BASE_RULE`` and assumes that the labelled documents are a random
    sample of their stratum. Where it cannot be certified, for example without labels, only ``BASE_RULE`` applies.

    Every row gets a decision, including duplicates and rows with a null id, but duplicates count once in the holdout
    set. A document whose severity equals the cutoff is kept. Empty input produces no rows. See
    :func:`score_documents` for further details.

    :param labels: the id column and a label, 1 for clean and 0 for low quality. Null labels are ignored, and if a
        document has multiple labels, the maximum is used.
    """
    scored = materialize(
        score_documents(
            docs, strata, rules, id_column=id_column, text_column=text_column
        )
    )
    doc_labels = labels.groupBy(column(id_column).cast("bigint").alias("doc_id")).agg(
        (F.max(column(label_column).cast("int")) > 0).alias("is_clean")
    )
    candidates = (
        scored.where("NOT base_failed")
        .groupBy("doc_id", "stratum")
        .agg(*to_aliased_columns(severity="max(severity)"))
    )
    holdout = candidates.join(doc_labels.dropna().hint("merge"), "doc_id")
    cutoffs = materialize(select_certified_cutoffs(holdout, CUTOFFS, guarantee))
    return QualityResult(apply_cutoffs(scored, cutoffs), cutoffs)


def score_documents(
    docs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Mapping[str, Sql] = RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each row's ``doc_id``, ``stratum``, counts, ``base_failed``, ``severity`` and most severe ``rule``.

    Words are split on ASCII whitespace and compared exactly. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in any 8-gram that occurs more than once. A null text has no
    words, and a text without words has null severity. Ties between rules go to the name that sorts last. Null is a
    stratum like any other value. Other columns are ignored. A task needs memory of several tens of times the size of
    a text.
    """
    texts = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        F.to_json(
            F.array(*(column(name).cast("string") for name in strata)).cast(
                "array<string>"
            )
        ).alias("stratum"),
        F.coalesce(column(text_column).cast("string"), F.lit("")).alias("text"),
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_occurrences("[#*$%&|<>]"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_capitals": _count_occurrences(r"\p{Lu}"),
        "n_non_letters": _count_occurrences(r"[^\p{L}\p{M}\s]"),
    }
    counts_struct = struct(
        {name: f"bigint({expr})" for name, expr in count_exprs.items()}
    )
    counts_struct = let(
        "lines",
        rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN})",
        counts_struct,
    )
    counts_struct = let(
        "words", f"regexp_extract_all(text, {_WORD_PATTERN}, 0)", counts_struct
    )
    severities = (
        struct({"severity": f"double({rule})", "rule": literal(name)})
        for name, rule in rules.items()
    )
    return (
        texts.selectExpr("doc_id", "stratum", evaluate_once(counts=counts_struct))
        .selectExpr("doc_id", "stratum", "counts.*")
        .selectExpr(
            "*",
            f"if(n_words = 0, NULL, array_max(array({', '.join(severities)}))) AS worst",
        )
        .selectExpr("* EXCEPT (worst)", f"{BASE_RULE} AS base_failed", "worst.*")
    )


def apply_cutoffs(scored: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the ``cutoff`` and ``kept`` columns to scored documents."""
    kept_expr = "NOT base_failed AND coalesce(severity <= cutoff, true) AS kept"
    return lookup(scored, cutoffs.select("stratum", "cutoff"), ["stratum"]).selectExpr(
        *scored.columns, "cutoff", kept_expr
    )


def _count_occurrences(pattern: str) -> Sql:
    return f"regexp_count(text, {literal(pattern)})"


def _count_repeated_words(words: Sql) -> Sql:
    """Build an expression that counts the words covered by a repeated n-gram.

    A hash check rules out most texts, so only the remaining ones need their n-grams sorted.
    """
    starts = f"sequence(1, size({words}) - {_WINDOW_WORDS - 1})"
    ngram = f"slice({words}, start, {_WINDOW_WORDS})"
    distinct_hashes = f"array_distinct(transform({starts}, start -> xxhash64(array_join({ngram}, ' '))))"
    sorted_ngrams = f"sort_array(transform({starts}, start -> struct(array_join({ngram}, ' ') AS run, start AS start)))"
    repeated_ngrams = "filter(windows, (own, i) -> own.run IN (get(windows, i - 1).run, get(windows, i + 1).run))"
    increments = f"transform(found, (start, i) -> least(start - get(found, i - 1), {_WINDOW_WORDS}))"
    covered_count = let(
        "found",
        f"sort_array({repeated_ngrams}.start)",
        f"aggregate({increments}, 0, (total, gain) -> total + gain)",
    )
    return (
        f"CASE WHEN size({words}) <= {_WINDOW_WORDS} THEN 0"
        f" WHEN size({distinct_hashes}) > size({words}) - {_WINDOW_WORDS} THEN 0 ELSE {let('windows', sorted_ngrams, covered_count)} END"
    )

"""Select cutoffs with a bounded false rejection rate (Learn then Test, Angelopoulos et al., 2021). Spark SQL only.

For each stratum and candidate cutoff, the null hypothesis is that the cutoff rejects more than the tolerated share of
clean documents. The p-value is the exact binomial probability of at most the observed number of rejections in the
holdout. A stricter cutoff rejects everything a looser one does, so a stratum's candidates form a fixed-sequence test
and share one significance level. A Bonferroni correction is applied across strata. The guarantee therefore holds for
all certified cutoffs simultaneously, and any of them may be selected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geomerge.functions.sql import double, to_aliased_columns
from geomerge.plans.checkpoints import materialize_with_stats

# By Hoeffding's inequality, the binomial probability mass beyond either end of this window is less than exp(-72).
_TAIL_WINDOW_HALF_WIDTH = "6 * sqrt(trials)"


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability ``confidence``, no stratum's rejection rate for clean rows exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the share of false rejections and the confidence must lie between 0 and 1"
            )


def select_certified_cutoffs(
    holdout: DataFrame,
    candidates: Sequence[float],
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return each stratum's certified cutoff with the fewest holdout errors, taking the middle cutoff on ties.

    A row is rejected if its severity exceeds the cutoff. Strata with too few clean rows to certify a cutoff are
    omitted.

    :param holdout: non-null ``stratum``, ``severity`` and ``is_clean`` columns.
    :param candidates: cutoffs chosen independently of the holdout.
    :return: ``stratum``, ``cutoff``, its ``p_value``, and the holdout row counts ``clean``, ``rejected_clean``,
        ``junk`` and ``missed_junk``.
    """
    grid = f"array({', '.join(map(double, sorted(set(candidates))))})"
    counts = holdout.groupBy(
        "stratum",
        *to_aliased_columns(
            exceeded=f"size(filter({grid}, cutoff -> severity > cutoff))"
        ),
    ).agg(*to_aliased_columns(good="count_if(is_clean)", bad="count_if(NOT is_clean)"))
    outcome_aggs = to_aliased_columns(
        clean="sum(good)",
        rejected_clean="sum(if(step < exceeded, good, 0))",
        junk="sum(bad)",
        missed_junk="sum(if(step < exceeded, 0, bad))",
    )
    hypotheses = materialize_with_stats(
        counts.selectExpr("*", f"posexplode({grid}) AS (step, cutoff)")
        .groupBy("stratum", "cutoff")
        .agg(*outcome_aggs)
    )
    alpha = (1 - guarantee.confidence) / max(1, hypotheses.rows // len(set(candidates)))

    trials = hypotheses.df.selectExpr(
        "*", "clean AS trials", "rejected_clean AS events"
    )
    error_count = "rejected_clean + missed_junk"
    best_cutoffs = (
        with_binomial_tail(trials, guarantee.false_rejection)
        .where(f"tail <= {double(alpha)}")
        .selectExpr(
            "*",
            f"{error_count} = min({error_count}) OVER (PARTITION BY stratum) AS is_best",
        )
        .where("is_best")
    )
    result_struct = (
        "struct(cutoff, tail AS p_value, clean, rejected_clean, junk, missed_junk)"
    )
    ties = best_cutoffs.groupBy("stratum").agg(
        *to_aliased_columns(ties=f"sort_array(collect_list({result_struct}))")
    )
    return ties.selectExpr("stratum", "ties[int(size(ties) / 2)] AS chosen").select(
        "stratum", "chosen.*"
    )


def with_binomial_tail(df: DataFrame, probability: float) -> DataFrame:
    """Add ``tail``, the binomial CDF: the probability of at most ``events`` successes in ``trials`` trials.

    Terms are computed from the ratio of consecutive probabilities, in log space to avoid overflow and underflow.
    """
    mean = f"trials * {double(probability)}"
    low = f"greatest(0, floor({mean} - {_TAIL_WINDOW_HALF_WIDTH}))"
    high = f"least(trials, ceil({mean} + {_TAIL_WINDOW_HALF_WIDTH}))"
    log_ratio = f"if(term = {low}, 0, ln((trials - term + 1) / term) + {double(math.log(probability / (1 - probability)))})"
    running_window = "OVER (PARTITION BY trials ORDER BY term)"
    full_window = "OVER (PARTITION BY trials)"
    tails = (
        df.select("trials")
        .distinct()
        .selectExpr("trials", f"explode(sequence({low}, {high})) AS term")
        .selectExpr("*", f"sum({log_ratio}) {running_window} AS log_weight")
        .selectExpr("*", f"exp(log_weight - max(log_weight) {full_window}) AS weight")
        .selectExpr(
            "trials",
            "term",
            f"sum(weight) {running_window} / sum(weight) {full_window} AS tail",
        )
    )
    clamped = df.selectExpr("*", f"least(greatest(events, {low}), {high}) AS term")
    return clamped.join(tails, ["trials", "term"]).drop("term")

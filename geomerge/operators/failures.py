"""Reject bad records, either individually or together with the entire payload or upload that contains them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomerge.plans.bloom import bloom_lookup
from geomerge.plans.checkpoints import Measured, materialize, materialize_with_stats
from geomerge.plans.joins import lookup, split_hot_keys
from geomerge.plans.windows import top_n_per_key

UNMATCHED = "unmatched"


@dataclass(frozen=True, eq=False)
class Failures:
    """The units and records rejected by a load. A field is None if that kind of failure cannot occur."""

    units: Measured | None = None
    """Each rejected ``unit``, with the ``reason`` and ``first_bad_seq`` of its first error."""
    records: DataFrame | None = None
    """The ``seq``, optional ``source`` and ``reason`` of each individually rejected record."""


def flag_unmatched(records: DataFrame) -> DataFrame:
    """Set ``error`` to ``UNMATCHED`` for records with a null ``oid``, preserving any existing error."""
    existing_error = "error" if "error" in records.columns else "NULL"
    return records.withColumn(
        "error",
        F.expr(f"coalesce({existing_error}, if(oid IS NULL, '{UNMATCHED}', NULL))"),
    )


def split_off_failures(
    records: DataFrame, *, store: bool = True
) -> tuple[DataFrame, Failures]:
    """Split the input into valid records and failures.

    If there is no ``error`` column, nothing fails. If there is a ``unit`` column, one error rejects the entire unit.

    :param store: whether to materialize the records. If false, they are recomputed on each read, which is cheaper
        when they are already materialized or will be fully scanned only once more.
    """
    if "error" not in records.columns:
        return records, Failures()
    if "source" in records.columns:
        records = records.withColumn("source", F.expr("nvl2(error, source, NULL)"))
    split_fn = (
        _split_off_failed_units
        if "unit" in records.columns
        else _split_off_failed_records
    )
    return split_fn(materialize(records) if store else records)


def collect_failed_records(
    records: DataFrame, unmatched_positions: DataFrame
) -> Failures:
    """Return the records that have an ``error``, plus the valid records at unmatched positions.

    The most frequent positions (hot keys) are broadcast, so their records are found without a shuffle. The records
    are scanned a second time only if other positions remain, and only the records at those positions are shuffled.

    :param unmatched_positions: the distinct ``x`` and ``y`` with no feature in range, each with its ``records`` count.
    """
    output_columns = ["seq", *{"source"}.intersection(records.columns)]
    hot_keys, cold_keys = split_hot_keys(unmatched_positions, "records")
    flagged_df = records.join(
        hot_keys.withColumn("_lost", F.lit(UNMATCHED)), ["x", "y"], "left"
    )
    failed_df = flagged_df.selectExpr(
        *output_columns, "coalesce(error, _lost) AS reason"
    ).where("reason IS NOT NULL")
    if cold_keys.rows:
        unmatched_df = bloom_lookup(
            records.where("error IS NULL").select("x", "y", *output_columns),
            cold_keys,
            ["x", "y"],
            "records",
        )
        failed_df = failed_df.union(
            unmatched_df.selectExpr(*output_columns, f"'{UNMATCHED}' AS reason")
        )
    return Failures(records=failed_df)


def _split_off_failed_units(records: DataFrame) -> tuple[DataFrame, Failures]:
    errors_df = records.where("error IS NOT NULL").selectExpr(
        "unit", "error AS reason", "seq AS first_bad_seq"
    )
    # Validation errors take precedence over unmatched records as the reported reason.
    failed_units = materialize_with_stats(
        top_n_per_key(
            errors_df, ["unit"], [f"reason = '{UNMATCHED}'", "first_bad_seq"]
        ).drop("rank")
    )
    valid_df = lookup(
        records.drop("error"),
        failed_units.part("unit"),
        ["unit"],
        "left_anti",
        reused=True,
    )
    return valid_df, Failures(units=failed_units)


def _split_off_failed_records(records: DataFrame) -> tuple[DataFrame, Failures]:
    source_columns = [name for name in records.columns if name == "source"]
    rejected_df = records.where("error IS NOT NULL").selectExpr(
        "seq", *source_columns, "error AS reason"
    )
    return records.where("error IS NULL").drop("error", *source_columns), Failures(
        records=rejected_df
    )

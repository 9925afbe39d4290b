"""Determine which feature each record inserts or updates.

The result is equivalent to applying the records one at a time in order. Points never move, so it can be
computed from positions alone, before any attribute changes: first find the records that insert a feature,
then match every other record to the nearest feature that existed as of its ``seq``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from geomerge.functions.geometry import to_resolution_units
from geomerge.functions.metrics import (
    ROW_RADIUS_COLUMN,
    DistanceMetric,
    validate_radius,
)
from geomerge.functions.sql import Sql, literal, to_aliased_columns, quoted, struct
from geomerge.operators.deltas import first_per_position, sum_deltas
from geomerge.operators.failures import (
    Failures,
    collect_failed_records,
    flag_unmatched,
    split_off_failures,
)
from geomerge.operators.nearest import FeatureIndex
from geomerge.operators.radius_classes import RadiusClassIndex
from geomerge.operators.rules import BoundRule, Operation
from geomerge.operators.spacing import thin_points
from geomerge.operators.updates import (
    aggregate_updates_by_position,
    merge_position_aggregates,
    aggregate_updates,
)
from geomerge.plans.checkpoints import (
    materialize,
    materialize_with_stats,
    observe_metrics,
)
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.joins import lookup
from geomerge.plans.windows import with_row_number
from geomerge.sources.layers import Layer

DEFAULT_RADIUS = 10

_MAX_OID = 2**63 - 1
_MAX_FREE_OID_FRACTION = 2**-20

_Index = FeatureIndex | RadiusClassIndex


class Visibility(StrEnum):
    """Which features an upserted record can match."""

    SEQUENTIAL = "sequential"
    """Existing features and those inserted by earlier records."""
    SNAPSHOT = "snapshot"
    """Existing features only. Unmatched records insert one feature per distinct position."""


@dataclass(frozen=True)
class Matching:
    """Options for matching records to features. ``metric`` defaults to the layer's metric.

    :param narrower: smaller radii that each get a separate search grid, used for records whose ``ROW_RADIUS_COLUMN``
        is at most that radius. They do not affect the results.
    """

    radius: float = DEFAULT_RADIUS
    metric: DistanceMetric | None = None
    visibility: Visibility = Visibility.SEQUENTIAL
    max_passes: int | None = None
    narrower: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        validate_radius(self.radius)
        if self.visibility not in list(Visibility):
            raise ValueError(f"unknown visibility {self.visibility!r}")


@dataclass(frozen=True, eq=False)
class Edits:
    """The planned edits of a load. Valid for any layer with the same oids and points as the one it was planned for."""

    inserts: DataFrame | None
    """The records that create a feature, with its new ``oid``; None if the rule never inserts."""
    updates: DataFrame | None
    """The records that update a feature, with its ``oid``; None if the rule never updates."""
    failures: Failures
    rule: BoundRule
    summed: DataFrame | None = None
    """The source records, if the inserts and updates are per-position sums across all units."""
    per_position: bool = False
    """Whether ``updates`` is pre-aggregated to one row per position, with the record count in ``records``."""

    @cached_property
    def changes(self) -> DataFrame:
        """The updates aggregated to one row per feature, with a broadcast hint if the result is small."""
        aggregated = (
            merge_position_aggregates(self.updates)
            if self.per_position
            else aggregate_updates(self.updates, self.rule)
        )
        return materialize_with_stats(aggregated).join_side

    @property
    def updates_per_feature(self) -> DataFrame:
        """Each updated ``oid`` with its record count in ``records``."""
        return self.updates.groupBy("oid").agg(
            *to_aliased_columns(
                records="sum(records)" if self.per_position else "count(*)"
            )
        )

    @property
    def applied(self) -> DataFrame:
        """The ``unit`` and ``oid`` of every applied record, and whether it ``inserted`` that feature."""
        dfs_by_flag = {"true": self.inserts, "false": self.updates}
        keys = ["unit"] if self.summed is None else ["x", "y"]
        flagged_dfs = [
            df.selectExpr(*keys, "oid", f"{flag} AS inserted")
            for flag, df in dfs_by_flag.items()
            if df is not None
        ]
        edits = reduce(DataFrame.union, flagged_dfs)
        return (
            edits
            if self.summed is None
            else lookup(self.summed.select("unit", *keys), edits, keys).drop(*keys)
        )


def seq_parts(records: DataFrame) -> list[Sql]:
    """Return an expression for each integer component of ``seq``."""
    seq_type = records.schema["seq"].dataType
    return (
        [f"seq.{name}" for name in seq_type.names]
        if isinstance(seq_type, StructType)
        else ["seq"]
    )


@dataclass(frozen=True, eq=False)
class EditPlanner:
    """Converts records into edits to one layer, planning only the steps that the rule requires."""

    layer: Layer
    rule: BoundRule
    matching: Matching

    def edits(self, records: DataFrame) -> Edits:
        """Plan the edits for records in the input schema of ``merge``."""
        if self.rule.operations == {Operation.ADD}:
            return self._insert(records)
        if self.rule.operations == {Operation.EDIT}:
            are_independent = (
                "error" in records.columns and "unit" not in records.columns
            )
            return (
                self._update_singly(records)
                if are_independent
                else self._update(records)
            )
        is_sequential = self.matching.visibility == Visibility.SEQUENTIAL
        if len(self.rule.operations) > 1 and (
            "error" in records.columns or not is_sequential
        ):
            raise ValueError(
                "records with different operations must be checked beforehand and loaded in sequence"
            )
        return (
            self._in_sequence(records)
            if is_sequential
            else self._against_snapshot(records)
        )

    def _insert(self, records: DataFrame) -> Edits:
        (valid, failures), last_oid = self._together(
            lambda: split_off_failures(records, store=False), self.layer.last_oid
        )
        return Edits(_assign_oids_by_seq(valid, last_oid), None, failures, self.rule)

    def _update(self, records: DataFrame) -> Edits:
        # Pre-validated records were already materialized during validation.
        is_materialized = "error" not in records.columns
        with_oid = (
            self._stored()
            .nearest(records, reused=is_materialized)
            .selectExpr("* EXCEPT (match)", "match.oid")
        )
        updates, failures = split_off_failures(
            flag_unmatched(with_oid), store=not is_materialized
        )
        return Edits(None, self._summed_per_unit(updates), failures, self.rule)

    def _update_singly(self, records: DataFrame) -> Edits:
        # No record depends on another's match, so aggregate map-side. Only rejected records are shuffled.
        positions = aggregate_updates_by_position(
            records.where("error IS NULL"), self.rule
        )
        with_oid = materialize(
            self._stored()
            .matches(positions, how="left")
            .selectExpr("* EXCEPT (match)", "match.oid")
        )
        failures = collect_failed_records(
            records, with_oid.where("oid IS NULL").select("x", "y", "records")
        )
        return Edits(
            None,
            with_oid.where("oid IS NOT NULL"),
            failures,
            self.rule,
            per_position=True,
        )

    def _against_snapshot(self, records: DataFrame) -> Edits:
        (valid, failures), last_oid, layer_index = self._together(
            lambda: split_off_failures(records, store=False),
            self.layer.last_oid,
            self._stored,
        )
        should_sum = self.rule.summing_shows
        with_oid = (
            layer_index.matches(sum_deltas(valid, self.rule), how="left")
            if should_sum
            else layer_index.nearest(valid)
        )
        with_oid = materialize(with_oid.selectExpr("* EXCEPT (match)", "match.oid"))
        updates = with_oid.where("oid IS NOT NULL")
        unmatched = with_oid.where("oid IS NULL").drop("oid")
        if should_sum:
            return Edits(
                _assign_oids_by_rank(unmatched, last_oid),
                updates,
                failures,
                self.rule,
                summed=valid,
            )

        inserts = _assign_oids_by_rank(first_per_position(unmatched), last_oid)
        duplicates = lookup(
            unmatched, inserts.selectExpr("x", "y", "oid", "seq AS born"), ["x", "y"]
        ).where("seq > born")
        return Edits(
            inserts, updates.unionByName(duplicates.drop("born")), failures, self.rule
        )

    def _in_sequence(self, records: DataFrame) -> Edits:
        def prepare_records() -> tuple[DataFrame, Failures]:
            valid_records, record_failures = split_off_failures(records)
            return self._summed_per_unit(valid_records), record_failures

        (valid, failures), last_oid, layer_index = self._together(
            prepare_records, self.layer.last_oid, self._stored
        )
        add_records = (
            valid.where(self._is(Operation.ADD))
            if Operation.ADD in self.rule.operations
            else None
        )
        records_to_match = valid.where(f"NOT {self._is(Operation.ADD)}")

        # Only the first upsert at a position can insert: the feature it matches or creates is in range of later ones.
        first_upsert_seq = f"min(if({self._is(Operation.UPSERT)}, seq, NULL))"
        position_keys = [
            "x",
            "y",
            *{ROW_RADIUS_COLUMN}.intersection(records_to_match.columns),
        ]
        positions = records_to_match.groupBy(*position_keys).agg(
            *to_aliased_columns(seq=first_upsert_seq, records="count(*)")
        )
        positions = materialize(
            layer_index.matches(positions, how="left").withColumnRenamed(
                "match", "older"
            )
        )
        unmatched = positions.where("older IS NULL AND seq IS NOT NULL").selectExpr(
            "seq", *position_keys
        )
        inserts, insert_index = self._new_features(
            records_to_match, unmatched, add_records, last_oid
        )

        can_fail = Operation.EDIT in self.rule.operations
        updates = _match_nearest_as_of_seq(
            self._as_deltas(records_to_match),
            positions.drop("seq"),
            position_keys,
            insert_index,
            reused=can_fail,
        )
        if can_fail:
            updates, failures = split_off_failures(flag_unmatched(updates), store=False)
        return Edits(inserts, updates, failures, self.rule)

    def _new_features(
        self,
        upserts: DataFrame,
        unmatched: DataFrame,
        add_records: DataFrame | None,
        last_oid: int,
    ) -> tuple[DataFrame, _Index]:
        """Return the inserts and their index: all ``add_records``, plus ``unmatched`` with no earlier insert nearby."""
        if add_records is not None:
            unmatched = self._index(
                add_records.selectExpr("0L AS oid", "x", "y", "seq AS born")
            ).unmatched(unmatched, "seq")
        thinned = thin_points(
            unmatched,
            seq_parts(upserts),
            self.matching.radius,
            self._metric,
            self.matching.max_passes,
        )
        inserting_upserts = lookup(upserts, thinned.part("seq"), ["seq"], "left_semi")

        inserts = _assign_oids_by_rank(
            (
                inserting_upserts
                if add_records is None
                else add_records.unionByName(inserting_upserts)
            ),
            last_oid,
        )
        is_spaced = add_records is None and ROW_RADIUS_COLUMN not in upserts.columns
        spaced_oids = (
            range(last_oid + 1, last_oid + 1 + thinned.rows) if is_spaced else None
        )
        return inserts, self._index(
            inserts.selectExpr("oid", "x", "y", "seq AS born"), spaced_oids
        )

    def _summed_per_unit(self, records: DataFrame) -> DataFrame:
        if "unit" in records.columns and self.rule.summing_shows:
            return sum_deltas(records, self.rule, ["unit"], store=True)
        return records

    def _as_deltas(self, records: DataFrame) -> DataFrame:
        """Drop insert-only values from records summed per unit and position. Other records are returned unchanged."""
        supplied_fields = records.schema["fields"].dataType.names
        deltas = {
            name: f"fields.{quoted(name)}"
            for name in supplied_fields
            if name in self.rule.actions
        }
        if deltas and "unit" in records.columns and self.rule.sums_first == "true":
            return records.selectExpr(
                "* EXCEPT (z, fields)", f"{struct(deltas)} AS fields"
            )
        return records

    def _is(self, operation: Operation) -> Sql:
        return f"{self.rule.operation} = {literal(operation)}"

    @property
    def _metric(self) -> DistanceMetric:
        return self.matching.metric or self.layer.metric

    def _stored(self) -> _Index:
        return self._index(self.layer.points())

    def _index(self, points: DataFrame, spaced_oids: range | None = None) -> _Index:
        if self.matching.narrower:
            return RadiusClassIndex(
                points, self.matching.radius, self.matching.narrower, self._metric
            )
        return FeatureIndex(
            points, self.matching.radius, self._metric, spaced_oids=spaced_oids
        )

    def _together(self, *actions: Callable[[], Any]) -> list[Any]:
        return run_concurrently(self.layer.features.sparkSession, actions)


def _match_nearest_as_of_seq(
    records: DataFrame,
    positions: DataFrame,
    position_keys: list[str],
    insert_index: _Index,
    *,
    reused: bool,
) -> DataFrame:
    """Return the non-inserting records, each with the ``oid`` of the nearest feature as of its ``seq``.

    :param positions: the distinct positions, with their count in ``records`` and their match among the existing
        features in ``older``.
    :param position_keys: the columns that uniquely identify a position.
    :param reused: whether the result will be read more than once. If so, the few records that need a separate
        as-of search are materialized.
    """
    with_match = lookup(
        records,
        insert_index.matches(positions, how="left"),
        position_keys,
        counts="records",
        reused=True,
    )
    # Nearly every record comes after its nearest insert. The rest need a separate as-of search.
    as_of_matches = insert_index.matches(
        with_match.where("match.born > seq").drop("match"), as_of="seq", how="left"
    )
    insert_is_nearer = f"older IS NULL OR {to_resolution_units('match.distance')} < {to_resolution_units('older.distance')}"
    return (
        with_match.where("match IS NULL OR match.born < seq")
        .unionByName(materialize(as_of_matches) if reused else as_of_matches)
        .selectExpr(
            *records.columns, f"if({insert_is_nearer}, match.oid, older.oid) AS oid"
        )
    )


def _assign_oids_by_seq(inserts: DataFrame, last_oid: int) -> DataFrame:
    """Assign oids by offsetting an integer ``seq``, which preserves its gaps but avoids a sort.

    Falls back to ranking the records if that would consume more than a millionth of the free oids.
    """
    if seq_parts(inserts) == ["seq"]:
        row_count, min_seq, max_seq = observe_metrics(
            inserts.selectExpr("seq"), rows="count(*)", low="min(seq)", high="max(seq)"
        ).values()
        if (
            row_count
            and max_seq - min_seq < (_MAX_OID - last_oid) * _MAX_FREE_OID_FRACTION
        ):
            return inserts.selectExpr(
                "*", f"{last_oid}L + 1 + (seq - ({min_seq}L)) AS oid"
            )
    return _assign_oids_by_rank(inserts, last_oid)


def _assign_oids_by_rank(inserts: DataFrame, last_oid: int) -> DataFrame:
    ranked = with_row_number(inserts, seq_parts(inserts), "_rank")
    return ranked.selectExpr("* EXCEPT (_rank)", f"{last_oid}L + 1 + _rank AS oid")

"""A spatial MERGE that matches on the nearest feature within a radius and whose SET clause can also add and subtract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from geomerge.functions.sql import quoted, struct
from geomerge.operators.placement import Edits, Matching, EditPlanner, seq_parts
from geomerge.operators.rules import FeedRules, Operation, Rule
from geomerge.operators.updates import apply_updates
from geomerge.sources.layers import Layer

INSERTED_BY = "inserted_by"
"""Lineage column identifying the record that created a feature: a struct of ``id`` and ``record_no``, or null."""


@dataclass(frozen=True, eq=False)
class MergeResult:
    """A layer with edits applied. ``near`` is a subset of the layer that contains every feature the edits update."""

    before: Layer
    near: Layer
    edits: Edits

    @property
    def layer(self) -> Layer:
        """All features after the load."""
        return Layer(self.edited(self.before.features), self.before.srid)

    @property
    def changed(self) -> DataFrame:
        """Only the inserted and updated features."""
        existing_df = self.near.features
        if self.edits.updates is None:
            return self.edited(existing_df.where("false"))
        return self.edited(
            existing_df.join(self.edits.changes, "oid", "left_semi").selectExpr(
                *map(quoted, existing_df.columns)
            )
        )

    def edited(self, features: DataFrame) -> DataFrame:
        """Append the inserted features to the given existing features, then apply the updates."""
        if self.edits.inserts is not None:
            features = features.unionByName(
                _inserts_to_features(self.edits.inserts, self.before),
                allowMissingColumns=True,
            )
        return (
            features
            if self.edits.updates is None
            else apply_updates(features, self.edits.changes)
        )


def merge(
    layer: Layer,
    records: DataFrame,
    rule: Rule | FeedRules,
    matching: Matching = Matching(),
) -> MergeResult:
    """Insert, update or upsert typed records.

    :param records: the result of ``validate_and_cast_records`` with a unique ``seq``: an integer, or a struct
        of an id and a record number. If there is a ``unit`` column, records in the same unit are applied
        atomically; otherwise bad records are rejected individually. The ``error`` column may be omitted if
        every record is valid. A ``source`` column is propagated to rejected records only. With feed rules,
        ``ROW_RADIUS_COLUMN`` lets a record use a smaller match radius than the one in ``matching``.
    """
    bound_rule = rule.bind(layer.fields)
    if bound_rule.operations != {Operation.ADD}:
        candidate_layer = layer.around(
            records, matching.radius, matching.metric or layer.metric
        )
    else:
        candidate_layer = layer
    return MergeResult(
        layer,
        candidate_layer,
        EditPlanner(candidate_layer, bound_rule, matching).edits(records),
    )


def _inserts_to_features(inserts: DataFrame, layer: Layer) -> DataFrame:
    source_id, record_no, *_ = [*seq_parts(inserts), "0"]
    geom_expr = struct(
        {"x": "x", "y": "y", "z": "z", "srid": f"int({layer.srid or 'NULL'})"}
    )
    return inserts.selectExpr(
        "oid",
        *(f"fields.{quoted(name)}" for name in inserts.schema["fields"].dataType.names),
        f"{geom_expr} AS geom",
        f"struct(bigint({source_id}) AS id, bigint({record_no}) AS record_no) AS {INSERTED_BY}",
    )

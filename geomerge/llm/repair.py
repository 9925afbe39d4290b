"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Turns are indexed, validated and rewritten as rows, so the work scales across tasks. Only the alignment step loads a
whole conversation, encoded as two characters per turn, which is about the size of the audit string it returns.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomerge.functions.sql import first_matching_label, literal, to_aliased_columns
from geomerge.llm.alignment import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_audit
from geomerge.llm.arrays import flatten_binary_array, lengths_to_offsets
from geomerge.llm.tasks import ship_package
from geomerge.llm.turns import TurnColumns, in_order
from geomerge.plans.checkpoints import materialize
from geomerge.plans.partitions import spread

TURNS_PER_CHUNK = 4096
"""Number of turns per chunk in the partial aggregation of role and fault codes."""

_WHITE_SPACE = literal(" \t\n\v\f\r")


@dataclass(frozen=True, eq=False)
class RepairResult:
    """Per-conversation audit reports and the repaired turns."""

    reports: DataFrame
    """One row per ``conv_id``: counts of ``gaps`` in its turn numbers, of ``blank``, ``duplicate`` and ``truncated``
    turns and of ``illegal`` role transitions, plus the repair's ``cost`` and ``audit`` string."""
    turns: DataFrame
    """The repaired ``conv_id``, ``turn`` (0-based), ``role`` and ``text``, with their ``edit`` and ``source_turn``."""


def repair_conversations(
    conversations: DataFrame, columns: TurnColumns = TurnColumns()
) -> RepairResult:
    """Apply the minimum-cost repair to each conversation, breaking ties by the smallest audit string in ASCII order.

    Each turn is labelled with the first fault that matches: *blank* if it is empty or only ASCII whitespace,
    *duplicate* if an earlier turn has the same role and text, and *truncated* unless it ends in ``.``, ``!`` or ``?``.
    Blank and duplicate turns are always deleted. Inserted turns have empty text, and a conversation may lose all its
    turns.

    Roles are compared by their first character. A null role or text is treated as empty. Null turn numbers sort first
    and do not count as gaps. Rows with the same turn number are ordered by content, so a repeated row is a duplicate.
    Rows with a null conversation id are dropped, and other columns are ignored. Texts may have any length. Empty input
    produces no rows.
    """
    turns = columns.of(conversations)
    role_initial = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
    indexed_turns = in_order(
        turns,
        role_initial,
        f"right(trim(TRAILING {_WHITE_SPACE} FROM text), 1) AS ending",
    )
    reports = materialize(_build_audit_reports(indexed_turns))

    steps = materialize(_explode_repair_steps(reports))
    source_turns = indexed_turns.selectExpr(
        "conv_id", "index", "digest", "turn AS source_turn"
    )
    distinct_contents = turns.drop("turn").dropDuplicates(["conv_id", "digest"])
    retained_turns = (
        steps.where("edit <> 'I'")
        .join(source_turns.hint("merge"), ["conv_id", "index"])
        .join(distinct_contents.hint("merge"), ["conv_id", "digest"])
        .selectExpr(
            "conv_id",
            "turn",
            "if(edit = 'K', role, due) AS role",
            "text",
            "edit",
            "source_turn",
        )
    )
    inserted_turns = steps.where("edit = 'I'").selectExpr(
        "conv_id", "turn", "due", "''", "edit", "NULL"
    )
    return RepairResult(reports, retained_turns.union(inserted_turns))


def _build_audit_reports(indexed_turns: DataFrame) -> DataFrame:
    @F.arrow_udf("struct<cost: bigint, audit: string>")
    def align_turns(roles: pa.Array, faults: pa.Array) -> pa.Array:
        repairs = list(map(cheapest_audit, roles.to_pylist(), faults.to_pylist()))
        return pa.array(repairs, pa.struct({"cost": pa.int64(), "audit": pa.string()}))

    ship_package(indexed_turns.sparkSession)
    gap_count = "max(CAST(turn AS DECIMAL(20))) - min(turn) + 1 - count(DISTINCT turn)"
    gaps = indexed_turns.groupBy("conv_id").agg(
        *to_aliased_columns(
            gaps=f"bigint(least(coalesce({gap_count}, 0), {2**63 - 1}))"
        )
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return (
        _summarize_conversations(indexed_turns)
        .join(gaps.hint("merge"), "conv_id")
        .withColumn("repair", align_turns("roles", "faults"))
        .selectExpr(
            "conv_id",
            "gaps",
            *(
                f"bigint(length(faults) - length(replace(faults, '{code}'))) AS {name}"
                for name, code in fault_codes.items()
            ),
            "length(regexp_replace(roles, 's(?=u)|u(?=a)|a(?=u)', '')) - 1L AS illegal",
            "repair.*",
        )
    )


def _summarize_conversations(indexed_turns: DataFrame) -> DataFrame:
    """Encode each conversation as ``roles`` and ``faults`` strings with one character per turn."""
    first_occurrences = (
        indexed_turns.groupBy("conv_id", "digest")
        .agg(*to_aliased_columns(index="min(index)", is_first="true"))
        .drop("digest")
    )
    fault_expr = first_matching_label(
        {
            BLANK: "ending = ''",
            DUPLICATE: "is_first IS NULL",
            TRUNCATED: "ending NOT IN ('.', '!', '?')",
        },
        SOUND,
    )
    turn_codes = indexed_turns.join(
        first_occurrences.hint("merge"), ["conv_id", "index"], "left"
    ).selectExpr(
        "conv_id",
        f"index DIV {TURNS_PER_CHUNK} AS piece",
        "index",
        "initial AS roles",
        f"{fault_expr} AS faults",
    )

    def concat_codes(df: DataFrame, order_column: str, *keys: str) -> DataFrame:
        parts = df.groupBy(*keys).agg(
            *to_aliased_columns(
                parts=f"sort_array(collect_list(struct({order_column}, roles, faults)))"
            )
        )
        return parts.selectExpr(
            *keys,
            *(
                f"array_join(parts.{name}, '') AS {name}"
                for name in ("roles", "faults")
            ),
        )

    return concat_codes(
        spread(concat_codes(turn_codes, "index", "conv_id", "piece"), "conv_id"),
        "piece",
        "conv_id",
    )


def _explode_repair_steps(reports: DataFrame) -> DataFrame:
    """Return one row per output ``turn``, with its ``edit``, expected role (``due``) and source ``index``."""

    def explode_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, offsets = flatten_binary_array(batch["audit"])
            source_offsets = lengths_to_offsets(edits != ord("I"))
            output_offsets = lengths_to_offsets(edits != ord("D"))
            positions = np.flatnonzero(edits != ord("D"))
            row_indices = np.searchsorted(offsets, positions, "right") - 1
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"].take(row_indices),
                    "turn": output_offsets[positions]
                    - output_offsets[offsets[row_indices]],
                    "index": source_offsets[positions]
                    - source_offsets[offsets[row_indices]],
                    "edit": pa.array(edits[positions].view("S1"), pa.string()),
                    "due": pa.array(["user", "assistant"]).take(
                        (
                            output_offsets[offsets[row_indices + 1]]
                            - output_offsets[positions]
                        )
                        % 2
                    ),
                }
            )

    schema = "conv_id bigint, turn bigint, index bigint, edit string, due string"
    return reports.select("conv_id", "audit").mapInArrow(explode_audits, schema)

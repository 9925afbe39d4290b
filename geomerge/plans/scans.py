"""Evaluate a state machine over a table of steps with a parallel prefix scan."""

import math

from pyspark.sql import DataFrame

from geomerge.functions.sql import let, to_aliased_columns

STEPS_PER_BLOCK = 512


def prefix_scan_states(
    steps_df: DataFrame, num_steps: int, block_size: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Return each ``position`` with the machine's ``state`` before that step, starting from state 0.

    This is a prefix scan (Blelloch, 1990). Each block of steps is composed into one transition, the blocks are
    scanned recursively, and every block is then replayed from its initial state.

    :param steps_df: every ``position`` from 0 to ``num_steps - 1``, with ``moves``: next states indexed by current state.
    """
    sorted_steps_expr = "sort_array(collect_list(struct(position, moves)))"
    blocks_df = steps_df.groupBy(
        *to_aliased_columns(block=f"position DIV {block_size}")
    ).agg(*to_aliased_columns(steps=sorted_steps_expr))
    if num_steps <= block_size:
        initialized_df = blocks_df.selectExpr("steps", "0 AS state")
    else:
        compose_expr = "transform(steps[0].moves, (next, first) -> aggregate(steps, first, (now, step) -> step.moves[now]))"
        composed_df = blocks_df.selectExpr(
            "block AS position", f"{compose_expr} AS moves"
        )
        block_states_df = prefix_scan_states(
            composed_df, math.ceil(num_steps / block_size), block_size
        )
        initialized_df = blocks_df.join(
            block_states_df.withColumnRenamed("position", "block"), "block"
        )
    states_expr = "aggregate(steps, array(state), (seen, step) -> array_append(seen, step.moves[element_at(seen, -1)]))"
    rows_expr = "transform(steps, (step, i) -> struct(step.position AS position, visited[i] AS state))"
    return initialized_df.selectExpr(
        f"inline({let('visited', states_expr, rows_expr)})"
    )

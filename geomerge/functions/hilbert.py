"""Hilbert curve keys for spatial clustering.

Rows with nearby keys are close on both axes. Sorting by the key keeps Parquet's min/max statistics tight for each row
group and page, so a bounding box filter can skip those that it does not intersect.
"""

from itertools import product

from pyspark.sql import DataFrame

from geomerge.functions.geometry import Point
from geomerge.functions.sql import quoted

_CURVE_ORDER = 16

CELLS_PER_AXIS = 2**_CURVE_ORDER
"""The curve's resolution along each axis."""


def with_hilbert_key(df: DataFrame, position: Point, output_col: str) -> DataFrame:
    """Add the Hilbert index of a position in the unit square. Positions outside the square are clamped to its edge."""
    column, row = (
        f"int(least(greatest(nanvl({coord}, 0), 0) * {CELLS_PER_AXIS}, {CELLS_PER_AXIS - 1}))"
        for coord in position
    )
    # Each step consumes one bit per axis. The lowest two bits of the resulting state hold the curve's orientation.
    transition_table = sum(
        _encode_transition(*bits) << 4 * index
        for index, bits in enumerate(product((0, 1), repeat=4))
    )
    exprs = [f"{column} AS _column", f"{row} AS _row"]
    state = "0L"
    for level in reversed(range(_CURVE_ORDER)):
        table_index = f"int({state} & 3) * 4 + getbit(_column, {level}) * 2 + getbit(_row, {level})"
        transition = f"shiftright({(transition_table + 2**63) % 2**64 - 2**63}L, 4 * ({table_index})) & 15"
        exprs.append(f"shiftright({state}, 2) * 16 + ({transition}) AS _curve_{level}")
        state = f"_curve_{level}"
    return df.selectExpr("*", *exprs).selectExpr(
        *map(quoted, df.columns), f"shiftright({state}, 2) AS {output_col}"
    )


def _encode_transition(
    swapped: int, flipped: int, column_bit: int, row_bit: int
) -> int:
    """Pack a quadrant's index along the curve and the curve's orientation within it into four bits."""
    right, up = (
        bit ^ flipped
        for bit in ((row_bit, column_bit) if swapped else (column_bit, row_bit))
    )
    if not up:
        swapped, flipped = swapped ^ 1, flipped ^ right
    return (3 * right ^ up) * 4 + swapped * 2 + flipped

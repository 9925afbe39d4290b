"""Split ordered rows into chunks of bounded size. Each chunk is sent to a target in a single call."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geomerge.functions.sql import Sql
from geomerge.plans.windows import with_row_number

DEFAULT_CHUNK_SIZE = 5000


def with_chunk_number(
    df: DataFrame,
    order_by: Sequence[Sql],
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based ``chunk_no`` per ``within`` group. Only the last chunk of a group may be partial."""
    if chunk_size < 1:
        raise ValueError(f"the chunk size must be at least 1, got {chunk_size}")
    return with_row_number(df, order_by, "_rank", within).selectExpr(
        "* EXCEPT (_rank)", f"_rank DIV {int(chunk_size)} AS chunk_no"
    )

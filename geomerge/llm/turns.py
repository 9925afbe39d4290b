"""Shared helpers for conversation operators: turn indexing and streaming digests over large groups of rows."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from geomerge.functions.sql import Sql
from geomerge.llm.tasks import column
from geomerge.plans.checkpoints import materialize
from geomerge.plans.windows import with_row_number

_NULL_TURN_SENTINEL = f"{-(2**63)}L"
_PREFIX_LENGTH = 32
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TurnColumns:
    """Names of the input columns for a turn's integer conversation id, turn number, role and text."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"

    def of(self, df: DataFrame) -> DataFrame:
        """Select the four columns under their default names and add a ``digest`` of role and text.

        A null role or text becomes empty. Rows with a null conversation id are dropped.
        """
        turns = df.select(
            column(self.conversation).cast("bigint").alias("conv_id"),
            column(self.turn).cast("bigint").alias("turn"),
            F.coalesce(column(self.role).cast("string"), F.lit("")).alias("role"),
            F.coalesce(column(self.text).cast("string"), F.lit("")).alias("text"),
        )
        digest_expr = "substring(unhex(sha2(length(role) || ':' || role || text, 256)), 1, 16) AS digest"
        return turns.where("conv_id IS NOT NULL").selectExpr("*", digest_expr)


def in_order(turns: DataFrame, *features: Sql) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``digest`` and ``features``, with each row's ``index`` within its conversation.

    Null turn numbers sort first. Ties are broken by role, text prefix and then digest. Full texts are not shuffled,
    and numbering is distributed across tasks, so a conversation may have any length.
    """
    tiebreaker = f"struct(role, left(text, {_PREFIX_LENGTH}), digest) AS rank"
    projected = materialize(
        turns.selectExpr("conv_id", "turn", "digest", tiebreaker, *features)
    )
    sort_keys = [f"coalesce(turn, {_NULL_TURN_SENTINEL})", "ascii(rank.role)", "rank"]
    return materialize(
        with_row_number(projected, sort_keys, "index", ["conv_id"]).drop("rank")
    )


def concat_sha256_by_key(
    df: DataFrame, key: str, order_column: str, text_expr: Sql, separator: str
) -> DataFrame:
    """Return each ``key`` with the ``sha256`` of its texts, sorted by ``order_column`` and joined with ``separator``.

    SHA-256 cannot be parallelized, so one task reads all rows of a key, streaming them from Spark's external sort.
    """
    parts = (
        df.selectExpr(key, order_column, f"binary({text_expr}) AS part")
        .repartition(key)
        .sortWithinPartitions(key, order_column)
    )
    schema = parts.schema[:1].add("sha256", "string")
    separator_bytes = separator.encode()

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pairs = chain.from_iterable(
            zip(batch[key].to_pylist(), batch["part"].to_pylist()) for batch in batches
        )
        for key_value, group in groupby(pairs, itemgetter(0)):
            hasher = hashlib.sha256(next(group)[1])
            for _, part in group:
                hasher.update(separator_bytes + part)
            yield key_value, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_rows in batched(iter_digests(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*digest_rows)), schema=to_arrow_schema(schema)
            )

    return parts.mapInArrow(hash_partition, schema)

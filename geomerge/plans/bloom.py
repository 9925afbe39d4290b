"""A blocked Bloom filter stored as a table: one row per block (``page``), with each key setting a few bits in one block.

There are no false negatives. At full capacity the false positive rate is about 1 in 2,000.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geomerge.functions.sql import Sql, to_aliased_columns, quoted
from geomerge.plans.checkpoints import Measured, fits_broadcast, materialize_with_stats
from geomerge.plans.joins import lookup

_PAGE_BITS = 32_768
_BITS_PER_KEY = 8

KEYS_PER_PAGE = _PAGE_BITS // 16

_BITS_IN_A_WORD, _BYTES_PER_WORD = 3, 32
_KEYS_PER_WORD = (8, 16, 32)
"""Candidate load factors for the word-blocked filter. The lowest one that can still be broadcast is used."""


@dataclass(frozen=True)
class BloomFilterSpec:
    """The layout of a Bloom filter: its key ``columns`` and its number of ``pages``."""

    columns: Sequence[str]
    pages: int

    @property
    def page(self) -> Sql:
        """SQL expression for the index of the page that a key hashes to."""
        return f"pmod(xxhash64({', '.join(self.columns)}), {self.pages})"

    @property
    def may_hold(self) -> Sql:
        """SQL predicate that all of a key's bits are set in its page's ``bits``, which is null for an empty page."""
        bit_checks = (
            f"getbit(int(conv(hex(substr(bits, int({offset} / 8) + 1, 1)), 16, 10)), {offset} % 8)"
            for offset in self._bits
        )
        return f"({' AND '.join(f'{check} <=> 1' for check in bit_checks)})"

    def of(self, keys: DataFrame) -> DataFrame:
        """Build the filter from ``keys``, returning ``page`` and ``bits`` for each non-empty page."""
        bits_df = keys.selectExpr(
            f"{self.page} AS page", f"explode(array({', '.join(self._bits)})) AS bit"
        )
        return (
            bits_df.repartition("page")
            .groupBy("page")
            .agg(*to_aliased_columns(bits="bitmap_construct_agg(bit)"))
        )

    @property
    def _bits(self) -> list[Sql]:
        return [
            f"int(pmod(xxhash64({i}, {', '.join(self.columns)}), {_PAGE_BITS}))"
            for i in range(_BITS_PER_KEY)
        ]


def bloom_lookup(
    rows: DataFrame, table: DataFrame | Measured, keys: Sequence[str], counts: str
) -> DataFrame:
    """Run an inner ``lookup`` in which many rows have no match. Join keys must have the same types on both sides.

    If the table is too large to broadcast but a Bloom filter of its keys is not, rows are filtered before the shuffle.
    This filter uses 64-bit blocks, so it has more false positives than ``BloomFilterSpec`` but is much cheaper to probe.
    """
    spark, table, keys_sql = (
        rows.sparkSession,
        materialize_with_stats(table),
        ", ".join(keys),
    )
    word_counts = (
        math.ceil((table.rows + 1) / load_factor) for load_factor in _KEYS_PER_WORD
    )
    num_words = next(
        (
            count
            for count in word_counts
            if fits_broadcast(spark, count * _BYTES_PER_WORD)
        ),
        None,
    )
    if num_words and not fits_broadcast(spark, table.size_bytes):
        word_expr = f"pmod(xxhash64({keys_sql}), {num_words}) AS word"
        mask_expr = " | ".join(
            f"shiftleft(1L, int(xxhash64({i}, {keys_sql}) & 63))"
            for i in range(_BITS_IN_A_WORD)
        )
        filter_df = (
            table.df.selectExpr(word_expr, f"{mask_expr} AS mask")
            .groupBy("word")
            .agg(*to_aliased_columns(bits="bit_or(mask)"))
        )
        probe_df = rows.selectExpr(
            "struct(*) AS row", word_expr, f"{mask_expr} AS mask"
        ).join(filter_df.hint("broadcast"), "word")
        rows = probe_df.where("(bits & mask) = mask").select("row.*")
    return lookup(rows, table, keys, "inner", counts=counts)


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on all columns of ``keys``. Intended for rows that are cheaper to rescan than to shuffle.

    If the keys are too large to broadcast but their Bloom filter is not, only possible matches are shuffled.
    """
    spark = rows.sparkSession
    columns = list(map(quoted, rows.columns))
    # Cast the keys, since equal values only hash the same if they have the same type.
    excluded_keys = materialize_with_stats(
        keys.select(
            *(keys[name].try_cast(rows.schema[name].dataType) for name in keys.columns)
        )
    )
    bloom = BloomFilterSpec(
        keys.columns, math.ceil((excluded_keys.rows + 1) / KEYS_PER_PAGE)
    )
    if fits_broadcast(spark, excluded_keys.size_bytes) or not fits_broadcast(
        spark, bloom.pages * _PAGE_BITS // 8
    ):
        return lookup(rows, excluded_keys, keys.columns, "left_anti").selectExpr(
            *columns
        )
    paged_df = rows.selectExpr(
        *keys.columns, "struct(*) AS row", f"{bloom.page} AS page"
    )
    probe_df = paged_df.join(
        bloom.of(excluded_keys.df).hint("broadcast"), "page", "left"
    )
    candidates_df = probe_df.where(bloom.may_hold).select(*keys.columns, "row")
    false_positives_df = lookup(
        candidates_df, excluded_keys, keys.columns, "left_anti", costly=True
    )
    return (
        probe_df.where(f"NOT {bloom.may_hold}")
        .select("row.*")
        .union(false_positives_df.select("row.*"))
    )

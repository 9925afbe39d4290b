"""Deduplicate keys against earlier loads without scanning the full history.

The store maintains a Bloom filter alongside the key table, which identifies nearly all new keys. Only possible
duplicates need an exact lookup, and each lookup reads only the *bucket* that the key hashes to.

When the filter reaches capacity, it and the buckets are rebuilt for four times the current key count. Bucket size
therefore stays bounded as the history grows, and each key is rewritten only a few times.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from geomerge.functions.sql import Sql, to_aliased_columns
from geomerge.plans.bloom import KEYS_PER_PAGE, BloomFilterSpec
from geomerge.plans.checkpoints import Measured, materialize_with_stats
from geomerge.plans.joins import lookup
from geomerge.sinks.partitions import overwrite_partitions, read_affected_partitions
from geomerge.sinks.store import Change, Version

KEYS_PER_BUCKET = 250_000


class _StoreLayout(NamedTuple):
    """A store's key count, bucket count, Bloom filter page count and key capacity."""

    keys: int
    buckets: int
    pages: int
    capacity: int


@dataclass(frozen=True)
class SeenKeyStore:
    """Previously seen keys, persisted in ``table``. The key ``columns`` must be non-null."""

    table: str
    columns: Sequence[str]
    keys_per_bucket: int = KEYS_PER_BUCKET

    def admit(self, base: Version, df: DataFrame) -> tuple[DataFrame, Change]:
        """Return the rows whose keys are not in ``base``, and the change that stores those keys.

        The keys in ``df`` must be distinct.
        """
        if self._filter not in base:
            unseen = materialize_with_stats(
                self._without(materialize_with_stats(df), base.read(self.table))
                if self.table in base
                else df
            )
            return unseen.df, self._rebuilt(base, unseen)

        layout = _StoreLayout(*base.notes[self._filter])
        bucket = self._bucket(layout.buckets)
        bloom = BloomFilterSpec(self.columns, layout.pages)
        incoming, pages = read_affected_partitions(base, self._filter, df, bucket)
        keys_with_pages = incoming.df.selectExpr(
            *self.columns, f"{bloom.page} AS page"
        ).join(pages, "page")
        bloom_matches = keys_with_pages.where(bloom.may_hold).select(*self.columns)
        possible_duplicates, stored_keys = read_affected_partitions(
            base, self.table, bloom_matches, bucket
        )
        unseen = (
            materialize_with_stats(
                self._without(incoming, stored_keys, possible_duplicates)
            )
            if possible_duplicates.rows
            else incoming
        )
        if layout.keys + unseen.rows > layout.capacity:
            return unseen.df, self._rebuilt(base, unseen)

        new_keys = unseen.df.select(*self.columns)
        merged_pages = (
            pages.unionByName(bloom.of(new_keys))
            .groupBy("page")
            .agg(*to_aliased_columns(bits="bitmap_or_agg(bits)"))
        )
        writes = {
            self.table: overwrite_partitions(new_keys, bucket),
            self._filter: overwrite_partitions(
                merged_pages, f"page % {layout.buckets}", incoming.figures["partitions"]
            ),
        }
        return unseen.df, Change(
            writes, {self._filter: layout._replace(keys=layout.keys + unseen.rows)}
        )

    @property
    def _filter(self) -> str:
        return f"{self.table}_filter"

    def _bucket(self, num_buckets: int) -> Sql:
        """Return the expression for a key's bucket.

        The page count is a multiple of the bucket count, so each page belongs to exactly one bucket.
        """
        return BloomFilterSpec(self.columns, num_buckets).page

    def _without(
        self,
        incoming: Measured,
        stored_keys: DataFrame,
        possible_duplicates: Measured | None = None,
    ) -> DataFrame:
        duplicates = materialize_with_stats(
            lookup(
                stored_keys,
                (possible_duplicates or incoming).part(*self.columns),
                self.columns,
                "left_semi",
            )
        )
        return incoming.df.join(duplicates.join_side, list(self.columns), "left_anti")

    def _rebuilt(self, base: Version, unseen: Measured) -> Change:
        keys = unseen.df.select(*self.columns)
        num_keys = unseen.rows
        if self.table in base:
            keys = keys.unionByName(base.read(self.table))
            num_keys = num_keys + base.read(self.table).count()
        capacity = max(4 * num_keys, min(self.keys_per_bucket, KEYS_PER_PAGE))
        num_buckets = math.ceil(capacity / self.keys_per_bucket)
        layout = _StoreLayout(
            num_keys,
            num_buckets,
            num_buckets * math.ceil(capacity / num_buckets / KEYS_PER_PAGE),
            capacity,
        )
        writes = {
            self.table: overwrite_partitions(keys, self._bucket(num_buckets)),
            self._filter: overwrite_partitions(
                BloomFilterSpec(self.columns, layout.pages).of(keys),
                f"page % {num_buckets}",
            ),
        }
        return Change(writes, {self._filter: layout}, drops=list(writes))

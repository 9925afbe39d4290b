"""A temporary, single-use inverted index for finding the keys that documents share.

A *posting* is one occurrence of a 64-bit key in a document. There can be one per word in the corpus, so postings are
shuffled in packed batches: first to their key's block and then, if the key occurs in multiple documents, to their
document's block.

Within a block, keys are truncated to 32 bits. Collisions occur about once in a thousand, so the result contains every
shared posting plus a few false positives. Callers must verify any matches they derive from it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from geomerge.llm.arrays import find_runs, stable_argsort
from geomerge.llm.parcels import PACKED_BLOCK_SCHEMA, BlockShuffle
from geomerge.llm.tasks import Blocks, map_text_batches
from geomerge.plans.checkpoints import materialize_with_stats

MAX_HOT_KEYS = 2**18
"""The maximum number of hot keys. The hot key table is broadcast and takes about 40 bytes per key."""

_HOT_KEYS_PER_BLOCK = 4
_SAMPLING_INTERVAL = 32


@dataclass(frozen=True)
class PostingSpec:
    """Defines a posting type and how to extract it from texts.

    :param record: the NumPy dtype of a posting, which must have a ``doc_id`` field.
    :param extract: returns the keys and postings for a batch of ``doc_id`` and ``text``, grouped by document.
    :param counted: whether the caller needs frequencies. If false, the frequencies of hot keys are not meaningful.
    """

    record: np.dtype
    extract: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    blocks: Blocks
    counted: bool = True

    def shared(self, texts: DataFrame) -> GroupedData:
        """Return postings whose key is in multiple documents, packed for :meth:`unpack` and grouped by document block."""
        hot_keys = texts.sparkSession.sparkContext.broadcast(self._hot_keys(texts))
        blocks = self.blocks
        request_shuffle = BlockShuffle(
            np.dtype([("key", np.uint32), ("own", self.record)]), self.blocks
        )

        def build_requests(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, postings = self.extract(batch)
            requests = np.empty(len(keys), request_shuffle.record)
            requests["key"], requests["own"] = (
                np.maximum(keys.astype(np.uint32), len(hot_keys.value.keys)),
                postings,
            )
            block_ids = (keys >> np.uint64(32)) * np.uint64(blocks.count) >> np.uint64(
                32
            )
            # Results for hot keys are broadcast, so their postings can be partitioned by document to avoid skew.
            rows, hot_indices = hot_keys.value.find(keys)
            requests["key"][rows], block_ids[rows] = hot_indices, blocks.of(
                postings["doc_id"][rows]
            )
            return request_shuffle.pack(requests, block_ids)

        def build_responses(packed: pa.Table) -> pa.Table:
            requests = request_shuffle.unpack(packed)
            doc_order = np.argsort(requests["own"]["doc_id"], kind="stable")
            keys = requests["key"][doc_order]
            doc_ids = requests["own"]["doc_id"][doc_order]
            key_order = stable_argsort(keys)
            starts, counts = find_runs(keys[key_order])
            first_rows = key_order[starts]
            last_rows = key_order[starts + counts - 1]
            is_shared = (doc_ids[first_rows] != doc_ids[last_rows]) | (
                keys[first_rows] < len(hot_keys.value.keys)
            )
            run_ids = np.empty(len(keys), np.int32)
            run_ids[key_order] = np.repeat(
                np.arange(len(starts), dtype=np.int32), counts
            )

            rows = np.flatnonzero(is_shared[run_ids])
            responses = np.empty(len(rows), self._answering.record)
            responses["own"] = requests["own"][doc_order[rows]]
            responses["first"] = requests["own"][doc_order[first_rows[run_ids[rows]]]]
            responses["frequency"] = counts[run_ids[rows]]
            is_hot = keys[rows] < len(hot_keys.value.keys)
            responses["first"][is_hot] = hot_keys.value.firsts[keys[rows][is_hot]]
            responses["frequency"][is_hot] = hot_keys.value.frequencies[
                keys[rows][is_hot]
            ]
            return pa.table(self._answering.pack(responses, blocks.of(doc_ids[rows])))

        return self._answering.deliver(
            request_shuffle.deliver(
                map_text_batches(texts, build_requests, PACKED_BLOCK_SCHEMA)
            ).applyInArrow(build_responses, PACKED_BLOCK_SCHEMA)
        )

    def unpack(self, packed: pa.Table) -> np.ndarray:
        """Unpack records of a posting (``own``), its key's ``first`` posting by id, and the key's ``frequency``."""
        return self._answering.unpack(packed)

    @property
    def _answering(self) -> BlockShuffle:
        return BlockShuffle(
            np.dtype(
                [("own", self.record), ("first", self.record), ("frequency", np.int64)]
            ),
            self.blocks,
        )

    def _hot_keys(self, texts: DataFrame) -> "_HotKeys":
        """Find the keys that would overload a block. They are detected by sampling, which affects only load balancing.

        Their frequencies and first postings are then computed from all documents. If frequencies are not needed,
        fewer documents are scanned, because a key's first posting cannot come after the one seen in the sample.
        """

        def count_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, postings = self.extract(batch)
            keys, rows, counts = np.unique(
                keys.view(np.int64), return_index=True, return_counts=True
            )
            repeated = pa.table(
                {"key": keys, "n": counts, "holder": postings["doc_id"][rows]}
            ).filter(counts > 1)
            # Keys that occur only once in the batch are summed under a null key so they still count toward the total.
            singletons = pa.table({"n": [np.count_nonzero(counts == 1)]})
            return pa.concat_batches(
                pa.concat_tables(
                    [repeated, singletons], promote_options="default"
                ).to_batches()
            )

        sample = texts.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_INTERVAL)) == 0
        )
        by_key = map_text_batches(
            sample, count_keys, "key bigint, n bigint, holder bigint"
        ).groupBy("key")
        key_counts = materialize_with_stats(
            by_key.agg(F.sum("n").alias("n"), F.min("holder").alias("holder")),
            total="coalesce(sum(n), 0)",
        )
        hot_threshold = key_counts.figures["total"] / min(
            _HOT_KEYS_PER_BLOCK * self.blocks.count, MAX_HOT_KEYS
        )
        frequent_keys = key_counts.df.where(
            F.col("key").isNotNull() & (F.col("n") > hot_threshold)
        ).toArrow()
        hot_keys = _HotKeys(
            np.sort(frequent_keys["key"].to_numpy()),
            np.empty(0, np.int64),
            np.empty(0, self.record),
        )
        if not len(hot_keys.keys):
            return hot_keys

        def aggregate_hot_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, postings = self.extract(batch)
            rows, hot_indices = hot_keys.find(keys)
            order = np.lexsort((postings["doc_id"][rows], hot_indices))
            starts, counts = find_runs(hot_indices[order])
            first_postings = postings[rows[order[starts]]]
            packed = pa.array(
                [posting.tobytes() for posting in first_postings], pa.binary()
            )
            doc_ids = np.ascontiguousarray(first_postings["doc_id"])
            return pa.record_batch(
                {
                    "number": hot_indices[order[starts]],
                    "n": counts,
                    "doc_id": doc_ids,
                    "first": packed,
                }
            )

        texts_to_scan = (
            texts
            if self.counted
            else texts.where(
                F.col("doc_id") <= max(frequent_keys["holder"].to_pylist())
            )
        )
        exact_stats = (
            map_text_batches(
                texts_to_scan,
                aggregate_hot_keys,
                "number bigint, n bigint, doc_id bigint, first binary",
            )
            .groupBy("number")
            .agg(
                F.sum("n").alias("n"),
                F.min(F.struct("doc_id", "first"))["first"].alias("first"),
            )
            .toArrow()
            .sort_by("number")
        )
        first_postings = np.frombuffer(
            b"".join(exact_stats["first"].to_pylist()), self.record
        )
        return _HotKeys(
            hot_keys.keys[exact_stats["number"].to_numpy()],
            exact_stats["n"].to_numpy(),
            first_postings,
        )


@dataclass(frozen=True)
class _HotKeys:
    keys: np.ndarray
    frequencies: np.ndarray
    firsts: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hot keys in ``keys`` and their indices in this table."""
        keys = keys.view(np.int64)
        mask = 16 * 2 ** len(self.keys).bit_length() - 1
        is_occupied = np.zeros(mask + 1, bool)
        is_occupied[self.keys & mask] = True
        rows = np.flatnonzero(is_occupied[keys & mask])
        indices = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
        is_hot = self.keys[indices] == keys[rows]
        return rows[is_hot], indices[is_hot]

"""Batched shuffle for records that are too small and numerous to store as individual rows.

All records in a batch that target the same block are serialized into one binary payload (the ``parcel`` column). With
very many blocks these payloads would be tiny, so the shuffle then runs in two stages: records are first sent to a
*region* (a range of blocks), where they are repacked by destination block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from geomerge.llm.arrays import find_runs, stable_argsort
from geomerge.llm.tasks import Blocks
from geomerge.llm.workers import configure_worker_memory

PACKED_BLOCK_SCHEMA = "block int, parcel binary"

FAN_OUT = 8192
"""The maximum number of blocks for a single-stage shuffle."""


@dataclass(frozen=True)
class BlockShuffle:
    """Shuffles records of one NumPy dtype to their destination blocks."""

    record: np.dtype
    blocks: Blocks
    fan_out: int = FAN_OUT

    def pack(self, records: np.ndarray, block_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize records into ``PACKED_BLOCK_SCHEMA`` rows according to their destination blocks."""
        if self._region_size == 1:
            return _serialize_records(records, block_ids)
        routed = np.empty(len(records), self._addressed)
        routed["record"], routed["slot"] = records, block_ids % self._region_size
        return _serialize_records(routed, block_ids - block_ids % self._region_size)

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the packed rows and group them by destination block."""
        size = self._region_size
        if size == 1:
            return self.blocks.group(packed_df)

        def repack(payloads: pa.Table) -> pa.Table:
            routed = _deserialize_records(payloads, self._addressed)
            first_block = payloads["block"][0].as_py() // size * size
            return pa.table(
                _serialize_records(
                    routed["record"].copy(),
                    first_block + routed["slot"].astype(np.int64),
                )
            )

        # Salt the key to spread each region's payloads over as many tasks as the region has blocks.
        salted_df = packed_df.withColumn(
            "block", F.col("block") + F.pmod(F.hash("parcel"), F.lit(size))
        )
        intermediate_blocks = Blocks(math.ceil(self.blocks.count / size) * size)
        return self.blocks.group(
            intermediate_blocks.group(salted_df).applyInArrow(
                repack, PACKED_BLOCK_SCHEMA
            )
        )

    def unpack(self, payloads: pa.Table) -> np.ndarray:
        """Deserialize the records shuffled to one block. Their order is not guaranteed."""
        return _deserialize_records(payloads, self.record)

    @property
    def _region_size(self) -> int:
        return (
            1
            if self.blocks.count <= self.fan_out
            else math.isqrt(self.blocks.count) + 1
        )

    @property
    def _addressed(self) -> np.dtype:
        return np.dtype([("slot", np.uint16), ("record", self.record)])


def _serialize_records(records: np.ndarray, block_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one payload per block, transposed into byte planes to improve shuffle compression."""
    order = stable_argsort(block_ids)
    planes = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0).T
    starts, counts = find_runs(block_ids[order])
    payloads = [
        planes[:, start : start + count].tobytes()
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    return pa.record_batch(
        {
            "block": block_ids[order[starts]].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_records(payloads: pa.Table, dtype: np.dtype) -> np.ndarray:
    configure_worker_memory()
    planes = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads["parcel"]
    ]
    rows = np.empty((sum(part.shape[1] for part in planes), dtype.itemsize), np.uint8)
    np.concatenate([rows[:0], *(part.T for part in planes)], out=rows)
    return rows.reshape(-1).view(dtype)

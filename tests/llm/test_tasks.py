"""Tests for assigning blocks to tasks and for tuning the memory allocator on workers."""

import pyarrow as pa

from geomerge.llm.tasks import BLOCK_BYTES, Blocks, ship_package
from geomerge.llm.workers import (
    REUSE_MEMORY_KEY,
    enable_memory_reuse,
    is_memory_reuse_enabled,
)
from geomerge.plans.checkpoints import materialize


def test_blocks_per_task_grows_with_corpus_size():
    assert [Blocks(count).tasks for count in (1, 8, 9, 8192)] == [1, 1, 2, 1024]
    assert Blocks(4 * 8192).tasks == 2048
    assert 10_000 < Blocks(100 * 2**40 // BLOCK_BYTES).tasks < 100_000


def test_memory_reuse_is_disabled_unless_session_allows_it(spark):
    def is_enabled_on_worker() -> bool:
        def read_worker_flag(_):
            yield pa.record_batch({"allowed": [is_memory_reuse_enabled()]})

        return (
            materialize(
                spark.range(0, 1, 1, 1).mapInArrow(read_worker_flag, "allowed boolean")
            )
            .first()
            .allowed
        )

    ship_package(spark)
    spark.conf.set(REUSE_MEMORY_KEY, "false")
    enable_memory_reuse(spark)
    assert not is_enabled_on_worker()
    spark.conf.unset(REUSE_MEMORY_KEY)
    assert not is_enabled_on_worker()
    enable_memory_reuse(spark)
    assert is_enabled_on_worker()

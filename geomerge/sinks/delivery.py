"""Deliver edits to an external target, such as a remote feature service."""

import os
import sys
import time
import uuid
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geomerge.operators.chunks import DEFAULT_CHUNK_SIZE, with_chunk_number
from geomerge.sinks.store import TableStore

RESULTS = "edit_results"

# Pickle this module's classes by value so that executors do not need the package installed.
# Their methods must therefore not depend on anything else in the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EditTarget(Protocol):
    """A sink that stores edits keyed by ``oid``. It is pickled and called on the executors."""

    def send(self, call_id: str, edits: pa.Table) -> list[str | None]:
        """Store the edits and return one result per edit, in order: None if accepted, else the rejection reason.

        Calls are retried after executor loss, so edits carry final values and writes must be
        idempotent. Raise if the target is unreachable, which fails the job.
        """


class LayerTarget(EditTarget, Protocol):
    """An edit target that also exposes layer metadata and supports reading its features."""

    editable: bool
    geometry_type: str

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the target's features with the given schema, including at least those that were sent to it."""


def deliver(
    edits: DataFrame,
    target: EditTarget,
    store: TableStore,
    call_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Send one row per ``oid`` in chunks of at most ``call_size`` rows, and save the result of every edit.

    :return: the stored results: the columns of ``edits``, ``accepted``, ``error`` and ``call_id``.
    """
    edit_columns = edits.columns

    def send_chunk(chunk: pa.Table) -> pa.Table:
        call_id = f"call-{chunk['chunk_no'][0].as_py()}"
        sorted_edits = chunk.select(edit_columns).sort_by("oid")
        errors = pa.array(target.send(call_id, sorted_edits), pa.string())
        result_columns = {
            "accepted": errors.is_null(),
            "error": errors,
            "call_id": pa.repeat(call_id, len(sorted_edits)),
        }
        return pa.table(
            {**dict(zip(edit_columns, sorted_edits.columns)), **result_columns}
        )

    schema = (
        StructType(list(edits.schema))
        .add("accepted", "boolean")
        .add("error", "string")
        .add("call_id", "string")
    )
    results = (
        with_chunk_number(edits, ["oid"], call_size)
        .groupBy("chunk_no")
        .applyInArrow(send_chunk, schema)
    )
    return store.save(RESULTS, results)


@dataclass(frozen=True)
class FolderTarget:
    """A target backed by an existing directory that rejects counters outside the 32-bit range as ``overflow``.

    :param path: a URI, or a path mounted at the same location on every cluster node.
    """

    path: str
    counter: str = "hit"
    editable: bool = True
    geometry_type: str = "POINT"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return the latest accepted edit for each oid."""
        edits = spark.read.schema(
            StructType(list(schema)).add("received_ns", "long")
        ).parquet(self.path)
        rank = "row_number() OVER (PARTITION BY oid ORDER BY received_ns DESC) AS _rank"
        return (
            edits.selectExpr("*", rank).where("_rank = 1").drop("_rank", "received_ns")
        )

    def send(self, call_id: str, edits: pa.Table) -> list[str | None]:
        """Write the accepted edits to a file whose name is derived from their oids, so a retry overwrites it."""
        counters = edits[self.counter].cast(pa.int64())
        in_range_mask = pc.and_(
            pc.greater_equal(counters, -(2**31)), pc.less(counters, 2**31)
        ).fill_null(True)
        accepted = edits.filter(in_range_mask)
        timestamped = accepted.append_column(
            "received_ns", pa.repeat(time.time_ns(), len(accepted))
        )

        filesystem, folder = self._location()
        file_id = uuid.uuid5(uuid.NAMESPACE_OID, str(accepted["oid"].to_pylist()))
        temp_path = f"{folder}/_{uuid.uuid4()}"
        pq.write_table(timestamped, temp_path, filesystem=filesystem)
        filesystem.move(temp_path, f"{folder}/{file_id}.parquet")
        return [
            None if in_range else "overflow" for in_range in in_range_mask.to_pylist()
        ]

    def _location(self) -> tuple[pafs.FileSystem, str]:
        if "://" in self.path:
            return pafs.FileSystem.from_uri(self.path)
        return pafs.LocalFileSystem(), os.path.abspath(self.path.removeprefix("file:"))

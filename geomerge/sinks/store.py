"""A versioned store of Parquet tables with atomic multi-table commits.

A load must commit its layer and its log of processed payloads atomically, which plain Parquet
writes cannot do. Spark therefore writes every change to a new folder, and a small manifest lists the
folders that make up each table::

    data/<unique id>/<table>/[stored_partition=<value>/]part-*.parquet
    versions/<number>/tables.json

Rows are updated by rewriting their partitions. A version is committed by renaming a folder to the next
version number, which can succeed for only one writer. Like Structured Streaming checkpoints, this
requires a file system with atomic renames.
"""

import json
import random
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from geomerge.files import Folder
from geomerge.functions.sql import Sql
from geomerge.plans.checkpoints import new_checkpoint_path
from geomerge.plans.concurrency import run_concurrently

PARTITION = "stored_partition"
"""Partition key used in folder names. Its values are strings and are not exposed as a table column."""

_FIRST_WAIT_S, _LONGEST_WAIT_S = 0.02, 30


class WriteConflictError(RuntimeError):
    """Raised when another writer committed first. No part of the failed change is visible."""


@dataclass(frozen=True, eq=False)
class Write:
    """Rows to write to a table, as a full overwrite, an overwrite of the partitions in ``replaces``, or an append.

    :param partition_by: the partition expression. It must not be null, and should have at most a few thousand values.
    :param order: the sort order of a partition's rows within each file.
    """

    rows: DataFrame
    replace_all: bool = False
    partition_by: Sql | None = None
    replaces: Collection[str] = ()
    order: Sequence[str | Column] = ()


@dataclass(frozen=True)
class Change:
    """The writes that are committed together as the next version.

    :param notes: metadata that carries over to later versions, such as a stream's progress.
    :param summary: called after the rows are written, to get metrics for this version only.
    :param late_notes: called after the rows are written, to get metadata observed during the write.
    :param drops: tables to drop from the next version, unless this change writes them again.
    """

    writes: Mapping[str, Write]
    notes: Mapping[str, Any] = field(default_factory=dict)
    summary: Callable[[], Mapping[str, Any]] = dict
    late_notes: Callable[[], Mapping[str, Any]] = dict
    drops: Collection[str] = ()

    def adding(self, **writes: Write) -> "Change":
        """Return a copy of this change with additional table writes."""
        return replace(self, writes={**self.writes, **writes})

    def noting(self, **notes: Any) -> "Change":
        """Return a copy of this change with additional metadata."""
        return replace(self, notes={**self.notes, **notes})


@dataclass(frozen=True)
class _Part:
    """The output of one write to a table: its folder and, if partitioned, the subfolders that are still active."""

    folder: str
    schema: str
    subfolders: Sequence[str] | None

    def paths(self, partitions: Collection[str] | None) -> list[str]:
        if self.subfolders is None:
            return [self.folder]
        return [
            f"{self.folder}/{name}"
            for name in self.subfolders
            if partitions is None or _parse_partition_value(name) in partitions
        ]

    def without(self, partitions: Collection[str]) -> "_Part":
        return replace(
            self,
            subfolders=[
                name
                for name in self.subfolders
                if _parse_partition_value(name) not in partitions
            ],
        )


@dataclass(frozen=True, eq=False)
class Version:
    """A snapshot of a store's tables. Version 0 is the empty store."""

    store: "TableStore"
    number: int = 0
    tables: Mapping[str, Sequence[_Part]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    summary: Mapping[str, Any] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table as of this version, optionally pruned to ``partitions``. No other files are opened."""
        partition_filter = None if partitions is None else set(partitions)
        paths_by_schema = {}
        for part in self._parts(table):
            paths_by_schema.setdefault(part.schema, []).extend(
                f"{self.store.path}/{path}" for path in part.paths(partition_filter)
            )
        dfs = [
            self.store.spark.read.schema(
                StructType.fromJson(json.loads(schema))
            ).parquet(*paths)
            for schema, paths in paths_by_schema.items()
        ]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

    def partitions(self, table: str) -> set[str]:
        """Return the non-empty partitions of a table."""
        return {
            _parse_partition_value(name)
            for part in self._parts(table)
            for name in part.subfolders or ()
        }

    def _parts(self, table: str) -> Sequence[_Part]:
        if table not in self:
            raise ValueError(
                f"version {self.number} of {self.store.path} has no table {table!r}"
            )
        return self.tables[table]


class TableStore:
    """Versioned tables under ``path``. Committed versions are immutable and never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "TableStore":
        """Open the store at ``path``, or a new one in the cluster's shared folder if no path is given."""
        return cls(spark, path or new_checkpoint_path(spark, "output"))

    def latest(self) -> Version:
        """Return the latest version, found by exponential search since version numbers are contiguous."""
        number, step = 0, 1
        while step:
            if self._folder.exists(_listing(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self.version(number)

    def version(self, number: int) -> Version:
        """Load the version with the given number."""
        if number == 0:
            return Version(self)
        manifest = json.loads(self._folder.read_text(_listing(number)))
        tables = {
            name: [_Part(**part) for part in parts]
            for name, parts in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["notes"], manifest["summary"])

    def replace(self, **tables: DataFrame) -> Version:
        """Overwrite the given tables in a single commit."""
        return self.update(
            lambda _: Change(
                {name: Write(df, replace_all=True) for name, df in tables.items()}
            )
        )

    def save(
        self, table: str, df: DataFrame, partition_by: Sql | None = None
    ) -> DataFrame:
        """Overwrite one table and return its rows, read back from the new version."""
        write = Write(df, replace_all=True, partition_by=partition_by)
        return self.update(lambda _: Change({table: write})).read(table)

    def update(self, build_change: Callable[[Version], Change | None]) -> Version:
        """Commit a change on top of the latest version, rebuilding it and retrying after each write conflict.

        Retries are unbounded, since every conflict means that another writer made progress.
        """
        backoff_s = _FIRST_WAIT_S
        while True:
            base = self.latest()
            change = build_change(base)
            try:
                return self.publish(base, change) if change else base
            except WriteConflictError:
                time.sleep(random.uniform(0, backoff_s))
                backoff_s = min(2 * backoff_s, _LONGEST_WAIT_S)

    def publish(self, base: Version, change: Change) -> Version:
        """Commit ``change`` as the next version after ``base``.

        :raises WriteConflictError: if that version already exists.
        """
        change_id = uuid.uuid4().hex
        number = base.number + 1
        change_folder = f"data/{change_id}"
        retained_tables = {
            name: parts
            for name, parts in base.tables.items()
            if name not in change.drops
        }
        writers = [
            partial(
                self._write_table,
                retained_tables.get(name, []),
                write,
                f"{change_folder}/{name}",
            )
            for name, write in change.writes.items()
        ]
        tables = {
            **retained_tables,
            **dict(zip(change.writes, run_concurrently(self.spark, writers))),
        }
        version = Version(
            self,
            number,
            tables,
            {**base.notes, **change.notes, **change.late_notes()},
            change.summary(),
        )
        parts = {
            name: [asdict(part) for part in table] for name, table in tables.items()
        }
        manifest = json.dumps(
            {
                "id": change_id,
                "tables": parts,
                "notes": version.notes,
                "summary": version.summary,
            }
        )

        self._folder.write_text(f"{change_folder}/{change_id}/tables.json", manifest)
        if not self._folder.exists(_listing(number)):
            self._folder.rename(f"{change_folder}/{change_id}", f"versions/{number}")
        if self._folder.read_text(_listing(number)) != manifest:
            self._folder.remove(change_folder)
            raise WriteConflictError(
                f"version {number} of {self.path} was published by another writer"
            )
        return version

    def _write_table(
        self, existing_parts: Sequence[_Part], write: Write, folder: str
    ) -> list[_Part]:
        if write.partition_by is None:
            write.rows.write.parquet(f"{self.path}/{folder}")
            subfolders = None
        else:
            labelled_df = write.rows.selectExpr(
                "*", f"string({write.partition_by}) AS {PARTITION}"
            )
            sorted_df = labelled_df.sortWithinPartitions(PARTITION, *write.order)
            sorted_df.write.parquet(f"{self.path}/{folder}", partitionBy=PARTITION)
            subfolders = [
                name
                for name in self._folder.names_in(folder)
                if name.startswith(f"{PARTITION}=")
            ]
        if write.replace_all:
            existing_parts = []
        elif replaced_partitions := set(write.replaces):
            existing_parts = [
                remaining
                for part in existing_parts
                if (remaining := part.without(replaced_partitions)).subfolders
            ]
        return [*existing_parts, _Part(folder, write.rows.schema.json(), subfolders)]


def _parse_partition_value(subfolder: str) -> str:
    return unquote(subfolder.partition("=")[2])


def _listing(number: int) -> str:
    return f"versions/{number}/tables.json"

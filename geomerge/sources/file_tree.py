"""Distributed file listing and reading. The file list is never collected to the driver.

Directories are traversed breadth-first: each level is a DataFrame of directories that the next job lists. Executors
use pyarrow, so the files must be accessible to all of them through it: on a mounted file system, HDFS, S3 or GCS.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched, chain, repeat
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from geomerge.files import Folder
from geomerge.functions.sql import literal
from geomerge.plans.checkpoints import materialize_with_stats
from geomerge.plans.partitions import get_shuffle_partitions

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_KEY_COLUMNS = ["path", "size", "modified_us"]

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified_us": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20
_BYTES_PER_TASK = 128 * 2**20


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``FILE_KEY_COLUMNS`` of every file at or below ``path``, which may use ``*``, ``?`` and ``[]`` globs.

    Names that start with ``.`` or ``_`` are skipped. Each directory is listed by a single task.

    :raises ValueError: if the part of the path before the first wildcard does not exist.
    """
    root, patterns = _split_glob(spark, path)
    filesystem, root_path = resolve_filesystem(root)
    if filesystem.get_file_info(root_path).type == pafs.FileType.NotFound:
        raise ValueError(f"{root} does not exist")
    folders = spark.range(0, 1, 1, 1).selectExpr(f"{literal(root_path)} AS path")
    files_by_level = []
    for pattern in chain(patterns, repeat("*")):
        listing = folders.mapInArrow(
            partial(_list_folders, root, pattern), from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries = materialize_with_stats(listing, folders="count_if(is_folder)")
        files_by_level.append(
            entries.df.where(
                "NOT is_folder" if len(files_by_level) + 1 >= len(patterns) else "false"
            )
        )
        if not (num_folders := entries.figures["folders"]):
            break
        folders = entries.df.where("is_folder").repartition(
            min(num_folders, get_shuffle_partitions(folders)), "path"
        )
    return reduce(DataFrame.union, files_by_level).select(FILE_KEY_COLUMNS)


def with_file_contents(files: DataFrame, path: str, total_bytes: int) -> DataFrame:
    """Add a ``body`` column to the files listed under ``path``, dropping any modified or deleted since the listing."""
    num_partitions = max(
        get_shuffle_partitions(files), math.ceil(total_bytes / _BYTES_PER_TASK)
    )
    read_fn = partial(_read_files, get_glob_root(files.sparkSession, path))
    return files.repartition(num_partitions, "path").mapInArrow(
        read_fn, StructType(list(files.schema)).add("body", "binary")
    )


def get_glob_root(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path up to the first segment that contains a wildcard."""
    return _split_glob(spark, path)[0]


def resolve_filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """Return the pyarrow file system and path for a fully qualified Hadoop path, which is not URL-encoded."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + location.lstrip("/")
    return pafs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _split_glob(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    segments = Folder(spark, path).path.split("/")
    glob_index = next(
        (i for i, segment in enumerate(segments) if set(segment) & set("*?[")),
        len(segments),
    )
    return "/".join(segments[:glob_index]), segments[glob_index:]


def _get_file_key(entry: pafs.FileInfo) -> tuple[str, int | None, int]:
    """Return the path, size and mtime, truncated to milliseconds so that all file systems report it consistently."""
    return entry.path, entry.size, (entry.mtime_ns or 0) // 10**6 * 1000


def _list_folders(
    root: str, pattern: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = resolve_filesystem(root)

    def list_entries(path: str) -> Iterable[pafs.FileInfo]:
        if path == root_path and (root_info := filesystem.get_file_info(path)).is_file:
            return [root_info]
        entries = filesystem.get_file_info(
            pafs.FileSelector(path, allow_not_found=True)
        )
        return (
            entry
            for entry in entries
            if entry.base_name[0] not in "._" and fnmatchcase(entry.base_name, pattern)
        )

    rows = (
        (*_get_file_key(entry), not entry.is_file)
        for batch in batches
        for entry in chain.from_iterable(map(list_entries, batch["path"].to_pylist()))
        if entry.type in (pafs.FileType.File, pafs.FileType.Directory)
    )
    for chunk in batched(rows, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def _read_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = resolve_filesystem(root)

    def read_if_unchanged(*file_key: str | int) -> bytes | None:
        try:
            with filesystem.open_input_stream(file_key[0], compression=None) as file:
                body = file.read()
        except FileNotFoundError:
            return None
        return (
            body
            if _get_file_key(filesystem.get_file_info(file_key[0])) == file_key
            else None
        )

    for batch in batches:
        while len(batch):
            num_files = max(
                1, batch["size"].to_numpy().cumsum().searchsorted(_BYTES_PER_BATCH)
            )
            chunk, batch = batch[:num_files], batch[num_files:]
            bodies = pa.array(
                map(
                    read_if_unchanged,
                    *(chunk[name].to_pylist() for name in FILE_KEY_COLUMNS),
                ),
                pa.binary(),
            )
            yield chunk.append_column("body", bodies).filter(bodies.is_valid())

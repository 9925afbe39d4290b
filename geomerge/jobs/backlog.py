"""Incremental file discovery that finds a folder's unprocessed files without scanning the full ingestion history.

Ingested files are left in place, so nearly every listed file has already been processed. Two checks avoid most lookups:

- A file modified after the high watermark (the latest modification time ingested) is new.
- Older files are aggregated into one fingerprint per hour of modification time. An hour whose fingerprint matches
  that of the last fully processed listing has no new files.

Only the remaining hours, in which a file arrived late, was rewritten or was deleted, are compared against the
corresponding daily partitions of the ``files`` table.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.sql import literal, to_aliased_columns
from geomerge.jobs.loads import FILE_HOURS_TABLE, FILES_TABLE, LAST_PAYLOAD_ID_KEY
from geomerge.plans.checkpoints import materialize, new_checkpoint_path, observe_metrics
from geomerge.sinks.partitions import read_affected_partitions
from geomerge.sinks.store import Change, Version, Write
from geomerge.sources.file_tree import FILE_KEY_COLUMNS
from geomerge.sources.folders import PayloadFolder

_NEWEST_NOTE = "newest_file_us"
_BATCH_NOTE = "last_batch_of_files"
_MODIFIED_HOUR = "modified_us DIV 3600000000"


@dataclass(frozen=True, eq=False)
class FileBatch:
    """A batch of files read as ``payloads``, with the change (``taken``) that marks them as processed."""

    payloads: DataFrame
    taken: Change


class FileBacklog:
    """Serves the unprocessed files of one folder listing in batches. Payload ids continue from the store's last id."""

    def __init__(self, spark: SparkSession, folder: PayloadFolder):
        self._folder = folder
        self._listing = folder.listing(spark)
        self._waiting = self._listing
        self._count = 0
        self._all_were_read = True
        self._turn_after: dict[str | None, int] = {}

    def has_more(self, base: Version) -> bool:
        """Return whether any listed files are still unprocessed in ``base``.

        After the first call, the backlog is recomputed only if another loader has committed a batch.
        """
        if (batch_id := base.notes.get(_BATCH_NOTE)) not in self._turn_after:
            self._line_up(_find_unprocessed_files(self._listing, base, self._name))
            self._turn_after = {batch_id: 0}
        return self._turn_after[batch_id] < self._count

    def next_batch(self, base: Version) -> FileBatch | None:
        """Return the next batch for ``base``, if any. Files modified since the listing are deferred to the next listing."""
        if not self.has_more(base):
            return None
        start = self._turn_after[base.notes.get(_BATCH_NOTE)]
        batch_id = uuid.uuid4().hex
        self._turn_after[batch_id] = end = min(
            self._count, start + (self._folder.files_per_batch or self._count)
        )
        batch_files_df = self._waiting.where(f"turn >= {start} AND turn < {end}")
        loaded = self._folder.opened(
            batch_files_df, base.notes.get(LAST_PAYLOAD_ID_KEY, 0) + 1 - start
        )
        self._all_were_read &= loaded.files.rows == end - start

        repartitioned_df = loaded.files.df.repartitionByRange("modified_us", "path")
        writes = {
            FILES_TABLE: Write(
                repartitioned_df, partition_by=f"{_MODIFIED_HOUR} DIV 24"
            )
        }
        if end == self._count and self._all_were_read:
            fingerprints_df = _compute_hourly_fingerprints(self._listing)
            writes[FILE_HOURS_TABLE] = Write(
                fingerprints_df, partition_by=literal(self._name), replaces=[self._name]
            )
        metadata = {
            _BATCH_NOTE: batch_id,
            _NEWEST_NOTE: max(
                _get_high_watermark(base), loaded.files.figures["newest"]
            ),
        }
        return FileBatch(loaded.payloads, Change(writes, metadata))

    @property
    def _name(self) -> str:
        return uuid.uuid5(uuid.NAMESPACE_URL, str(self._folder.path)).hex

    def _line_up(self, files_df: DataFrame) -> None:
        self._waiting = self._folder.in_turn(files_df)
        self._count = self._waiting.count()
        if self._count > (self._folder.files_per_batch or self._count):
            # Checkpoint to Parquet so that min/max statistics on ``turn`` let each batch skip other batches' rows.
            self._waiting.write.parquet(
                path := new_checkpoint_path(files_df.sparkSession, "backlog")
            )
            self._waiting = files_df.sparkSession.read.parquet(path)


def _find_unprocessed_files(
    listing_df: DataFrame, base: Version, folder_id: str
) -> DataFrame:
    if FILES_TABLE not in base:
        return listing_df
    is_newer = f"modified_us > {_get_high_watermark(base)}L"
    older_df = listing_df.where(f"NOT {is_newer}")
    changed_df = _compute_hourly_fingerprints(older_df)
    if FILE_HOURS_TABLE in base:
        changed_df = changed_df.join(
            base.read(FILE_HOURS_TABLE, [folder_id]), changed_df.columns, "left_anti"
        )
    changed_hours, processed_df = read_affected_partitions(
        base, FILES_TABLE, changed_df.select("hour"), "hour DIV 24"
    )
    if not changed_hours.rows:
        return listing_df.where(is_newer)
    candidates_df = (
        older_df.selectExpr("*", f"{_MODIFIED_HOUR} AS hour")
        .join(changed_hours.join_side, "hour", "left_semi")
        .drop("hour")
    )
    return materialize(
        listing_df.where(is_newer).unionByName(
            candidates_df.join(processed_df, FILE_KEY_COLUMNS, "left_anti")
        )
    )


def _compute_hourly_fingerprints(files_df: DataFrame) -> DataFrame:
    """Compute an order-independent 128-bit fingerprint of the files in each ``hour``."""
    hash_sums = {
        f"sum_{seed}": f"sum(CAST(xxhash64({seed}, {', '.join(FILE_KEY_COLUMNS)}) AS DECIMAL(20)))"
        for seed in (0, 1)
    }
    return files_df.groupBy(*to_aliased_columns(hour=_MODIFIED_HOUR)).agg(
        *to_aliased_columns(**hash_sums)
    )


def _get_high_watermark(base: Version) -> int:
    """Return an upper bound on the modification time of all processed files, in microseconds."""
    if _NEWEST_NOTE in base.notes or FILES_TABLE not in base:
        return base.notes.get(_NEWEST_NOTE, 0)
    return observe_metrics(
        base.read(FILES_TABLE), newest="coalesce(max(modified_us), 0)"
    )["newest"]

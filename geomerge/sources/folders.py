"""Read a folder of files as a payload queue.

Files are keyed by path, size and modification time, so an overwritten file counts as a new one, and there is
no maximum file age for discovery. A file's ``payload_id`` is only its position in the queue.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.sql import Sql, literal
from geomerge.plans.checkpoints import Measured, materialize_with_stats, observe_metrics
from geomerge.plans.windows import with_row_number
from geomerge.sources.file_tree import FILE_KEY_COLUMNS, list_files, with_file_contents

_FILE_NAME = "substring_index(path, '/', -1)"
_FEED_FOLDER_PATTERN = literal(r"/feed_id=(-?[0-9]+)/")


@dataclass(frozen=True, eq=False)
class FileBatch:
    """A snapshot of a batch of files read from a folder.

    :param files: the ``FILE_KEY_COLUMNS``, the ``number`` parsed from the file name, and the ``payload_id``. Its
        ``newest`` metric is the latest modification time in the batch.
    :param payloads: the same files as payload rows.
    """

    files: Measured
    payloads: DataFrame


@dataclass(frozen=True)
class PayloadFolder:
    """A source with one payload per file under ``path``, recursively. Names starting with ``.`` or ``_`` are skipped.

    Files are ordered by modification time, then by path. Producers should write to a name that is skipped and
    rename the file when it is complete, because a file that grows is treated as a new file.

    :param feed_id: the feed of all files. If omitted, each file's feed is parsed from a ``feed_id=<id>`` folder.
    :param id_pattern: a regular expression whose first group extracts a number from the file name to use as the
        primary sort key. Numbers need not be unique, and files without one sort last.
    :param files_per_batch: the maximum number of files to load and publish at once. The rest go into later batches.
    """

    path: str
    feed_id: int | None = None
    id_pattern: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.files_per_batch is not None and self.files_per_batch < 1:
            raise ValueError(
                f"a batch must take at least one file, got {self.files_per_batch}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all payloads currently in the folder, including empty files, with ids starting at 1."""
        return self.opened(self.in_turn(self.listing(spark)), first_id=1).payloads

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the key columns of every file without reading its contents."""
        return list_files(spark, self.path)

    def in_turn(self, files: DataFrame) -> DataFrame:
        """Add the ``number`` parsed from each file name and the zero-based queue position ``turn``."""
        sort_keys = ["number IS NULL", "number", "modified_us", "path"]
        return with_row_number(
            files.selectExpr("*", f"{self._number} AS number"), sort_keys, "turn"
        )

    def opened(self, files: DataFrame, first_id: int) -> FileBatch:
        """Read each file returned by ``in_turn`` once, skipping any that changed after it was listed.

        :param first_id: the ``payload_id`` assigned to queue position 0.
        """
        queued = files.selectExpr(
            *FILE_KEY_COLUMNS, "number", f"{first_id}L + turn AS payload_id"
        )
        total_bytes = observe_metrics(queued, size="coalesce(sum(size), 0)")["size"]
        contents = materialize_with_stats(
            with_file_contents(queued, self.path, total_bytes),
            newest="coalesce(max(modified_us), 0)",
        )
        payloads = contents.df.selectExpr(
            "payload_id",
            f"{self._feed_id} AS feed_id",
            f"{_FILE_NAME} AS file_name",
            "body",
        )
        return FileBatch(contents.part(*queued.columns), payloads)

    @property
    def _number(self) -> Sql:
        if self.id_pattern is None:
            return "bigint(NULL)"
        return f"try_cast(regexp_extract({_FILE_NAME}, {literal(self.id_pattern)}, 1) AS BIGINT)"

    @property
    def _feed_id(self) -> Sql:
        if self.feed_id is None:
            return (
                f"try_cast(regexp_extract(path, {_FEED_FOLDER_PATTERN}, 1) AS BIGINT)"
            )
        return f"{int(self.feed_id)}L"

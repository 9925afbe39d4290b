"""Exactly-once micro-batch processing on top of a ``TableStore``.

Spark may redeliver a batch to its sink after a failure, and incrementing a counter is not idempotent.
Each batch therefore commits its id together with its rows, and a batch that is already committed is skipped.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geomerge.plans.checkpoints import new_checkpoint_path
from geomerge.session import CLEAN_CHECKPOINTS
from geomerge.sinks.store import Change, TableStore, Version
from geomerge.sources.replay import Replay

log = logging.getLogger(__name__)

BatchStep = Callable[[DataFrame, Version], Change | None]
"""A function that computes the change one batch makes to the latest version of a store."""

StreamSource = DataFrame | Replay
"""A streaming DataFrame, or a replay of historical data."""

Trigger = Mapping[str, Any]
"""Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

AVAILABLE_NOW: Trigger = {"availableNow": True}
"""Process all available data, then stop."""


def start(
    source: StreamSource,
    store: TableStore,
    name: str,
    process_batch: BatchStep,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    ignores_repeats: bool = False,
) -> StreamingQuery | None:
    """Start or resume the stream ``name``. Its checkpoint is kept inside ``store``.

    A replay runs synchronously and returns no query. When rerun, it processes the rows added to its table since
    the previous run.

    :param ignores_repeats: whether ``process_batch`` is idempotent, skipping rows it has already seen. If so, a replay
        can also process late rows, which fall within the range it has already completed.
    :raises ValueError: if a replay cannot process its new rows without double-counting others.
    """
    if isinstance(source, Replay):
        return _backfill(source, store, name, process_batch, ignores_repeats)
    if store.spark.conf.get(CLEAN_CHECKPOINTS, "false") != "true":
        log.warning(
            "%s is off, so the intermediate results of each batch stay in the shared folder",
            CLEAN_CHECKPOINTS,
        )
    return (
        source.writeStream.foreachBatch(
            lambda batch_df, batch_id: commit_batch(
                store, name, process_batch, batch_df, batch_id
            )
        )
        .option("checkpointLocation", f"{store.path}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def _backfill(
    replay: Replay,
    store: TableStore,
    name: str,
    process_batch: BatchStep,
    ignores_repeats: bool,
) -> None:
    """Apply ``process_batch`` to each range above the high-water mark.

    Each batch commits the new mark and the number of rows up to it.
    """
    progress_key = f"backfill_of_{name}"
    metadata = store.latest().notes
    progress = metadata.get(progress_key)
    remaining = replay
    processed_count = 0
    remaining_fraction = 1.0
    if progress is not None:
        count_up_to_mark = replay.up_to(progress["end"]).count()
        if count_up_to_mark == progress["rows"]:
            remaining = replay.after(progress["end"])
            processed_count = count_up_to_mark
            if not (count_after_mark := remaining.table.count()):
                return
            remaining_fraction = count_after_mark / (
                count_after_mark + count_up_to_mark
            )
        elif not ignores_repeats:
            raise ValueError(
                f"{name!r} has taken {progress['rows']} rows up to {replay.order} {progress['end']}, but the table now"
                f" has {count_up_to_mark} there; backfill it into a new store"
            )
    if {f"last_batch_of_{name}", f"last_batch_of_{name}_backfill"} & set(
        metadata
    ) and not ignores_repeats:
        raise ValueError(
            f"the stream {name!r} has already written to {store.path}, so a backfill could count twice"
        )

    def build_change(
        batch_df: DataFrame,
        expected_progress: dict | None,
        new_progress: dict,
        base_version: Version,
    ) -> Change:
        if base_version.notes.get(progress_key) != expected_progress:
            raise RuntimeError(
                f"another backfill of {name!r} is writing to {store.path}"
            )
        return (process_batch(batch_df, base_version) or Change({})).noting(
            **{progress_key: new_progress}
        )

    for batch_df, batch_size, range_end in remaining.spans(remaining_fraction):
        processed_count += batch_size
        progress = store.update(
            partial(
                build_change,
                batch_df,
                progress,
                {"end": range_end, "rows": processed_count},
            )
        ).notes[progress_key]


def commit_batch(
    store: TableStore,
    name: str,
    process_batch: BatchStep,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Commit a batch's changes, unless the batch has already been committed."""
    last_batch_key = f"last_batch_of_{name}"

    def build_change(base_version: Version) -> Change | None:
        if base_version.notes.get(last_batch_key, -1) >= batch_id:
            # Upstream stateful operators save their state only if the batch is fully consumed.
            batch_df.write.save(format="noop", mode="append")
            return None
        change = process_batch(batch_df, base_version)
        return change and change.noting(**{last_batch_key: batch_id})

    store.update(build_change)


def await_final_version(query: StreamingQuery | None, store: TableStore) -> Version:
    """Wait for the query to terminate, and return the latest version of the store."""
    if query is not None:
        query.awaitTermination()
    return store.latest()


def poll(
    store: TableStore,
    name: str,
    action: Callable[[], object],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Run ``action`` on every trigger. The action must determine its pending work from the store alone."""
    rate_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = rate_stream.writeStream.foreachBatch(lambda *_: action()).trigger(
        **trigger
    )
    return writer.start(
        checkpointLocation=new_checkpoint_path(store.spark, f"{name}-clock")
    )

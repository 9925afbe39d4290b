"""Idempotent, restartable loads into a stored layer that are safe to run concurrently."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from geomerge.jobs.backlog import FileBacklog
from geomerge.jobs.loads import (
    LAST_PAYLOAD_ID_KEY,
    STATUSES,
    PayloadLoad,
    load_payloads,
)
from geomerge.operators.placement import Matching
from geomerge.operators.routing import Reading
from geomerge.operators.rules import FeedRules, Rule
from geomerge.plans.joins import lookup, filter_unseen_rows
from geomerge.sinks.layers import POINTS_METADATA_KEY, read_layer
from geomerge.sinks.store import Change, TableStore, Version, Write
from geomerge.sources.folders import PayloadFolder
from geomerge.sources.load_log import LOAD_LOG


@dataclass(eq=False)
class QueueLoad:
    """An incremental load of the payloads in a table or folder that a store has not processed yet.

    The layer and the statuses are published atomically, so a payload is either both applied and
    recorded, or neither. Files from a folder are assigned ids following the store's last id, and the
    store's ``files`` table maps each file to its id.

    :param keep_log: also append one row per payload to the store's ``load_log`` table.
    """

    payloads: DataFrame | PayloadFolder
    feeds: DataFrame
    rule: Rule | FeedRules = FeedRules()
    matching: Matching = Matching()
    reading: Reading = Reading()
    keep_log: bool = False
    _earlier_load: PayloadLoad | None = field(default=None, init=False)
    _earlier_points: str | None = field(default=None, init=False)

    def run(self, store: TableStore) -> Version:
        """Load the unprocessed payloads into the store's layer and return the resulting version."""
        if not isinstance(self.payloads, PayloadFolder):
            return store.update(self.change_of)
        self.rule.bind(read_layer(version := store.latest()).fields)
        backlog = FileBacklog(store.spark, self.payloads)
        while backlog.has_more(version):
            version = store.update(partial(self._next_files, backlog))
        return version

    def change_of(self, base_version: Version) -> Change | None:
        """Return the change to ``base_version`` (the first batch only, for a folder), or None if nothing is pending."""
        self.rule.bind(read_layer(base_version).fields)
        if isinstance(self.payloads, PayloadFolder):
            return self._next_files(
                FileBacklog(base_version.store.spark, self.payloads), base_version
            )
        if self._matches_hold_on(base_version):
            load = self._earlier_load.onto(base_version)
        elif (
            pending_df := filter_unprocessed(
                self.payloads, base_version, STATUSES, "payload_id", LAST_PAYLOAD_ID_KEY
            )
        ) is None:
            return None
        else:
            load = self._load(pending_df, base_version)
        self._earlier_load, self._earlier_points = (
            load,
            base_version.notes[POINTS_METADATA_KEY],
        )
        return self._patch(load)

    def _next_files(self, backlog: FileBacklog, base_version: Version) -> Change | None:
        if (batch := backlog.next_batch(base_version)) is None:
            return None
        return (
            self._patch(self._load(batch.payloads, base_version))
            .adding(**batch.taken.writes)
            .noting(**batch.taken.notes)
        )

    def _load(self, payloads: DataFrame, base_version: Version) -> PayloadLoad:
        return load_payloads(
            read_layer(base_version),
            payloads,
            self.feeds,
            self.rule,
            self.matching,
            self.reading,
        )

    def _patch(self, load: PayloadLoad) -> Change:
        return (
            load.as_patch().adding(**{LOAD_LOG: Write(load.log_rows())})
            if self.keep_log
            else load.as_patch()
        )

    def _matches_hold_on(self, base_version: Version) -> bool:
        """Return whether the previous attempt can be reused after a commit conflict.

        It can unless the conflicting commit added points or processed any of the same payloads.
        """
        if self._earlier_points != base_version.notes[POINTS_METADATA_KEY]:
            return False
        attempted_statuses_df = self._earlier_load.statuses
        return (
            STATUSES not in base_version
            or attempted_statuses_df.join(
                base_version.read(STATUSES), "payload_id", "left_semi"
            ).isEmpty()
        )


def filter_unprocessed(
    df: DataFrame,
    base_version: Version,
    status_table: str,
    id_column: str,
    last_id_key: str,
) -> DataFrame | None:
    """Return the rows whose ``id_column`` is not in ``status_table``, or None if there are known to be none."""
    if status_table not in base_version:
        return df
    new_ids = filter_unseen_rows(
        df.select(id_column),
        partial(base_version.read, status_table),
        id_column,
        base_version.notes[last_id_key],
    )
    return lookup(df, new_ids, [id_column], "left_semi") if new_ids.rows else None

"""A transactional outbox: edits are persisted before they are sent, so an interrupted delivery can be resumed.

A *delivery* is a set of edits with final values, split into numbered calls. Responses are committed after each *wave*
(batch) of calls, and a call is *pending* until a response acknowledges it. The target may have applied a call whose
response was lost. Retries send identical values, so they are idempotent and never increment a counter twice.
"""

import math
import random
import time
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from geomerge.functions.sql import literal, to_aliased_columns
from geomerge.operators.chunks import DEFAULT_CHUNK_SIZE, with_chunk_number
from geomerge.plans.checkpoints import materialize_with_stats
from geomerge.plans.partitions import get_shuffle_partitions
from geomerge.sinks.delivery import EditTarget
from geomerge.sinks.store import Change, Version, Write

OUTBOX = "outbox"
"""Table of all edits, each with its 1-based ``delivery_no`` and ``call_no``."""
CALLS = "calls"
"""Table with one row per call and run: the number of ``edits`` and ``attempts``, and the last ``failure`` or null."""
RESPONSES = "answers"
"""Table with one row per acknowledged edit: its ``oid``, and an ``error`` if it was rejected."""
NOT_ATTEMPTED = "not tried"
"""The ``failure`` value of a call that was skipped because the target appeared to be down."""

_METADATA_KEY = "last_delivery"


class Unacknowledged(RuntimeError):
    """Raised when some calls received no response. The next run resends them."""


@dataclass(frozen=True)
class Sending:
    """Batching, retry and rate limit options for sending edits to a target.

    :param attempts: maximum attempts per call in one run. The backoff starts at about ``first_wait_s`` and
        doubles with each retry.
    :param calls_per_wave: maximum number of calls that are resent if the job itself crashes.
    :param senders: maximum number of tasks calling the target concurrently. Defaults to one per shuffle partition.
    :param calls_per_second: rate limit across all senders, including retries.
    :param give_up_after: circuit breaker threshold. After this many consecutive failed calls, a sender assumes the
        target is down and leaves its remaining calls pending without attempting them. Disabled by default.
    """

    call_size: int = DEFAULT_CHUNK_SIZE
    attempts: int = 4
    first_wait_s: float = 1
    calls_per_wave: int = 10_000
    senders: int | None = None
    calls_per_second: float | None = None
    give_up_after: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.call_size, self.attempts, self.calls_per_wave) < 1
            or self.first_wait_s < 0
        ):
            raise ValueError(
                f"sizes and attempts must be at least 1, and the wait not negative, got {self}"
            )
        if not all(
            limit is None or limit > 0
            for limit in (self.senders, self.calls_per_second, self.give_up_after)
        ):
            raise ValueError(
                f"a limit on senders, calls or failures must be positive, got {self}"
            )


def has_pending_calls(version: Version) -> bool:
    """Return whether the last delivery, if any, still has unacknowledged calls."""
    return (
        _METADATA_KEY in version.notes
        and version.notes[_METADATA_KEY]["sent"] < version.notes[_METADATA_KEY]["waves"]
    )


def enqueue_delivery(
    base: Version, edits: DataFrame, columns: list[str], options: Sending
) -> Change:
    """Build the change that enqueues ``edits``, one row per ``oid``, as the next delivery. Only ``columns`` are sent.

    :raises ValueError: if the last delivery has pending calls, which would otherwise never be sent.
    """
    if has_pending_calls(base):
        raise ValueError(f"{base.store.path} has an open delivery; finish that first")
    delivery_no = base.notes.get(_METADATA_KEY, {"number": 0})["number"] + 1
    outbox_df = with_chunk_number(edits, ["oid"], options.call_size).selectExpr(
        f"{delivery_no} AS delivery_no",
        "chunk_no + 1 AS call_no",
        "* EXCEPT (chunk_no)",
    )
    num_waves = max(
        1, math.ceil(outbox_df.count() / (options.call_size * options.calls_per_wave))
    )
    write = Write(
        outbox_df,
        partition_by=f"delivery_no || '.' || ((call_no - 1) DIV {options.calls_per_wave})",
    )
    return Change(
        {OUTBOX: write},
        {
            _METADATA_KEY: {
                "number": delivery_no,
                "columns": columns,
                "waves": num_waves,
                "sent": 0,
            }
        },
    )


def send_pending_calls(
    version: Version, target: EditTarget, options: Sending
) -> Version:
    """Send the pending calls of the last delivery and return the version in which all of them are acknowledged.

    :raises Unacknowledged: if any call gets no response. The responses that did arrive are committed first.
    :raises WriteConflictError: if another sender is writing to the same store.
    """
    delivery = version.notes[_METADATA_KEY]
    for wave_index, partition in list(enumerate(_wave_partitions(version)))[
        delivery["sent"] :
    ]:
        pending_df = version.read(OUTBOX, [partition])
        if CALLS in version:
            pending_df = pending_df.join(
                version.read(CALLS, [partition]).where("failure IS NULL"),
                "call_no",
                "left_anti",
            )
        responses_df = _send_calls(pending_df, delivery["columns"], target, options)
        responses = materialize_with_stats(
            responses_df, failure="max(if(attempts > 0, failure, NULL))"
        )
        failure = responses.figures["failure"]
        tables = {
            CALLS: responses.df.groupBy(
                "delivery_no", "call_no", "attempts", "failure"
            ).agg(*to_aliased_columns(edits="count(*)")),
            RESPONSES: responses.df.where("failure IS NULL").drop(
                "attempts", "failure"
            ),
        }
        writes = {
            name: Write(df, partition_by=literal(partition))
            for name, df in tables.items()
        }
        progress = {**delivery, "sent": wave_index + (failure is None)}
        version = version.store.publish(
            version, Change(writes, {_METADATA_KEY: progress})
        )
        if failure is not None:
            raise Unacknowledged(
                f"delivery {delivery['number']} of {version.store.path} has open calls: {failure}"
            )
    return version


def read_rejected_edits(version: Version) -> DataFrame:
    """Return the ``oid`` and ``error`` of each edit in the last delivery that the target rejected."""
    return (
        version.read(RESPONSES, _wave_partitions(version))
        .where("error IS NOT NULL")
        .select("oid", "error")
    )


def read_accepted_edits(version: Version) -> DataFrame:
    """Return the latest accepted edit for each ``oid``, as it was sent and with its ``delivery_no``."""
    latest_df = (
        version.read(RESPONSES)
        .where("error IS NULL")
        .groupBy("oid")
        .agg(*to_aliased_columns(delivery_no="max(delivery_no)"))
    )
    return (
        version.read(OUTBOX)
        .join(latest_df.hint("merge"), ["oid", "delivery_no"], "left_semi")
        .drop("call_no")
    )


def _wave_partitions(version: Version) -> list[str]:
    delivery = version.notes[_METADATA_KEY]
    return [f"{delivery['number']}.{wave}" for wave in range(delivery["waves"])]


def _send_calls(
    edits: DataFrame, columns: list[str], target: EditTarget, options: Sending
) -> DataFrame:
    backoff_delays = [
        0,
        *(options.first_wait_s * 2**retry for retry in range(options.attempts - 1)),
    ]
    num_senders = options.senders or get_shuffle_partitions(edits)
    min_interval_s, failure_threshold = (
        num_senders / (options.calls_per_second or math.inf),
        options.give_up_after or math.inf,
    )
    # Each task gets its own copy of this rate limiter and circuit breaker state, which persists across calls.
    next_call_time, consecutive_failures = -math.inf, 0

    def send_with_retries(batch: pa.Table) -> pa.Table:
        nonlocal next_call_time, consecutive_failures
        batch = batch.sort_by("oid")
        call_id = f"delivery-{batch['delivery_no'][0]}-call-{batch['call_no'][0]}"
        attempt, errors, failure = 0, [None] * len(batch), NOT_ATTEMPTED
        for attempt, delay in enumerate(
            backoff_delays if consecutive_failures < failure_threshold else [], start=1
        ):
            time.sleep(
                max(delay * random.uniform(0.5, 1.5), next_call_time - time.monotonic())
            )
            next_call_time = time.monotonic() + min_interval_s
            try:
                errors, failure = target.send(call_id, batch.select(columns)), None
                break
            except Exception as exc:
                failure = repr(exc)
        consecutive_failures = 0 if failure is None else consecutive_failures + 1
        return (
            batch.select(["delivery_no", "call_no"])
            .append_column("oid", batch["oid"].cast(pa.int64()))
            .append_column("error", pa.array(errors, pa.string()))
            .append_column("attempts", pa.repeat(attempt, len(batch)))
            .append_column(
                "failure", pa.repeat(pa.scalar(failure, pa.string()), len(batch))
            )
        )

    schema = "delivery_no int, call_no bigint, oid bigint, error string, attempts bigint, failure string"
    return (
        edits.repartition(num_senders, "call_no")
        .groupBy("call_no")
        .applyInArrow(send_with_retries, schema)
    )

"""Parse queued files into records of string fields.

A *payload* is a row of ``payload_id``, ``feed_id``, ``file_name`` and ``body``. Rows with the same id are
duplicates. Its *feed* holds the parsing options: ``file_type``, ``charset``, ``has_header`` and ``field_list``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions import json
from geomerge.functions.charsets import (
    DEFAULT_CHARSETS,
    get_codec_name,
    with_decoded_text,
)
from geomerge.functions.csv import CsvDialect
from geomerge.functions.sql import (
    Sql,
    literal,
    to_aliased_columns,
    evaluate_once,
    quoted,
    struct,
)
from geomerge.plans.checkpoints import fits_broadcast, materialize_with_stats, watch
from geomerge.plans.partitions import is_small_input, spread, max_concurrent_tasks

CSV = "CSV"
JSON = "JSON"
SINGLE_FEED_ID = 1

FIELD_NAMES = "split(field_list, ';')"

_NON_BLANK_PATTERN = literal(r"\S")
_MIN_CORE_UTILIZATION = 0.75
"""Payloads are parsed without repartitioning if their input splits fill at least this fraction of the task slots."""


@dataclass(frozen=True)
class PayloadFormat:
    """Format options shared by all feeds of a queue: the CSV dialect and the allowed charsets."""

    dialect: CsvDialect = CsvDialect()
    charsets: Sequence[str] = DEFAULT_CHARSETS

    def __post_init__(self) -> None:
        for charset in self.charsets:
            get_codec_name(charset)


def single_feed(
    spark: SparkSession,
    file_type: str,
    field_list: str,
    charset: str = "UTF-8",
    has_header: bool = False,
) -> DataFrame:
    """Build the feeds table for a queue whose payloads all use ``SINGLE_FEED_ID`` and load under one ``Rule``."""
    string_settings = {
        "file_type": file_type,
        "charset": charset,
        "field_list": field_list,
        "operation": None,
        "update_list": None,
    }
    columns = ", ".join(
        f"{literal(value)} AS {name}" for name, value in string_settings.items()
    )
    return spark.sql(
        f"SELECT {SINGLE_FEED_ID}L AS feed_id, {bool(has_header)} AS has_header, {columns}"
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``payload_id`` with a full shuffle."""
    return payloads.dropDuplicates(["payload_id"])


def deduplicate_stored_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate a stored payload table, counting the ids first so that only duplicated payloads are shuffled.

    Parsing costs far more than a shuffle, so all payloads are repartitioned if they occupy too few input splits
    to keep the cluster busy, as is the case for a streaming micro-batch.
    """
    if not is_small_input(payloads):
        id_splits = payloads.selectExpr("payload_id", "spark_partition_id() AS split")
        id_counts = id_splits.groupBy("payload_id").agg(
            *to_aliased_columns(copies="count(*)", split="min(split)")
        )
        observed_counts, observation = watch(
            id_counts, splits="approx_count_distinct(split)"
        )
        duplicate_ids = materialize_with_stats(
            observed_counts.where("copies > 1").select("payload_id")
        )
        has_enough_splits = observation.get[
            "splits"
        ] >= _MIN_CORE_UTILIZATION * max_concurrent_tasks(payloads)
        if has_enough_splits and fits_broadcast(
            payloads.sparkSession, duplicate_ids.size_bytes
        ):
            unique, duplicates = (
                payloads.join(duplicate_ids.join_side, "payload_id", how)
                for how in ("anti", "semi")
            )
            return (
                unique.union(deduplicate_payloads(duplicates))
                if duplicate_ids.rows
                else payloads
            )
    return deduplicate_payloads(spread(payloads, "payload_id"))


def filter_by_file_type(
    payloads: DataFrame, feeds: DataFrame, file_type: str
) -> DataFrame:
    """Return the payloads whose feed has the given ``file_type``."""
    return payloads.join(
        feeds.where(f"file_type = {literal(file_type)}"), "feed_id", "left_semi"
    )


def decode_payloads(
    payloads: DataFrame, feeds: DataFrame, charsets: Sequence[str] = DEFAULT_CHARSETS
) -> DataFrame:
    """Each payload once, with its feed's settings and its ``text``, which is null for an unknown charset."""
    return with_decoded_text(
        deduplicate_stored_payloads(payloads).join(feeds, "feed_id", "left"),
        "body",
        "charset",
        charsets,
    )


def parse_payload_records(
    payloads: DataFrame,
    feeds: DataFrame,
    fields: Sequence[str],
    payload_format: PayloadFormat = PayloadFormat(),
    extra_fields: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Parse payloads into one row per record. A payload with no records yields one row with a null record number.

    :param fields: the string columns to return. They are null if the feed does not list them, or if a
        CSV line has too few values. If a name is listed twice, its last value is used.
    :param extra_fields: additional ``_payload`` fields, as expressions over the columns of ``payloads`` and ``feeds``.
    :return: ``fields``; ``_payload_id``; ``_feed_id``; the one-based ``_record_no``; ``_is_short``; and a
        ``_payload`` struct of ``readable`` and ``records``. A payload is unreadable if its feed, file type or
        charset is unknown, a line has too few values, or its JSON is not objects with a scalar for each listed key.
    """
    field_indices = [
        f"size({FIELD_NAMES}) - nullif(int(array_position(reverse({FIELD_NAMES}), {literal(name)})), 0)"
        for name in fields
    ]
    feeds = feeds.selectExpr(
        "*", f"{FIELD_NAMES} AS _names", f"array({', '.join(field_indices)}) AS _places"
    )
    decoded = decode_payloads(payloads, feeds, payload_format.charsets)
    parsed = decoded.selectExpr(
        "*", evaluate_once(_rows=_parse_rows(payload_format.dialect))
    )
    payload_fields = {
        "readable": "coalesce(forall(_rows, row -> size(row) >= size(_names)), false)",
        "records": "bigint(array_size(_rows))",
        **(extra_fields or {}),
    }
    return (
        parsed.selectExpr(
            "payload_id AS _payload_id",
            "feed_id AS _feed_id",
            f"{struct(payload_fields)} AS _payload",
            "size(_names) AS _width",
            "_places",
            "_rows",
        )
        .selectExpr("* EXCEPT (_rows)", "posexplode_outer(_rows) AS (_index, _row)")
        .selectExpr(
            "_payload_id",
            "_feed_id",
            "_payload",
            "_index + 1 AS _record_no",
            "array_size(_row) < _width AS _is_short",
            *(
                f"if(size(_row) >= _width, get(_row, _places[{i}]), NULL) AS {quoted(name)}"
                for i, name in enumerate(fields)
            ),
        )
    )


def first_matching_record_no(
    fields: Sequence[str], condition: Callable[[dict[str, Sql]], Sql]
) -> Sql:
    """Return an ``extra_fields`` expression for the number of a payload's first matching record, or 0 if none matches.

    :param fields: the fields passed to ``parse_payload_records``. ``condition`` receives an expression for each.
    """
    field_exprs = {name: f"get(_record, _places[{i}])" for i, name in enumerate(fields)}
    return f"int(array_position(transform(_rows, _record -> {condition(field_exprs)}), true))"


def _parse_rows(dialect: CsvDialect) -> Sql:
    """Return an expression for each record's values in field list order, or null if the text cannot be parsed."""
    lines = (
        f"filter({dialect.lines('text')}, (line, i) -> i > 0 OR has_header IS NOT TRUE)"
    )
    csv_rows = f"transform({lines}, line -> {dialect.values('line')})"

    members = f"transform(_names, name -> {json.get_member('obj', 'name')})"
    object_rows = f"transform({json.parse_objects('text')}, obj -> transform({members}, value -> {json.scalar_text('value')}))"
    is_complete = "forall(rows, row -> forall(row, value -> value IS NOT NULL))"
    json_rows = f"get(filter(array({object_rows}), rows -> {is_complete}), 0)"
    return (
        f"CASE WHEN file_type IN ('{CSV}', '{JSON}') AND text NOT RLIKE {_NON_BLANK_PATTERN} THEN array()"
        f" WHEN file_type = '{CSV}' THEN {csv_rows} WHEN file_type = '{JSON}' THEN {json_rows} END"
    )

"""Reports that parse and profile the queued payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions import json
from geomerge.functions.charsets import REPLACEMENT_CHAR
from geomerge.functions.csv import CsvDialect
from geomerge.functions.numbers import to_integer, to_number
from geomerge.functions.sql import literal, to_aliased_columns, quoted
from geomerge.hits import HIT_FIELDS
from geomerge.sources.payloads import (
    CSV,
    FIELD_NAMES,
    JSON,
    PayloadFormat,
    decode_payloads,
    filter_by_file_type,
    parse_payload_records,
)
from geomerge.sources.tables import read_table


def csv_records(
    payloads: DataFrame,
    feeds: DataFrame,
    fields: Sequence[str] = tuple(HIT_FIELDS),
    form: PayloadFormat = PayloadFormat(),
) -> DataFrame:
    """Parse CSV payloads from a table or a ``PayloadFolder`` into one row of string ``fields`` per line."""
    return (
        parse_payload_records(
            filter_by_file_type(payloads, feeds, CSV), feeds, fields, form
        )
        .where("_record_no IS NOT NULL")
        .selectExpr(
            "_payload_id AS payload_id",
            "_record_no AS record_no",
            "_is_short AS is_short",
            *map(quoted, fields),
        )
    )


def json_records(
    payloads: DataFrame,
    feeds: DataFrame,
    fields: Sequence[str] = tuple(HIT_FIELDS),
    form: PayloadFormat = PayloadFormat(),
) -> DataFrame:
    """Parse JSON payloads into one row of string ``fields`` per object. An unreadable payload yields record 0."""
    return (
        parse_payload_records(
            filter_by_file_type(payloads, feeds, JSON), feeds, fields, form
        )
        .where("_record_no IS NOT NULL OR NOT _payload.readable")
        .selectExpr(
            "_payload_id AS payload_id",
            "coalesce(_record_no, 0) AS record_no",
            "_payload.readable",
            *map(quoted, fields),
        )
    )


def scan_csv(
    spark: SparkSession, data_dir: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return the CSV payload records as untrimmed strings, flagging lines with too few values."""
    return csv_records(
        *_read_payloads_and_feeds(spark, data_dir), form=PayloadFormat(dialect)
    )


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload records as strings, flagging unreadable payloads."""
    return json_records(*_read_payloads_and_feeds(spark, data_dir))


def scan_csv_quoted(
    spark: SparkSession, data_dir: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return every CSV value, unquoted, by line and column, including headers and extra columns.

    No field list is required, so the output shows what a feed actually sends and which values need quoting.
    """
    payloads, feeds = _read_payloads_and_feeds(spark, data_dir)
    needs_quotes = " OR ".join(
        f"contains(value, {literal(character)})"
        for character in (dialect.separator, dialect.quote)
    )
    return (
        decode_payloads(filter_by_file_type(payloads, feeds, CSV), feeds)
        .selectExpr(
            "payload_id",
            f"posexplode({dialect.lines('text')}) AS (line_index, content)",
        )
        .selectExpr(
            "payload_id",
            "line_index",
            f"posexplode({dialect.values('content')}) AS (column_index, value)",
        )
        .selectExpr(
            "payload_id",
            "line_index + 1 AS line_no",
            "column_index + 1 AS column_no",
            "value",
            f"{needs_quotes} AS needs_quotes",
        )
    )


def scan_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload using its declared charset and count the characters that failed to decode."""
    return decode_payloads(*_read_payloads_and_feeds(spark, data_dir)).selectExpr(
        "payload_id",
        "charset",
        "text AS decoded",
        "bigint(length(text)) AS chars",
        f"bigint(length(text) - length(replace(text, {literal(REPLACEMENT_CHAR)}))) AS replaced",
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys each JSON feed actually sends: whether they are declared and their value types."""
    payloads, feeds = _read_payloads_and_feeds(spark, data_dir)
    return (
        decode_payloads(filter_by_file_type(payloads, feeds, JSON), feeds)
        .selectExpr("feed_id", f"explode({json.parse_objects('text')}) AS obj")
        .selectExpr("feed_id", "obj", f"explode({json.keys('obj')}) AS field_name")
        .selectExpr(
            "feed_id",
            "field_name",
            f"{json.get_member('obj', 'field_name')} AS value",
            f"{json.scalar_text('value')} AS text",
        )
        .groupBy("feed_id", "field_name")
        .agg(
            *to_aliased_columns(
                objects="count(*)",
                nulls="count_if(value IS NULL)",
                integers=f"count({to_integer('text')})",
                numbers=f"count({to_number('text')})",
            )
        )
        .join(feeds, "feed_id")
        .selectExpr(
            "feed_id",
            "field_name",
            f"array_contains({FIELD_NAMES}, field_name) AS listed",
            "objects",
            "nulls",
            "integers",
            "numbers",
        )
    )


def _read_payloads_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "payloads"), read_table(spark, data_dir, "feeds")

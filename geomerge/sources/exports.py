"""Parallel reader for CSV and JSON files that are too large to be a single payload.

Each file is split into byte ranges and read twice. The first pass summarizes each range in one row. Running totals over
these rows give each range its first record number and, for JSON, its initial nesting depth and whether it starts inside
a string. The second pass then extracts and numbers the records without shuffling them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geomerge.functions import json
from geomerge.functions.charsets import get_codec_name, is_single_byte
from geomerge.functions.csv import CsvDialect
from geomerge.functions.sql import Sql, let, literal_array, evaluate_once, quoted
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.partitions import get_shuffle_partitions
from geomerge.plans.windows import with_row_number
from geomerge.sources.byte_ranges import CODE_UNIT_DTYPES, ByteRange
from geomerge.sources.file_tree import list_files, resolve_filesystem, get_glob_root
from geomerge.sources.payloads import CSV, JSON

MAX_RECORD_BYTES = 64 * 2**20
"""Larger records are rejected without being parsed, since a missing quote can turn the rest of a file into one record."""

_SMALL_RANGE = 2**18
_LARGE_RANGE = 2**23
_BYTES_PER_TASK = 2**26
_UNICODE_ENCODINGS = ("utf-8", "utf-16", "utf-32", *CODE_UNIT_DTYPES)
_RANGE_FIELDS = {
    "export": pa.int32(),
    "path": pa.string(),
    "size": pa.int64(),
    "upload_id": pa.int64(),
    "start": pa.int64(),
}
_NESTING_STATS_TYPE = pa.struct(
    {"climb": pa.int64(), "lowest": pa.int64(), "commas": pa.list_(pa.int64())}
)
_RANGE_SUMMARY_SCHEMA = pa.schema(
    _RANGE_FIELDS
    | {
        "lines": pa.int64(),
        "quotes": pa.int64(),
        "cases": pa.list_(_NESTING_STATS_TYPE),
    }
)
_RECORD_SCHEMA = pa.schema(
    {name: _RANGE_FIELDS[name] for name in ("export", "path", "upload_id")}
    | {"record_no": pa.int64(), "text": pa.string()}
)


@dataclass(frozen=True)
class Export:
    """An uncompressed file, or a folder of such files, each containing CSV lines or one JSON array of objects.

    :raises ValueError: if the charset is not splittable, meaning record boundaries cannot be found from nearby bytes.
    """

    path: str
    file_type: str
    fields: Sequence[str]
    charset: str = "UTF-8"
    has_header: bool = False
    dialect: CsvDialect = CsvDialect()

    def __post_init__(self) -> None:
        if self.file_type not in (CSV, JSON):
            raise ValueError(f"unknown file type {self.file_type!r}")
        codec = get_codec_name(self.charset)
        has_ascii_separators = "\n".encode(codec) == b"\n" and (
            self.file_type == CSV or is_single_byte(codec)
        )
        if codec not in _UNICODE_ENCODINGS and not has_ascii_separators:
            raise ValueError(
                f"{self.file_type} in {self.charset} cannot be split into ranges"
            )

    def values(self, text: Sql, field_names: Sequence[str]) -> Sql:
        """Return a SQL array of a record's values for ``field_names``, or null if the record is malformed."""
        if self.file_type == CSV:
            parsed_values = self.dialect.values(text)
        else:
            members = f"transform({literal_array(self.fields)}, name -> {json.get_member('obj', 'name')})"
            scalars = f"transform({members}, value -> {json.scalar_text('value')})"
            parsed_values = let(
                "obj",
                f"if({json.has_object_root(text)}, get({json.parse_objects(text)}, 0), NULL)",
                scalars,
            )
        field_exprs = {
            name: f"listed[{index}]" for index, name in enumerate(self.fields)
        }
        selected_values = (
            f"array({', '.join(field_exprs.get(name, 'NULL') for name in field_names)})"
        )
        return let(
            "listed",
            parsed_values,
            f"if(size(array_compact(listed)) >= {len(self.fields)}, {selected_values}, NULL)",
        )


def read_exports(
    spark: SparkSession,
    exports: Sequence[Export],
    first_id: int = 1,
    range_bytes: int | None = None,
    longest_record: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read text records for ``load_uploads`` or ``load_records``. The result is independent of how files are split.

    Each file is one upload. Uploads are numbered from ``first_id``, ordered by export, modification time and path.
    A record is not ``readable`` if it is a line with too few values, an element that is not an object with a scalar
    for every field, or the end of a truncated array. Its fields are then null, so that a load rejects it.

    :param range_bytes: the split size. By default, derived from the input size and ``spark.sql.files.maxPartitionBytes``.
    :return: ``file``, ``upload_id``, ``seq`` (a struct of the upload ID and record number), ``readable`` and
        all fields.
    """
    listings = run_concurrently(
        spark, [partial(list_files, spark, export.path) for export in exports]
    )
    listing_df = reduce(
        DataFrame.union,
        (df.selectExpr("*", f"{i} AS export") for i, df in enumerate(listings)),
    )
    files = materialize_with_stats(
        with_row_number(listing_df, ["export", "modified_us", "path"], "turn"),
        bytes="coalesce(sum(size), 0)",
    )
    num_tasks = max(
        get_shuffle_partitions(listing_df),
        math.ceil(files.figures["bytes"] / _BYTES_PER_TASK),
    )
    if range_bytes is None:
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        range_bytes = min(
            max(files.figures["bytes"] // (4 * num_tasks), _SMALL_RANGE),
            _LARGE_RANGE,
            max_partition_bytes,
        )
    if range_bytes < 1:
        raise ValueError(f"a range must hold at least one byte, got {range_bytes}")
    sources = [
        (get_glob_root(spark, export.path), get_codec_name(export.charset))
        for export in exports
    ]
    is_csv = [export.file_type == CSV for export in exports]
    has_header = [export.file_type == CSV and export.has_header for export in exports]

    def map_ranges(
        ranges_df: DataFrame,
        func: Callable[[ByteRange, dict], pa.RecordBatch],
        schema: pa.Schema,
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                root, codec = sources[row["export"]]
                with resolve_filesystem(root)[0].open_input_file(row["path"]) as file:
                    if file.size() != row["size"]:
                        raise OSError(f"{row['path']} changed while it was read")
                    yield func(
                        ByteRange.of(
                            file,
                            codec,
                            row["start"],
                            row["start"] + range_bytes,
                            longest_record,
                        ),
                        row,
                    )

        round_robin_id = F.expr(
            f"int(pmod(upload_id + start DIV {range_bytes}, {num_tasks}))"
        )
        return ranges_df.repartitionById(num_tasks, round_robin_id).mapInArrow(
            process_partition, from_arrow_schema(schema)
        )

    def summarize_range(byte_range: ByteRange, row: dict) -> pa.RecordBatch:
        summary = (
            {"lines": byte_range.count_lines()}
            if is_csv[row["export"]]
            else byte_range.json_outline()
        )
        return pa.RecordBatch.from_pylist([row | summary], _RANGE_SUMMARY_SCHEMA)

    def extract_records(byte_range: ByteRange, row: dict) -> pa.RecordBatch:
        texts = (
            byte_range.lines()
            if is_csv[row["export"]]
            else byte_range.json_elements(row["in_string"], row["depth"])
        )
        record_numbers = (
            np.arange(len(texts)) + row["earlier"] + 1 - has_header[row["export"]]
        )
        metadata_cols = [
            pa.repeat(pa.scalar(row[name], _RANGE_FIELDS[name]), len(texts))
            for name in _RECORD_SCHEMA.names[:3]
        ]
        return pa.record_batch(
            [*metadata_cols, record_numbers, texts], schema=_RECORD_SCHEMA
        )

    start_offsets = f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start"
    ranges_df = files.df.where("size > 0").selectExpr(
        "export", "path", "size", f"{first_id}L + turn AS upload_id", start_offsets
    )
    records_df = map_ranges(
        materialize(
            _with_initial_parser_state(
                map_ranges(ranges_df, summarize_range, _RANGE_SUMMARY_SCHEMA)
            )
        ),
        extract_records,
        _RECORD_SCHEMA,
    )

    field_names = list(
        dict.fromkeys(name for export in exports for name in export.fields)
    )
    when_clauses = " ".join(
        f"WHEN {i} THEN {export.values('text', field_names)}"
        for i, export in enumerate(exports)
    )
    parsed_df = records_df.where("record_no > 0").selectExpr(
        "*", evaluate_once(row=f"CASE export {when_clauses} END")
    )
    return parsed_df.selectExpr(
        "path AS file",
        "upload_id",
        "struct(upload_id AS id, record_no) AS seq",
        "row IS NOT NULL AS readable",
        *(f"row[{index}] AS {quoted(name)}" for index, name in enumerate(field_names)),
    )


def read_large_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    dialect: CsvDialect = CsvDialect(),
    charset: str = "UTF-8",
    has_header: bool = False,
    first_id: int = 1,
) -> DataFrame:
    """Read a single CSV export with ``read_exports``."""
    return read_exports(
        spark, [Export(path, CSV, fields, charset, has_header, dialect)], first_id
    )


def _with_initial_parser_state(summaries_df: DataFrame) -> DataFrame:
    """Add ``in_string``, ``depth`` and the ``earlier`` record count to each range. A terabyte has about 130,000 ranges."""

    def sum_preceding(value: Sql) -> Sql:
        window_spec = "PARTITION BY upload_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({value}) OVER ({window_spec}), 0)"

    element_count = "coalesce(get(actual.commas, int(1 - depth - actual.lowest)), 0) + int(start = 0)"
    return (
        summaries_df.selectExpr("*", f"{sum_preceding('quotes')} % 2 = 1 AS in_string")
        .selectExpr("*", "cases[int(in_string)] AS actual")
        .selectExpr("*", f"{sum_preceding('actual.climb')} AS depth")
        .selectExpr(
            *_RANGE_FIELDS,
            "in_string",
            "depth",
            f"{sum_preceding(f'coalesce(lines, {element_count})')} AS earlier",
        )
    )

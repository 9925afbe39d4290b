"""Write pages as WARC files, read WARC records, and assemble the records into captures.

Executors open the files directly through pyarrow, so the archive directory must be on a filesystem that every
executor can access through it: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geomerge.files import Folder
from geomerge.llm import warc_format
from geomerge.llm.tasks import BATCH_BYTES, column, ship_package
from geomerge.plans.checkpoints import materialize, watch
from geomerge.plans.joins import lookup
from geomerge.sources.file_tree import resolve_filesystem

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
"""Schema of a parsed record. ``payload_bytes`` and ``payload_digest`` are computed from the payload, not the header."""

_CONTENT_RECORD_TYPES = ("response", "resource")
_CAPTURE_RECORD_TYPES = (*_CONTENT_RECORD_TYPES, "revisit")
_HEADER_BYTES = 512


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    revisit_from_bytes: int | None = 0,
    file_bytes: int = 2**30,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write a request, a response and a metadata record (holding the page id) per page, and return the files written.

    Identical payloads are deduplicated: the page with the lowest id is written as the response, and the others as
    revisits of it. Null HTML is treated as empty, a null URL becomes ``about:blank``, and a null id is omitted from
    the metadata and sorts last. Record ids are derived from the content, so duplicate rows form a single capture.
    Empty input writes no files, and extra columns are ignored. Each file is renamed to its final name only once it
    is complete, and task retries are idempotent.

    :param path: output directory, which must not already contain archives.
    :param captured_at: timestamp for all records. Defaults to the current time.
    :param revisit_from_bytes: minimum payload size for deduplication. Smaller payloads are always written in full.
        ``None`` disables deduplication.
    :param file_bytes: file size at which a task rolls over to a new file.
    """
    folder = Folder(pages.sparkSession, path).create()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4().hex[:12]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, directory = resolve_filesystem(folder)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        captures = (_serialize_capture(page, date, compression_level) for page in rows)
        for file_index, first_capture in zip(count(), captures):
            file_name = f"pages-{run_id}-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            temp_path = f"{directory}/.{file_name}.{uuid.uuid4().hex}"
            num_captures = 0
            num_bytes = 0
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as file:
                for capture in chain([first_capture], captures):
                    num_captures, num_bytes = num_captures + 1, num_bytes + file.write(
                        capture
                    )
                    if num_bytes >= file_bytes:
                        break
            filesystem.move(temp_path, f"{directory}/{file_name}")
            yield pa.record_batch(
                {
                    "file": [f"{folder}/{file_name}"],
                    "captures": [num_captures],
                    "bytes": [num_bytes],
                }
            )

    hashed_pages = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        F.coalesce(column(url_column).cast("string"), F.lit("about:blank")).alias(
            "url"
        ),
        F.coalesce(column(html_column).cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    is_large = (
        F.lit(False)
        if revisit_from_bytes is None
        else F.length("payload") >= revisit_from_bytes
    )
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("has_no_id"), "page_id", "url")
    ).alias("original")
    originals = (
        hashed_pages.where(is_large)
        .groupBy("content")
        .agg(first_page, F.count("*").alias("copies"))
    )
    with_originals = lookup(
        hashed_pages, originals.where("copies > 1"), ["content"], counts="copies"
    )

    ship_package(pages.sparkSession)
    sorted_pages = with_originals.sortWithinPartitions("page_id", "url", "content")
    return materialize(
        sorted_pages.mapInArrow(
            write_partition, "file string, captures bigint, bytes bigint"
        )
    )


def read_records(
    spark: SparkSession, path: str, *, with_payload: bool = True
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Each file is streamed by a single task. A corrupt file yields its records up to the point of corruption, followed
    by one row with only ``file`` and ``error`` set.

    :param with_payload: if false, ``payload`` is null, but its size and digest are still computed.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            _read_archive_rows(file, with_payload) for file in files
        ):
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    ship_package(spark)
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return listing.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame, *, allow_damage: bool = False) -> DataFrame:
    """Group records into captures by joining on their ``WARC-Concurrent-To`` ids, across files.

    Returns one row per response, resource or revisit record, with ``capture_id`` (its record id), ``target_uri``,
    ``date``, the record itself as ``response``, its ``request``, and its ``metadata`` records sorted by id. A record
    belongs to a capture if either references the other or, failing that, if both reference the same third record.
    If several captures or requests match, the one with the lowest id is used.

    An unmatched request or metadata record forms a capture with no response, keyed by the lowest of its own id and
    the ids it references. Records are deduplicated by id. Records with no id or of any other type are dropped.
    Extra columns are ignored, and empty input returns no rows. Each capture must fit in a task's memory.

    :param allow_damage: keep the valid records of corrupt files instead of raising.
    :raises CorruptArchiveError: if any row has an ``error`` and ``allow_damage`` is false.
    """
    is_response = F.col("record_type").isin(*_CAPTURE_RECORD_TYPES)
    is_request = F.col("record_type") == "request"
    is_valid = F.col("record_id").isNotNull() & F.col("record_type").isin(
        *_CAPTURE_RECORD_TYPES, "request", "metadata"
    )
    observed, error_stats = watch(
        records.select(RECORD_SCHEMA.names),
        files="count(error)",
        example="min(file || ': ' || error)",
    )
    valid_records = materialize(observed.where(is_valid).drop("error"))
    if error_stats.get["files"] and not allow_damage:
        raise warc_format.CorruptArchiveError(
            "{files} files are damaged, such as {example}".format(**error_stats.get)
        )

    # Match records to captures on ids alone, so the responses and their payloads are shuffled only once.
    join_keys = F.array_prepend(
        F.coalesce("concurrent_to", F.array()), F.col("record_id")
    )
    record_keys = valid_records.select(
        "record_id", "record_type", F.explode(join_keys).alias("handle")
    )
    matches = _match_companions_to_captures(
        record_keys.where(~is_response), record_keys.where(is_response)
    )
    companions = valid_records.where(~is_response).join(matches, "record_id", "left")
    record = F.struct(
        "record_id", *(name for name in valid_records.columns if name != "record_id")
    ).alias("record")
    capture_records = valid_records.where(is_response).select(
        F.col("record_id").alias("capture_id"), "record_type", record
    )
    capture_records = capture_records.union(
        companions.select(
            F.coalesce("found", F.array_min(join_keys)), "record_type", record
        )
    )

    def project_record(*names: str) -> Column:
        return F.struct(
            *(F.col("record")[name].alias(name) for name in ("record_id", *names))
        )

    # Spark cannot compare maps, so collect the metadata fields as arrays of entries.
    metadata_struct = F.struct(
        F.col("record.record_id"), F.map_entries("record.fields").alias("entries")
    )
    response_fields = (
        "record_type",
        "file",
        "refers_to",
        "stated_digest",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assembled = capture_records.groupBy("capture_id").agg(
        F.min(
            F.when(is_request, project_record("target_uri", "date", "http_head"))
        ).alias("request"),
        F.min(
            F.when(
                is_response,
                project_record("target_uri", "date", "http_head", *response_fields),
            )
        ).alias("response"),
        F.sort_array(
            F.collect_set(F.when(~is_response & ~is_request, metadata_struct))
        ).alias("notes"),
    )
    metadata = F.transform(
        "notes",
        lambda x: F.struct(
            x["record_id"].alias("record_id"),
            F.map_from_entries(x["entries"]).alias("fields"),
        ),
    )
    common_columns = [
        F.coalesce(f"response.{name}", f"request.{name}").alias(name)
        for name in ("target_uri", "date")
    ]
    return assembled.select(
        "capture_id", *common_columns, "request", "response", metadata.alias("metadata")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` of the capture that each revisit refers to.

    The column is null for non-revisits and when the referenced capture is missing. All rows and columns are
    preserved, except that an existing ``original`` column is replaced.
    """
    row = F.struct(
        *(column(name) for name in captures.columns if name.lower() != "original")
    ).alias("row")
    keyed_captures = materialize(
        captures.select(F.col("response.refers_to").alias("revisited"), row)
    )
    revisits = keyed_captures.where("revisited IS NOT NULL")
    originals = keyed_captures.selectExpr(
        "row.capture_id AS revisited", "struct(row.response, row.metadata) AS original"
    )
    referenced_originals = originals.join(
        revisits.groupBy("revisited").count(), "revisited"
    )
    resolved = lookup(revisits, referenced_originals, ["revisited"], counts="count")
    return resolved.unionByName(
        keyed_captures.where("revisited IS NULL"), allowMissingColumns=True
    ).select("row.*", "original")


def _match_companions_to_captures(
    companions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Map each request or metadata ``record_id`` to the id of its capture, returned as ``found``.

    The join key ``handle`` is either a record's own id or an id that it references.
    """
    is_reference = F.col("handle") != F.col("record_id")
    candidate = F.struct(
        is_reference.alias("is_foreign"), F.col("record_id").alias("id")
    )
    captures = responses.groupBy("handle").agg(F.min(candidate).alias("capture"))
    link = F.struct(
        (is_reference & F.col("capture.is_foreign")).alias("is_indirect"),
        F.col("capture.id"),
    )
    return (
        lookup(companions, captures, ["handle"], "inner")
        .groupBy("record_id")
        .agg(F.min(link)["id"].alias("found"))
    )


def _make_record_id(kind: str, page_id: int | None, url: str, content_hash: str) -> str:
    digest = hashlib.sha1(f"{kind} {page_id} {content_hash} {url}".encode()).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-5{digest[13:16]}-8{digest[17:20]}-{digest[20:32]}>"


def _serialize_capture(page: dict, date: str, compression_level: int) -> bytes:
    """Serialize a page as compressed request, response (or revisit) and metadata records."""
    page_id = page["page_id"]
    url = page["url"]
    payload = page["payload"]
    content_hash = page["content"]
    uri = warc_format.escape_uri(url)
    original = page["original"] or page
    response_id, original_id = (
        _make_record_id("answer", row["page_id"], row["url"], content_hash)
        for row in (page, original)
    )

    def build_record(
        record_type: str, record_id: str, content_type: str, block: bytes, fields: dict
    ) -> bytes:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return warc_format.compress_record(
            {**header, **fields, "Content-Type": content_type}, block, compression_level
        )

    def build_companion_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        record_id = _make_record_id(record_type, page_id, url, content_hash)
        return build_record(
            record_type,
            record_id,
            content_type,
            block,
            {"WARC-Concurrent-To": response_id},
        )

    host, _, resource = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    record_type, fields = "response", {
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}"
    }
    if response_id == original_id:
        response += payload
    else:
        record_type = "revisit"
        fields["WARC-Profile"], fields["WARC-Refers-To"] = (
            warc_format.IDENTICAL_PAYLOAD_PROFILE,
            original_id,
        )
        fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To-Date"] = (
            warc_format.escape_uri(original["url"]),
            date,
        )
    return (
        build_companion_record("request", "application/http; msgtype=request", request)
        + build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            response,
            fields,
        )
        + build_companion_record(
            "metadata",
            "application/warc-fields",
            warc_format.serialize_fields({"page-id": page_id}),
        )
    )


def _read_archive_rows(file: str, with_payload: bool) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(file)
    with filesystem.open_input_stream(path, compression=None, buffer_size=2**20) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if file.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            for fields, block in warc_format.iter_records(stream):
                yield {"file": file, **_record_to_row(fields, block, with_payload)}
        except (
            warc_format.CorruptArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            yield {"file": file, "error": str(error)}


def _record_to_row(
    fields: dict[str, list[str]], block: bytes, with_payload: bool
) -> dict:
    header = {name: values[0].strip("<>") for name, values in fields.items()}
    row = {
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type"),
        "date": header.get("warc-date"),
        "target_uri": header.get("warc-target-uri"),
        "concurrent_to": [
            value.strip("<>") for value in fields.get("warc-concurrent-to", [])
        ],
        "refers_to": (
            header.get("warc-refers-to")
            if header.get("warc-type") == "revisit"
            else None
        ),
        "stated_digest": header.get("warc-payload-digest"),
    }
    content_type = header.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        row["http_head"], block = warc_format.split_http_message(block)
    elif content_type.startswith("application/warc-fields"):
        row["fields"] = [
            (name, "\n".join(values))
            for name, values in warc_format.parse_fields(block).items()
        ]
    if row["record_type"] in _CONTENT_RECORD_TYPES:
        row["payload_bytes"], row["payload_digest"] = len(
            block
        ), warc_format.payload_digest(block)
    if with_payload and row["record_type"] != "revisit":
        row["payload"] = block
    return row

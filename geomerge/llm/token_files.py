"""Store token ids as Parquet list columns, laid out for reading individual documents or only their lengths.

A dataset is a directory with two tables. ``tokens`` has one file per *shard* (a range of document ids), with one row
per document in ascending id order. ``shards`` records each shard's offset in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomerge.llm.arrays import to_list_array
from geomerge.llm.tasks import (
    estimate_num_partitions,
    ship_package,
    iter_text_batches,
    select_texts,
)
from geomerge.llm.tokenizer import ENCODE_BATCH_BYTES, Vocabulary

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, documents bigint, shard_start bigint, shard_end bigint"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files.

    :param encoding: ``dictionary`` suits vocabularies in no useful order; ``delta`` suits numerically close ids.
    :param row_group_bytes: the size of a row group, the unit that a task reads and that statistics can skip.
    :param page_bytes: with ``page_rows``, limits the size of a page, the unit that the page index can skip.
    :param shard_bytes: upper bound on the average bytes of source text per file.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"
    shard_bytes: int = 512 * 2**20

    def writer_options(self) -> dict[str, str | int]:
        """Return the layout as options for Spark's Parquet writer, which always writes page indexes."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # In format version 2, integers without a dictionary are delta encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a dataset written by :func:`write_token_files`."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the document's offset in the global token stream), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` skip row groups and pages. No token data is read unless ``ids`` is selected.
        """
        return self._placed(
            self._table("tokens", _TOKENS_SCHEMA), self._table("shards", _SHARDS_SCHEMA)
        )

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return the range ``[start, end)`` of the global token stream as ``doc_id``, ``start`` and ``ids``."""
        shards = self._table("shards", _SHARDS_SCHEMA).where(
            (F.col("shard_end") > start) & (F.col("shard_start") < end)
        )
        min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
        docs = self._placed(
            self._table("tokens", _TOKENS_SCHEMA).where(
                F.col("shard").between(min_shard, max_shard)
            ),
            shards,
        )
        docs = docs.where(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        # Find the matching documents from their lengths alone, then push a doc_id range down to the page index.
        min_doc_id, max_doc_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        in_range = (
            F.col("doc_id").between(min_doc_id, max_doc_id) | F.col("doc_id").isNull()
        ) & (slice_length > 0)
        return docs.where(in_range).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    @staticmethod
    def _placed(tokens: DataFrame, shards: DataFrame) -> DataFrame:
        # The shards table has one small row per file, so it is safe to broadcast.
        start = F.col("shard_start") + F.col("start_in_shard")
        return tokens.join(F.broadcast(shards), "shard").select(
            "doc_id", start.alias("start"), "n_tokens", "ids"
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    end_id: int | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
    shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenFiles:
    """Tokenize full texts, append ``end_id`` to each, and write them to a new directory in document id order.

    Null text is treated as empty. Every row is written, including duplicates. Null ids sort first, and equal ids are
    ordered by a hash of their text. Empty input produces an empty dataset. Other columns are ignored.
    A task needs memory of some tens of times the size of the largest text.

    :param shards: the number of files. By default it is derived from the measured text size and
        ``layout.shard_bytes``, with at least one file per shuffle partition.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, id_column, text_column)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in iter_text_batches(batches, ENCODE_BATCH_BYTES):
            ids, offsets = vocabulary.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    ship_package(spark)
    # Sort before encoding so that the range partitioner's sampling pass does not encode the texts a second time.
    # Salting with the text hash and input partition id lets a skewed id, or even a duplicated row, span several shards.
    sorted_texts = (
        texts.withColumns(
            {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(
            shards or estimate_num_partitions(texts, layout.shard_bytes),
            "doc_id",
            "content",
            "origin",
        )
        .sortWithinPartitions("doc_id", "content")
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
    )
    sorted_texts.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    shard_totals = tokens.groupBy("shard").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("n_tokens")
    )
    shard_end = F.sum("n_tokens").over(Window.orderBy("shard"))
    shard_offsets = shard_totals.select(
        "shard",
        "documents",
        (shard_end - F.col("n_tokens")).alias("shard_start"),
        shard_end.alias("shard_end"),
    )
    shard_offsets.write.parquet(f"{path}/shards")
    return TokenFiles(spark, path)

"""Token counting with a persistent cache, so that each text is encoded only once per tokenizer.

The cache is an append-only Parquet table of ``content`` (the SHA-256 of the normalised text) and ``n_tokens``,
partitioned by tokenizer version.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomerge.files import Folder
from geomerge.llm.tasks import ship_package, iter_text_batches, select_texts
from geomerge.llm.tokenizer import ENCODE_BATCH_BYTES, Vocabulary
from geomerge.plans.checkpoints import (
    Measured,
    fits_broadcast,
    materialize,
    materialize_with_stats,
)
from geomerge.plans.joins import lookup

_CACHE_SCHEMA = "content binary, n_tokens bigint"


@dataclass(frozen=True)
class TokenCounts:
    """The result of :func:`count_tokens`.

    :param documents: one row per input row: ``doc_id``, ``n_bytes`` (UTF-8, before normalising), ``n_tokens`` and
        ``cached``, which is true if an earlier run had already counted the text.
    :param encoded: the number of distinct texts that missed the cache and were encoded.
    """

    documents: DataFrame
    encoded: int


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_path: str,
    *,
    normalise: Callable[[Column], Column] = lambda text: text,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenCounts:
    """Count the tokens in each full text, encoding only distinct cache misses and appending them to the cache.

    Null text is treated as empty and has no tokens. Duplicate rows and null ids are counted like any other row, and
    empty input produces no rows. Other columns are ignored. Concurrent runs may cache a text twice, which is harmless.
    A task needs memory of some tens of times the size of the largest text.

    :param normalise: applied before both hashing and counting, for texts that will be normalised for training. By
        default only nulls are replaced, since a byte-level tokenizer is sensitive to every difference.
    """
    spark = docs.sparkSession
    partition_path = Folder(
        spark, f"{cache_path}/tokenizer={vocabulary.version}"
    ).create()
    normalised = F.coalesce(normalise(F.col("text")), F.lit(""))
    texts = select_texts(docs, id_column, text_column).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.unhex(F.sha2(normalised, 256)).alias("content"),
        normalised.alias("text"),
    )
    digests = materialize_with_stats(texts.drop("text"))
    lookup_keys = digests.part("content")

    def with_cached_count(df: DataFrame) -> DataFrame:
        cache_df = spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)
        if fits_broadcast(spark, lookup_keys.size_bytes):
            # Prefilter with a broadcast semi join to avoid shuffling a large cache for a few documents.
            cache_df = cache_df.join(lookup_keys.join_side, "content", "left_semi")
        return df.join(
            cache_df.groupBy("content").agg(F.min("n_tokens").alias("n_tokens")),
            "content",
            "left",
        )

    docs_by_content = (
        digests.df.groupBy("content", "doc_id")
        .agg(F.count("*").alias("rows"))
        .groupBy("content")
    )
    distinct_contents = docs_by_content.agg(
        F.min(F.struct("rows", "doc_id")).alias("holder"), F.sum("rows").alias("copies")
    )
    content_counts = materialize(
        with_cached_count(distinct_contents).withColumn(
            "cached", F.col("n_tokens").isNotNull()
        )
    )
    uncached = content_counts.where("NOT cached").selectExpr(
        "content AS missed", "holder.doc_id AS holder_id", "holder.rows"
    )
    misses = materialize_with_stats(uncached, repeated="count_if(rows > 1)")
    if misses.rows:

        def count_partition_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches, ENCODE_BATCH_BYTES):
                _, offsets = vocabulary.encode(batch["text"])
                yield pa.record_batch(
                    {"content": batch["content"], "n_tokens": np.diff(offsets)}
                )

        ship_package(spark)
        new_entries = _deduplicate_cache_misses(texts, misses).mapInArrow(
            count_partition_tokens, _CACHE_SCHEMA
        )
        new_entries.hint("rebalance", "content").write.mode("append").parquet(
            partition_path
        )
        content_counts = with_cached_count(content_counts.drop("n_tokens"))

    doc_counts = lookup(
        digests.df, content_counts.drop("holder"), ["content"], counts="copies"
    )
    return TokenCounts(
        doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached"), misses.rows
    )


def _deduplicate_cache_misses(texts: DataFrame, misses: Measured) -> DataFrame:
    """Return one ``content`` and ``text`` row per cache miss.

    ``distinct`` is only applied to texts that do not occur exactly once under any id.
    """

    def select_representatives(predicate: str) -> DataFrame:
        # Including the id in the join key spreads the copies of one text across tasks, which avoids skew.
        join_condition = (F.col("content") == F.col("missed")) & F.col(
            "doc_id"
        ).eqNullSafe(F.col("holder_id"))
        miss_keys = misses.part("missed", "holder_id", where=predicate)
        return texts.join(miss_keys.join_side, join_condition, "left_semi").select(
            "content", "text"
        )

    return (
        select_representatives("rows = 1").union(
            select_representatives("rows > 1").distinct()
        )
        if misses.figures["repeated"]
        else select_representatives("rows = 1")
    )

"""Find passages that are exact or near duplicates of text in an earlier document.

Tokens are word shingles, and a *passage* is any ``min_words`` consecutive words.

1. For each of several hash functions, compact windows group a text's passages by min-hash.
2. Each window is paired with the first window in the corpus that has the same min-hash. A passage shared by a million
   documents therefore produces a million pairs rather than a quadratic number.
3. An interval join finds the passages for which enough hash functions point to the same passage of one document.
4. That source passage is fetched, and the similarity of the pair is verified on their shingles. Sources are fetched
   in fixed-size *pages*, each read once regardless of how many documents repeat it.
5. This resolves most duplicates, but not those whose min-hashes first occur in a different context. All passages that
   share enough min-hashes with any other documents therefore go through an exact similarity join, see
   :mod:`geomerge.llm.passage_join`. Verified exact copies are excluded, since their first occurrence represents them.

Every exact duplicate is found, and every reported match is verified. A near duplicate is missed only if it, or its
source, has fewer than ``votes`` min-hashes that also occur in another document.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geomerge.functions.sql import quoted
from geomerge.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
    iter_slices_by_weight,
)
from geomerge.llm.compact_windows import (
    MAX_LENGTH,
    compute_compact_windows,
    find_covered_intervals,
)
from geomerge.llm.passage_join import OPEN, SOURCE, PassageJoin
from geomerge.llm.postings import PostingSpec
from geomerge.llm.spans import replace_spans
from geomerge.llm.tasks import (
    Blocks,
    column,
    materialize_and_clean_shuffles,
    iter_text_slices,
    select_texts,
)
from geomerge.llm.words import Words, positional_hash_multipliers
from geomerge.plans.joins import cell_join, lookup

# A window's node (the position of its min-hash token) and the distances back to its first and last passage starts.
_WINDOW_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("node", np.int32),
        ("to_first", np.uint16),
        ("to_last", np.uint16),
    ]
)
_CANDIDATE_SCHEMA = "doc_id bigint, first bigint, last bigint, source_doc_id bigint, source_first bigint"
_PAGE_SCHEMA = pa.schema(
    {"source_doc_id": pa.int64(), "page": pa.int64(), "tokens": pa.binary()}
)
_STARTS_PER_PAGE = 128
_MATCH_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (
            "doc_id",
            "first_word",
            "end_word",
            "start",
            "end",
            "source_doc_id",
        )
    }
    | {"similarity": pa.float64(), "text": pa.string(), "roles": pa.binary()}
)
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings that define a repeated passage and control recall for near duplicates.

    :param threshold: the minimum Jaccard similarity between the shingle sets of two passages.
    :param hashes: the number of hash functions.
    :param votes: how many of a passage's min-hashes must occur in other documents for it to be compared.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    hashes: int = 8
    votes: int = 3

    def __post_init__(self):
        if not (self.shingle_words >= 1 and 1 <= self.tokens <= MAX_LENGTH):
            raise ValueError(f"a passage must have between 1 and {MAX_LENGTH} shingles")
        if not (1 <= self.votes <= self.hashes and 0 < self.threshold <= 1):
            raise ValueError(
                "votes must be between 1 and hashes, and threshold above 0 and at most 1"
            )

    @property
    def tokens(self) -> int:
        """The number of shingles in one passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame,
    config: PassageSearchConfig = PassageSearchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the spans anywhere in each text that duplicate a document with a lower id. First occurrences are omitted.

    Returns one row per span, with adjacent or overlapping passages merged: ``doc_id``; ``start`` and the exclusive
    ``end`` in code points; ``first_word`` and ``n_words``; ``source_doc_id``, the lowest document id the span was
    verified against; and ``similarity``, the minimum verified similarity among its passages.

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts, texts shorter than a passage and empty
    input produce no rows. Repeats within a single document are not reported. Rows with a null id are dropped, and
    rows that share an id are deduplicated by keeping the maximum text. Other columns are ignored. A task needs
    memory of several tens of times the size of a text.
    """
    texts = select_texts(docs, id_column, text_column).where("doc_id IS NOT NULL")
    blocks = Blocks.sized_for(texts)
    window_spec = PostingSpec(
        _WINDOW_DTYPE,
        lambda batch: _extract_windows(batch, config),
        blocks,
        counted=False,
    )

    def join_intervals(packed: pa.Table) -> pa.Table:
        return _find_candidates(window_spec.unpack(packed), config)

    candidates = materialize_and_clean_shuffles(
        window_spec.shared(texts).applyInArrow(join_intervals, _CANDIDATE_SCHEMA)
    )
    paged_candidates = _split_by_source_page(candidates)
    requests = (
        paged_candidates.where("source_doc_id IS NOT NULL")
        .select("source_doc_id", "page")
        .distinct()
    )

    def fetch_pages(block: pa.Table, block_requests: pa.Table) -> pa.Table:
        return _build_source_pages(block, block_requests, config)

    def verify_block(block: pa.Table, block_candidates: pa.Table) -> pa.Table:
        return _verify_candidates(block, block_candidates, config)

    # Both steps reuse this grouping, so Spark shuffles the texts only once.
    grouped_texts = blocks.group(texts, "doc_id")
    pages = grouped_texts.cogroup(blocks.group(requests, "source_doc_id")).applyInArrow(
        fetch_pages, from_arrow_schema(_PAGE_SCHEMA)
    )
    grouped_candidates = blocks.group(
        _with_source_tokens(paged_candidates, pages, config), "doc_id"
    )
    results = materialize_and_clean_shuffles(
        grouped_texts.cogroup(grouped_candidates).applyInArrow(
            verify_block, from_arrow_schema(_MATCH_SCHEMA)
        )
    )

    excerpts = results.where("text IS NOT NULL").select(
        "doc_id", "first_word", "start", "text", "roles"
    )
    remaining_matches = PassageJoin(
        config.shingle_words, config.tokens, config.threshold
    ).earliest_sources(excerpts)
    return _merge_overlapping_matches(
        results.where("text IS NULL")
        .drop("text", "roles")
        .unionByName(remaining_matches)
    )


def remove_passages(
    docs: DataFrame,
    passages: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from the texts, keeping all rows and columns.

    Among rows that share an id, only those with the maximum text are modified, since that text was the one searched.
    """
    texts = select_texts(docs, id_column, text_column)
    duplicate_id_texts = lookup(
        texts,
        texts.groupBy("doc_id").count().where("count > 1"),
        ["doc_id"],
        "left_semi",
        counts="count",
    )
    searched_hashes = duplicate_id_texts.groupBy("doc_id").agg(
        F.xxhash64(F.max("text")).alias("content")
    )
    spans = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    row = F.struct(*map(column, docs.columns)).alias("row")
    text = F.col("row")[text_column]
    rows = docs.select(column(id_column).cast("bigint").alias("doc_id"), row)
    applicable_spans = F.when(
        F.col("content").isNull() | (F.col("content") == F.xxhash64(text)),
        F.col("spans"),
    )
    cleaned_row = F.col("row").withField(
        quoted(text_column), replace_spans(text, applicable_spans, "")
    )
    with_spans = lookup(rows, spans.join(searched_hashes, "doc_id", "left"), ["doc_id"])
    return with_spans.select(cleaned_row.alias("row")).select("row.*")


def _extract_windows(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and compact windows of a batch. Each key combines the hash function and the node's token."""
    words = Words.of(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    tokens = words.shingles(config.shingle_words)
    tail_lengths = np.minimum(words.counts, config.min_words - 1)
    is_start = np.ones(len(tokens), bool)
    is_start[concat_ranges(words.offsets[1:] - tail_lengths, tail_lengths)] = False

    multipliers = positional_hash_multipliers(config.hashes)
    windows_by_hash = [
        compute_compact_windows(tokens, is_start, config.tokens, multiplier)
        for multiplier in multipliers
    ]
    keys = np.concatenate(
        [
            splitmix64(tokens[nodes] + multiplier)
            for (nodes, _, _), multiplier in zip(windows_by_hash, multipliers)
        ]
    )
    nodes, firsts, lasts = map(np.concatenate, zip(*windows_by_hash))
    order = np.argsort(nodes, kind="stable")
    nodes = nodes[order]
    doc_indices = np.searchsorted(words.offsets, nodes, "right") - 1
    windows = np.empty(len(nodes), _WINDOW_DTYPE)
    windows["doc_id"], windows["node"] = (
        doc_ids[doc_indices],
        nodes - words.offsets[doc_indices],
    )
    windows["to_first"], windows["to_last"] = (
        nodes - firsts[order],
        nodes - lasts[order],
    )
    return keys[order], windows


def _find_candidates(pairs: np.ndarray, config: PassageSearchConfig) -> pa.Table:
    """Find the ranges of passage starts that enough hash functions align with a single source.

    Also returns, with a null source, every range that shares enough min-hashes with any other documents.
    """
    target, source = pairs["own"], pairs["first"]
    doc_ids = target["doc_id"]
    source_ids = source["doc_id"]
    nodes = target["node"].astype(np.int64)
    shifts = source["node"] - nodes
    # A pair of windows votes for the passages that start at the same offset before both nodes.
    firsts = nodes - np.minimum(target["to_first"], source["to_first"])
    lasts = nodes - np.maximum(target["to_last"], source["to_last"])
    vote_rows = np.flatnonzero((source_ids < doc_ids) & (firsts <= lasts))
    alignment_keys = [shifts[vote_rows], source_ids[vote_rows], doc_ids[vote_rows]]
    rows, first, last = find_covered_intervals(
        alignment_keys, firsts[vote_rows], lasts[vote_rows], config.votes
    )
    rows = vote_rows[rows]
    paired = {"doc_id": doc_ids[rows], "first": first, "last": last}
    paired |= {"source_doc_id": source_ids[rows], "source_first": first + shifts[rows]}

    rows, first, last = find_covered_intervals(
        [doc_ids], nodes - target["to_first"], nodes - target["to_last"], config.votes
    )
    shared = {"doc_id": doc_ids[rows], "first": first, "last": last}
    return pa.concat_tables(
        [pa.table(paired), pa.table(shared)], promote_options="default"
    )


def _iter_chunks_with_words(
    block: pa.Table, rows: pa.Table, id_column: str
) -> Iterator[tuple[pa.Table, Words, np.ndarray]]:
    """Yield chunks of ``rows`` with the tokenized texts that ``id_column`` references and each row's text index."""
    referenced = block.filter(
        pc.is_in(block["doc_id"], rows[id_column].combine_chunks())
    )
    referenced = referenced.sort_by([("doc_id", "ascending"), ("text", "descending")])
    ids, max_text_rows = np.unique(referenced["doc_id"].to_numpy(), return_index=True)
    texts = referenced["text"].take(max_text_rows).combine_chunks()
    rows = rows.sort_by(id_column)
    doc_indices = np.searchsorted(ids, rows[id_column].to_numpy())
    for chunk in iter_text_slices(texts):
        low, high = np.searchsorted(doc_indices, [chunk.start, chunk.stop])
        yield rows[low:high], Words.of(texts[chunk]), doc_indices[
            low:high
        ] - chunk.start


def _split_by_source_page(candidates: DataFrame) -> DataFrame:
    """Split candidates at source ``page`` boundaries, adding the number of passage ``starts`` in each piece."""
    pages = f"sequence(source_first DIV {_STARTS_PER_PAGE}, (source_first + last - first) DIV {_STARTS_PER_PAGE})"
    low = f"greatest(first, page * {_STARTS_PER_PAGE} - shift)"
    high = f"least(last, (page + 1) * {_STARTS_PER_PAGE} - 1 - shift)"
    return candidates.selectExpr(
        "*", "source_first - first AS shift", f"explode_outer({pages}) AS page"
    ).selectExpr(
        "doc_id",
        "source_doc_id",
        "page",
        "shift",
        f"{low} AS first",
        f"{high} - {low} + 1 AS starts",
    )


def _build_source_pages(
    block: pa.Table, requests: pa.Table, config: PassageSearchConfig
) -> pa.Table:
    """Pack the tokens of the passages that start on each requested page.

    Tokens are truncated to 32 bits, which is enough to distinguish the tokens of two passages.
    """
    pages = [_PAGE_SCHEMA.empty_table()]
    for rows, words, doc_indices in _iter_chunks_with_words(
        block, requests, "source_doc_id"
    ):
        page_starts = rows["page"].to_numpy() * _STARTS_PER_PAGE
        remaining = words.counts[doc_indices] - config.shingle_words + 1 - page_starts
        lengths = np.clip(remaining, 0, _STARTS_PER_PAGE + config.tokens - 1)
        tokens = words.shingles(config.shingle_words)[
            concat_ranges(words.offsets[doc_indices] + page_starts, lengths)
        ]
        packed = to_binary_array(
            tokens.astype(np.uint32), 4 * lengths_to_offsets(lengths)
        )
        pages.append(
            pa.table([rows["source_doc_id"], rows["page"], packed], _PAGE_SCHEMA)
        )
    return pa.concat_tables(pages)


def _with_source_tokens(
    candidates: DataFrame, pages: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Add each candidate's slice of its source page as ``tokens``. Hot pages are replicated across tasks."""
    join_key = "xxhash64(source_doc_id, page)"
    sources = pages.selectExpr(f"{join_key} AS _other_cell", "struct(*) AS source")
    join_conditions = ["source_doc_id = source.source_doc_id", "page = source.page"]
    joined = cell_join(
        candidates.selectExpr("*", f"{join_key} AS _cell"),
        sources,
        join_conditions,
        "left",
        right_bytes=sys.maxsize,
    )
    substring_args = f"4 * ((first + shift) % {_STARTS_PER_PAGE}) + 1, 4 * (starts + {config.tokens} - 1)"
    return joined.selectExpr(
        *candidates.columns, f"substring(source.tokens, {substring_args}) AS tokens"
    )


def _verify_candidates(
    block: pa.Table, candidates: pa.Table, config: PassageSearchConfig
) -> pa.Table:
    """Return the runs of passages that match their source, plus excerpts for the exact similarity join.

    The excerpts cover the passages that may still have a source or be the source of another passage.
    """
    results = [_MATCH_SCHEMA.empty_table()]
    for rows, words, doc_indices in _iter_chunks_with_words(
        block, candidates, "doc_id"
    ):
        tokens, doc_ids = (
            words.shingles(config.shingle_words),
            rows["doc_id"].to_numpy(),
        )
        firsts = words.offsets[doc_indices] + rows["first"].to_numpy()
        counts = rows["starts"].to_numpy()
        source_bytes, offsets = flatten_binary_array(rows["tokens"].combine_chunks())
        # A candidate can extend past the end of its texts if it came from another row with the same id.
        in_bounds = (
            firsts + counts - 1 + config.min_words <= words.offsets[doc_indices + 1]
        )

        def build_spans(
            row_indices: np.ndarray,
            first: np.ndarray,
            last: np.ndarray,
            **extra_columns: pa.Array,
        ) -> pa.Table:
            doc_offset = words.offsets[doc_indices[row_indices]]
            end_word = last + config.min_words
            start, end = words.code_points(first, end_word - 1)
            bounds = {
                "first_word": first - doc_offset,
                "end_word": end_word - doc_offset,
                "start": start,
                "end": end,
            }
            return pa.table({"doc_id": doc_ids[row_indices], **bounds, **extra_columns})

        row_indices = np.flatnonzero(
            in_bounds & (np.diff(offsets) == 4 * (counts + config.tokens - 1))
        )
        row_indices, starts = np.repeat(
            row_indices, counts[row_indices]
        ), concat_ranges(firsts[row_indices], counts[row_indices])
        source_starts = offsets[row_indices] // 4 + starts - firsts[row_indices]
        similarity = _rowwise_jaccard(
            tokens.astype(np.uint32),
            starts,
            source_bytes.view(np.uint32),
            source_starts,
            config.tokens,
        )
        row_indices, starts, similarity = (
            values[similarity >= config.threshold]
            for values in (row_indices, starts, similarity)
        )
        run_starts, run_lengths = find_runs(
            row_indices, starts - np.arange(len(starts))
        )
        min_similarity = np.minimum.reduceat(similarity, run_starts)
        source_ids = rows["source_doc_id"].take(row_indices[run_starts])
        first, last = starts[run_starts], starts[run_starts] + run_lengths - 1
        results.append(
            build_spans(
                row_indices[run_starts],
                first,
                last,
                source_doc_id=source_ids,
                similarity=min_similarity,
            )
        )

        row_indices = np.flatnonzero(rows["source_doc_id"].is_null().to_numpy())
        row_indices = row_indices[np.argsort(firsts[row_indices])]
        valid_counts = np.clip(
            words.offsets[doc_indices[row_indices] + 1]
            - config.min_words
            + 1
            - firsts[row_indices],
            0,
            counts[row_indices],
        )
        row_indices, shared_starts = np.repeat(
            row_indices, valid_counts
        ), concat_ranges(firsts[row_indices], valid_counts)
        roles = np.zeros(len(tokens), np.uint8)
        roles[shared_starts], roles[starts], roles[starts[similarity == 1]] = (
            OPEN,
            SOURCE,
            0,
        )
        row_indices, shared_starts = (
            row_indices[roles[shared_starts] > 0],
            shared_starts[roles[shared_starts] > 0],
        )
        run_starts, run_lengths = find_runs(
            doc_indices[row_indices],
            np.cumsum(np.diff(shared_starts, prepend=0) >= config.min_words),
        )
        first, last = (
            shared_starts[run_starts],
            shared_starts[run_starts + run_lengths - 1],
        )
        sizes = last + config.min_words - first
        roles = to_binary_array(
            roles[concat_ranges(first, sizes)], lengths_to_offsets(sizes)
        ).cast(pa.binary())
        results.append(
            build_spans(
                row_indices[run_starts],
                first,
                last,
                text=words.excerpts(first, first + sizes - 1),
                roles=roles,
            )
        )
    return pa.concat_tables(results, promote_options="default")


def _rowwise_jaccard(
    a: np.ndarray,
    a_starts: np.ndarray,
    b: np.ndarray,
    b_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Compute the Jaccard similarity of the ``length``-token windows at each pair of starts in ``a`` and ``b``."""

    def count_distinct(passages: np.ndarray) -> np.ndarray:
        passages = np.sort(passages, axis=1)
        return 1 + np.count_nonzero(passages[:, 1:] != passages[:, :-1], axis=1)

    similarity = np.ones(len(a_starts))
    for chunk in iter_slices_by_weight(
        np.full(len(a_starts), length), _TOKENS_PER_BATCH
    ):
        left = sliding_window_view(a, length)[a_starts[chunk]]
        right = sliding_window_view(b, length)[b_starts[chunk]]
        is_different = (left != right).any(axis=1)
        left = left[is_different]
        right = right[is_different]
        union_size = count_distinct(np.hstack([left, right]))
        similarity[chunk][is_different] = (
            count_distinct(left) + count_distinct(right) - union_size
        ) / union_size
    return similarity


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    max_previous_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "is_new", F.coalesce(F.col("first_word") > max_previous_end, F.lit(True))
        )
        .withColumn("stretch", F.count_if("is_new").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("first_word").alias("first_word"),
            (F.max("end_word") - F.min("first_word")).alias("n_words"),
            F.min("source_doc_id").alias("source_doc_id"),
            F.min("similarity").alias("similarity"),
        )
        .drop("stretch")
    )

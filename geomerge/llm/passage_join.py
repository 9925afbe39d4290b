"""Exact similarity join over the passages in document *excerpts*, using prefix filtering (Xiao et al., WWW 2008).

When each passage's tokens are sorted by ascending frequency, two similar passages must share a token in their
prefixes, and the later that token appears, the smaller the other passage must be. Prefix tokens therefore serve as
*join keys*, and frequent boilerplate surrounded by other text never becomes a key. Consecutive passages with the same
key are shuffled as one *run*. Identical runs are deduplicated before comparison. To handle skew, both sides of a hot
key are split into tiles and every pair of tiles is searched.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geomerge.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    iter_slices_by_weight,
    stable_argsort,
)
from geomerge.llm.postings import PostingSpec
from geomerge.llm.tasks import Blocks, materialize_and_clean_shuffles, iter_text_slices
from geomerge.llm.words import Words
from geomerge.plans.joins import lookup

SOURCE, OPEN = 1, 2
"""Passage roles. Both can be the source of other passages; an ``OPEN`` passage also still needs a source of its own."""

TILE_RUNS = 4096
"""Approximate number of distinct runs per tile of a join key. Affects only load balancing, not results."""

_POSTING_DTYPE = np.dtype([("doc_id", np.int64), ("word", np.int32)])
_LOCATION_FIELDS = {
    "key": pa.int64(),
    "doc_id": pa.int64(),
    "word": pa.int64(),
    "starts": pa.int64(),
}
# Token set sizes: the minimum in the run (size), and upper bounds for a matching copy (copy_size) or source (source_size).
_RUN_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | {name: pa.int64() for name in ("size", "copy_size", "source_size", "digest")}
)
_JOIN_ROLE_FIELDS = {"tiles": pa.int64(), "asks": pa.bool_(), "offers": pa.bool_()}
_TOKENIZED_RUN_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | _JOIN_ROLE_FIELDS
    | {"tokens": pa.binary(), "spans": pa.list_(pa.int64())}
)
_MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("run", "step", "source_doc_id")}
    | {"similarity": pa.float64()}
)
_TOKENS_AT_ONCE = 2**18
_TOKENS_PER_SIDE = 2**14
_FIRST_SOURCES = 32
_SLICE_BYTES = 2**19
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PassageJoin:
    """Joins passages of ``length`` shingles whose Jaccard similarity is at least ``threshold``."""

    shingle_words: int
    length: int
    threshold: float

    def earliest_sources(self, excerpts_df: DataFrame) -> DataFrame:
        """Return each ``OPEN`` passage that has a match in an earlier document, with the lowest matching document id.

        :param excerpts_df: materialized, non-overlapping text excerpts with ``doc_id``, ``text``, the start position
            (``first_word``, ``start``), and ``roles``: one byte per word with the role of the passage starting there, or 0.
        """
        blocks = Blocks.sized_for(excerpts_df)
        postings = PostingSpec(_POSTING_DTYPE, self._postings, blocks)
        by_block = blocks.group(excerpts_df, "doc_id")

        def build_runs(block: pa.Table, payloads: pa.Table) -> pa.Table:
            return self._keyed_runs(block, postings.unpack(payloads))

        def add_tokens(block: pa.Table, candidates: pa.Table) -> pa.Table:
            return self._with_tokens(block, candidates)

        def find_matches(tiles: pa.Table) -> pa.Table:
            return self._matches(tiles)

        keyed_df = by_block.cogroup(postings.shared(excerpts_df)).applyInArrow(
            build_runs, from_arrow_schema(_RUN_SCHEMA)
        )
        candidates = blocks.group(
            _filter_candidate_runs(materialize_and_clean_shuffles(keyed_df)), "doc_id"
        )
        runs_df = materialize_and_clean_shuffles(
            by_block.cogroup(candidates).applyInArrow(
                add_tokens, from_arrow_schema(_TOKENIZED_RUN_SCHEMA)
            )
        )

        runs_df = runs_df.withColumn("run", F.xxhash64("key", "tokens"))
        matches_df = blocks.group(_in_tiles(runs_df), "tile").applyInArrow(
            find_matches, from_arrow_schema(_MATCH_SCHEMA)
        )
        best_match = F.min(
            F.struct("source_doc_id", (-F.col("similarity")).alias("negated"))
        ).alias("best")
        by_run = matches_df.groupBy("run", "step").agg(best_match).groupBy("run")
        sources_df = by_run.agg(
            F.collect_list(F.struct("step", "best")).alias("sources")
        )

        queries_df = runs_df.where("asks").select("run", "doc_id", "word", "spans")
        location_exprs = (
            "doc_id",
            "word + step AS first_word",
            "spans[2 * step] AS start",
            "spans[2 * step + 1] AS end",
        )
        match_exprs = (
            f"first_word + {self._words} AS end_word",
            "best.source_doc_id",
            "-best.negated AS similarity",
        )
        return (
            lookup(queries_df, sources_df, ["run"], "inner")
            .selectExpr("*", "inline(sources)")
            .where("best.source_doc_id < doc_id")
            .groupBy(*map(F.expr, location_exprs))
            .agg(F.min("best").alias("best"))
            .selectExpr("* EXCEPT (best)", *match_exprs)
        )

    @property
    def _words(self) -> int:
        return self.length + self.shingle_words - 1

    def _postings(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(batch["text"])
        counts = words.counts - self.shingle_words + 1
        postings = np.empty(counts.sum(), _POSTING_DTYPE)
        postings["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), counts)
        postings["word"] = concat_ranges(batch["first_word"].to_numpy(), counts)
        return (
            words.shingles(self.shingle_words)[
                concat_ranges(words.offsets[:-1], counts)
            ],
            postings,
        )

    def _keyed_runs(self, block: pa.Table, shared_postings: np.ndarray) -> pa.Table:
        """Group a block's passages into runs for each join key. Tokens unique to one document are never keys."""
        results = [_RUN_SCHEMA.empty_table()]
        own_postings = shared_postings["own"]
        for excerpts, words, rows, word_idx in _locate_in_excerpts(
            block, own_postings["doc_id"], own_postings["word"]
        ):
            tokens = words.shingles(self.shingle_words)
            roles = flatten_binary_array(excerpts["roles"].combine_chunks())[0]
            frequency = np.zeros(len(tokens), np.int64)
            seen_earlier = np.zeros(len(tokens), bool)
            frequency[word_idx] = shared_postings["frequency"][rows]
            seen_earlier[word_idx] = (
                shared_postings["first"]["doc_id"][rows] < own_postings["doc_id"][rows]
            )
            ranks, rank_positions, previous = _rank_tokens_by_frequency(
                tokens, frequency
            )
            masks = np.ones(len(tokens), bool), frequency > 0, seen_earlier
            sizes, num_shared, num_earlier = (
                _rolling_distinct_count(previous, mask, self.length) for mask in masks
            )
            num_earlier[roles != OPEN] = 0
            candidates = np.flatnonzero(
                (roles > 0) & (self._largest_partner(num_shared, sizes) > 0)
            )
            prefix_sums = np.cumsum(np.append(0, tokens.view(np.int64)))

            for batch in iter_slices_by_weight(
                np.full(len(candidates), self.length), _TOKENS_AT_ONCE
            ):
                sorted_ranks, is_new = _sort_passage_tokens(
                    ranks, candidates[batch], self.length
                )
                size = sizes[candidates[batch], None]
                remaining = size + 1 - np.cumsum(is_new, axis=1)
                is_key = (
                    is_new
                    & (remaining <= num_shared[candidates[batch], None])
                    & (remaining >= self.threshold * size - _FLOAT_TOLERANCE)
                )
                passage, column = np.nonzero(is_key)
                order = stable_argsort(sorted_ranks[passage, column])
                passage, column = passage[order], column[order]
                rank = sorted_ranks[passage, column]
                remaining = remaining[passage, column]
                start = candidates[batch][passage]
                size = sizes[start]
                max_copy_size = self._largest_partner(remaining, size)
                max_source_size = self._largest_partner(
                    np.minimum(remaining, num_earlier[start]), size
                )
                # Passages that can only match a smaller set rarely have a match, so put them in separate runs.
                size_flags = (
                    max_copy_size >= size,
                    max_source_size >= size,
                    max_source_size > 0,
                )
                run_starts, counts = find_runs(
                    rank, start - np.arange(len(start)), *size_flags
                )
                first = start[run_starts]
                excerpt_idx = np.searchsorted(words.offsets, first, "right") - 1
                word = (
                    excerpts["first_word"].to_numpy()[excerpt_idx]
                    + first
                    - words.offsets[excerpt_idx]
                )
                location = [
                    tokens[rank_positions[rank[run_starts]]].view(np.int64),
                    excerpts["doc_id"].take(excerpt_idx),
                    word,
                    counts,
                ]
                max_sizes = (
                    np.maximum.reduceat(bound, run_starts)
                    for bound in (max_copy_size, max_source_size)
                )
                size_bounds = [np.minimum.reduceat(size, run_starts), *max_sizes]
                results.append(
                    pa.table(
                        [
                            *location,
                            *size_bounds,
                            prefix_sums[first + counts + self.length - 1]
                            - prefix_sums[first],
                        ],
                        _RUN_SCHEMA,
                    )
                )
        return pa.concat_tables(results)

    def _largest_partner(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the largest set size that can match ``size`` tokens with at most ``overlap`` shared, or 0 if none can."""
        max_size = np.minimum(
            overlap / self.threshold + overlap - size + _FLOAT_TOLERANCE, self.length
        ).astype(np.int64)
        return np.where(
            overlap >= self.threshold * size - _FLOAT_TOLERANCE, max_size, 0
        )

    def _with_tokens(self, block: pa.Table, candidates: pa.Table) -> pa.Table:
        """Add each run's 32-bit tokens and, for query runs (``asks``), the start and end text offsets of its passages."""
        results = [_TOKENIZED_RUN_SCHEMA.empty_table()]
        for excerpts, words, rows, word_idx in _locate_in_excerpts(
            block, candidates["doc_id"].to_numpy(), candidates["word"].to_numpy()
        ):
            runs = candidates.take(rows)
            counts = runs["starts"].to_numpy()
            lengths = counts + self.length - 1
            query_counts = counts * runs["asks"].to_numpy()
            tokens = words.shingles(self.shingle_words).astype(np.uint32)[
                concat_ranges(word_idx, lengths)
            ]
            starts = concat_ranges(word_idx, query_counts)
            excerpt_starts = excerpts["start"].to_numpy()[
                np.searchsorted(words.offsets, starts, "right") - 1
            ]
            spans = (
                np.column_stack(words.code_points(starts, starts + self._words - 1))
                + excerpt_starts[:, None]
            )
            packed = to_binary_array(
                tokens, 4 * lengths_to_offsets(lengths)
            ), to_list_array(spans.ravel(), 2 * lengths_to_offsets(query_counts))
            results.append(
                pa.table(
                    [
                        *(runs[name] for name in _TOKENIZED_RUN_SCHEMA.names[:-2]),
                        *packed,
                    ],
                    _TOKENIZED_RUN_SCHEMA,
                )
            )
        return pa.concat_tables(results)

    def _matches(self, tiles: pa.Table) -> pa.Table:
        """Find the earliest source in each tile for each query passage, identified by ``run`` and offset (``step``)."""
        tiles = tiles.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
        doc_ids, run_ids, counts, is_query = (
            tiles[name].to_numpy() for name in ("doc_id", "run", "starts", "asks")
        )
        data, offsets = flatten_binary_array(tiles["tokens"].combine_chunks())
        tokens = data.view(np.uint32)

        def expand_runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return concat_ranges(offsets[rows] // 4, counts[rows]), np.repeat(
                doc_ids[rows], counts[rows]
            )

        results = []
        for tile_start, size in zip(*find_runs(tiles["tile"].to_numpy())):
            rows = np.arange(tile_start, tile_start + size)
            query_rows = rows[is_query[rows]]
            source_rows = rows[~is_query[rows]]
            if len(query_rows) and len(source_rows):
                starts, ids = expand_runs(query_rows)
                source_ids, similarity = self._earliest(
                    tokens, starts, ids, *expand_runs(source_rows)
                )
                steps = concat_ranges(np.zeros_like(query_rows), counts[query_rows])
                columns = (
                    np.repeat(run_ids[query_rows], counts[query_rows]),
                    steps,
                    source_ids,
                    similarity,
                )
                results.append([values[similarity > 0] for values in columns])
        return (
            pa.table(list(map(np.concatenate, zip(*results))), _MATCH_SCHEMA)
            if results
            else _MATCH_SCHEMA.empty_table()
        )

    def _earliest(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        ids: np.ndarray,
        source_starts: np.ndarray,
        source_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's lowest matching earlier document id and its best similarity there (0 if unmatched).

        Sources must be sorted by document id, so the search for a passage can stop once it is past the matching document.
        """
        earliest_ids = ids.copy()
        best_similarity = np.zeros(len(ids))
        offset = 0
        batch_size = max(1, _TOKENS_PER_SIDE // self.length)
        while offset < len(source_ids):
            pending = np.flatnonzero(
                (source_ids[offset] < ids) & (source_ids[offset] <= earliest_ids)
            )
            if not len(pending):
                break
            batch = slice(offset, offset + min(batch_size, offset + _FIRST_SOURCES))
            source_passages = _sort_passage_tokens(
                tokens, source_starts[batch], self.length
            )
            batch_ids, offset = source_ids[batch], batch.stop
            for rows in np.split(pending, range(batch_size, len(pending), batch_size)):
                similarity = _pairwise_jaccard(
                    _sort_passage_tokens(tokens, starts[rows], self.length),
                    source_passages,
                )
                is_match = (similarity >= self.threshold) & (
                    batch_ids < ids[rows, None]
                )
                earliest_ids[rows] = np.minimum(
                    earliest_ids[rows],
                    np.where(is_match, batch_ids, ids[rows, None]).min(axis=1),
                )
                is_match &= batch_ids == earliest_ids[rows, None]
                best_similarity[rows] = np.maximum(
                    best_similarity[rows], (similarity * is_match).max(axis=1)
                )
        return earliest_ids, best_similarity


def _in_tiles(filled: DataFrame) -> DataFrame:
    """Deduplicate runs on each side of a join key and replicate each across its row or column of the ``tile`` grid.

    The source side keeps the run from the first document. The query side keeps the run from the last document, because
    its earliest source also applies to every other duplicate that comes after that source.
    """
    sides = F.explode(
        F.array_compact(
            F.array(F.when(F.col("asks"), True), F.when(F.col("offers"), False))
        )
    )
    tile_expr = "xxhash64(key, if(asks, array(pmod(run, tiles), other), array(other, pmod(run, tiles)))) AS tile"
    return (
        filled.select(
            "key", "tiles", "run", "starts", "tokens", "doc_id", sides.alias("asks")
        )
        .groupBy("key", "tiles", "run", "starts", "tokens", "asks")
        .agg(F.expr("if(asks, max(doc_id), min(doc_id))").alias("doc_id"))
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .selectExpr("* EXCEPT (key, tiles, other)", tile_expr)
    )


def _filter_candidate_runs(keyed_df: DataFrame) -> DataFrame:
    """Keep runs whose document ids and set sizes allow a match on their key as query (``asks``) or source (``offers``)."""
    agg_exprs = {
        "rows": "count(*)",
        "tiles": f"greatest(1, ceil(approx_count_distinct(digest, 0.2) / {TILE_RUNS}d))",
        "first_doc_id": "min(doc_id)",
        "least_size": "min(size)",
        "last_open_doc_id": "max(doc_id) FILTER (WHERE source_size > 0)",
        "least_open_size": "min(size) FILTER (WHERE source_size > 0)",
        "greatest_source_size": "max(source_size)",
    }
    key_stats_df = keyed_df.groupBy("key").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    key_stats_df = key_stats_df.where(
        "first_doc_id < last_open_doc_id AND least_size <= greatest_source_size"
    )
    is_query_expr = "doc_id > first_doc_id AND source_size >= least_size AS asks"
    is_source_expr = "doc_id < last_open_doc_id AND size <= greatest_source_size AND copy_size >= least_open_size AS offers"
    joined_df = lookup(
        keyed_df.drop("digest"), key_stats_df, ["key"], "inner", counts="rows"
    )
    return joined_df.selectExpr(
        *_LOCATION_FIELDS, "tiles", is_query_expr, is_source_expr
    ).where("asks OR offers")


def _locate_in_excerpts(
    block: pa.Table, doc_ids: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[pa.Table, Words, np.ndarray, np.ndarray]]:
    """Locate document word positions, yielding batches of (excerpts, their words, input row indices, word indices)."""
    if not len(doc_ids):
        return
    block = block.sort_by([("doc_id", "ascending"), ("first_word", "ascending")])
    ids = block["doc_id"].to_numpy()
    first_words = block["first_word"].to_numpy()
    sort_keys = np.searchsorted(ids, ids) << 32 | first_words
    excerpt_idx = (
        np.searchsorted(
            sort_keys, np.searchsorted(ids, doc_ids) << 32 | positions, "right"
        )
        - 1
    )
    order = stable_argsort(excerpt_idx)
    group_starts, counts = find_runs(excerpt_idx[order])
    block = block.take(excerpt_idx[order[group_starts]])
    bounds = lengths_to_offsets(counts)
    texts = block["text"].combine_chunks()
    for batch in iter_text_slices(texts, _SLICE_BYTES):
        words = Words.of(texts[batch])
        rows = order[bounds[batch.start] : bounds[batch.stop]]
        word_idx = (
            np.repeat(words.offsets[:-1], counts[batch])
            + positions[rows]
            - first_words[excerpt_idx[rows]]
        )
        yield block[batch], words, rows, word_idx


def _rank_tokens_by_frequency(
    tokens: np.ndarray, frequency: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's rank (rarest first), one position per rank, and each token's previous position (-1 if none)."""
    order = np.lexsort((tokens, frequency))
    group_starts, counts = find_runs(tokens[order])
    ranks = np.empty(len(tokens), np.int32)
    previous = np.empty(len(tokens), np.int64)
    ranks[order], previous[order] = np.repeat(
        np.arange(len(group_starts)), counts
    ), np.roll(order, 1)
    previous[order[group_starts]] = -1
    return ranks, order[group_starts], previous


def _rolling_distinct_count(
    previous: np.ndarray, counted: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct tokens selected by the ``counted`` mask in the ``length``-token window starting at each position."""
    positions = np.flatnonzero(counted)
    size = len(counted) + 1
    first_window = np.maximum(previous[positions], positions - length) + 1
    return np.cumsum(
        np.bincount(first_window, minlength=size)
        - np.bincount(positions + 1, minlength=size)
    )[:-1]


def _sort_passage_tokens(
    tokens: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of sorted tokens per passage and a mask marking each token's first occurrence in its row."""
    sorted_tokens = np.sort(sliding_window_view(tokens, length)[starts], axis=1)
    is_new = np.ones(sorted_tokens.shape, bool)
    is_new[:, 1:] = sorted_tokens[:, 1:] != sorted_tokens[:, :-1]
    return sorted_tokens, is_new


def _pairwise_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the Jaccard similarity matrix between two batches of passages from ``_sort_passage_tokens``."""
    common = np.intersect1d(left[0], right[0])

    def build_incidence_matrix(passages: np.ndarray) -> np.ndarray:
        columns = np.minimum(np.searchsorted(common, passages), len(common) - 1)
        is_common = common[columns] == passages
        matrix = np.zeros((len(passages), len(common)), np.float32)
        matrix[np.nonzero(is_common)[0], columns[is_common]] = 1
        return matrix

    overlap = (
        build_incidence_matrix(left[0]) @ build_incidence_matrix(right[0]).T
    ).astype(np.int64)
    return overlap / (left[1].sum(axis=1)[:, None] + right[1].sum(axis=1) - overlap)

"""Detect benchmark contamination in documents with an Aho-Corasick automaton built over all test items.

Items and documents are normalised the same way: A-Z are lower-cased, and words are split on every non-alphanumeric
ASCII character. A *window* is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter.

Each item is split into *seeds* of half a window, so that every window contains a complete seed. Only the seeds are
indexed, so the automaton's size is proportional to the benchmark text rather than to all its overlapping windows.
It scans each normalised document once. Candidate windows around each seed match are verified by 128-bit digest and
mapped back to offsets in the original text.
"""

import math
import string
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from geomerge.functions.sql import quoted
from geomerge.llm.arrays import concat_ranges
from geomerge.llm.tasks import column, ship_package
from geomerge.llm.workers import kept
from geomerge.plans.checkpoints import materialize
from geomerge.plans.joins import lookup

MAX_AUTOMATON_BYTES = 8 * 2**20
"""Bytes of benchmark text to broadcast per automaton. A worker needs about 50 times as much memory to build it."""

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_WORD_BYTES = frozenset((string.ascii_letters + string.digits).encode()) | frozenset(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(0x100)
).lower()
_DIGEST_DTYPE = np.dtype("S16")

WordSpan = tuple[int, int]
"""A half-open range of word indices: (start, end)."""


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    item_id_column: str = "item_id",
    item_columns: Sequence[str] = ("text",),
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
    text_column: str = "text",
    output_column: str = "overlap",
) -> DataFrame:
    """Add a struct column describing the overlap between each row's text and the benchmark.

    The fields are ``n_words``; ``n_hit``, the number of words covered by a matching window; ``item_ids``, the ids of
    the matched items as sorted strings; and ``spans``, the ranges of matched words, as both word indices and code
    point offsets into the original text, with exclusive ends.

    A null text in either table has no words. Items with the same id are treated as one item. An item with a null id
    still matches but is not listed. An empty benchmark matches nothing. All rows are preserved, including duplicates.
    All columns are preserved, except that an existing ``output_column`` is replaced. A task needs memory of a few
    tens of times the size of a single text.

    :param item_columns: the text columns of an item, such as question and answer. Windows never cross columns.
    :param automaton_bytes: a benchmark larger than this is sharded across several automata, with one pass per shard.
        Every pass but the last materializes only its matches, which are joined back to the rows.
    """
    if window_words < 1 or output_column == text_column:
        raise ValueError(
            "window_words must be positive, and the output must not replace the text"
        )
    item_texts = F.explode(
        F.array(*(column(name).cast("string") for name in item_columns))
    ).alias("text")
    items = benchmark.select(
        column(item_id_column).cast("string").alias("item_id"), item_texts
    ).where("text <> ''")
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(1, math.ceil(total_bytes / automaton_bytes))

    ship_package(docs.sparkSession)
    text = column(text_column)
    null_overlap = F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
    *other_shards, last_shard = (
        items.where(F.pmod(F.xxhash64("text"), F.lit(num_shards)) == i)
        for i in range(num_shards)
    )
    if not other_shards:
        return docs.withColumn(
            output_column,
            _scan_for_overlap(text, null_overlap, last_shard, window_words),
        )

    content_hash = F.unhex(F.sha2(text.cast("string"), 256)).alias("content")
    scans = (
        docs.select(
            content_hash,
            F.inline(
                F.array(_scan_for_overlap(text, null_overlap, shard, window_words))
            ),
        )
        for shard in other_shards
    )
    hits = reduce(
        DataFrame.union, (materialize(scan.where("n_hit > 0")) for scan in scans)
    )
    prior_overlap = F.struct(
        *(F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "spans"))
    ).alias("so_far")
    keyed_docs = docs.select(
        content_hash, F.struct(*map(column, docs.columns)).alias("row")
    )
    overlap = _scan_for_overlap(
        F.col("row")[text_column], F.col("so_far"), last_shard, window_words
    )
    with_hits = lookup(
        keyed_docs, hits.groupBy("content").agg(prior_overlap), ["content"]
    )
    return with_hits.select(
        F.col("row").withField(quoted(output_column), overlap).alias("row")
    ).select("row.*")


def is_contaminated(overlap: Column, max_words_per_hit: int = 20) -> Column:
    """Return whether any word matches the benchmark, at a rate of at least one in ``max_words_per_hit``."""
    return (overlap["n_hit"] > 0) & (
        max_words_per_hit * overlap["n_hit"] >= overlap["n_words"]
    )


def _scan_for_overlap(
    text: Column, prior_overlap: Column, items: DataFrame, window_words: int
) -> Column:
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [tuple(item) for item in items.collect()]
    )
    cache_key = uuid.uuid4()

    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def scan(texts: pa.Array, prior_overlaps: pa.Array) -> pa.Array:
        matcher = kept(
            cache_key, lambda: _BenchmarkMatcher(broadcast_items.value, window_words)
        )
        contents = texts.to_numpy(zero_copy_only=False)
        overlaps = [
            _compute_overlap(matcher, text or b"", prior)
            for text, prior in zip(contents, prior_overlaps.to_pylist())
        ]
        return pa.array(overlaps, _OVERLAP_TYPE)

    return scan(text.cast("string").cast("binary"), prior_overlap)


class _BenchmarkMatcher:
    """Matches benchmark windows using an automaton of seeds and a sorted index from window digest to item id."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self._window_words = window_words
        self._seed_words = (window_words + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        digests = [np.empty(0, _DIGEST_DTYPE)]
        item_ids = []
        for item_id, text in items:
            if words := text.encode().translate(_NORMALIZATION_TABLE).split():
                digests.append(self._add(words))
                item_ids += [item_id] * len(digests[-1])
        self._automaton.make_automaton()
        digests = np.concatenate(digests)
        order = np.argsort(digests)
        self._digests = digests[order]
        self._holders = np.array(item_ids, object)[order]

    def windows_in(self, words: list[bytes]) -> tuple[list[WordSpan], set[str]]:
        """Return the spans of all matching windows and the ids of the items that contain them."""
        if not (candidates := list(self._around_seeds(words))):
            return [], set()
        digests = _digests(words, candidates)
        low, high = (
            np.searchsorted(self._digests, digests, side) for side in ("left", "right")
        )
        starts, lengths = np.unique([low, high - low], axis=1)
        return list(compress(candidates, low < high)), set(
            self._holders[concat_ranges(starts, lengths)]
        ) - {None}

    def _add(self, words: list[bytes]) -> np.ndarray:
        """Add an item's seeds to the automaton and return its window digests. A short item is a single seed."""
        width = min(len(words), self._window_words)
        seed_length = self._seed_words if width == self._window_words else width
        for start in range(0, len(words) - seed_length + 1, seed_length):
            self._automaton.add_word(
                _to_automaton_input(words[start : start + seed_length]), seed_length
            )
        return _digests(
            words, ((end - width, end) for end in range(width, len(words) + 1))
        )

    def _around_seeds(self, words: list[bytes]) -> set[WordSpan]:
        """Return the candidate spans: each seed match, and every window-length span that contains it."""
        candidates, width = set(), self._window_words
        if len(self._automaton):
            normalized = _to_automaton_input(words)
            position = 1
            words_read = 0
            for last_index, seed_length in self._automaton.iter(normalized):
                words_read += normalized.count(" ", position, last_index + 1)
                position = last_index + 1
                candidates.add((words_read - seed_length, words_read))
                if seed_length == self._seed_words:
                    ends = range(
                        max(words_read, width),
                        min(words_read - seed_length + width, len(words)) + 1,
                    )
                    candidates.update((end - width, end) for end in ends)
        return candidates


def _digests(words: list[bytes], word_spans: Iterable[WordSpan]) -> np.ndarray:
    return np.array(
        [
            xxhash.xxh3_128_digest(b" ".join(words[start:end]))
            for start, end in word_spans
        ],
        _DIGEST_DTYPE,
    )


def _to_automaton_input(words: list[bytes]) -> str:
    """Join words into a space-delimited, space-padded string with one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _compute_overlap(
    matcher: _BenchmarkMatcher, text: bytes, prior_overlap: dict | None
) -> dict:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    word_spans, item_ids = matcher.windows_in(words)
    if prior_overlap:
        word_spans += [
            (span["first_word"], span["end_word"]) for span in prior_overlap["spans"]
        ]
        item_ids.update(prior_overlap["item_ids"])
    spans = (
        _add_char_offsets(_merge_spans(word_spans), normalized) if word_spans else []
    )
    n_hit = sum(end - start for start, end, _, _ in spans)
    return {
        "n_words": len(words),
        "n_hit": n_hit,
        "item_ids": sorted(item_ids),
        "spans": spans,
    }


def _merge_spans(word_spans: list[WordSpan]) -> np.ndarray:
    merged = []
    for start, end in sorted(word_spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return np.array(merged)


def _add_char_offsets(
    word_spans: np.ndarray, normalized: bytes
) -> list[tuple[int, int, int, int]]:
    """Add code point offsets to word spans. Normalisation preserves byte positions, so they apply to the original."""
    data = np.frombuffer(normalized, np.uint8)
    in_word = data[data & 0xC0 != 0x80] != 0x20
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = word_spans.T
    return list(
        zip(
            starts.tolist(),
            ends.tolist(),
            boundaries[2 * starts].tolist(),
            boundaries[2 * ends - 1].tolist(),
        )
    )

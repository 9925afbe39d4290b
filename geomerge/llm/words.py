"""Tokenize a batch of texts into words and word shingles, represented as 64-bit hashes.

Words are split on ASCII whitespace, and only A-Z is lowercased. A null text has no words.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from geomerge.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch. The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    _data: np.ndarray
    _text_offsets: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts, hashing each distinct word once."""
        data, text_offsets = flatten_binary_array(pc.ascii_lower(texts))
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        words = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            hashes[words.indices.to_numpy()], offsets, data, text_offsets, starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word. Shingles are truncated at the end of their text."""
        hash_sums = np.zeros(len(self.hashes), np.uint64)
        counts = self.counts
        for shift, multiplier in enumerate(
            positional_hash_multipliers(width)[: len(hash_sums)]
        ):
            terms = self.hashes[shift:] * multiplier
            tail_lengths = np.minimum(counts, shift)
            tail_indices = concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)
            terms[tail_indices[tail_indices < len(terms)]] = 0
            hash_sums[: len(terms)] += terms
        return splitmix64(hash_sums)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes, and their offsets.

        A non-empty text with fewer than ``width`` words yields a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        shingles = self.shingles(width)[concat_ranges(self.offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_duplicate = np.zeros(len(shingles) + 1, bool)
        is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
        is_duplicate[offsets] = False
        return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
            np.flatnonzero(is_duplicate), offsets
        )

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the lowercased text of each span, given the batch-level indices of its first and last word."""
        lengths = self._ends[last] - self._starts[first]
        return to_binary_array(
            self._data[concat_ranges(self._starts[first], lengths)],
            lengths_to_offsets(lengths),
        ).cast(pa.string())

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each span within its text.

        ``first`` and ``last`` are the batch-level indices of each span's first and last word.
        """
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)

        def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(continuation_offsets, byte_offset)

        text_starts = to_char_offset(
            self._text_offsets[np.searchsorted(self.offsets, first, "right") - 1]
        )
        return (
            to_char_offset(self._starts[first]) - text_starts,
            to_char_offset(self._ends[last]) - text_starts,
        )


def positional_hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers that make a weighted sum of hashes order-sensitive."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)

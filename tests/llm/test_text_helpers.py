"""Tests that cached tokenization and vectorized shingling match their reference implementations."""

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from geomerge.llm.words import Words
from tests.llm.support import make_shingles, split_words

FRAGMENTS = [
    *" \n\n\t\r.,'aAsS1é×Σİ \u0085́ 　\x1c\x00日😀|",
    "ll",
    "re",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


@given(TEXTS, st.integers(1, 5))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_hashed_shingle_overlaps_match_reference(texts, width):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, offsets = words.shingle_sets(width)
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected = [make_shingles(split_words(text), width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]

    for text, (first, end) in zip(texts, pairwise(words.offsets)):
        spans = zip(*words.code_points(np.arange(first, end), np.arange(first, end)))
        assert [split_words(text[start:stop]) for start, stop in spans] == [
            [word] for word in split_words(text)
        ]

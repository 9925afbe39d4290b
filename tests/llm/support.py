"""Test texts and naive reference implementations of logic shared by several operators."""

import os
import random
import re
import string
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

LARGE_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "1234 ... !!!",
    "tab\tseparated\x0bwords\x0cand\r\nlines\n\n\n  indented",
    "no break space ÉCOLE école é İ ΟΔΟΣ 😀😀 \x00 日本語のテキスト",
    "it's <|endoftext|>, they'll say.<|startoftext|>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id node block digest content start end count spans row shard ids kind order scope windows number draw"
    " payload original copies _key _lane a.b"
).split()


def documents(spark, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame that includes the conflicting columns. IDs default to a sequence from 0."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def make_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_clusters(
    ids: list[int], adjacency: np.ndarray
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the lowest ID in its connected component, given an adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels = np.array(ids)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels
    return dict(zip(ids, zip(adjacency.sum(axis=1).tolist(), labels.tolist())))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def token_ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())

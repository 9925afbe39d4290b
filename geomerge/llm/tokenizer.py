"""Tokenizer loading, and a caching encoder that tokenizes each distinct word only once.

Subword models never merge across pre-tokenizer boundaries. For the pre-tokenizers listed here, texts are split at
positions guaranteed to be such boundaries, and the token ids of each piece are cached. The result is identical to
encoding the whole text. All other tokenizers receive whole texts.
"""

import hashlib
import json
import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from geomerge.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)
from geomerge.llm.workers import kept

ENCODE_BATCH_BYTES = 4 * 2**20
"""Recommended bytes of text per encoding batch. Larger batches have a lower proportion of distinct words."""

MAX_CACHED_PIECES = 800_000
"""Number of pieces cached per worker (about 35 MB). Once the cache is full, other pieces are re-encoded each time."""

_MAX_CACHED_PIECE_BYTES = 48
_PIECE_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
_MAX_CHUNKS = 256
_PIECES_PER_CALL = 256
_WORDS_PER_TEXT = 64
_PLAIN_WORD_PATTERN = r"\A [A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_BYTE_LEVEL_SPACE = "Ġ"
"""The character that represents a space in a byte-level vocabulary."""

# Tokenizer settings for which splitting at ``_find_piece_offsets`` leaves the token ids unchanged.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_SPLIT_CHARACTERS = " \n.,"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file broadcast to the executors.

    ``version`` is a digest of the file and the library version, so it changes whenever the token ids might.
    """

    library: str
    version: str
    content: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizers ``.json`` file or a sentencepiece ``.model`` file from the local filesystem only.

        :param name: an absolute path, or a file name in ``folder``, which defaults to ``$TOKENIZER_DIR``.
        """
        path = (
            Path(name)
            if os.path.isabs(name)
            else Path(folder or os.environ["TOKENIZER_DIR"], name)
        )
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(path.suffix)
        if library is None:
            raise ValueError(f"{path.name} is neither a .json nor a .model file")
        content = path.read_bytes()
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        return cls(library, digest, spark.sparkContext.broadcast(content))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, adding no special tokens except ``end_id`` after each text.

        Nothing is truncated or padded. Special token strings within a text get the library's default handling.
        """
        encoder_cls = (
            _SentencePieceEncoder
            if self.library == "sentencepiece"
            else _SubwordEncoder
        )
        ids, offsets = kept(
            self.version, lambda: encoder_cls(self.content.value)
        ).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_ids(
            _pack_ids(
                self._model.encode(texts.fill_null("").to_pylist(), num_threads=1)
            )
        )


class _SubwordEncoder:
    def __init__(self, content: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        vocab = self._tokenizer.get_vocab()
        self._may_cut = _can_encode_piecewise(config)
        self._known = _PIECE_CACHE_SCHEMA.empty_table()

        suffix = config["model"].get("end_of_word_suffix") or ""
        self._letter_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._letter_bytes[list(vocab.values())] = [
            len(token.removesuffix(suffix).lstrip(_BYTE_LEVEL_SPACE)) for token in vocab
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_array(texts)
        piece_offsets = (
            _find_piece_offsets(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids, id_offsets = _unpack_ids(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        hit_positions = pc.index_in(self._known["piece"], pieces)
        cached_ids = self._known["ids"].filter(hit_positions.is_valid())
        take_indices = np.full(len(pieces), -1)
        take_indices[hit_positions.drop_null().to_numpy()] = np.arange(len(cached_ids))

        miss_positions = np.flatnonzero(take_indices < 0)
        texts = pieces.take(miss_positions).cast(pa.large_string())
        is_word = (
            pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._may_cut
        )
        new_ids = pa.concat_arrays(
            [
                self._in_one_text(texts.filter(is_word)),
                self._one_by_one(texts.filter(~is_word)),
            ]
        )
        miss_positions = np.concatenate(
            [miss_positions[is_word], miss_positions[~is_word]]
        )
        self._remember(pieces.take(miss_positions), new_ids)
        take_indices[miss_positions] = len(cached_ids) + np.arange(len(miss_positions))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache new pieces as Arrow columns, which use a fraction of the memory of Python objects."""
        if len(pieces) and len(self._known) < MAX_CACHED_PIECES:
            new_entries = pa.table([pieces, ids], schema=_PIECE_CACHE_SCHEMA)
            is_short = pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_BYTES)
            cache = pa.concat_tables([self._known, new_entries.filter(is_short)])
            self._known = (
                cache.combine_chunks()
                if cache["ids"].num_chunks > _MAX_CHUNKS
                else cache
            )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        batches = batched(texts.to_numpy(zero_copy_only=False), _PIECES_PER_CALL)
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return _pack_ids(
            encoding.ids for encoding in chain.from_iterable(encoded_batches)
        )

    def _in_one_text(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated texts, which halves the time spent in the tokenizer library.

        Word boundaries are recovered from token lengths. If they do not align, each word is encoded separately.
        """
        data, offsets = flatten_binary_array(words)
        texts = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])
        ).cast(pa.large_string())
        ids, _ = _unpack_ids(self._one_by_one(texts))
        token_offsets = lengths_to_offsets(self._letter_bytes[ids])
        word_offsets = offsets - np.arange(len(offsets))
        id_offsets = np.searchsorted(token_offsets, word_offsets)
        if id_offsets[-1] != len(ids) or not np.array_equal(
            token_offsets[id_offsets], word_offsets
        ):
            return self._one_by_one(words)
        return to_binary_array(ids, 4 * id_offsets)


def _can_encode_piecewise(config: dict) -> bool:
    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return [] if component is None else component.get(sequence_key, [component])

    def steps_match(actual: list[dict], *expected: dict) -> bool:
        return len(actual) == len(expected) and all(
            step | required == step for step, required in zip(actual, expected)
        )

    normalizers = get_steps(config.get("normalizer"), "normalizers")
    pre_tokenizers = get_steps(config.get("pre_tokenizer"), "pretokenizers")
    is_byte_split = not normalizers and steps_match(pre_tokenizers, _BYTE_SPLIT)
    is_word_split = all(
        step in _LOCAL_NORMALIZERS for step in normalizers
    ) and steps_match(pre_tokenizers, _WORD_SPLIT, _BYTE_MAPPING)
    has_boundary_sensitive_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_SPLIT_CHARACTERS)
        for token in config.get("added_tokens", [])
    )
    return (
        (is_byte_split or is_word_split)
        and not has_boundary_sensitive_token
        and not config["model"].get("dropout")
    )


def _find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits occur between texts, where whitespace begins, after a single newline, and between a letter and ``.`` or
    ``,``.
    """
    # Two-byte characters from U+00C0 on are never whitespace. Splits are not inferred from longer characters.
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    ends_visible_char = is_visible_ascii.copy()
    ends_visible_char[1:] |= is_lead_byte[:-1]
    is_newline = data == ord("\n")
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[2:-1] |= (
        ends_visible_char[:-2]
        & is_newline[1:-1]
        & (is_visible_ascii | is_lead_byte)[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([array("i", ids).tobytes() for ids in id_lists], pa.large_binary())


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(packed)
    return data.view(np.int32), offsets // 4

"""Harmonic bin packing of documents into training sequences (Lee and Lee, JACM 1985).

A chunk whose length lies in ``(capacity / (k + 1), capacity / k]`` has *size class* k, and a sequence of that class
holds exactly k chunks. Each worker therefore needs one open sequence per class and no coordination with other workers.

Without splitting, about a quarter of all positions would be padding. Documents are therefore split at the slot sizes
``capacity / k`` until the remainder nearly fills its own slot, which removes most padding for one or two extra splits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from geomerge.llm.arrays import to_list_array, lengths_to_offsets
from geomerge.llm.tasks import ship_package, iter_text_batches, select_texts
from geomerge.llm.tokenizer import ENCODE_BATCH_BYTES, Vocabulary

LEFTOVER_SIZE_CLASS = 0
"""The ``size_class`` of the few sequences repacked from those still open at the end of a partition."""

_SEQUENCE_SCHEMA = """sequence_id bigint, size_class int, input_ids array<int>,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""
_TOKENS_PER_BATCH = 2**20


class DocumentChunk(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPacking:
    """Configuration and logic for splitting documents and packing their chunks.

    :param classes: the number of size classes. Lengths up to ``capacity / classes`` fall into the last class, whose
        sequences accept chunks until the next one does not fit.
    :param slack: the fraction of its slot that a chunk may leave empty without being split. At 1, only documents
        longer than ``capacity`` are split.
    :param shortest_piece: the minimum chunk length when splitting to reduce padding, since shorter chunks would lack
        context. The extra padding per document is less than twice this value.
    """

    capacity: int = 2048
    classes: int = 32
    slack: float = 0.03
    shortest_piece: int = 1

    def __post_init__(self):
        if (
            min(self.capacity, self.classes, self.shortest_piece) < 1
            or not 0 <= self.slack <= 1
        ):
            raise ValueError(
                "capacity, classes and shortest_piece must be positive, and slack between 0 and 1"
            )

    def class_of(self, length: int) -> int:
        """Return the size class for a chunk of the given length."""
        return min(self.capacity // length, self.classes)

    def cuts(self, length: int) -> list[int]:
        """Return the chunk boundary offsets for a document of the given length."""
        offsets = list(range(0, length + 1, self.capacity))
        while remaining := length - offsets[-1]:
            k = self.class_of(remaining)
            slot_size = self.capacity // k
            head_size = min(self.capacity // (k + 1), remaining - self.shortest_piece)
            fills_slot = (
                remaining >= (1 - self.slack) * slot_size
                or slot_size - remaining < self.shortest_piece
            )
            skip_split = (
                k == self.classes or fills_slot or head_size < self.shortest_piece
            )
            offsets.append(length if skip_split else offsets[-1] + head_size)
        return offsets

    def sequences(
        self, chunks: Iterable[DocumentChunk]
    ) -> Iterator[tuple[int, list[DocumentChunk]]]:
        """Pack a stream of chunks, yielding ``(size_class, sequence)`` as soon as each sequence is full."""
        open_sequences: dict[int, list[DocumentChunk]] = {}
        last_class_tokens = 0
        for chunk in chunks:
            k = self.class_of(len(chunk.ids))
            if k == self.classes:
                if last_class_tokens + len(chunk.ids) > self.capacity:
                    yield k, open_sequences.pop(k)
                    last_class_tokens = 0
                last_class_tokens += len(chunk.ids)
            open_sequences.setdefault(k, []).append(chunk)
            if k < self.classes and len(open_sequences[k]) == k:
                yield k, open_sequences.pop(k)
        for sequence in self._first_fit(
            [chunk for sequence in open_sequences.values() for chunk in sequence]
        ):
            yield LEFTOVER_SIZE_CLASS, sequence

    def _first_fit(self, chunks: list[DocumentChunk]) -> list[list[DocumentChunk]]:
        sequences, free_space = [], []
        for chunk in sorted(chunks, key=lambda chunk: -len(chunk.ids)):
            bin_idx = next(
                (i for i, free in enumerate(free_space) if free >= len(chunk.ids)),
                len(free_space),
            )
            if bin_idx == len(free_space):
                sequences.append([])
                free_space.append(self.capacity)
            sequences[bin_idx].append(chunk)
            free_space[bin_idx] -= len(chunk.ids)
        return sequences


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    rules: HarmonicPacking = HarmonicPacking(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the tokens into sequences per partition, without a shuffle.

    Returns one row per sequence with a unique ``sequence_id``, ``size_class``, unpadded ``input_ids``, and ``pieces``.
    Each entry in ``pieces`` describes a chunk: its ``doc_id``, its ``start`` within that document's ``doc_tokens``
    tokens, its ``length``, and its ``offset`` in the sequence. Every token belongs to exactly one chunk.

    A null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates and rows with a null
    id. Empty input produces no sequences. Other columns are ignored. Task retries produce the same sequences.
    A task needs memory for tens of times the size of its largest text.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentChunk]:
        for batch in iter_text_batches(batches, ENCODE_BATCH_BYTES):
            ids, offsets = vocabulary.encode(batch["text"], end_id)
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                for start, stop in pairwise(rules.cuts(doc_end - doc_start)):
                    # Copy the slice so a chunk in an open sequence does not keep the whole batch's ids in memory.
                    yield DocumentChunk(
                        doc_id,
                        start,
                        doc_end - doc_start,
                        ids[doc_start + start : doc_start + stop].copy(),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for sequences in batched(
            rules.sequences(iter_chunks(batches)),
            max(1, _TOKENS_PER_BATCH // rules.capacity),
        ):
            yield _to_record_batch(sequences, next_id)
            next_id += len(sequences)

    ship_package(docs.sparkSession)
    return (
        select_texts(docs, id_column, text_column)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def _to_record_batch(
    sequences: tuple[tuple[int, list[DocumentChunk]], ...], first_id: int
) -> pa.RecordBatch:
    size_classes, chunk_lists = zip(*sequences)
    doc_ids, starts, doc_tokens, ids = zip(
        *(chunk for chunks in chunk_lists for chunk in chunks)
    )
    lengths = np.array([len(chunk_ids) for chunk_ids in ids])
    counts = np.array([len(chunks) for chunks in chunk_lists])
    id_offsets = lengths_to_offsets(lengths)
    chunk_offsets = lengths_to_offsets(counts)
    chunk_metadata = pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "length": lengths,
            "doc_tokens": pa.array(doc_tokens, pa.int64()),
            "offset": id_offsets[:-1]
            - np.repeat(id_offsets[chunk_offsets[:-1]], counts),
        }
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "size_class": pa.array(size_classes, pa.int32()),
            "input_ids": to_list_array(np.concatenate(ids), id_offsets[chunk_offsets]),
            "pieces": to_list_array(chunk_metadata.to_struct_array(), chunk_offsets),
        }
    )

"""Find record boundaries in an arbitrary byte range of a CSV or JSON file.

A range is scanned in the *code units* of its charset. Every record separator is a single code unit that never occurs
inside another character, so a range boundary can safely fall anywhere. A range owns the record after each separator
it contains, and reads ahead to the end of that record. The first range also owns the first record.
"""

import codecs
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODE_UNIT_DTYPES = {
    "utf-16-le": "<u2",
    "utf-16-be": ">u2",
    "utf-32-le": "<u4",
    "utf-32-be": ">u4",
}

_JSON_WHITESPACE = " \t\r\n"
_INITIAL_READ_AHEAD = 4096
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"\\,[]{}'))

SeparatorFinder = Callable[[np.ndarray], np.ndarray]
"""Returns the separator positions in an array of code units that begins at the start of the range."""


@dataclass(frozen=True)
class ByteRange:
    """A range of an open file. Positions are in code units, and the file's text spans ``origin`` to ``length``."""

    file: pa.NativeFile
    codec: str
    unit: np.dtype
    origin: int
    length: int
    start: int
    end: int
    is_first: bool
    longest: int

    @classmethod
    def of(
        cls,
        file: pa.NativeFile,
        codec: str,
        start: int,
        end: int,
        max_record_bytes: int,
    ) -> "ByteRange":
        """Create a range of the code units that start between two byte offsets. Oversized records are read as None."""
        head = file.read_at(4, 0)
        if codec in ("utf-16", "utf-32"):
            codec += "-le" if head.startswith(codecs.BOM_UTF16_LE) else "-be"
        unit = np.dtype(CODE_UNIT_DTYPES.get(codec, "u1"))
        bom = "\ufeff".encode(codec, "ignore")
        bom_length = len(bom) * head.startswith(bom)
        offsets = (
            min(max(offset, bom_length), file.size())
            for offset in (0, file.size(), start, end)
        )
        positions = (-(-offset // unit.itemsize) for offset in offsets)
        return cls(
            file,
            codec,
            unit,
            *positions,
            is_first=start == 0,
            longest=max_record_bytes // unit.itemsize,
        )

    def count_lines(self) -> int:
        """Count the lines owned by this range, excluding those that are empty or contain only spaces."""
        return len(self._filled_lines()[1])

    def lines(self) -> list[str | None]:
        """Return the non-blank lines owned by this range."""
        return self._decoded(*self._filled_lines())

    def json_outline(self) -> dict:
        """Summarize the JSON structure: the ``quotes`` count and two ``cases``, starting outside and inside a string.

        Each case has the net change in depth (``climb``) and the number of ``commas`` at each depth from ``lowest`` up.
        """
        _, chars, is_quote = _find_structural_chars(
            self._read(self.start, self.end)[1], self._is_escaped()
        )
        cases = []
        for in_string in (False, True):
            depths, is_comma = _compute_nesting(chars, is_quote, in_string)
            min_depth = int(depths.min(initial=0))
            comma_counts = np.bincount(depths[is_comma] - min_depth)
            cases.append(
                {
                    "climb": int(depths[-1:].sum()),
                    "lowest": min_depth,
                    "commas": comma_counts,
                }
            )
        return {"quotes": int(is_quote.sum()), "cases": cases}

    def json_elements(self, in_string: bool, depth: int) -> list[str | None]:
        """Return the root array elements owned by this range. The first or last is None if its bracket is missing."""
        is_escaped = self._is_escaped()

        def find_separators(units: np.ndarray) -> np.ndarray:
            positions, chars, is_quote = _find_structural_chars(units, is_escaped)
            depths, is_comma = _compute_nesting(chars, is_quote, in_string)
            return positions[is_comma & (depths + depth == 1)]

        data, _, starts, ends = self._pieces(find_separators)
        texts = self._decoded(data, starts, ends)
        has_last = bool(texts) and self.start + ends[-1] == self.length
        if self.is_first and has_last and len(texts) == 1 and _is_empty_array(texts[0]):
            return []
        if self.is_first and texts[0] is not None:
            texts[0] = (
                text[1:]
                if (text := texts[0].lstrip(_JSON_WHITESPACE)).startswith("[")
                else None
            )
        if has_last and texts[-1] is not None:
            texts[-1] = (
                text[:-1]
                if (text := texts[-1].rstrip(_JSON_WHITESPACE)).endswith("]")
                else None
            )
        return texts

    def _read(self, start: int, end: int) -> tuple[bytes, np.ndarray]:
        width = self.unit.itemsize
        data = self.file.read_at(
            (min(end, self.length) - start) * width,
            min(start * width, self.file.size()),
        )
        return data, np.frombuffer(data + b"\xff" * (-len(data) % width), self.unit)

    def _pieces(
        self, find_separators: SeparatorFinder
    ) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """Return the bytes and code units read from the range's start, and each owned record's start and end in them."""
        read_ahead = _INITIAL_READ_AHEAD
        while True:
            data, units = self._read(self.start, self.end + read_ahead)
            separators = find_separators(units)
            starts = np.append(
                np.zeros(int(self.is_first), np.int64),
                separators[separators < self.end - self.start] + 1,
            )
            is_incomplete = (
                len(starts)
                and separators.max(initial=-1) < starts[-1]
                and self.end + read_ahead < self.length
            )
            if not is_incomplete or read_ahead > self.longest:
                return (
                    data,
                    units,
                    starts,
                    np.append(separators, len(units))[
                        np.searchsorted(separators, starts)
                    ],
                )
            read_ahead = min(8 * read_ahead, self.longest + 1)

    def _filled_lines(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        data, units, starts, ends = self._pieces(
            lambda units: np.flatnonzero(units == ord("\n"))
        )
        units = units[: ends.max(initial=0)]
        is_content = np.append(
            (units != ord(" ")) & (units != ord("\r")) & (units != ord("\n")), False
        )
        is_non_blank = np.logical_or.reduceat(is_content, starts)
        return data, starts[is_non_blank], ends[is_non_blank]

    def _decoded(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> list[str | None]:
        width = self.unit.itemsize
        return [
            (
                data[start * width : end * width].decode(self.codec, "replace")
                if end - start <= self.longest
                else None
            )
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def _is_escaped(self) -> bool:
        """Return whether the range is immediately preceded by an odd number of backslashes."""
        position = self.start
        while position > self.origin:
            chunk_start = max(self.origin, position - _INITIAL_READ_AHEAD)
            non_backslashes = np.flatnonzero(
                self._read(chunk_start, position)[1] != ord("\\")
            )
            position = chunk_start + int(non_backslashes.max(initial=-1)) + 1
            if len(non_backslashes):
                break
        return (self.start - position) % 2 == 1


def _is_empty_array(text: str | None) -> bool:
    return text is not None and text.translate(
        dict.fromkeys(map(ord, _JSON_WHITESPACE))
    ) in ("", "[]")


def _find_structural_chars(
    units: np.ndarray, is_escaped: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions and values of JSON structural characters, and a mask of the unescaped quotes among them."""
    positions = np.flatnonzero(_IS_STRUCTURAL_CHAR[np.minimum(units, 255)])
    chars = units[positions].astype(np.uint8)
    indices = np.arange(len(positions))
    after_backslash = (np.diff(positions, prepend=-1) == 1) & np.append(
        is_escaped, chars == ord("\\")
    )[:-1]
    backslash_counts = indices - np.maximum.accumulate(
        np.where(after_backslash, -1, indices)
    )
    return positions, chars, (chars == ord('"')) & (backslash_counts % 2 == 0)


def _compute_nesting(
    chars: np.ndarray, is_quote: np.ndarray, in_string: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth after each character, relative to the starting depth, and a mask of commas outside strings."""
    outside_string = np.logical_xor.accumulate(is_quote) == in_string
    depth_deltas = np.isin(chars, list(b"[{")).astype(np.int8) - np.isin(
        chars, list(b"]}")
    )
    return np.cumsum(depth_deltas * outside_string, dtype=np.int64), outside_string & (
        chars == ord(",")
    )

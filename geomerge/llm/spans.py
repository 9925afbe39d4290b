"""Replace text spans detected by an operator."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHARSET, _CHARACTER_BYTES = "UTF-32", 4


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each run of adjacent or overlapping spans in ``text`` with one ``marker``. Null text stays null.

    The text is sliced in a fixed-width encoding, because in UTF-8 every slice would rescan it from the start.

    :param spans: null, or structs with ``start`` and exclusive ``end`` offsets in code points, sorted by start.
    """
    # With starts and ends sorted independently, no span covers the range between an end and the next start.
    gap_starts = F.array_prepend(F.sort_array(spans["end"].cast("array<int>")), 0)
    gap_ends = F.array_append(spans["start"].cast("array<int>"), F.length(text) + 1)
    candidate_gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    gaps = F.filter(candidate_gaps, lambda gap, index: (index == 0) | (gap["size"] > 0))

    def concat_gaps(encoded: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                encoded,
                _CHARACTER_BYTES * gap["start"] + 1,
                _CHARACTER_BYTES * gap["size"],
            )
            # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), _CHARSET)

        return F.array_join(F.transform(gaps, extract_gap), marker)

    return F.when(
        F.size(spans) > 0,
        F.transform(F.array(F.encode(text, _CHARSET)), concat_gaps)[0],
    ).otherwise(text)

"""Lenient charset decoding that replaces malformed byte sequences with U+FFFD.

Spark's ``decode`` raises on the first malformed byte, so input is sanitized before it is decoded.
Spark has no decoder for East Asian charsets. These and UTF-32 are transcoded to UTF-8 in a Python UDF.
"""

import codecs
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomerge.functions.sql import Sql, literal, literal_array, evaluate_once

DEFAULT_CHARSETS = ("UTF-8", "ISO-8859-1", "UTF-16LE")
"""The charsets that feeds may declare unless the reader is configured otherwise."""

REPLACEMENT_CHAR = "\ufffd"
_LEADING_BYTE_ORDER_MARK = "\\A\ufeff"

# Per UTF-16 byte order: the Spark charset name, byte-level regexes for a valid character and for a
# surrogate pair truncated at the end of the input, and the encoded replacement character.
_UTF_16 = {
    "utf-16-le": (
        "UTF-16LE",
        r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]",
        r".[\xD8-\xDB].\z",
        "\xfd\xff",
    ),
    "utf-16-be": (
        "UTF-16BE",
        r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].",
        r"[\xD8-\xDB]..\z",
        "\xff\xfd",
    ),
}


def with_decoded_text(
    df: DataFrame, body: Sql, charset: Sql, charsets: Iterable[str] = DEFAULT_CHARSETS
) -> DataFrame:
    """Add a ``text`` column decoded as in ``decode_text``, supporting any ``charsets`` that Python has a codec for."""
    udf_charsets = [name for name in charsets if not _is_native(get_codec_name(name))]
    native_charsets = [name for name in charsets if name not in udf_charsets]
    if not udf_charsets:
        return df.selectExpr(
            "*", evaluate_once(text=decode_text(body, charset, native_charsets))
        )

    @F.arrow_udf("string")
    def transcode(bodies: pa.Array, charset_names: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), charset_names.to_pylist())
        texts = [
            (
                None
                if data is None
                else data.decode(name, "replace").removeprefix("\ufeff")
            )
            for data, name in pairs
        ]
        return pa.array(texts, pa.string())

    udf_input = F.expr(
        f"if(array_contains({literal_array(udf_charsets)}, {charset}), {body}, NULL)"
    )
    text = (
        f"coalesce(_transcoded, {decode_text(body, charset, native_charsets)})"
        if native_charsets
        else "_transcoded"
    )
    transcoded_df = df.withColumn("_transcoded", transcode(udf_input, F.expr(charset)))
    return transcoded_df.selectExpr("* EXCEPT (_transcoded)", evaluate_once(text=text))


def decode_text(
    body: Sql, charset: Sql, charsets: Iterable[str] = DEFAULT_CHARSETS
) -> Sql:
    """Decode ``body`` and strip any leading byte-order mark. The result is null if ``charset`` is not in ``charsets``.

    ``charsets`` may include UTF-8, UTF-16 in either byte order and any single-byte charset.
    """
    branches = " ".join(
        f"WHEN {literal(name)} THEN {decode_bytes(body, name)}" for name in charsets
    )
    return f"regexp_replace(CASE {charset} {branches} END, {literal(_LEADING_BYTE_ORDER_MARK)}, '')"


def decode_bytes(body: Sql, charset: str) -> Sql:
    """Decode ``body`` with a fixed charset, preserving any byte-order mark."""
    codec = get_codec_name(charset)
    if not _is_native(codec):
        raise ValueError(
            f"Spark SQL cannot decode {codec}: it is neither UTF-8, UTF-16 nor single-byte"
        )
    bytes_as_text = f"decode({body}, 'ISO-8859-1')"
    if codec == "utf-8":
        return f"make_valid_utf8(string({body}))"
    if codec == "iso8859-1":
        return bytes_as_text
    if codec == "utf-16":
        return f"if(startswith({body}, X'FFFE'), {decode_bytes(body, 'UTF-16LE')}, {decode_bytes(body, 'UTF-16BE')})"
    if codec in _UTF_16:
        spark_charset, valid_char, truncated_pair, replacement = _UTF_16[codec]
        malformed_pattern = rf"(?s)\G((?:{valid_char})*+)(?:{truncated_pair}|..?)"
        sanitized = f"regexp_replace({bytes_as_text}, {literal(malformed_pattern)}, {literal('$1' + replacement)})"
        return f"decode(encode({sanitized}, 'ISO-8859-1'), '{spark_charset}')"
    latin_1 = "".join(map(chr, range(1, 256)))
    return f"translate({bytes_as_text}, {literal(latin_1)}, {literal(_single_byte_table(codec))})"


def get_codec_name(charset: str) -> str:
    """Return the canonical Python codec name for a charset, raising ``ValueError`` if it is unknown."""
    try:
        return codecs.lookup(charset).name
    except LookupError:
        raise ValueError(f"unknown charset {charset!r}") from None


def is_single_byte(codec: str) -> bool:
    """Return whether the codec decodes each byte to one character."""
    return len(_single_byte_table(codec)) == 255


def _is_native(codec: str) -> bool:
    return codec in ("utf-8", "utf-16", *_UTF_16) or is_single_byte(codec)


def _single_byte_table(codec: str) -> str:
    """Return the decoded characters for bytes 1 to 255, omitting lead bytes of multi-byte sequences."""
    decoder_cls = codecs.getincrementaldecoder(codec)
    return "".join(
        decoder_cls("replace").decode(bytes([byte])) for byte in range(1, 256)
    )

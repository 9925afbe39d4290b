"""Detect secrets in text, including multi-part credentials, using only Spark SQL functions.

A credential *part* is a match of a pattern with a role: identifier, secret or endpoint. Matches of strong patterns
are always reported. A weak match, such as a user name, a short password or a URL, is reported only if a part with a
complementary role occurs in the same *scope*, which is a paragraph or a section of a config file.

Parts are linked by an interval join within their scope. Nearby parts with the same role are first merged into one
interval, which keeps the join fan-out small even for a dump of a million keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomerge.llm.tasks import column
from geomerge.plans.checkpoints import materialize
from geomerge.plans.joins import lookup

_MAX_TEXT_LENGTH = 2**31 - 1


class CredentialRole(StrEnum):
    """The role of a part within a credential."""

    IDENTIFIER = "identifier"
    SECRET = "secret"
    ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one kind of credential part. Matches are leftmost and non-overlapping, and must not be empty.

    :param group: the capture group of ``pattern`` that holds the value. It must end where the match ends.
    :param shortest: the minimum value length; ``longest`` is the maximum. Matches outside this range are dropped.
    :param needs: the roles that a weak pattern can link with. A strong pattern links with any role but its own.
    :param signs: prefilter substrings. Every match must contain one, as the regex is skipped for texts with none.
    :param whole_match: report the span of the full match, such as an assignment with its key, not just the value.
    """

    name: str
    role: CredentialRole | None
    pattern: str
    group: int = 0
    shortest: int = 1
    longest: int = _MAX_TEXT_LENGTH
    needs: tuple[CredentialRole, ...] = ()
    signs: tuple[str, ...] = ("",)
    whole_match: bool = False

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in ``text``."""
        return reduce(or_, map(text.contains, self.signs)) & text.rlike(self.pattern)


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_USER_ASSIGNMENT = rf"(?i)(user(?:_?name|_?id)?|login|client_?id|key_?id|account_?sid){_ASSIGNMENT_OPERATOR}([A-Za-z0-9@_.+-]+)"
_HOST_ASSIGNMENT = rf"(?i)(host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([A-Za-z0-9-]++\.[A-Za-z0-9.:-]*[A-Za-z0-9])"
_URL = r"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+]{1,15}+://(?:[^\s/@]++@)?([A-Za-z0-9.:-]*[A-Za-z0-9])"
_URL_USER = r"://([^\s/:@]++)(?=:[^\s/@]++@)"
_URL_PASSWORD = r"://[^\s/:@]*+:([^\s/@]++)(?=@)"
_BASE64 = "[A-Za-z0-9+/]"
_BASE64_TOKEN = rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*[0-9])(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z]){_BASE64}++=*"

_IN_ASSIGNMENT, _IN_URL = (":", "="), ("://",)
_WHO_OR_WHERE = (CredentialRole.IDENTIFIER, CredentialRole.ENDPOINT)
_A_SECRET = (CredentialRole.SECRET,)

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        CredentialRole.SECRET,
        _SECRET_ASSIGNMENT,
        group=2,
        shortest=12,
        signs=_IN_ASSIGNMENT,
    ),
    CredentialPattern(
        "access", CredentialRole.IDENTIFIER, "AKIA[A-Z0-9]{14,}", signs=("AKIA",)
    ),
    CredentialPattern("hex", CredentialRole.SECRET, "[0-9a-f]{16,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "short_secret",
        CredentialRole.SECRET,
        _SECRET_ASSIGNMENT,
        2,
        4,
        11,
        needs=_WHO_OR_WHERE,
        signs=_IN_ASSIGNMENT,
    ),
    CredentialPattern(
        "bare_secret",
        CredentialRole.SECRET,
        _BASE64_TOKEN,
        needs=(CredentialRole.IDENTIFIER,),
    ),
    CredentialPattern(
        "url_password",
        CredentialRole.SECRET,
        _URL_PASSWORD,
        group=1,
        needs=_WHO_OR_WHERE,
        signs=_IN_URL,
    ),
    CredentialPattern(
        "session_access",
        CredentialRole.IDENTIFIER,
        "ASIA[A-Z0-9]{14,}",
        needs=_A_SECRET,
        signs=("ASIA",),
    ),
    CredentialPattern(
        "user",
        CredentialRole.IDENTIFIER,
        _USER_ASSIGNMENT,
        group=2,
        shortest=2,
        needs=_A_SECRET,
        signs=_IN_ASSIGNMENT,
    ),
    CredentialPattern(
        "url_user",
        CredentialRole.IDENTIFIER,
        _URL_USER,
        group=1,
        needs=_A_SECRET,
        signs=_IN_URL,
    ),
    CredentialPattern(
        "host",
        CredentialRole.ENDPOINT,
        _HOST_ASSIGNMENT,
        group=2,
        needs=_A_SECRET,
        signs=_IN_ASSIGNMENT,
    ),
    CredentialPattern(
        "url_host",
        CredentialRole.ENDPOINT,
        _URL,
        group=1,
        needs=_A_SECRET,
        signs=_IN_URL,
    ),
)

# A scope ends at a blank line, or at a line break before a section heading.
_SCOPE_END = CredentialPattern(
    "scope_end", None, r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}+\])"
)
_TEXT_COLUMNS = ["doc_id", "content"]


def with_secret_spans(
    docs: DataFrame,
    *,
    patterns: Sequence[CredentialPattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    reach: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    output_column: str = "secrets",
) -> DataFrame:
    """Add a column with the spans of all secrets found in each row's text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``linked`` flag that is true
    if a complementary part is in its scope. Spans are sorted by start, then in ``patterns`` order, and may overlap.

    Null or empty texts have no spans. All rows are preserved, including duplicates and rows with a null or
    non-unique id. All columns are preserved, except that an existing ``output_column`` is replaced. Empty input
    gives empty output. Texts and secrets may have any length. Only rows with a match are materialized or shuffled;
    the rest are read a second time.

    :param reach: the maximum distance in characters between linked parts. Defaults to no limit within a scope.
    """
    if reach is not None and reach < 1:
        raise ValueError("reach must be positive")
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    # Key parts by both id and text hash, to distinguish rows that share an id.
    doc_id = F.coalesce(column(id_column).cast("string"), F.lit(""))
    key_columns = [doc_id.alias("doc_id"), F.xxhash64(text).alias("content")]
    has_match = reduce(
        or_,
        (
            kind.occurs_in(text)
            for kind in {kind.pattern: kind for kind in patterns}.values()
        ),
    )
    candidates = materialize(docs.where(has_match))
    parts = materialize(
        _parts(candidates.select(*key_columns, text.alias("text")), patterns)
    )

    span = F.struct("start", "order", "kind", "end", "linked")
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)),
        lambda part: F.struct(
            *(part[name].alias(name) for name in ("kind", "start", "end", "linked"))
        ),
    )
    reported_parts = _flag_linked_parts(
        parts, min(reach or _MAX_TEXT_LENGTH, _MAX_TEXT_LENGTH)
    ).where("linked OR strong")
    spans_by_doc = reported_parts.groupBy(*_TEXT_COLUMNS).agg(
        sorted_spans.alias("spans")
    )

    passthrough_columns = [
        column(name) for name in docs.columns if name.lower() != output_column.lower()
    ]
    joined = lookup(
        candidates.select(*key_columns, F.struct(*passthrough_columns).alias("row")),
        spans_by_doc,
        _TEXT_COLUMNS,
    )
    with_spans = joined.select(
        "row.*", F.coalesce("spans", F.array()).alias(output_column)
    )
    return with_spans.union(
        docs.where(~has_match).select(*passthrough_columns, F.array())
    )


def _parts(texts: DataFrame, patterns: Sequence[CredentialPattern]) -> DataFrame:
    """Return one row per credential part, with its offsets and scope.

    Spark has no function that returns the offsets of all matches. Since a text alternates between gaps and matches,
    the offsets are computed as a running sum of their lengths. Only the lengths are shuffled, not the text.
    """
    patterns = [*patterns, _SCOPE_END]
    matches_per_pattern = F.posexplode(F.array(*map(_match_lengths, patterns))).alias(
        "order", "matches"
    )
    matches = (
        texts.select(*_TEXT_COLUMNS, matches_per_pattern)
        .select(
            *_TEXT_COLUMNS, "order", F.posexplode("matches").alias("number", "match")
        )
        .select(*_TEXT_COLUMNS, "order", "number", "match.*")
        .distinct()
        .repartition(*_TEXT_COLUMNS)
    )

    def get_pattern_value(values: list) -> Column:
        return F.lit(values)[F.col("order")]

    end = (
        F.sum("advance")
        .over(Window.partitionBy(*_TEXT_COLUMNS, "order").orderBy("number"))
        .cast("int")
    )
    is_scope_end = F.col("order") == len(patterns) - 1
    scope = F.count_if(is_scope_end).over(
        Window.partitionBy(*_TEXT_COLUMNS).orderBy("end")
    )
    has_valid_length = F.col("length").between(
        get_pattern_value([p.shortest for p in patterns]),
        get_pattern_value([p.longest for p in patterns]),
    )
    linkable_roles = [
        [str(role) for role in kind.needs or CredentialRole if role != kind.role]
        for kind in patterns
    ]
    return (
        matches.withColumn("end", end)
        .withColumn("scope", scope)
        .where(~is_scope_end & has_valid_length)
        .select(
            *_TEXT_COLUMNS,
            "scope",
            "order",
            (F.col("end") - F.col("width")).alias("start"),
            "end",
            get_pattern_value([kind.name for kind in patterns]).alias("kind"),
            get_pattern_value([str(kind.role) for kind in patterns]).alias("role"),
            get_pattern_value([not kind.needs for kind in patterns]).alias("strong"),
            get_pattern_value(linkable_roles).alias("wanted"),
        )
    )


def _match_lengths(kind: CredentialPattern) -> Column:
    """Return, for each match, the distance from the previous match's end to its own, its value length and span width.

    The result is null if there is no match.
    """
    pattern = F.lit(kind.pattern)
    matches, values = (
        F.regexp_extract_all("text", pattern, group) for group in (0, kind.group)
    )
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        matches.alias("match"),
        values.alias("value"),
    )
    lengths = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment: F.struct(
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["value"]).alias("length"),
            F.length(segment["match" if kind.whole_match else "value"]).alias("width"),
        ),
    )
    return F.when(kind.occurs_in(F.col("text")), lengths)


def _flag_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked``: whether a part is within ``reach`` characters of a complementary part in the same scope.

    The interval join is binned, with bins (``strip``) of ``reach`` characters. No gap within a bin exceeds ``reach``,
    so its parts with the same role and linkable roles can be merged into one interval, which is then replicated to
    that bin and its two neighbours.
    """
    start = F.col("start").cast("bigint")
    end = F.col("end").cast("bigint")
    bin_id = F.col("strip")
    binned_parts = parts.withColumn(
        "strip", F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))
    )
    padded_interval = F.struct(
        "role",
        "wanted",
        (F.min(start) - reach).alias("start"),
        (F.max(end) + reach).alias("end"),
    )
    nearby_bins = F.explode(F.sequence(F.greatest(bin_id - 1, F.lit(0)), bin_id + 1))
    intervals = (
        binned_parts.groupBy(*_TEXT_COLUMNS, "scope", "strip", "role", "wanted")
        .agg(padded_interval.alias("other"))
        .select(*_TEXT_COLUMNS, "scope", nearby_bins.alias("strip"), "other")
    )
    is_linked = F.expr(
        "start <= other.end AND end >= other.start"
        " AND array_contains(wanted, other.role) AND array_contains(other.wanted, role)"
    )
    return (
        binned_parts.join(
            intervals.hint("merge"), [*_TEXT_COLUMNS, "scope", "strip"], "left"
        )
        .groupBy(*_TEXT_COLUMNS, "order", "kind", "start", "end", "strong")
        .agg((F.count_if(is_linked) > 0).alias("linked"))
    )

"""Line-oriented CSV parsing.

Spark's CSV reader assumes one column order per scan and lets an unclosed quote consume the following
lines. Feeds have different columns and a malformed line must remain a single record, so lines and values
are split with array functions instead.
"""

from dataclasses import dataclass

from geomerge.functions.sql import Sql, literal


@dataclass(frozen=True)
class CsvDialect:
    """The separator and quote character of a CSV feed."""

    separator: str = ";"
    quote: str = '"'

    def __post_init__(self) -> None:
        characters = {self.separator, self.quote} - {"\r", "\n"}
        if len(characters) != 2 or any(len(character) != 1 for character in characters):
            raise ValueError(
                "separator and quote must be two different single characters, neither a line end"
            )

    def lines(self, text: Sql) -> Sql:
        """Split text on every LF, dropping lines that are empty or contain only spaces and CRs."""
        return rf"filter(split({text}, '\n'), line -> line RLIKE '[^ \r]')"

    def values(self, line: Sql) -> Sql:
        """Split a line into untrimmed values.

        A quoted value extends to its closing quote or the end of the line, and a doubled quote
        inside it is an escaped quote. CRs outside quotes are dropped.
        """
        separator, quote = (
            f"\\x{{{ord(character):X}}}" for character in (self.separator, self.quote)
        )
        opening_quote = rf"\r*+{quote}"
        quoted_content = f"(?:[^{quote}]++|{quote}{quote})*+"
        value_pattern = literal(
            f"{separator}((?:{opening_quote}{quoted_content})?+[^{separator}]*+)"
        )
        unquote_pattern = literal(
            rf"(?s)\A(?:{opening_quote}({quoted_content}){quote}?)?(.*)"
        )
        unquoted = (
            f"replace(regexp_extract(raw, {unquote_pattern}, 1), {literal(self.quote * 2)}, {literal(self.quote)})"
            rf" || replace(regexp_extract(raw, {unquote_pattern}, 2), '\r')"
        )
        raw_values = f"regexp_extract_all({literal(self.separator)} || {line}, {value_pattern}, 1)"
        split_pattern = literal(
            self.separator if self.separator.isalnum() else "\\" + self.separator
        )
        return (
            f"if(contains({line}, {literal(self.quote)}), transform({raw_values}, raw -> {unquoted}),"
            rf" split(replace({line}, '\r'), {split_pattern}))"
        )

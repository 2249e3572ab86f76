"""Validate CSV record syntax and parse records with Spark's CSV parser."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, regexp_replace, when

from bindery.functions.text import is_full_match
from bindery.schemas import Feed

NULL_FIELD = "\\N"


@dataclass(frozen=True)
class CsvDialect:
    """CSV quoting and escaping rules. Each record is parsed independently of the others.

    Inside a quoted field, a quote is either doubled or preceded by ``escape``. For files with literal
    backslashes, set ``escape`` to the quote character.
    """

    escape: str = "\\"

    def is_whole(self, text: Column) -> Column:
        """Check whether the text is a single complete record with all quoted fields closed."""
        field_pattern = self._field()
        return is_full_match(text, rf"(?s){field_pattern}(?:,{field_pattern})*+")

    def leaves_quote_open(self, line: Column) -> Column:
        """Check whether a line that starts a record ends inside a quoted field."""
        return is_full_match(
            line, rf'(?s)(?:{self._field()},)*+"{self._content()}{self._mark}?'
        )

    def closes_quote(self, line: Column) -> Column:
        """Check whether a line that starts inside a quoted field ends the record."""
        return is_full_match(line, rf'(?s){self._content()}"(?:,{self._field()})*+\r?')

    def fields(self, record: Column, feed: Feed) -> Column:
        """Parse a complete record into a struct of the feed's raw columns.

        Missing fields are null and extra fields are dropped.
        """
        if self.escape != '"':
            # Spark's parser supports only one escape character, so normalize doubled quotes to use it.
            content = self._content(doubled=False)
            prefix = rf'(?:{self._field(doubled=False)},)*+"'
            doubled_quote_pattern = (
                rf'(?s)((?:\A{prefix}|\G(?!\A)(?:{content}",{prefix})?){content})""'
            )
            normalized_record = regexp_replace(
                record, doubled_quote_pattern, rf'$1\{self.escape}"'
            )
            record = when(record.contains('""'), normalized_record).otherwise(record)
        return from_csv(
            record, feed.raw_schema, {"escape": self.escape, "nullValue": NULL_FIELD}
        )

    @property
    def _mark(self) -> str:
        return "(?!)" if self.escape == '"' else rf"\x{ord(self.escape):02x}"

    def _content(self, doubled: bool = True) -> str:
        return rf'(?:[^"\x{ord(self.escape):02x}]++|{self._mark}.' + (
            '|"")*+' if doubled else ")*+"
        )

    def _field(self, doubled: bool = True) -> str:
        return rf'(?:"{self._content(doubled)}"|[^",\n][^,\n]*+)?+'

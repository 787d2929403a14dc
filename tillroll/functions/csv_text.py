"""Split CSV text into records and fields using Spark's built-in string functions.

Commas separate fields and LF or CRLF ends a record. A field that starts with a double quote may
contain commas, line breaks and doubled quotes. A quote anywhere else, or one that is never closed,
is treated as a literal, so malformed quoting cannot raise an error. No repetition in the patterns
backtracks, which avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    when,
)

# Java runs (?>[...]+) as one tight loop, several times faster than the equivalent [...]++.
_QUOTED = r'"(?>[^"]+|"")*+"'
_BARE_CR = r"\r(?!\n|\z)"
_FIELD = rf"(?:{_QUOTED})?+(?>[^,]*)"
# Skip a byte order mark on any line, so parsing doesn't depend on where the text is split.
_FIELD_START = r"(?:(?<![^,\n])|(?<=\ufeff)(?<![^\n]\ufeff))"
_QUOTED_FIELD_OR_LITERAL_QUOTE = rf'{_FIELD_START}{_QUOTED}|(?!{_FIELD_START})"'
_RECORD = rf'(?>[^"\r\n]+|{_FIELD_START}{_QUOTED}|"|{_BARE_CR})++'
_LINE_ENDS = r"(?:\r?\n)*+"
_HEADER = rf"\A\ufeff?+{_LINE_ENDS}({_RECORD})"


def extract_header(text: Column) -> Column:
    """Return a file's first record without any byte order mark, or an empty string if none."""
    return regexp_extract(text, _HEADER, 1)


def extract_body(text: Column) -> Column:
    """Return a file's text after the header record."""
    return substr(text, length(regexp_extract(text, _HEADER, 0)) + 1)


def split_records(text: Column) -> Column:
    """Split text into an array of records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_into_chunks(text: Column, chunk_size: int) -> Column:
    """Split text into an array of chunks, each with up to ``chunk_size`` complete records."""
    return regexp_extract_all(
        text, lit(rf"(?:{_RECORD}{_LINE_ENDS}){{1,{chunk_size}}}+"), 0
    )


def has_unclosed_quote(lines: Column) -> Column:
    """Check whether a block of complete lines contains an unclosed quoted field."""
    return lines.rlike(rf'\A(?>[^"]+|{_QUOTED_FIELD_OR_LITERAL_QUOTE})*+"')


def starts_with_closed_quotes(lines: Column) -> Column:
    """Check whether a block of complete lines starts with a properly closed quoted field."""
    return lines.rlike(rf"\A{_QUOTED}")


def first_record_length(lines: Column) -> Column:
    """Return the first record's length in characters, including its line end; null if incomplete."""
    record = regexp_substr(
        lines, lit(rf'\A(?>[^"\n]+|{_QUOTED_FIELD_OR_LITERAL_QUOTE})*+\n')
    )
    return length(record)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    matched_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1
    )
    return when(record.contains('"'), matched_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip and unescape the quotes of a quoted field; an empty field becomes null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unescaped)
        .otherwise(field)
    )

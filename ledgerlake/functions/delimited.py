"""Split delimited text with RFC 4180 quoting, for use in delimiter detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"?'


def _quoted_field_pattern(separator: str) -> str:
    return rf'"(?<![^{separator}\r\n]"){_QUOTED_TAIL_PATTERN}'


def split_records(text: Column, separator: str) -> Column:
    """Split text into records, dropping line terminators and blank lines."""
    return regexp_extract_all(
        text, lit(rf'(?:[^"\r\n]++|{_quoted_field_pattern(separator)}|")++'), 0
    )


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    field_pattern = rf'[{separator}]((?:"{_QUOTED_TAIL_PATTERN})?+[^{separator}]*+)'
    return regexp_extract_all(concat(lit(separator), record), lit(field_pattern), 1)


def mask_quoted_fields(text: Column, separator: str) -> Column:
    """Replace each quoted field with a placeholder letter so that every line is one record."""
    return regexp_replace(text, _quoted_field_pattern(separator), "q")


def count_separators(masked_text: Column, separator: str) -> Column:
    """Count the separators in each record of text whose quoted fields are masked."""
    return transform(
        regexp_extract_all(masked_text, lit(r"[^\r\n]++"), 0),
        lambda line: octet_length(line) - octet_length(replace(line, lit(separator))),
    )

"""The raw CSV dialect and helpers for parsing a single block inside a task.

Files are UTF-8 with an optional BOM, ``;``-delimited, and start with a header. Blank lines are
skipped. A field that starts with ``"`` is quoted, escapes quotes by doubling them and may span
lines. A quote anywhere else is literal, and an unclosed quote extends to the end of the input.
Outside quotes a record ends at LF, CRLF or a lone CR, matching Spark, Arrow and pandas, whose
writers quote any value that contains one.

Spark's CSV reader can't split files with multiline values, matches columns by position across
files, and doesn't expose a record's field count. Landed files need splitting, matching by name and
field counts, so their blocks are tokenized with Arrow.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Collection, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

BOM = "\N{BYTE ORDER MARK}"
SEPARATOR = ";"

_MAX_FIELD_CHARS = 2**31 - 1
# In long values Arrow misses a separator or quote right after a NUL byte, so NULs are escaped.
_ESCAPES = ((b"\x01", b"\x01\x02"), (b"\x00", b"\x01\x03"))
_QUOTED_FIELD_PATTERN = rb'"(?<![^%s\r\n]")(?:[^"]++|"")*+"?'
_RECORD_PATTERN = rb'(?:[^"\r\n]++|%s|")++'


class ChunkSummary(NamedTuple):
    """Summary of complete lines: records started, first record's end, and unclosed-quote flag."""

    records: int
    first_end: int | None
    open: bool


def outline(lines: bytes, separator: str = SEPARATOR) -> ChunkSummary:
    quoted_field = _QUOTED_FIELD_PATTERN % re.escape(separator.encode())
    masked = re.sub(quoted_field, b"q", lines)
    records = masked.splitlines()
    first_match = re.search(_RECORD_PATTERN % quoted_field, lines)
    # The trailing newline is masked only if it is inside an unclosed quote.
    is_open = lines.endswith(b"\n") and not masked.endswith(b"\n")
    return ChunkSummary(
        len(records) - records.count(b""), first_match and first_match.end(), is_open
    )


def extend_chunk_summary(
    summary: ChunkSummary, length: int, lines: bytes, separator: str
) -> ChunkSummary:
    """Extend ``summary``, which covers ``length`` bytes, with the ``lines`` that follow."""
    # Prepend a quote to resume an open record, and avoid counting that record twice.
    reopened = int(summary.open)
    appended = outline(b'"' * reopened + lines, separator)
    has_first_record = appended.records and summary.records == reopened
    first_end = (
        length - reopened + appended.first_end
        if has_first_record
        else summary.first_end
    )
    return ChunkSummary(
        summary.records - reopened + appended.records, first_end, appended.open
    )


def find_complete_records(prefix: bytes, separator: str = SEPARATOR) -> slice:
    """Return the slice of a file prefix holding complete data records, excluding the header."""
    record = _RECORD_PATTERN % (_QUOTED_FIELD_PATTERN % re.escape(separator.encode()))
    match = re.match(
        rb"[\r\n]*+%s[\r\n]((?>%s[\r\n]|[\r\n])*+)" % (record, record), prefix
    )
    return slice(*match.span(1)) if match else slice(0, 0)


def stream_records(file: BinaryIO, separator: str = SEPARATOR) -> Iterator[list[str]]:
    """Lazily iterate over a file's records, header included. Meant for reading the first few."""
    csv.field_size_limit(_MAX_FIELD_CHARS)
    file.seek(len(BOM.encode()) if file.read(len(BOM.encode())) == BOM.encode() else 0)
    text = io.TextIOWrapper(file, "utf-8", "replace", "")
    return filter(None, csv.reader(text, delimiter=separator))


def read_header(body: bytes, separator: str = SEPARATOR) -> list[str]:
    """Return the lowercased column names, or an empty list if there are no records."""
    return [
        name.lower() for name in next(stream_records(io.BytesIO(body), separator), [])
    ]


def deduplicate_column_names(names: list[str]) -> list[str]:
    """Suffix duplicate names: the second ``id`` becomes ``id_2``, the third ``id_3``."""
    counts, deduplicated = Counter(), []
    for name in names:
        counts[name] += 1
        deduplicated.append(name if counts[name] == 1 else f"{name}_{counts[name]}")
    return deduplicated


class ParsedRecords(NamedTuple):
    """A block's data record count, 0-based ``ragged`` indices, and well-formed records' values."""

    count: int
    ragged: list[int]
    values: dict[int, pa.Array]
    is_utf8: bool


def _unescape_values(values: pa.Array) -> pa.Array:
    for byte, escape in reversed(_ESCAPES):
        values = pc.replace_substring(values, escape, byte)
    return values


def _is_utf8(body: bytes) -> bool:
    """Validate UTF-8 with Arrow. A decode/encode round trip would fragment the worker's heap."""
    try:
        pa.array([body], pa.large_binary()).cast(pa.large_string())
    except pa.ArrowInvalid:
        return False
    return True


def read_values(
    body: bytes, width: int, places: Collection[int], separator: str = SEPARATOR
) -> ParsedRecords:
    """Parse the columns at indices ``places`` from a block whose header has ``width`` columns.

    Empty fields become null and invalid UTF-8 bytes become U+FFFD.
    """
    is_utf8, has_nul = _is_utf8(body), b"\0" in body
    text = body if is_utf8 else body.decode(errors="replace").encode()
    if not width:
        return ParsedRecords(0, [], {}, is_utf8)
    for byte, escape in _ESCAPES if has_nul else ():
        text = text.replace(byte, escape)
    ragged_indices = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_indices.append(row.number - 2)
        return "skip"

    selected_cols = [str(index) for index in places or [0]]
    table = arrow_csv.read_csv(
        pa.BufferReader(text),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(width))),
            block_size=len(text) + 1,
            use_threads=False,
        ),
        arrow_csv.ParseOptions(
            delimiter=separator,
            newlines_in_values=True,
            invalid_row_handler=handle_invalid_row,
        ),
        arrow_csv.ConvertOptions(
            include_columns=selected_cols,
            column_types=dict.fromkeys(selected_cols, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        ),
    ).slice(1)
    values = {index: table[str(index)].combine_chunks() for index in places}
    if has_nul:
        values = {index: _unescape_values(column) for index, column in values.items()}
    return ParsedRecords(
        table.num_rows + len(ragged_indices), ragged_indices, values, is_utf8
    )

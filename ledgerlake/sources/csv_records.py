"""Parse records, count them and infer column types from raw CSV blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    collect_set,
    count_if,
    get,
    lit,
    size,
    sort_array,
    when,
)

from ledgerlake.sources.csv_blocks import BlockTable, CsvSegment
from ledgerlake.sources.csv_dialect import (
    BOM,
    deduplicate_column_names,
    read_header,
    read_values,
    stream_records,
)
from ledgerlake.sources.manifest import Manifest, expand_files
from ledgerlake.sources.store import Store

# Candidate column types, narrowest first, with the regex their values must match.
_INTEGER = r"-?(0|[1-9][0-9]{0,17})"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SPELLINGS = {
    "boolean": "True|False",
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(\.[0-9]+)?",
    "date": _DAY,
    "timestamp": rf"{_DAY} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?",
}


def read_records(
    blocks: BlockTable,
    keep: Sequence[str],
    columns: Sequence[str],
    into: Sequence[str] = (),
) -> DataFrame:
    """Return one row per data record: ``keep`` columns, 1-based ``record_no`` and string fields.

    Fields are matched by header name, ignoring case and position; missing or empty ones are null.
    A record whose field count differs from its header's is flagged ``malformed`` and all its fields
    are null. ``into`` renames the columns in the result.
    """
    names = [name.lower() for name in columns]
    separator = blocks.separator

    def parse_segments(
        segments: Iterator[CsvSegment], records_before: Sequence[int]
    ) -> Iterator[tuple]:
        for segment in segments:
            header = deduplicate_column_names(read_header(segment.body, separator))
            col_indices = {name: header.index(name) for name in names if name in header}
            parsed = read_values(
                segment.body, len(header), col_indices.values(), separator
            )
            malformed = np.zeros(parsed.count, bool)
            malformed[parsed.ragged] = True
            row_indices = pa.array(np.cumsum(~malformed) - 1, mask=malformed)
            nulls = pa.nulls(parsed.count, pa.string())
            values = [
                (
                    parsed.values[col_indices[n]].take(row_indices)
                    if n in col_indices
                    else nulls
                )
                for n in names
            ]
            counts = segment.tally(range(parsed.count))
            offsets = np.subtract(records_before, segment.starts).repeat(counts)
            record_numbers = offsets + 1 + np.arange(parsed.count)
            yield np.repeat(segment.blocks, counts), [
                record_numbers,
                malformed,
                *values,
            ]
            records_before = np.add(records_before, counts)

    # Header names can be arbitrary, so use positional names and rename at the end.
    fields_ddl = "".join(f", _{index} string" for index in range(len(names)))
    records_df = blocks.expand(
        parse_segments,
        ["records_before"],
        keep,
        f"_no bigint, _bad boolean{fields_ddl}",
    )
    return records_df.toDF(*keep, "record_no", "malformed", *(into or columns))


def find_first_valid_records(
    store: Store, files: Manifest, count: int, keep: Sequence[str]
) -> DataFrame:
    """Return the ``record_no`` of each file's first ``count`` valid records, reading no further."""
    tree = store.tree

    def scan_file(key: str) -> Iterator[list]:
        with tree.open(key) as file:
            records = stream_records(file)
            width = len(next(records, []))
            record_numbers = (
                number
                for number, fields in enumerate(records, 1)
                if len(fields) == width
            )
            yield [list(islice(record_numbers, count))]

    return expand_files(
        files.spread("object_key"), scan_file, ["object_key"], keep, "record_no bigint"
    )


def read_headers(blocks: BlockTable, keep: Sequence[str]) -> DataFrame:
    """Return the lowercased ``header`` of each file that has one, reading only its first block."""
    separator = blocks.separator

    def parse_header(segments: Iterator[CsvSegment]) -> Iterator[tuple]:
        segment = next(segments)
        if names := read_header(segment.body, separator):
            yield segment.blocks, [[names] * len(segment.blocks)]

    return blocks.first_only().expand(parse_header, [], keep, "header array<string>")


def count_records(blocks: BlockTable, by: Sequence[str]) -> DataFrame:
    """Aggregate ``has_bom``, ``is_utf8``, ``column_count`` and record counts per group of files.

    ``record_count`` includes ``ragged_records``, whose field count differs from their header's.
    """
    separator = blocks.separator

    def compute_stats(segments: Iterator[CsvSegment]) -> Iterator[tuple]:
        for segment in segments:
            body, blocks = segment.body, segment.blocks
            has_bom, width = body.startswith(BOM.encode()), len(
                read_header(body, separator)
            )
            parsed = read_values(body, width, [], separator)
            shared_stats = [
                [stat] * len(blocks) for stat in (has_bom, parsed.is_utf8, width)
            ]
            yield blocks, [
                *shared_stats,
                segment.tally(range(parsed.count)),
                segment.tally(parsed.ragged),
            ]

    schema = "bom boolean, utf8 boolean, width int, records bigint, ragged bigint"
    segment_stats_df = blocks.expand(compute_stats, [], by, schema)
    return segment_stats_df.groupBy(*by).agg(
        bool_and("bom").alias("has_bom"),
        bool_and("utf8").alias("is_utf8"),
        F.max("width").alias("column_count"),
        F.sum("records").alias("record_count"),
        F.sum("ragged").alias("ragged_records"),
    )


def _are_valid_dates(values: pa.Array) -> bool:
    dates = pc.utf8_slice_codeunits(values, 0, 10)
    try:
        dates.cast(pa.date32())
    except pa.ArrowInvalid:
        return False
    return not pc.min(dates).as_py().startswith("0000")


def _infer_narrowest_types(values: pa.Array, counts: list[int]) -> list[str | None]:
    """Infer the type of each consecutive slice of ``counts`` values, or None for an empty slice.

    Only types that match a slice's first value are tried, and each pattern is evaluated over the
    whole array at most once.
    """

    @cache
    def match_pattern(pattern: str) -> pa.Array:
        return pc.match_substring_regex(values, f"^(?:{pattern})$")

    @cache
    def has_invalid_dates(pattern: str) -> bool:
        return pattern.startswith(_DAY) and not _are_valid_dates(
            values.filter(match_pattern(pattern))
        )

    def is_valid_slice(pattern: str, start: int, count: int) -> bool:
        if match_pattern(pattern).slice(start, count).false_count:
            return False
        return not has_invalid_dates(pattern) or _are_valid_dates(
            values.slice(start, count)
        )

    def infer_type(start: int, count: int) -> str | None:
        if not count:
            return None
        first_value = values[start].as_py()
        for type_name, pattern in _SPELLINGS.items():
            if re.fullmatch(pattern, first_value) and is_valid_slice(
                pattern, start, count
            ):
                return type_name
        return "string"

    return list(map(infer_type, accumulate(counts, initial=0), counts))


def describe_columns(
    blocks: BlockTable, by: Sequence[str], pool_repeats: bool = False
) -> DataFrame:
    """Profile columns, returning one row per table (keyed by ``by``) and column in any header.

    Each row has the ``column_name``, its minimum header ``position``, the ``file_count`` of files
    containing it, the ``filled_count`` of non-empty values and the narrowest ``data_type`` that
    fits them all. Zero-padded numbers stay strings. Malformed records are excluded. A file's
    ``good_records`` and ``skipped_records`` are attributed to its first column only, so that they
    sum to the table's totals.

    Duplicate header names get a numeric suffix, unless ``pool_repeats`` merges them into one column.
    """
    separator = blocks.separator

    def profile_segment(
        segment: CsvSegment, is_file_start: list[bool]
    ) -> tuple[np.ndarray, list]:
        header = read_header(segment.body, separator)
        header = header if pool_repeats else deduplicate_column_names(header)
        col_indices = range(len(header))
        blocks = segment.blocks
        parsed = read_values(segment.body, len(header), col_indices, separator)
        skipped_counts = segment.tally(parsed.ragged)
        valid_counts = [
            total - bad
            for total, bad in zip(segment.tally(range(parsed.count)), skipped_counts)
        ]
        slices = list(zip(accumulate(valid_counts, initial=0), valid_counts))
        non_null_counts = []
        data_types = []
        for values in parsed.values.values():
            counts = [
                count - values.slice(start, count).null_count for start, count in slices
            ]
            non_null_counts += counts
            data_types += _infer_narrowest_types(values.drop_null(), counts)
        is_first_occurrence = [
            header.index(header[index]) == index for index in col_indices
        ]
        return np.tile(blocks, len(header)), [
            [name for name in header for _ in blocks],
            [index + 1 for index in col_indices for _ in blocks],
            [
                is_first and is_start
                for is_first in is_first_occurrence
                for is_start in is_file_start
            ],
            non_null_counts,
            data_types,
            [0 if index else count for index in col_indices for count in valid_counts],
            [
                0 if index else count
                for index in col_indices
                for count in skipped_counts
            ],
        ]

    def profile_segments(
        segments: Iterator[CsvSegment], block_numbers: Sequence[int]
    ) -> Iterator[tuple]:
        for segment_no, segment in enumerate(segments):
            yield profile_segment(
                segment, [block_no == segment_no == 0 for block_no in block_numbers]
            )

    schema = (
        "column_name string, position int, new_file boolean, filled bigint, kind string, "
        "good bigint, skipped bigint"
    )
    distinct_types = collect_set("kind")
    common_type = (
        when(size(distinct_types) == 1, get(distinct_types, 0))
        .when(sort_array(distinct_types) == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    # Pre-aggregate each segment to one row per block and column before the shuffle.
    segment_stats_df = blocks.expand(profile_segments, ["block_no"], by, schema)
    return segment_stats_df.groupBy(*by, "column_name").agg(
        F.min("position").alias("position"),
        count_if("new_file").alias("file_count"),
        F.sum("filled").alias("filled_count"),
        common_type.alias("data_type"),
        F.sum("good").alias("good_records"),
        F.sum("skipped").alias("skipped_records"),
    )

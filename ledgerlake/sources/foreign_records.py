"""Read named fields from JSON and Parquet files as strings, consistent with the raw CSV dialect.

Spark's readers apply one schema to all files, reformat JSON numbers and don't expose record
numbers, so each file is instead streamed by a task in bounded batches.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import Any, TextIO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ledgerlake.sources.manifest import Manifest, expand_files
from ledgerlake.sources.store import Store

_BATCH_RECORDS = 10_000
_READ_CHARS = 1 << 20

_SPACE = re.compile(r"\s*")
_AFTER_ELEMENT = re.compile(r"\s*([,\]])")


def _build_json_decoder() -> json.JSONDecoder:
    """Build a decoder that keeps numbers as text and lowercases keys (first duplicate wins)."""
    return json.JSONDecoder(
        parse_float=str,
        parse_int=str,
        parse_constant=str,
        object_pairs_hook=lambda pairs: {
            name.lower(): value for name, value in reversed(pairs)
        },
    )


def _iter_array_elements(stream: TextIO, decoder: json.JSONDecoder) -> Iterator[Any]:
    """Yield the elements of a JSON array whose opening bracket has already been consumed."""
    buffer, offset, delimiter = "", 0, "["
    while delimiter != "]":
        try:
            start = _SPACE.match(buffer, offset).end()
            is_empty = delimiter == "[" and buffer.startswith("]", start)
            element, end = (
                (None, start) if is_empty else decoder.raw_decode(buffer, start)
            )
            if not (delimiter_match := _AFTER_ELEMENT.match(buffer, end)):
                raise ValueError(
                    "an element is followed by neither a comma nor a bracket"
                )
        except ValueError:
            if not (chunk := stream.read(max(_READ_CHARS, len(buffer) - offset))):
                raise
            buffer, offset = buffer[offset:] + chunk, 0
            continue
        if not is_empty:
            yield element
        offset = delimiter_match.end()
        delimiter = delimiter_match[1]
    if buffer[offset:].strip() or any(map(str.strip, stream)):
        raise ValueError("there is text after the array")


def _as_text(value: Any) -> str | None:
    text = value if value is None or isinstance(value, str) else json.dumps(value)
    # A JSON escape can produce an unpaired surrogate, which UTF-8 can't encode.
    return text and text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _iter_json_batches(source: pa.NativeFile, names: Sequence[str]) -> Iterator[list]:
    stream = io.TextIOWrapper(source, "utf-8-sig", newline="\n")
    while (first_char := stream.read(1)).isspace():
        pass
    if first_char == "[":
        records = _iter_array_elements(stream, _build_json_decoder())
    else:
        stream.seek(0)
        records = map(_build_json_decoder().decode, filter(str.strip, stream))
    while batch := list(islice(records, _BATCH_RECORDS)):
        objects = [record if isinstance(record, dict) else {} for record in batch]
        yield [[_as_text(obj.get(name)) for obj in objects] for name in names]


def _iter_parquet_batches(
    source: pa.NativeFile, names: Sequence[str]
) -> Iterator[list]:
    def to_strings(values: pa.Array) -> Sequence:
        if pa.types.is_decimal(values.type):
            return [
                None if value is None else f"{value:f}" for value in values.to_pylist()
            ]
        return values.cast(pa.string())

    for batch in pq.ParquetFile(source).iter_batches(_BATCH_RECORDS, use_threads=False):
        batch_names = [name.lower() for name in batch.schema.names]
        nulls = pa.nulls(batch.num_rows)
        yield [
            to_strings(batch[batch_names.index(name)] if name in batch_names else nulls)
            for name in names
        ]


def read_foreign_records(
    store: Store, files: Manifest, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per record: the ``keep`` columns, ``record_no`` and ``columns`` as strings.

    ``files`` must list unpacked files and have a ``format`` column. Fields are matched by name,
    case-insensitively, and the first match wins. A file that can't be read to the end produces one
    extra row with ``error`` set.
    """
    tree = store.tree
    names = [name.lower() for name in columns]

    def read_file(key: str, file_format: str) -> Iterator[list]:
        records_read = 0
        iter_batches = (
            _iter_parquet_batches if file_format == "parquet" else _iter_json_batches
        )
        with tree.open(key) as source:
            try:
                for values in iter_batches(source, names):
                    count = len(values[0])
                    yield [records_read + 1 + np.arange(count), [None] * count, *values]
                    records_read += count
            except (OSError, ValueError, NotImplementedError, RecursionError) as error:
                yield [
                    [None],
                    [f"{type(error).__name__}: {error}"],
                    *([None] for _ in names),
                ]

    fields_ddl = "".join(f", {name} string" for name in columns)
    schema = f"record_no bigint, error string{fields_ddl}"
    return expand_files(
        files.spread("object_key"), read_file, ["object_key", "format"], keep, schema
    )

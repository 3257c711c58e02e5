"""Split raw CSV files into blocks that tasks can parse independently.

A small file is a single block. Parsing needs many times the memory of the raw text, so a task
processes a block in small segments of complete records, each prefixed with the file's header.
Parser startup dominates the cost of very small blocks, so those with the same header are coalesced
into one segment.

Values may span lines, so a large file can't be split at an arbitrary line break. However, a line
starts in one of only two states: inside or outside quotes. Every chunk is therefore summarized
under both assumptions in parallel, and a window over the summaries resolves the actual state (based
on Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019).
"""

from __future__ import annotations

import io
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    last,
    lead,
    lit,
    pmod,
    row_number,
    when,
)

from ledgerlake.sources.csv_dialect import (
    BOM,
    SEPARATOR,
    ChunkSummary,
    extend_chunk_summary,
    find_complete_records,
    outline,
)
from ledgerlake.sources.filesystem import FileTree
from ledgerlake.sources.manifest import (
    BulkAction,
    Manifest,
    expand_files,
    for_each_file,
)
from ledgerlake.sources.store import Store

BLOCK_SETTING = "spark.ledgerlake.csvBlockBytes"
DEFAULT_BLOCK_BYTES = 16 << 20

_PIECE_BYTES = 1 << 20
# A block counts as small if this many blocks of its size fit in one segment.
_SHORT_BLOCKS = 32
_HEADER_GUESS_BYTES = 4 << 10
_OUTLINE = "struct<records: int, first_end: int, open: boolean>"


def _split_block(chunks: Iterable[bytes], size: int, separator: str) -> Iterator[bytes]:
    """Split a block into segments of about ``size`` bytes, or larger to fit a long record."""
    buffer, carryover_bytes = bytearray(), 0
    for chunk in chunks:
        for offset in range(0, len(chunk), size):
            # Rescan a long record only after the buffer has doubled, to keep the work linear.
            if len(buffer) >= max(size, 2 * carryover_bytes):
                span = find_complete_records(
                    _replace_bom_with_newlines(bytes(buffer)), separator
                )
                if span.start < span.stop:
                    yield bytes(buffer[: span.stop])
                    del buffer[span]
                carryover_bytes = len(buffer)
            buffer += chunk[offset : offset + size]
    yield bytes(buffer)


class CsvSegment(NamedTuple):
    """A header plus complete records, with the 0-based record index at which each block starts."""

    body: bytes
    starts: Sequence[int] = (0,)

    @property
    def blocks(self) -> range:
        return range(len(self.starts))

    def tally(self, record_indices: Sequence[int]) -> list[int]:
        """Count the given record indices per block. They must be in ascending order."""
        bounds = [
            *(bisect_left(record_indices, start) for start in self.starts),
            len(record_indices),
        ]
        return [end - start for start, end in pairwise(bounds)]


def _split_header(body: bytes, separator: str) -> tuple[bytes, bytes, int] | None:
    """Return a block's header, data lines and data record count.

    Returns None if the block has no header, or has invalid UTF-8 or an unclosed quote that would
    affect other blocks.
    """
    try:
        body.decode()
    except UnicodeDecodeError:
        return None
    lines = body + b"\n"
    summary = outline(_replace_bom_with_newlines(lines), separator)
    if summary.open or not summary.records:
        return None
    return lines[: summary.first_end], lines[summary.first_end :], summary.records - 1


def _coalesce_small_blocks(
    bodies: Iterable[bytes], size: int, separator: str
) -> Iterator[tuple[Sequence[int], CsvSegment]]:
    """Coalesce small blocks that share a header, buffering about ``size`` bytes at a time.

    Yields each segment along with the input indices of its blocks.
    """
    blocks_by_header = defaultdict(list)
    buffered_bytes = 0

    def flush() -> Iterator[tuple[Sequence[int], CsvSegment]]:
        while blocks_by_header:
            header, blocks = blocks_by_header.popitem()
            indices, lines, counts = zip(*blocks)
            yield indices, CsvSegment(
                b"".join([header, *lines]), [0, *accumulate(counts[:-1])]
            )

    for index, body in enumerate(bodies):
        if parts := _split_header(body, separator):
            header, lines, count = parts
            blocks_by_header[header].append((index, lines, count))
            buffered_bytes += len(body)
        else:
            yield [index], CsvSegment(body)
        if buffered_bytes >= size:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


@dataclass(frozen=True)
class BlockTable:
    """A table with one row per block, and a function to read a block from its ``source`` columns.

    Each row has its file's columns, a 0-based ``block_no`` and ``records_before``, the number of
    preceding records in the file. ``most_bytes`` takes the ``source`` values and returns an upper
    bound on the size of the block's records.
    """

    table: DataFrame
    source: Sequence[str]
    read: Callable[..., Iterable[bytes]]
    most_bytes: Callable[..., int]
    separator: str = SEPARATOR

    def first_only(self) -> BlockTable:
        return replace(self, table=self.table.where("block_no = 0"))

    def expand(
        self,
        action: Callable[..., Iterable[tuple[Sequence[int], Sequence]]],
        input_cols: Sequence[str],
        keep: Sequence[str],
        output_schema: str,
    ) -> DataFrame:
        """Like ``expand_files``, but over one block's segments or a single coalesced segment.

        ``action`` receives an iterator of segments and, for each of ``input_cols``, a tuple with
        one value per block. It yields pairs of per-row block indices and output columns.
        """
        read, max_bytes = self.read, self.most_bytes
        num_source_cols = len(self.source)
        separator = self.separator

        def get_inputs(rows: Iterable[tuple]) -> Iterator[tuple]:
            return zip(*(row[num_source_cols:] for row in rows))

        def process_block(*row) -> Iterable[Sequence]:
            segments = map(
                CsvSegment,
                _split_block(read(*row[:num_source_cols]), _PIECE_BYTES, separator),
            )
            return (columns for _, columns in action(segments, *get_inputs([row])))

        def is_small_block(*row) -> bool:
            return max_bytes(*row[:num_source_cols]) * _SHORT_BLOCKS <= _PIECE_BYTES

        def process_small_blocks(
            rows: list[tuple],
        ) -> Iterator[tuple[np.ndarray, Sequence]]:
            bodies = (b"".join(read(*row[:num_source_cols])) for row in rows)
            # Coalescing copies the blocks, so halve the segment size to use the same memory.
            for indices, segment in _coalesce_small_blocks(
                bodies, _PIECE_BYTES // 2, separator
            ):
                for blocks, columns in action(
                    iter([segment]), *get_inputs(rows[i] for i in indices)
                ):
                    yield np.take(indices, blocks), columns

        bulk = BulkAction(is_small_block, process_small_blocks)
        return expand_files(
            self.table,
            process_block,
            [*self.source, *input_cols],
            keep,
            output_schema,
            bulk,
        )


def _as_single_blocks(files: DataFrame) -> DataFrame:
    return files.selectExpr("*", "0 AS block_no", "0L AS records_before")


def blocks_from_bodies(files: DataFrame) -> BlockTable:
    """Build a block table from a DataFrame that already holds each file's ``body``."""
    return BlockTable(
        _as_single_blocks(files), ["body"], lambda body: [bytes(body)], len
    )


def block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_BYTES)))


def _seek_line_start(file: BinaryIO, start: int, end: int) -> int:
    if start:
        file.seek(start - 1)
        start += len(file.readline(end - start + 1)) - 1
    return start


def _read_lines(file: BinaryIO, length: int) -> bytes:
    lines = file.read(max(length, 0))
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    return lines


def read_lines_in_range(file: BinaryIO, start: int, end: int) -> tuple[int, bytes]:
    """Return the offset of the first line starting in a byte range, and all such lines in full."""
    start = _seek_line_start(file, start, end)
    return start, _read_lines(file, end - start)


def _replace_bom_with_newlines(start: bytes) -> bytes:
    """Replace the BOM with newlines, preserving offsets and letting a quote after it open a field."""
    without_bom = start.removeprefix(BOM.encode())
    return without_bom.rjust(len(start), b"\n")


def _summarize_chunk(
    tree: FileTree, key: str, chunk_no: int, size: int, separator: str
) -> tuple[int, ChunkSummary | None, ChunkSummary | None]:
    """Return a chunk's offset and its summaries assuming it starts outside and inside quotes."""
    end = (chunk_no + 1) * size
    # For the inside case, summarize the chunk as if it were prefixed with an opening quote.
    outside = ChunkSummary(0, None, False)
    inside = ChunkSummary(1, 1, True)
    length = 0
    with io.BufferedReader(tree.open(key), 1 << 16) as file:
        start = _seek_line_start(file, chunk_no * size, end)
        while lines := _read_lines(file, min(_PIECE_BYTES, end - start - length)):
            lines = lines if start + length else _replace_bom_with_newlines(lines)
            outside = extend_chunk_summary(outside, length, lines, separator)
            inside = extend_chunk_summary(inside, length + 1, lines, separator)
            length += len(lines)
    return (start, outside, inside) if length else (start, None, None)


def _summarize_chunks(
    store: Store, files: Manifest, size: int, separator: str
) -> DataFrame:
    tree = store.tree
    chunk_numbers = expr(f"sequence(0, size_bytes DIV {size})")
    chunks = files.with_files(files.files.withColumn("_chunk", explode(chunk_numbers)))
    return for_each_file(
        chunks.spread("object_key", "_chunk"),
        lambda key, chunk_no: _summarize_chunk(tree, key, chunk_no, size, separator),
        ["object_key", "_chunk"],
        f"_offset bigint, _outside {_OUTLINE}, _inside {_OUTLINE}",
    )


def with_quote_state(chunks_df: DataFrame, preceding: WindowSpec) -> DataFrame:
    """Add ``_quoted``, whether a chunk starts inside quotes, from the ``preceding`` summaries."""
    # Each chunk either resets the quote state to a known value, flips it, or leaves it unchanged.
    # A chunk therefore starts in the state of the last reset, toggled once per flip since then.
    open_if_outside = expr("int(_outside.open)")
    open_if_inside = expr("int(_inside.open)")
    flip_count = count_if(open_if_outside > open_if_inside).over(preceding)
    reset_state = when(
        open_if_outside == open_if_inside, open_if_outside - col("_flips")
    )
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding), lit(0)
    )
    is_quoted = pmod(last_reset_state + col("_flips"), 2) == 1
    return chunks_df.withColumn("_flips", flip_count).withColumn("_quoted", is_quoted)


def _split_large_files(
    store: Store, files: Manifest, size: int, separator: str
) -> DataFrame:
    """Split files into record-aligned byte ranges, each with its file's header end offset."""
    file_window = Window.partitionBy("object_key").orderBy("_chunk")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks_df = (
        with_quote_state(_summarize_chunks(store, files, size, separator), preceding)
        .withColumn(
            "_begun", expr("IF(_quoted, _inside.records - 1, _outside.records)")
        )
        .where("_begun > 0")
        .withColumn("block_no", row_number().over(file_window) - 1)
        .withColumn("_start", expr("_offset + IF(_quoted, _inside.first_end - 1, 0)"))
        .withColumn("_end", lead("_start").over(file_window))
    )
    # If the header is the only record in its chunk, it may extend into the following chunks.
    header_end = expr("IF(_begun = 1, _end, _offset + _outside.first_end)")
    return blocks_df.select(
        *files.files.columns,
        "block_no",
        coalesce(F.sum("_begun").over(preceding) - 1, lit(0)).alias("records_before"),
        expr("IF(block_no = 0, 0, _start) AS _start"),
        "_end",
        first(header_end).over(preceding).alias("_header_end"),
    )


def read_blocks(
    store: Store, files: Manifest, separator: str = SEPARATOR
) -> BlockTable:
    """Return the blocks of the listed files, each with its file's manifest columns."""
    tree, size = store.tree, block_bytes(store.spark)
    is_large = col("size_bytes") > size
    ranges_df = _as_single_blocks(files.files.where(~is_large))
    ranges_df = ranges_df.selectExpr(
        "*", "0L AS _start", "bigint(NULL) AS _end", "0L AS _header_end"
    )
    if files.largest > size:
        ranges_df = ranges_df.unionByName(
            _split_large_files(store, files.where(is_large), size, separator)
        )

    def read_block(
        _, key: str, start: int, end: int | None, header_end: int | None
    ) -> Iterator[bytes]:
        if header_end:
            yield tree.read(key, 0, header_end) + b"\n"
        yield from tree.chunks(key, start, end)

    blocks_df = files.with_files(ranges_df).spread("object_key", "block_no")
    source_cols = ["size_bytes", "object_key", "_start", "_end", "_header_end"]
    return BlockTable(
        blocks_df, source_cols, read_block, lambda size_bytes, *_: size_bytes, separator
    )


def read_header_blocks(store: Store, files: Manifest) -> BlockTable:
    """Return one header-only block per file, of any length, without scanning the whole file."""
    tree = store.tree

    def read_header_bytes(key: str, size_bytes: int) -> list[bytes]:
        length = _HEADER_GUESS_BYTES
        while True:
            prefix = tree.read(key, 0, min(length, size_bytes))
            summary = outline(_replace_bom_with_newlines(prefix))
            if summary.records > 1 or length >= size_bytes:
                return [prefix[: summary.first_end or 0]]
            length *= 4

    headers_df = _as_single_blocks(files.spread("object_key"))
    return BlockTable(
        headers_df, ["object_key", "size_bytes"], read_header_bytes, lambda *_: 0
    )

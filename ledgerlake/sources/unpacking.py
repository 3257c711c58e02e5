"""Read uploads of unknown format as bytes, decompressing and transcoding UTF-16 as needed."""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructType

from ledgerlake.sources.csv_blocks import block_bytes, read_lines_in_range
from ledgerlake.sources.filesystem import FileTree
from ledgerlake.sources.manifest import Manifest, expand_files
from ledgerlake.sources.store import Store

# Exceptions raised when reading a truncated or corrupt file.
CORRUPT_FILE_ERRORS = (
    OSError,
    ValueError,
    EOFError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)

# Number of leading file bytes attached to each block, for signature and header detection.
HEAD_BYTES = 64 << 10

# Magic bytes for compression formats and UTF-16, which is detected by BOM or two ASCII characters.
_COMPRESSION_SIGNATURES = {
    rb"\x1f\x8b": "gzip",
    rb"BZh[1-9]": "bz2",
    rb"\x28\xb5\x2f\xfd": "zstd",
    rb"\x04\x22\x4d\x18": "lz4",
    rb"\xfd7zXZ\x00": "xz",
    rb"PK\x03\x04": "zip",
}
_WIDE_ENCODING_SIGNATURES = {
    rb"\xff\xfe|(?:[\s!-~]\x00){2}|[\s!-~]\x00\Z": "utf-16le",
    rb"\xfe\xff|(?:\x00[\s!-~]){2}|\x00[\s!-~]\Z": "utf-16be",
}

_BLOCK_SCHEMA = (
    "block_no bigint, compression string, wide_encoding string, opening binary, body binary, "
    "error string"
)


def _buffer_stream(stream: BinaryIO) -> io.BufferedReader:
    return io.BufferedReader(stream, HEAD_BYTES)


def _match_signature(
    stream: io.BufferedReader, signatures: dict[bytes, str]
) -> str | None:
    prefix = stream.peek()[:8]
    return next(
        (name for pattern, name in signatures.items() if re.match(pattern, prefix)),
        None,
    )


def _open_decompressed(stream: io.BufferedReader, compression: str) -> BinaryIO | None:
    """Open a decompressing stream.

    Returns None for a zip archive that is not a single readable file, such as a spreadsheet.
    """
    if compression == "xz":
        return lzma.open(stream)
    if compression != "zip":
        return pa.CompressedInputStream(pa.PythonFile(stream, "r"), compression)
    archive = zipfile.ZipFile(stream)
    members = [member for member in archive.infolist() if not member.is_dir()]
    try:
        return archive.open(members[0]) if len(members) == 1 else None
    except RuntimeError:
        return None


def transcode_to_utf8(stream: BinaryIO, encoding: str) -> io.BufferedReader:
    return _buffer_stream(
        pa.transcoding_input_stream(pa.PythonFile(stream, "r"), encoding, "utf-8")
    )


def unpacked(
    source: pa.NativeFile, detected_formats: dict[str, str]
) -> io.BufferedReader:
    """Return a stream of the file's content, decompressed and transcoded as needed.

    Records any ``compression`` and ``wide_encoding`` in ``detected_formats``.
    """
    stream = _buffer_stream(source)
    if compression := _match_signature(stream, _COMPRESSION_SIGNATURES):
        detected_formats["compression"] = compression
        if (decompressed := _open_decompressed(stream, compression)) is None:
            del detected_formats["compression"]
            stream.seek(0)
        else:
            stream = _buffer_stream(decompressed)
    if encoding := _match_signature(stream, _WIDE_ENCODING_SIGNATURES):
        detected_formats["wide_encoding"], stream = encoding, transcode_to_utf8(
            stream, encoding
        )
    return stream


def _read_blocks(
    source: pa.NativeFile, chunk_index: int | None, block_size: int
) -> Iterator[dict]:
    """Yield one block of a splittable file, or every block of a non-splittable file."""
    detected_formats: dict[str, str] = {}
    try:
        stream = unpacked(source, detected_formats)
        file_metadata = {**detected_formats, "opening": stream.peek()[:HEAD_BYTES]}
        if chunk_index is not None and not detected_formats:
            _, body = read_lines_in_range(
                stream, chunk_index * block_size, (chunk_index + 1) * block_size
            )
            yield {**file_metadata, "block_no": chunk_index, "body": body}
        elif not chunk_index:
            for block_no in count():
                body = stream.read(block_size) + stream.readline()
                if block_no and not body:
                    break
                yield {**file_metadata, "block_no": block_no, "body": body}
    except CORRUPT_FILE_ERRORS as error:
        yield {**detected_formats, "error": f"{type(error).__name__}: {error}"}


def _unpack_chunks(chunks: DataFrame, tree: FileTree | None) -> DataFrame:
    block_size = block_bytes(chunks.sparkSession)
    columns = StructType.fromDDL(_BLOCK_SCHEMA).names

    def unpack_chunk(
        key: str, chunk_index: int | None, body: bytes | None
    ) -> Iterator[list]:
        with tree.open(key) if tree else pa.BufferReader(body) as source:
            for block in _read_blocks(source, chunk_index, block_size):
                yield [[block.get(name)] for name in columns]

    return expand_files(
        chunks, unpack_chunk, chunks.columns, ["object_key"], _BLOCK_SCHEMA
    )


def unpack_files(store: Store, manifest: Manifest) -> DataFrame:
    """Read each file's full content as line-aligned blocks, with at least one row per file.

    Each row has ``block_no``, ``body``, the file's leading bytes in ``opening``, and its original
    ``compression`` and ``wide_encoding``. If unpacking fails, a final row holds the ``error``.
    """
    chunk_indices = expr(f"sequence(0, size_bytes DIV {block_bytes(store.spark)})")
    chunks = manifest.files.select("object_key", explode(chunk_indices).alias("chunk"))
    chunks = manifest.with_files(chunks).spread("object_key", "chunk")
    return _unpack_chunks(
        chunks.withColumn("body", lit(None).cast("binary")), store.tree
    )


def unpack_bodies(files: DataFrame) -> DataFrame:
    """Like ``unpack_files``, but read each file's content from the ``body`` column."""
    return _unpack_chunks(
        files.selectExpr("object_key", "int(NULL) AS chunk", "body"), None
    )

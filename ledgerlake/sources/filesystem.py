"""Single-file operations by object key, for use inside Spark tasks.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``, treat ``[``
as a glob pattern, and can't copy files. The lake must preserve all such files, so tasks use
``pyarrow.fs``, which supports local and mounted directories, HDFS and the common object stores.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

# Holds the library's internal files within a store. Excluded from listings.
INTERNAL_FOLDER = "_ledgerlake/"

CHUNK_BYTES = 8 << 20
PAGE_ENTRIES = 1_000

# File systems with atomic server-side copy, and the largest copy size that all of them support.
_OBJECT_STORES = ("s3", "gcs", "abfs")
_MAX_REMOTE_COPY_BYTES = 5 << 30

# A key may contain segments that aren't valid file names: "", "." and "..". They are stored with
# an escape prefix, which keeps keys literal and prevents path traversal outside the root.
_MARK = "~"
_NEEDS_MARK = re.compile(r"~*\.{0,2}")


class FileEntry(NamedTuple):
    """A file, or a directory if ``size_bytes`` is None. Directory keys end in ``/``."""

    key: str
    size_bytes: int | None
    modified_micros: int | None


def _escape_segment(segment: str) -> str:
    return _MARK + segment if _NEEDS_MARK.fullmatch(segment) else segment


def _unescape_segment(name: str) -> str:
    return name.removeprefix(_MARK) if _NEEDS_MARK.fullmatch(name) else name


def _connect(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class FileTree:
    """The files under one root URI. Directory keys look like ``a/b/``, and the root is ``""``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._fs, self._base = _connect(self.root)

    def uri(self, folder: str) -> str:
        """Return a directory's URI for use with Spark's readers and writers."""
        return "/".join([self.root, *map(_escape_segment, folder.split("/")[:-1])])

    def _file(self, key: str) -> str:
        return "/".join([self._base, *map(_escape_segment, key.split("/"))])

    def _folder(self, key: str) -> str:
        return self._file(key).rpartition("/")[0]

    def _scan(self, path: str) -> Iterator[fs.FileInfo]:
        """List a directory, paginating if it is local or mounted. Arrow can't paginate others."""
        with suppress(FileNotFoundError, NotADirectoryError):
            if self._fs.type_name != "local":
                yield from self._fs.get_file_info(fs.FileSelector(path))
                return
            with os.scandir(path) as entries:
                while page := [entry.path for entry in islice(entries, PAGE_ENTRIES)]:
                    yield from self._fs.get_file_info(page)

    def children(self, folder: str) -> Iterator[FileEntry]:
        """Yield a directory's immediate children, or nothing if it doesn't exist."""
        for info in self._scan(self._folder(folder)):
            key = folder + _unescape_segment(info.base_name)
            if info.is_file:
                yield FileEntry(key, info.size, info.mtime_ns // 1000)
            elif info.type == fs.FileType.Directory:
                yield FileEntry(key + "/", None, None)

    def stat(self, key: str) -> FileEntry | None:
        info = self._fs.get_file_info(self._file(key))
        return (
            FileEntry(key, info.size, info.mtime_ns // 1000) if info.is_file else None
        )

    def open(self, key: str) -> pa.NativeFile:
        return self._fs.open_input_file(self._file(key))

    def chunks(
        self, key: str, start: int = 0, end: int | None = None
    ) -> Iterator[bytes]:
        """Stream a file, or a byte range of it, in chunks of at most ``CHUNK_BYTES``."""
        with self.open(key) as file:
            end = file.size() if end is None else end
            for offset in range(start, end, CHUNK_BYTES):
                yield file.read_at(min(CHUNK_BYTES, end - offset), offset)

    def read(self, key: str, start: int = 0, end: int | None = None) -> bytes:
        return b"".join(self.chunks(key, start, end))

    def make_folder(self, folder: str) -> None:
        self._fs.create_dir(self._folder(folder))

    def _stream_to(self, key: str, chunks: Iterable[bytes]) -> None:
        with self._fs.open_output_stream(self._file(key), compression=None) as file:
            for chunk in chunks:
                file.write(chunk)

    def write(self, key: str, chunks: Iterable[bytes]) -> None:
        """Write to a temporary file and rename it, so that readers never see a partial file."""
        temp_key = f"{INTERNAL_FOLDER}drafts/{uuid.uuid4().hex}"
        self.make_folder(temp_key)
        try:
            self._stream_to(temp_key, chunks)
            self.move(temp_key, key)
        except (OSError, ValueError):
            if self.stat(temp_key):
                self._fs.delete_file(self._file(temp_key))
            raise

    def copy_from(self, source: FileTree, key: str, dest_key: str) -> None:
        """Copy a file from ``source`` into this tree.

        Object stores skip the temporary file, because an upload becomes visible only when it is
        closed and a rename is another copy. Server-side copy is used where possible.
        """
        if self._fs.type_name not in _OBJECT_STORES:
            self.write(dest_key, source.chunks(key))
        elif not (entry := source.stat(key)):
            raise FileNotFoundError(source._file(key))
        elif entry.size_bytes <= _MAX_REMOTE_COPY_BYTES and self._fs.equals(source._fs):
            self._fs.copy_file(source._file(key), self._file(dest_key))
        else:
            self._stream_to(dest_key, source.chunks(key))

    def move(self, key: str, dest_key: str) -> None:
        """Rename a file. Idempotent, so task retries are safe."""
        self.make_folder(dest_key)
        try:
            self._fs.move(self._file(key), self._file(dest_key))
        except OSError:
            if self.stat(key) or not self.stat(dest_key):
                raise


class OwnedTree(FileTree):
    """A new directory owned by the current run, and the only kind of tree that allows deletion.

    Its name is randomly generated here, so it can never point at pre-existing files.
    """

    def __init__(self, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(f"{parent.rstrip('/')}/{self.name}")
        self.make_folder("")

    def delete(self, key: str) -> None:
        self._fs.delete_file(self._file(key))

    def discard(self) -> None:
        """Recursively delete the directory."""
        if self._fs.get_file_info(self._base).type == fs.FileType.Directory:
            self._fs.delete_dir(self._base)
